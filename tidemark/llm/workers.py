"""Running the package's Python code in Spark's workers."""

from __future__ import annotations

import functools
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()

# What a worker's tasks remember for the next ones, by the module that made it.
_remembered: dict[str, Callable[[], None]] = {}


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application; they need only PySpark, numpy and pyarrow."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(tempfile.mkdtemp(), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as file:
        for source in sorted(package.rglob("*.py")):
            file.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def remembered(build: Callable) -> Callable:
    """Keeps what ``build`` makes for later tasks of the same worker, until one of another operator runs there."""
    kept = functools.lru_cache(maxsize=1)(build)
    _remembered[build.__module__] = kept.cache_clear
    return kept


def forget_others(module: str) -> None:
    for owner, forget in _remembered.items():
        if owner != module:
            forget()


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` with a function that uses modules of this package."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(function.__module__)
        return function(batches)

    return rows.mapInArrow(run, schema)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a small file of the driver, such as a vocabulary, for use in tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
