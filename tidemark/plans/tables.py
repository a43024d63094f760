"""Locating and loading the input tables of a data folder.

A data folder holds one Parquet table per name (``minute_bars.parquet``,
``trade_ticks.parquet``, ...).  Jobs take the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schema
from tidemark.operators.features import intraday_features
from tidemark.sources.bars import standardize_bars

DECLARED = {
    "minute_bars": schema.BARS,
    "trade_ticks": schema.TICKS,
    "bar_polls": schema.POLLS,
    "poll_history": schema.POLLS,
    "bar_csv_lines": schema.CSV_LINES,
    "param_sets": schema.PARAM_SETS,
    "backtest_requests": schema.BACKTEST_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "minute_bars")


def clean_bars(spark: SparkSession, data_dir: str, dated: bool = False) -> DataFrame:
    """Clean bars; ``dated`` keeps their UTC session date as ``date``."""
    return standardize_bars(raw_bars(spark, data_dir), "date" if dated else None)


def feature_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday_features(clean_bars(spark, data_dir, dated=True), dated=True)
