"""The kept bar history: one table that every load adds to and later jobs read.

A load brings bars of one or more sources.  Of the bars known for a symbol and
minute the one from the best source stays, and of one source's versions the newest;
so loads may come in any order, and a repeated one changes nothing.

The table is partitioned by day.  A load merges only the days it has bars for, and
writes only those whose contents differ from before, told by a digest that does
not depend on the order of rows.  A day is written as a new folder, and the table
``days`` says which one counts: readers never see half a load, and what an
interrupted one leaves behind is never read.  One load at a time may run on a table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schema
from tidemark.functions.columns import session_date
from tidemark.plans.ingest import ingest_csv_lines, latest_polled_bars
from tidemark.plans.tables import clean_bars, read_table, table_path
from tidemark.session import shared_dir
from tidemark.sources.bars import VERSION_RANK, standardize_bars
from tidemark.sources.csv_bars import read_csv_lines
from tidemark.sources.ticks import read_ticks, tick_bars

STORED = T.StructType(
    [
        *schema.BARS.fields,
        T.StructField("source", T.StringType()),
        T.StructField("known_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("load", T.StringType()),
    ]
)
DAYS = "day date, n_bars bigint, digest bigint, load string, number bigint"
_CONTENTS = [*schema.BAR_COLUMNS[2:], "source", "known_at"]


class BarHistory:
    """A kept bars table at ``path``; ``sources`` names what may be loaded, best first."""

    def __init__(self, spark: SparkSession, path: str, sources: tuple[str, ...]) -> None:
        self.spark, self.path, self.sources = spark, path.rstrip("/"), sources

    def days(self) -> DataFrame:
        """One row per day held: its number of bars, their digest and the load that wrote it."""
        self.spark.createDataFrame([], DAYS).write.mode("ignore").parquet(f"{self.path}/days")
        rows = self.spark.read.schema(DAYS).parquet(f"{self.path}/days")
        newest = F.max_by(F.struct("n_bars", "digest", "load", "number"), "number")
        return rows.groupBy("day").agg(newest.alias("_d")).select("day", "_d.*")

    def bars(self) -> DataFrame:
        """Every bar held, with its ``source``, ``known_at`` and ``day``.

        The list of days is as long as the calendar at most, so it is sent to all
        tasks, and only the folders that count are read."""
        current = self.days().select("day", "load")
        if current.isEmpty():
            return self.spark.createDataFrame([], STORED).drop("load")
        stored = self.spark.read.schema(STORED).parquet(f"{self.path}/bars")
        return stored.join(F.broadcast(current), ["day", "load"]).select(*[f.name for f in STORED.fields[:-1]])

    def load(self, **bars: DataFrame) -> list:
        """Merge bars of the named sources in; returns the days whose contents changed.

        Each frame holds bars columns, one row per symbol and minute, and may say in
        ``known_at`` when its version was seen; later ones replace earlier ones of
        the same source."""
        incoming = None
        for source, rows in bars.items():
            if source not in self.sources:
                raise ValueError(f"{source} is none of the sources {self.sources}")
            known_at = F.col("known_at") if "known_at" in rows.columns else F.lit(None).cast("timestamp")
            rows = rows.select(*schema.BAR_COLUMNS, F.lit(source).alias("source"), known_at.alias("known_at"))
            incoming = rows if incoming is None else incoming.unionByName(rows)
        incoming = incoming.withColumn("day", session_date(F.col("timestamp"))).checkpoint(eager=True)
        touched = incoming.select("day").distinct()
        known = self.bars().join(F.broadcast(touched), "day", "left_semi").unionByName(incoming)

        rank = F.array_position(F.array(*[F.lit(s) for s in reversed(self.sources)]), F.col("source"))
        best = F.max_by(F.struct(*_CONTENTS), F.struct(rank, "known_at", *VERSION_RANK))
        merged = known.groupBy("symbol", "day", "timestamp").agg(best.alias("_bar"))
        merged = merged.select("symbol", "timestamp", "_bar.*", "day")

        digests = merged.groupBy("day").agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.bit_xor(F.xxhash64("symbol", "timestamp", *_CONTENTS)).alias("digest"),
        )
        before = self.days()
        changed = digests.join(before, ["day", "n_bars", "digest"], "left_anti").collect()  # a row per day
        if not changed:
            return []
        load = uuid.uuid4().hex
        number = (before.agg(F.max("number")).first()[0] or 0) + 1
        entries = self.spark.createDataFrame([(*row, load, number) for row in changed], DAYS)
        (
            merged.join(F.broadcast(entries.select("day", "load")), "day")
            .hint("rebalance", F.col("day"))
            .sortWithinPartitions("day", "symbol", "timestamp")
            .write.mode("append").partitionBy("day", "load").parquet(f"{self.path}/bars")
        )
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/days")
        return sorted(row.day for row in changed)


def history_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the history of a data folder is kept: the same place for every job and run that
    shares ``spark.checkpoint.dir``."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tidemark/kept/{name}-{folder}"


def bar_history(spark: SparkSession, data_dir: str) -> BarHistory:
    """The history that backtests read: vendor bars before saved CSV files before trade ticks."""
    return BarHistory(spark, history_path(spark, data_dir, "bar-history"), ("vendor", "csv", "ticks"))


def stored_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load vendor bars, saved CSV files and bars made of trade ticks into the kept history.

    A minute that the vendor lacks is taken whole from the CSV files, or else from the
    ticks.  CSV lines that can't be read are set aside with a reason."""
    lines = read_csv_lines(spark, table_path(data_dir, "bar_csv_lines"))
    history = bar_history(spark, data_dir)
    history.load(
        vendor=clean_bars(spark, data_dir),
        csv=standardize_bars(ingest_csv_lines(spark, lines, "history_csv")),
        ticks=tick_bars(read_ticks(spark, table_path(data_dir, "trade_ticks"))),
    )
    return history.bars().select(*schema.BAR_COLUMNS, "source")


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live-polled bars into the kept vendor bars, the latest polled version winning."""
    history = BarHistory(spark, history_path(spark, data_dir, "polled-bars"), ("polls", "vendor"))
    polled = latest_polled_bars(read_table(spark, data_dir, "bar_polls"))
    history.load(vendor=clean_bars(spark, data_dir), polls=polled.withColumnRenamed("polled_at", "known_at"))
    return history.bars().select(*schema.BAR_COLUMNS)
