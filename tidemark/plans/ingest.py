"""Jobs that load, clean, store, merge and export bars.

Jobs that must leave a table behind write it below the session's shared
folder (``spark.checkpoint.dir``), in a fresh folder per run, and return the
rows read back from it, so the result is what a later job would read.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.session import new_output_dir
from tidemark.functions.columns import session_date
from tidemark.sources import bars as src
from tidemark.sources import csv_bars
from tidemark.sources.ticks import read_ticks, resample_bars, tick_bars
from tidemark.plans.tables import clean_bars, raw_bars, read_table, table_path

log = logging.getLogger(__name__)

# The backtest runner's range and the download script's windows.
BACKTEST_START = "2025-04-01 00:00:00"
BACKTEST_END = "2026-04-02 00:00:00"
SAMPLE_START = "2025-01-02 00:00:00"
SAMPLE_END = "2025-01-05 00:00:00"
TRAILING_AS_OF = dt.datetime(2025, 10, 15, 14, 0, tzinfo=dt.timezone.utc)


def store_bars(spark: SparkSession, bars: DataFrame, name: str) -> DataFrame:
    """Write bars as a keyed Parquet table and return the table read back."""
    path = new_output_dir(spark, name)
    src.write_bars_table(bars, path)
    return src.read_bars(spark, path)


def report(df: DataFrame, what: str, order=("symbol", "timestamp")) -> None:
    """Log the row count and the first five rows, as the download scripts print them."""
    n = df.count()
    head = df.orderBy(*order).limit(5).collect()
    log.info("%s: %d rows; first rows: %s", what, n, head)


def bars_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars, stored as a table keyed by symbol and timestamp."""
    return store_bars(spark, clean_bars(spark, data_dir), "clean_bars")


def bars_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars of the backtest range."""
    return backtest_range(spark, data_dir)


def backtest_range(spark: SparkSession, data_dir: str, day_column: str | None = None) -> DataFrame:
    """Clean bars of the backtest range, with their UTC date if ``day_column`` names it.

    Cleaning never moves a bar in time, so the range is cut out first: the filter
    reaches the Parquet scan and only bars in range are cleaned."""
    return src.standardize_bars(src.bars_in_range(raw_bars(spark, data_dir), BACKTEST_START, BACKTEST_END), day_column)


def bars_trailing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the 365 days ending 20 minutes before the as-of instant."""
    return src.bars_trailing(clean_bars(spark, data_dir), TRAILING_AS_OF)


def bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV bars per symbol from clean minute bars."""
    return resample_bars(clean_bars(spark, data_dir), "1 hour")


def tick_bars_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars from trade ticks, each trade counted once; stored as a table."""
    ticks = read_ticks(spark, table_path(data_dir, "trade_ticks"))
    return store_bars(spark, tick_bars(ticks, "1 minute"), "tick_bars")


def ingest_csv_lines(spark: SparkSession, lines: DataFrame, name: str = "csv_ingest") -> DataFrame:
    """Parse CSV lines; write the quarantine and the good bars; return the good rows."""
    parsed = csv_bars.parse_csv_lines(lines)
    out = new_output_dir(spark, name)
    csv_bars.bad_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    csv_bars.good_bars(parsed).write.mode("errorifexists").parquet(f"{out}/good")
    return spark.read.parquet(f"{out}/good")


def bars_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines of saved bar CSV files as typed bars keyed by file and line."""
    lines = csv_bars.read_csv_lines(spark, table_path(data_dir, "bar_csv_lines"))
    good = ingest_csv_lines(spark, lines)
    return good.select("file_name", "line_no", *schema.BAR_COLUMNS)


def bars_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars written as CSV with a header and read back with the declared schema."""
    path = new_output_dir(spark, "bars_csv")
    csv_bars.write_bars_csv(clean_bars(spark, data_dir), path)
    return csv_bars.read_bars_csv(spark, path)


def latest_polled_bars(polls: DataFrame) -> DataFrame:
    """Per ``(symbol, timestamp)`` the version from the latest poll and its ``polled_at``,
    with prices cleaned; rows whose close is then NULL are dropped."""
    latest = F.max_by(F.struct(*[F.col(c) for c in [*schema.BAR_COLUMNS[2:], "polled_at"]]), "polled_at")
    per_key = polls.groupBy("symbol", "timestamp").agg(latest.alias("_b"))
    return src.clean_values(per_key.select("symbol", "timestamp", "_b.*")).where(F.col("close").isNotNull())


def sample_bars_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """A three-day sample of clean bars, saved as CSV and reported."""
    sample = src.bars_in_range(clean_bars(spark, data_dir), SAMPLE_START, SAMPLE_END)
    path = new_output_dir(spark, "sample_bars_csv")
    csv_bars.write_bars_csv(sample, path)
    saved = csv_bars.read_bars_csv(spark, path)
    report(saved, f"saved sample to {path}")
    return saved


def trailing_year_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing year of bars saved as CSV; rows saved per symbol."""
    bars = src.bars_trailing(clean_bars(spark, data_dir), TRAILING_AS_OF)
    path = new_output_dir(spark, "trailing_year_csv")
    csv_bars.write_bars_csv(bars, path)
    saved = csv_bars.read_bars_csv(spark, path)
    report(saved, f"saved trailing year to {path}")
    return saved.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_saved"))


def bar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per symbol as loaded and after cleaning."""
    return src.bar_counts(raw_bars(spark, data_dir), clean_bars(spark, data_dir))


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest and five latest clean bars of each symbol."""
    return head_tail_of(clean_bars(spark, data_dir))


def head_tail_of(bars: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest and ``n`` latest bars of each symbol, ranked from each end.

    The top-k is taken per day first (a day's first ``n`` bars can hold the
    symbol's first ``n``), then per symbol over those few candidates, so no
    task sorts a whole symbol's history."""
    bars = bars.withColumn("_day", session_date(F.col("timestamp")))
    out = []
    for end, ts in (("head", F.col("timestamp").asc()), ("tail", F.col("timestamp").desc())):
        per_day = bars.withColumn("_r", F.row_number().over(Window.partitionBy("symbol", "_day").orderBy(ts)))
        cand = per_day.where(F.col("_r") <= n)
        ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("symbol").orderBy(ts)))
        out.append(ranked.where(F.col("rank") <= n).withColumn("end", F.lit(end)))
    return out[0].unionByName(out[1]).select(*schema.BAR_COLUMNS, "end", "rank")
