"""Stored bar tables: reading, cleaning and range scans.

Clean bars are the contract every later operator relies on: one row per
``(symbol, timestamp)``, missing values as NULL (never NaN), positive prices,
and a usable close on every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.columns import not_nan, session_date, usable_price

# Order in which the versions of a re-sent bar are ranked: re-sends only add
# trades, so the version with the most volume (then trades, ...) is the newest.
VERSION_RANK = ["volume", "trade_count", "close", "high", "vwap", "open", "low"]


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored bars table (Parquet) with the declared bars schema."""
    return spark.read.schema(schema.BARS).parquet(path)


def clean_values(bars: DataFrame) -> DataFrame:
    """NaN in any double reads as NULL; non-positive prices read as NULL."""
    cols = {c: usable_price(F.col(c)) for c in schema.PRICE_COLUMNS}
    cols.update({c: not_nan(F.col(c)) for c in schema.QUANTITY_COLUMNS})
    return bars.withColumns(cols)


def standardize_bars(raw: DataFrame, day_column: str | None = None) -> DataFrame:
    """Raw vendor bars to clean bars.

    Values are cleaned first, rows without a usable close are dropped, and of
    the versions left for a key the greatest by :data:`VERSION_RANK` (NULL
    lowest) is kept; exact repeats collapse to one row.

    The rows are hash-partitioned on ``(symbol, UTC date)`` before the
    de-duplication.  That one exchange also satisfies the per-session windows
    of :func:`tidemark.operators.features.intraday_features`, so cleaning and
    feature building share a single shuffle, and a hot symbol is spread over
    its sessions rather than landing in one task.  Pass ``day_column`` to keep
    the UTC session date under that name (and with it the partitioning).
    """
    cleaned = clean_values(raw.select(*schema.BAR_COLUMNS)).where(F.col("close").isNotNull())
    keyed = cleaned.withColumn("_day", session_date(F.col("timestamp"))).repartition("symbol", "_day")
    best = F.max_by(
        F.struct(*[F.col(c) for c in schema.BAR_COLUMNS[2:]]),
        F.struct(*[F.col(c) for c in VERSION_RANK]),
    )
    deduped = keyed.groupBy("symbol", "_day", "timestamp").agg(best.alias("_bar"))
    day = [F.col("_day").alias(day_column)] if day_column else []
    return deduped.select(
        "symbol", "timestamp", *[F.col("_bar")[c].alias(c) for c in schema.BAR_COLUMNS[2:]], *day
    )


def utc_instant(value) -> F.Column:
    """A UTC instant from ``'YYYY-MM-DD HH:MM:SS'`` text or an aware datetime,
    whatever the session time zone (columns pass through)."""
    if isinstance(value, F.Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    text = str(value)
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX" if "." in text else "yyyy-MM-dd HH:mm:ssXXX"
    return F.to_timestamp(F.lit(f"{text}+00:00"), fmt)


def bars_in_range(bars: DataFrame, start, end, symbols: list[str] | None = None) -> DataFrame:
    """Bars with ``start <= timestamp <= end`` (both inclusive), optionally for given symbols.

    ``start`` and ``end`` are UTC ``'YYYY-MM-DD HH:MM:SS'`` text, aware datetimes
    or timestamp columns.  Expressed as a plain filter, so it reaches the
    Parquet scan as pushed filters.
    """
    cond = F.col("timestamp").between(utc_instant(start), utc_instant(end))
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    return bars.where(cond)


def trailing_range(as_of: dt.datetime, lookback_days: int = 365, end_offset_minutes: int = 20):
    """``(start, end)`` of the window that ends ``end_offset_minutes`` before ``as_of``."""
    end = as_of - dt.timedelta(minutes=end_offset_minutes)
    start = end - dt.timedelta(days=lookback_days)
    return start, end


def bars_trailing(bars: DataFrame, as_of: dt.datetime, lookback_days: int = 365,
                  end_offset_minutes: int = 20) -> DataFrame:
    start, end = trailing_range(as_of, lookback_days, end_offset_minutes)
    return bars_in_range(bars, start, end)


def write_bars_table(bars: DataFrame, path: str) -> None:
    """Write bars as Parquet, sorted by key within files so row-group statistics
    on ``symbol`` and ``timestamp`` let later range scans skip data."""
    bars.sortWithinPartitions("symbol", "timestamp").write.mode("errorifexists").parquet(path)


def bar_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows per symbol as loaded and after cleaning (0 when none survive)."""
    n_rows = raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    n_bars = clean.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    return (
        n_rows.join(n_bars, "symbol", "left")
        .select("symbol", "n_rows", F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"))
    )
