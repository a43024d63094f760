"""Bars from trade ticks, and bars at coarser intervals.

Both are grouped aggregates, so Spark combines map-side before the shuffle.
A very active symbol (one may carry a large share of all trades) is spread
over its many minutes: no key here is a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schema


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read trade ticks with the declared schema."""
    return spark.read.schema(schema.TICKS).parquet(path)


def distinct_trades(ticks: DataFrame, interval: str = "1 minute") -> DataFrame:
    """One row per ``tick_id``: repeats and later re-deliveries of a trade count once.

    Deliveries without a positive size and price are left out first, so a trade
    counts as soon as one of its deliveries is usable.  Should usable deliveries
    differ, the smallest values in the order time, price, size, symbol count:
    neither ``received_at`` nor the order of rows plays a part.  This is the one
    full shuffle of the ticks (by ``tick_id``, which no symbol can skew); the bar
    aggregate after it combines map-side, so its exchange carries about one row
    per interval and task."""
    usable = ticks.where((F.col("size") > 0) & (F.col("price") > 0))
    trades = usable.groupBy("tick_id").agg(F.min(F.struct("ts", "price", "size", "symbol")).alias("_t"))
    trades = trades.select("tick_id", "_t.*")
    return trades.withColumn("timestamp", F.window("ts", interval).start)


def tick_bars(ticks: DataFrame, interval: str = "1 minute") -> DataFrame:
    """OHLCV bars per symbol and interval from trades, labelled by the interval start.

    Trades with NULL or non-positive size or non-positive price are left out;
    all others count, extended hours and bad prints included.  Open and close
    break ties in time by ``tick_id``.  Each trade falls in the interval of its
    own time however late it arrived.
    """
    trades = distinct_trades(ticks, interval)
    bars = trades.groupBy("symbol", "timestamp").agg(
        F.min_by("price", F.struct("ts", "tick_id")).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", F.struct("ts", "tick_id")).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).cast("double").alias("trade_count"),
        F.sum(F.col("price") * F.col("size")).alias("_pv"),
    )
    return bars.select(*schema.BAR_COLUMNS[:-1], (F.col("_pv") / F.col("volume")).alias("vwap"))


def resample_bars(bars: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Clean bars aggregated to ``interval`` bars per symbol, labelled by the interval start.

    open: the earliest bar with a non-null open; close: the latest bar's;
    high/low: extremes of the non-null values; volume and trade_count: sums
    (NULL when all are NULL); vwap: volume-weighted over bars with both values,
    NULL when none or their volume is 0.
    """
    both = F.col("vwap").isNotNull() & F.col("volume").isNotNull()
    start = F.window("timestamp", interval).start
    agg = bars.groupBy("symbol", start.alias("timestamp")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("timestamp"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
        F.sum(F.when(both, F.col("vwap") * F.col("volume"))).alias("_pv"),
        F.sum(F.when(both, F.col("volume"))).alias("_v"),
    )
    return agg.select(*schema.BAR_COLUMNS[:-1], F.try_divide(F.col("_pv"), F.col("_v")).alias("vwap"))
