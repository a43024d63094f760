"""Trades: the unbroken runs of bars for which the strategy holds a position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import so_far
from tidemark.operators.features import SERIES, session_window


def trades(strategy: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per trade of a strategy table (see :func:`tidemark.operators.pnl.strategy_bars`).

    A trade begins with the first bar of a session, or after a flat one, that has a
    position, and ends with the flat bar that follows or with the session.  Its P&L
    includes what that flat bar is charged, so that a session's trades add up to its
    daily P&L.  ``best_pnl`` and ``worst_pnl`` are how far the trade was ahead and
    behind on its way, before costs.

    All but the final numbering works within sessions, which the strategy table is
    already partitioned by."""
    session = session_window(keys)
    held = F.coalesce(F.col("position_ext") != 0, F.lit(False))
    before = F.coalesce(F.lag("_held").over(session), F.lit(False))
    bars = strategy.withColumn("_held", held).withColumn("_before", before)
    bars = bars.withColumn("_run", F.sum((F.col("_held") & ~F.col("_before")).cast("int")).over(so_far(session)))
    bars = bars.where("_held or _before")

    run = [*keys, "date", "_run"]
    on_the_way = F.sum(F.when(F.col("_held"), F.col("position_ext") * F.col("ret")))
    bars = bars.withColumn("_pnl", on_the_way.over(so_far(Window.partitionBy(*run).orderBy("timestamp"))))
    first = F.min_by(F.struct("timestamp", "close", "position_ext", "vol_zscore"), "timestamp")
    last = F.max_by(F.struct("timestamp", "close", "_held"), "timestamp")
    found = bars.groupBy(*run).agg(
        first.alias("_first"),
        last.alias("_last"),
        F.count_if("_held").alias("n_bars"),
        F.coalesce(F.sum("strategy_ret_ext"), F.lit(0.0)).alias("net_pnl"),
        F.greatest(F.max("_pnl"), F.lit(0.0)).alias("best_pnl"),
        F.least(F.min("_pnl"), F.lit(0.0)).alias("worst_pnl"),
    )
    by_time = Window.partitionBy(*keys).orderBy("_first.timestamp")
    return found.select(
        *keys,
        F.row_number().over(by_time).alias("trade_no"),
        "date",
        F.when(F.col("_first.position_ext") > 0, "long").otherwise("short").alias("side"),
        F.abs("_first.position_ext").alias("size"),
        "_first.vol_zscore",
        F.col("_first.timestamp").alias("entry_at"),
        F.col("_first.close").alias("entry_price"),
        F.col("_last.timestamp").alias("exit_at"),
        F.col("_last.close").alias("exit_price"),
        F.when(F.col("_last._held"), "session_end").otherwise("flattened").alias("exit_reason"),
        "n_bars",
        "net_pnl",
        "best_pnl",
        "worst_pnl",
    )
