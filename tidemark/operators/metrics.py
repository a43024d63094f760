"""Performance statistics and run diagnostics.

Inputs are small: daily P&L (one row per session) or per-session summaries
of the strategy table.  Every statistic is a plain grouped aggregate, so the
partial aggregation happens map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.features import SERIES
from tidemark.params import DEFAULT_PARAMS

SPLITS = ("overall", "train", "test")


def _stats_aggs(pnl: Column, trading_days: int) -> list[Column]:
    return [
        F.count(pnl).alias("n_days"),
        F.avg(pnl).alias("mean_daily"),
        F.stddev_samp(pnl).alias("std_daily"),
    ]


def _annualise(df: DataFrame, trading_days: int) -> DataFrame:
    ann_vol = F.col("std_daily") * F.sqrt(F.lit(float(trading_days)))
    df = df.withColumns({"ann_return": F.col("mean_daily") * F.lit(float(trading_days)), "ann_vol": ann_vol})
    return df.withColumn(
        "sharpe",
        F.when(F.col("ann_vol") > 0, F.col("ann_return") / F.col("ann_vol")).otherwise(F.lit(0.0)),
    )


STAT_COLUMNS = ["n_days", "mean_daily", "std_daily", "ann_return", "ann_vol", "sharpe"]


def performance_stats(pnl: DataFrame, keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS,
                      value: str = "daily_pnl") -> DataFrame:
    """Mean, sample deviation, annualised return and volatility, and Sharpe
    (0.0 unless the annualised volatility is positive) of daily P&L."""
    agg = pnl.groupBy(*keys).agg(*_stats_aggs(F.col(value), params.trading_days))
    return _annualise(agg, params.trading_days).select(*keys, *STAT_COLUMNS)


def _series_splits(series: DataFrame, keys: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Every series paired with every split label (no join: an array explode)."""
    return series.select(*keys).distinct().withColumn(
        "split", F.explode(F.array(*[F.lit(s) for s in labels]))
    )


def split_performance(pnl_with_split: DataFrame, series: DataFrame, keys: Sequence[str] = SERIES,
                      params=DEFAULT_PARAMS) -> DataFrame:
    """Statistics for the overall, train and test days of each series.  A split
    without days still gets its row: ``n_days`` 0, NULL values, Sharpe 0.0."""
    tagged = pnl_with_split.withColumn("split", F.explode(F.array(F.lit("overall"), F.col("split"))))
    agg = tagged.groupBy(*keys, "split").agg(*_stats_aggs(F.col("daily_pnl"), params.trading_days))
    out = _series_splits(series, keys, SPLITS).join(agg, [*keys, "split"], "left")
    out = out.withColumn("n_days", F.coalesce("n_days", F.lit(0)).cast("bigint"))
    return _annualise(out, params.trading_days).select(*keys, "split", *STAT_COLUMNS)


def pnl_distribution(pnl: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Count, mean, sample deviation, extremes and linearly interpolated quartiles."""
    p = F.col("daily_pnl")
    q = F.percentile(p, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        pnl.groupBy(*keys)
        .agg(
            F.count(p).alias("pnl_count"),
            F.avg(p).alias("pnl_mean"),
            F.stddev_samp(p).alias("pnl_std"),
            F.min(p).alias("pnl_min"),
            q.alias("_q"),
            F.max(p).alias("pnl_max"),
        )
        .select(
            *keys, "pnl_count", "pnl_mean", "pnl_std", "pnl_min",
            F.col("_q")[0].alias("pnl_q25"), F.col("_q")[1].alias("pnl_q50"), F.col("_q")[2].alias("pnl_q75"),
            "pnl_max",
        )
    )


def win_rate(pnl: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Share of days with P&L strictly above 0; flat days are non-wins."""
    return pnl.groupBy(*keys).agg(F.avg((F.col("daily_pnl") > 0).cast("double")).alias("win_rate"))


def split_pnl_summary(pnl_with_split: DataFrame, series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean, win rate, worst and best day per train/test split; NULL for an empty split."""
    p = F.col("daily_pnl")
    agg = pnl_with_split.groupBy(*keys, "split").agg(
        F.avg(p).alias("mean_daily_pnl"),
        F.avg((p > 0).cast("double")).alias("win_rate"),
        F.min(p).alias("worst_day"),
        F.max(p).alias("best_day"),
    )
    return _series_splits(series, keys, ("train", "test")).join(agg, [*keys, "split"], "left")


def session_summary(strategy: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per session of the strategy table: P&L, whether it entered, turnover,
    and the bar-weighted size sums behind the average position size."""
    return strategy.groupBy(*keys, "date").agg(
        F.coalesce(F.sum("strategy_ret_ext"), F.lit(0.0)).alias("daily_pnl"),
        F.max(F.col("first_signal").isNotNull().cast("int")).alias("has_entry"),
        F.coalesce(F.sum("trade_ext"), F.lit(0.0)).alias("turnover"),
        F.sum("pos_size").alias("pos_size_sum"),
        F.count("pos_size").alias("pos_size_bars"),
    )


def run_diagnostics(sessions: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Entry rate, bar-weighted mean size, total net return and mean daily
    turnover per series, from :func:`session_summary` rows."""
    return sessions.groupBy(*keys).agg(
        F.avg(F.col("has_entry").cast("double")).alias("days_with_entry_rate"),
        F.try_divide(F.sum("pos_size_sum"), F.sum("pos_size_bars")).alias("avg_pos_size"),
        F.coalesce(F.sum("daily_pnl"), F.lit(0.0)).alias("net_strategy_return"),
        F.avg("turnover").alias("avg_trades_per_day"),
    )


def pivot_splits(summary: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Train and test rows of :func:`split_pnl_summary` as ``train_*``/``test_*`` columns."""
    cols = []
    for split in ("train", "test"):
        for name in ("mean_daily_pnl", "win_rate", "worst_day", "best_day"):
            cols.append(F.max(F.when(F.col("split") == split, F.col(name))).alias(f"{split}_{name}"))
    return summary.groupBy(*keys).agg(*cols)
