"""Looking behind the backtest's figures: its trades, its luck and the bars it rests on."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.features import SERIES
from tidemark.operators.trades import trades
from tidemark.params import SWEEP_GRID
from tidemark.plans.backtest import REPORT_PARAMS, Backtest
from tidemark.plans.sweep import GRID_COLUMNS, checkpointed_features, sweep_sessions
from tidemark.plans.tables import clean_bars, raw_bars
from tidemark.sources.audit import audit_bars

# Random draws of days: this many blocks, each a task's work, of so many draws.
BLOCKS, DRAWS = 40, 500

# Means closer than this count as equal.
TIE = 1e-12


def trade_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of the backtest, to see where its profit and loss comes from."""
    return trades(Backtest(clean_bars(spark, data_dir, dated=True), REPORT_PARAMS, dated=True).strategy)


def bar_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The faults of the vendor's bars, session by session, to know what a backtest rests on."""
    return audit_bars(raw_bars(spark, data_dir))


def luck_of_the_best(sessions: DataFrame, n_points: int, keys: Sequence[str] = SERIES) -> DataFrame:
    """The best of ``n_points`` parameter points per series, and how often luck alone does as well.

    ``sessions`` has the daily P&L of each point.  Days that lack a point are left out,
    and series with fewer than two days.  ``p_value`` is found by drawing the days anew,
    with replacement and alike for all points: it is the share of draws in which the
    largest gain of any point over its own mean reaches the best point's mean.  With
    20,000 draws its standard error is below 0.004; a rerun draws the same.

    Draws are made in blocks, each of which gets one row per day, so the work of one
    series is spread over tasks too."""
    keys = list(keys)
    point = F.struct(*GRID_COLUMNS, "daily_pnl")
    days = sessions.groupBy(*keys, "date").agg(F.array_sort(F.collect_list(point)).alias("points"))
    days = days.where(F.size("points") == n_points).checkpoint(eager=True)

    means = days.select(*keys, F.explode("points").alias("p")).groupBy(*keys, *[f"p.{c}" for c in GRID_COLUMNS]).agg(
        F.avg("p.daily_pnl").alias("mean"), F.count(F.lit(1)).alias("n_days")
    )
    top = means.groupBy(*keys).agg(F.max("mean").alias("top"))
    best = means.join(top, keys).where((F.col("mean") >= F.col("top") - TIE) & (F.col("n_days") >= 2))
    best = best.groupBy(*keys).agg(
        F.min(F.struct(*GRID_COLUMNS)).alias("point"), F.first("top").alias("best_mean_daily"), F.first("n_days").alias("n_days")
    )

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        pnl = np.array(rows["pnl"].tolist())
        mean = pnl.mean(axis=0)
        chance = np.random.default_rng(int(rows["block"].iloc[0]))
        taken = chance.multinomial(len(pnl), np.full(len(pnl), 1 / len(pnl)), size=DRAWS)
        luck = (taken @ (pnl - mean) / len(pnl)).max(axis=1)
        found = rows[keys].head(1).copy()
        found["hits"] = int((luck >= mean.max() - TIE).sum())
        return found

    kinds = ", ".join(f"`{k}` {days.schema[k].dataType.simpleString()}" for k in keys)
    blocks = days.select(
        *keys, "date", F.col("points.daily_pnl").alias("pnl"), F.explode(F.sequence(F.lit(1), F.lit(BLOCKS))).alias("block")
    )
    hits = blocks.groupBy(*keys, "block").applyInPandas(draw, f"{kinds}, hits bigint")
    p_values = hits.groupBy(*keys).agg((F.sum("hits") / F.lit(BLOCKS * DRAWS)).alias("p_value"))
    return best.join(p_values, keys).select(*keys, "n_days", "point.*", "best_mean_daily", "p_value")


def sweep_reality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the best point of the parameter sweep earns more than luck explains, given how many were tried."""
    return luck_of_the_best(sweep_sessions(checkpointed_features(spark, data_dir), SWEEP_GRID), len(SWEEP_GRID))
