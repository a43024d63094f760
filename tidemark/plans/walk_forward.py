"""Tuning on the past only: band multipliers in bulk, and a monthly walk forward.

Both start from one row per session (see :mod:`tidemark.operators.breakouts`), in
which the daily P&L of any band multiplier and size can be looked up, so the bars
are read once however many settings are tried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import regime as reg
from tidemark.operators.breakouts import session_records, unit_pnl, unit_result
from tidemark.operators.features import SERIES
from tidemark.operators.pnl import with_equity_curve
from tidemark.params import DEFAULT_PARAMS, SWEEP_K_BASE, SWEEP_NOISE_WINDOW, StrategyParams
from tidemark.plans.sweep import GRID_COLUMNS, METRIC_COLUMNS, checkpointed_features, session_metrics

TUNED_PARAMS = DEFAULT_PARAMS.with_(cost_bps=1.0)
CANDIDATES = tuple((k, n) for k in SWEEP_K_BASE for n in SWEEP_NOISE_WINDOW)
# Means closer than this count as equal.
TIE = 1e-12


# ----------------------------------------------------------------- band multipliers


def multiplier_metrics(features: DataFrame, multipliers: Sequence[float], keys: Sequence[str] = SERIES,
                       params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """The run metrics of every band multiplier, the other parameters as given.

    However many there are, the bars go through the same plan; each multiplier costs
    one look-up per session.  Series without surviving bars have no rows."""
    keys, n = list(keys), int(params.noise_window)
    daily = reg.daily_regime(features, keys, params)
    sessions = session_records(features, daily, [n], keys, params).join(
        daily.select(*keys, "date", "split", "pos_size"), [*keys, "date"]
    )
    each = sessions.withColumn("k_base", F.explode(F.array(*[F.lit(float(k)) for k in multipliers])))
    size, bars = F.col("pos_size"), F.col(f"path_{n}.n_bars")
    each = each.withColumn("_r", unit_result(F.col(f"path_{n}"), F.col("k_base"))).where(F.col("_r").isNotNull())
    rows = each.select(
        *keys, "date", "k_base", "split",
        F.lit(n).alias("noise_window"),
        F.lit(float(params.train_ratio)).alias("train_ratio"),
        F.lit(float(params.cost_bps)).alias("cost_bps"),
        F.coalesce(size * unit_pnl(F.col("_r"), params.cost_rate), F.lit(0.0)).alias("daily_pnl"),
        F.col("_r.entered").cast("int").alias("has_entry"),
        F.coalesce(size * F.col("_r.turnover"), F.lit(0.0)).alias("turnover"),
        (size * bars).alias("pos_size_sum"),
        F.when(size.isNotNull(), bars).alias("pos_size_bars"),
    )
    return session_metrics(rows, keys).select(*keys, *GRID_COLUMNS, *METRIC_COLUMNS)


CURVE_MULTIPLIERS = tuple(k / 100 for k in range(50, 401))


def band_multiplier_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run metrics for band multipliers from 0.50 to 4.00 in steps of 0.01, to see whether the
    default sits on a plateau or on a lucky peak."""
    return multiplier_metrics(checkpointed_features(spark, data_dir), CURVE_MULTIPLIERS, params=TUNED_PARAMS)


# ----------------------------------------------------------------- walk forward


def _sized(unit: Column, params: StrategyParams) -> Column:
    """Daily P&L of a unit result under the row's ``prev_rv`` and ``target_vol``."""
    cut = F.when(reg.haircut_flag(params), F.lit(params.haircut_factor)).otherwise(F.lit(1.0))
    return F.when(unit.isNotNull(), F.coalesce(reg.capped_size(params) * cut * unit, F.lit(0.0)))


def walk_forward(features: DataFrame, candidates: Sequence[tuple[float, int]] = CANDIDATES,
                 keys: Sequence[str] = SERIES, params: StrategyParams = TUNED_PARAMS) -> DataFrame:
    """Each month, the candidate ``(k_base, noise_window)`` with the best mean daily P&L on all
    earlier days, and what it then earns.

    A month's target volatility is the exact median of ``prev_rv`` over the series'
    earlier sessions, and sizes these sessions as well as the month's own.  Means
    within 1e-12 of the best tie; the smaller candidate wins.  One row per day on
    which the picked candidate has daily P&L; months with none to pick have no rows.

    Every session meets each later month of its series, at one small row per pair:
    bars take no part in it."""
    keys, candidates = list(keys), sorted(candidates)
    daily = reg.with_vol_zscore(
        reg.with_rolling_vol_stats(reg.with_previous_vol(reg.realized_vol(features, keys, params), keys), keys, params),
        params,
    )
    windows = sorted({n for _, n in candidates})
    units = [
        unit_pnl(unit_result(F.col(f"path_{n}"), F.lit(float(k))), params.cost_rate).alias(f"unit_{i}")
        for i, (k, n) in enumerate(candidates)
    ]
    sessions = (
        daily.select(*keys, "date", "prev_rv")
        .join(session_records(features, daily, windows, keys, params), [*keys, "date"])
        .select(*keys, "date", F.trunc("date", "month").alias("month"), "prev_rv", *units)
        .checkpoint(eager=True)
    )
    months = sessions.groupBy(*keys).agg(F.collect_set("month").alias("_months"))
    later = F.explode(F.filter("_months", lambda month: month > F.col("month")))
    past = sessions.join(months, keys).withColumn("_at", later).drop("month", "_months").withColumnRenamed("_at", "month")

    targets = past.groupBy(*keys, "month").agg(F.median("prev_rv").alias("target_vol"))
    names = [f"unit_{i}" for i in range(len(candidates))]
    means = past.join(targets, [*keys, "month"]).groupBy(*keys, "month", "target_vol").agg(
        *[F.avg(_sized(F.col(name), params)).alias(name) for name in names]
    )
    offered = F.array(
        *[
            F.struct(F.lit(float(k)).alias("k_base"), F.lit(int(n)).alias("noise_window"), F.lit(i).alias("which"),
                     F.col(f"unit_{i}").alias("mean"))
            for i, (k, n) in enumerate(candidates)
        ]
    )
    best = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    picked = F.get(F.filter(offered, lambda c: c["mean"] >= best - F.lit(TIE)), F.lit(0))
    picks = means.select(*keys, "month", "target_vol", picked.alias("_p")).where(F.col("_p").isNotNull())
    traded = sessions.join(picks, [*keys, "month"]).select(
        *keys, "date", "_p.k_base", "_p.noise_window",
        _sized(F.get(F.array(*names), F.col("_p.which")), params).alias("daily_pnl"),
    )
    return with_equity_curve(traded.where(F.col("daily_pnl").isNotNull()), keys)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-pick band multiplier and noise window every month on past days alone, and trade them
    that month, to see whether the tuned edge survives."""
    rows = walk_forward(checkpointed_features(spark, data_dir))
    return rows.select("symbol", "date", "k_base", "noise_window", "daily_pnl", "equity_curve")
