"""Returns, turnover, costs, daily profit and loss, equity and order intents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import so_far
from tidemark.operators.features import SERIES, session_window
from tidemark.operators.regime import daily_regime
from tidemark.operators.signals import signal_bars
from tidemark.params import DEFAULT_PARAMS, as_col

STRATEGY_COLUMNS = [
    "date", "time", "minute", "close", "ret", "open_price", "k_adaptive", "pos_size", "vol_zscore",
    "avg_move_ext", "upper_ext", "lower_ext", "raw_signal", "first_signal", "base_position",
    "position_ext", "trade_ext", "cost_ext", "strategy_ret_ext",
]


def with_gross_return(bars: DataFrame, keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS) -> DataFrame:
    """``gross_ret = position_ext * ret`` of the same bar: the bar whose close sets a
    position earns its own return, which is look-ahead.  With ``execution_lag``
    the previous surviving bar's position earns this bar's return instead (0.0
    on the session's first surviving bar)."""
    if not params.execution_lag:
        return bars.withColumn("gross_ret", F.col("position_ext") * F.col("ret"))
    w = session_window(keys)
    first = F.row_number().over(w) == 1
    return bars.withColumn(
        "gross_ret", F.when(first, F.lit(0.0)).otherwise(F.lag("position_ext").over(w) * F.col("ret"))
    )


def with_turnover(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``trade_ext = |position - previous surviving position|`` in the session;
    the first surviving bar counts its whole position.  No exit trade is charged."""
    p = F.col("position_ext")
    prev = F.lag("position_ext").over(session_window(keys))
    return bars.withColumn("trade_ext", F.coalesce(F.abs(p - prev), F.abs(p)))


def with_net_return(bars: DataFrame, params=DEFAULT_PARAMS) -> DataFrame:
    """``cost_ext = trade_ext * cost_bps / 1e4`` and ``strategy_ret_ext = gross_ret - cost_ext``."""
    cost = F.col("trade_ext") * as_col(params.cost_rate)
    return bars.withColumn("cost_ext", cost).withColumn("strategy_ret_ext", F.col("gross_ret") - F.col("cost_ext"))


def strategy_bars(features: DataFrame, keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS,
                  daily: DataFrame | None = None) -> DataFrame:
    """The strategy table: one row per surviving bar with bands, signals,
    position, turnover, cost and net return."""
    if daily is None:
        daily = daily_regime(features, keys, params)
    bars = signal_bars(features, daily, keys, params)
    bars = with_gross_return(bars, keys, params)
    bars = with_turnover(bars, keys)
    return with_net_return(bars, params)


def daily_pnl(strategy: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Sum of the session's non-null net bar returns, 0.0 when all are NULL.
    Sessions removed in warm-up have no row."""
    return strategy.groupBy(*keys, "date").agg(
        F.coalesce(F.sum("strategy_ret_ext"), F.lit(0.0)).alias("daily_pnl")
    )


def with_equity_curve(daily: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Running product of ``1 + daily_pnl``.  Summed log returns are compounded as
    though simple, and negative factors keep their sign."""
    w = so_far(Window.partitionBy(*keys).orderBy("date"))
    return daily.withColumn("equity_curve", F.product(F.lit(1.0) + F.col("daily_pnl")).over(w))


def with_split(daily_pnl_df: DataFrame, regime: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Tag each day's P&L with its session's train/test label."""
    return daily_pnl_df.join(regime.select(*keys, "date", "split"), [*keys, "date"], "left")


def latest_target(strategy: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Position on each series' latest surviving bar (may be NULL)."""
    latest = F.max_by(F.struct("timestamp", "date", "position_ext"), "timestamp")
    return strategy.groupBy(*keys).agg(latest.alias("_l")).select(
        *keys, "_l.timestamp", "_l.date", "_l.position_ext"
    )


def order_intents(targets: DataFrame, keys: Sequence[str] = SERIES, order: str = "timestamp",
                  target: str = "position_ext", session: str = "date") -> DataFrame:
    """Targets rounded half to even to shares, minus the holding (0 at first,
    then the previous target's shares, across sessions); one row per change.

    NULL targets are dropped first, so they leave the holding unchanged.  The
    holding is carried within a session by a lag, and across sessions by a
    daily-grain lag of each session's last shares, so no task holds a whole
    series.
    """
    t = targets.where(F.col(target).isNotNull()).withColumn(
        "target_shares", F.bround(F.col(target), 0).cast("bigint")
    )
    carried = (
        t.groupBy(*keys, session)
        .agg(F.max_by("target_shares", order).alias("_last_shares"))
        .withColumn("_carried", F.lag("_last_shares").over(Window.partitionBy(*keys).orderBy(session)))
        .select(*keys, session, "_carried")
    )
    w = Window.partitionBy(*keys, session).orderBy(order)
    holding = F.coalesce(F.lag("target_shares").over(w), F.col("_carried"), F.lit(0).cast("bigint"))
    return (
        t.join(carried, [*keys, session], "left")
        .withColumn("_delta", F.col("target_shares") - holding)
        .where(F.col("_delta") != 0)
        .withColumn("side", F.when(F.col("_delta") > 0, F.lit("buy")).otherwise(F.lit("sell")))
        .withColumn("qty", F.abs("_delta"))
        .drop("_delta", "_carried")
    )
