"""Running a caller's own strategy through the backtest, and comparing strategies.

A strategy is any function from feature bars (see
:func:`tidemark.operators.features.intraday_features`) to bars with a position.  It
decides which bars it keeps and what it holds on each; turnover, costs, net return
and daily P&L are then worked out alike for every strategy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import features as feat
from tidemark.operators import metrics as met
from tidemark.operators import pnl
from tidemark.operators.regime import daily_regime
from tidemark.operators.signals import signal_bars
from tidemark.params import DEFAULT_PARAMS, StrategyParams
from tidemark.plans.tables import feature_bars

Strategy = Callable[[DataFrame], DataFrame]

COMPARISON_PARAMS = DEFAULT_PARAMS.with_(cost_bps=1.0)


def run_strategy(features: DataFrame, strategy: Strategy, keys: Sequence[str] = feat.SERIES,
                 params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """The bars that ``strategy`` returns, with gross return, turnover, cost and net return.

    The function gets the feature bars and returns them, or some of them, with their
    position in ``position_ext``; it may add other columns.  Raises ``ValueError`` if the
    features lack a column that strategies rely on, or the result one that the backtest needs."""
    bars = strategy(feat.require_columns(features))
    bars = feat.require_columns(bars, [*keys, "date", "timestamp", "ret", "position_ext"])
    bars = pnl.with_gross_return(bars, keys, params)
    return pnl.with_net_return(pnl.with_turnover(bars, keys), params)


def adaptive_strategy(regime: DataFrame, keys: Sequence[str] = feat.SERIES,
                      params: StrategyParams = DEFAULT_PARAMS) -> Strategy:
    """The adaptive-volatility breakout strategy as a function of feature bars."""
    return lambda features: signal_bars(features, regime, keys, params)


def session_hold(features: DataFrame) -> DataFrame:
    """Buys at the close of each session's first bar and holds to its last."""
    return features.withColumn("position_ext", F.when(F.col("minute") == 1, 0.0).otherwise(1.0))


def compare_strategies(features: DataFrame, strategies: Mapping[str, Strategy], regime: DataFrame, judged_on: str,
                       keys: Sequence[str] = feat.SERIES, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Overall, train and test statistics of several strategies on the same days: those on
    which the strategy named ``judged_on`` has daily P&L."""
    keys = list(keys)
    daily = {name: pnl.daily_pnl(run_strategy(features, run, keys, params), keys) for name, run in strategies.items()}
    days = daily[judged_on].select(*keys, "date")
    every = None
    for name, rows in daily.items():
        rows = rows if name == judged_on else rows.join(days, [*keys, "date"], "left_semi")
        rows = rows.withColumn("strategy", F.lit(name))
        every = rows if every is None else every.unionByName(rows)
    names = F.explode(F.array(*[F.lit(name) for name in strategies]))
    series = regime.select(*keys).distinct().withColumn("strategy", names)
    return met.split_performance(pnl.with_split(every, regime, keys), series, [*keys, "strategy"], params)


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adaptive strategy beside plainly holding every session, at a cost of 1 basis point."""
    features = feature_bars(spark, data_dir).checkpoint(eager=True)
    regime = daily_regime(features, params=COMPARISON_PARAMS)
    strategies = {"adaptive": adaptive_strategy(regime, params=COMPARISON_PARAMS), "session_hold": session_hold}
    return compare_strategies(features, strategies, regime, "adaptive", params=COMPARISON_PARAMS)
