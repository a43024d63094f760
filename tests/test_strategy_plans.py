"""Strategies of a caller's own, the portfolio, band multipliers in bulk and the walk forward."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, same
from tidemark.operators import pnl
from tidemark.operators.regime import daily_regime
from tidemark.plans import backtest_sql as sql
from tidemark.plans import comparison, portfolio, sweep, walk_forward
from tidemark.plans.tables import feature_bars

CASES = [
    ("portfolio", portfolio.portfolio_backtest, sql.PORTFOLIO_BACKTEST_SQL, ["date"]),
    ("comparison", comparison.strategy_comparison, sql.STRATEGY_COMPARISON_SQL, ["symbol", "strategy", "split"]),
    ("walk_forward", walk_forward.walk_forward_backtest, sql.WALK_FORWARD_BACKTEST_SQL, ["symbol", "date"]),
]


@pytest.fixture(scope="module")
def features(spark, data_root):
    return feature_bars(spark, os.path.join(data_root, "sf0.01")).checkpoint(eager=True)


@pytest.mark.parametrize("size", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,job,statement,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, size, name, job, statement, key):
    data_dir = os.path.join(data_root, size)
    assert_same_rows(job(spark, data_dir), duck(data_dir), statement, key, rel=1e-7, abs_=1e-10)


def test_a_callers_strategy_is_charged_and_paid(spark, features):
    seen = []

    def short_after_ten_bars(bars):
        seen.append(bars.columns)
        return bars.where("minute > 10").withColumn("position_ext", F.lit(-2.0))

    rows = comparison.run_strategy(features, short_after_ten_bars, params=comparison.COMPARISON_PARAMS)
    found = {(r.symbol, r.date): r.daily_pnl for r in pnl.daily_pnl(rows).collect()}
    kept = features.where("minute > 10").groupBy("symbol", "date").agg(F.sum("ret").alias("ret")).collect()
    assert found.keys() == {(r.symbol, r.date) for r in kept} and len(seen) == 1
    for r in kept:
        assert same(found[r.symbol, r.date], -2 * r.ret - 2 * 0.0001, rel=1e-9)


def test_strategies_are_checked(features):
    with pytest.raises(ValueError, match="open_price"):
        comparison.run_strategy(features.drop("open_price"), comparison.session_hold)
    with pytest.raises(ValueError, match="position_ext"):
        comparison.run_strategy(features, lambda bars: bars)


@pytest.mark.parametrize("change", [{}, {"noise_window": 3, "cost_bps": 20.0}, {"flatten_time": "14:45:00"}])
def test_looked_up_multipliers_equal_single_runs(features, change):
    params = walk_forward.TUNED_PARAMS.with_(**change)
    tried = [0.0, 0.7, 1.8, 2.0, 2.2, 50.0]
    found = {(r.symbol, r.k_base): r for r in walk_forward.multiplier_metrics(features, tried, params=params).collect()}
    assert found
    for k in tried:
        for want in sweep.config_metrics_for(features, params.with_(k_base=k)).collect():
            if want.overall_mean_daily_pnl is not None:
                got = found.pop((want.symbol, k))
                for name in sweep.METRIC_COLUMNS:
                    assert same(got[name], want[name], rel=1e-7, abs_=1e-10), (k, name)
    assert not found


def test_more_multipliers_leave_the_bars_plan_unchanged(features):
    def nodes(tried):
        plan = walk_forward.multiplier_metrics(features, tried)._jdf.queryExecution().optimizedPlan().toString()
        return [line.split("#")[0].strip(" :+-")[:12] for line in plan.splitlines()]

    assert nodes([2.0, 2.1]) == nodes([k / 500 for k in range(1000)])


def test_later_days_never_change_a_walk_forward_row(spark, data_root):
    features = feature_bars(spark, os.path.join(data_root, "sf0.1")).checkpoint(eager=True)
    whole = {(r.symbol, r.date): tuple(r) for r in walk_forward.walk_forward(features).collect()}
    days = sorted({day for _, day in whole})
    cut = days[len(days) // 2]
    early = features.where(F.col("date") <= F.lit(cut))
    part = {(r.symbol, r.date): tuple(r) for r in walk_forward.walk_forward(early).collect()}
    assert len(part) > 20 and part.keys() == {key for key in whole if key[1] <= cut}
    for key, row in part.items():
        assert all(same(a, b, rel=1e-9) for a, b in zip(row, whole[key]))
