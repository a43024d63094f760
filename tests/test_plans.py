"""Plan shape: batch pipelines stay in the JVM and never funnel through one partition."""

import contextlib
import io
import os
import re

from tidemark.plans import backtest, requests, sweep
from tidemark.sources.ticks import read_ticks, tick_bars


def explained(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _exchanges(text):
    return re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)[^\n]*", text)


def test_strategy_plan_is_jvm_only_and_partitioned(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for df in (backtest.strategy_bars(spark, d), backtest.backtest_diagnostics(spark, d),
               sweep.sweep_metrics(sweep.checkpointed_features(spark, d), [(2.0, 15, 0.7, 1.0)]),
               requests.request_backtests(spark, d)):
        text = explained(df)
        assert "Python" not in text and "ArrowEval" not in text
        assert "SinglePartition" not in text


def test_tick_bars_combine_before_the_bar_shuffle(spark, data_root):
    ticks = read_ticks(spark, os.path.join(data_root, "sf0.001", "trade_ticks.parquet"))
    text = explained(tick_bars(ticks))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 2
    assert "partial_min_by" in text or "partial_" in text


def test_strategy_bar_shuffles(spark, data_root):
    text = explained(backtest.strategy_bars(spark, os.path.join(data_root, "sf0.001")))
    by_minute = [e for e in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text) if "minute" in e]
    assert len(by_minute) == 1
