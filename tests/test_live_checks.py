"""Targets after recorded polls equal a whole run of the strategy per poll; entries are compared by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import same
from tidemark.operators import features as feat
from tidemark.operators import pnl
from tidemark.operators import regime as reg
from tidemark.plans.tables import clean_bars, read_table
from tidemark.streaming import checks, live

RUN = ["symbol", "run"]


def whole_runs(polls, clean, chosen, params):
    """The latest target of the strategy over all that was known at each chosen poll."""
    first = live.first_polled_days(polls, at="polled_at")
    history = live.seeded_history(clean, first).join(chosen.select("symbol", F.col("poll_id").alias("run")), "symbol")
    at = chosen.select("symbol", F.col("poll_id").alias("run"), F.col("polled_at").alias("_at"))
    seen = live.relevant_polls(polls).join(at, "symbol").where(
        (F.col("polled_at") < F.col("_at")) | ((F.col("polled_at") == F.col("_at")) & (F.col("poll_id") <= F.col("run")))
    )
    known = live.latest_rows(seen.drop("_at"), [*RUN, "timestamp"], "polled_at", "poll_id")
    known = live.clean_values(known).where("close IS NOT NULL").select(history.columns)
    features = feat.intraday_features(history.unionByName(known), RUN).checkpoint(eager=True)
    daily = reg.daily_regime(features, RUN, params, eligible_before=features.select(*RUN).distinct().join(first, "symbol"))
    return pnl.latest_target(pnl.strategy_bars(features, RUN, params, daily), RUN)


@pytest.mark.parametrize("size,feed", [("sf0.01", "poll_history"), ("odd", "poll_history"), ("odd", "bar_polls")])
def test_targets_equal_a_whole_run_per_poll(spark, data_root, size, feed):
    data_dir = os.path.join(data_root, size)
    polls, clean = read_table(spark, data_dir, feed), clean_bars(spark, data_dir)
    # Short windows, so that positions occur where few sessions are stored.
    params = live.LIVE_PARAMS.with_(rv_window=5, noise_window=4, k_base=1.0)
    rows = checks.recorded_targets(polls, clean, params).checkpoint(eager=True)
    own = live.relevant_polls(polls).select("symbol", "poll_id").distinct()
    assert rows.count() == own.count() == rows.select("symbol", "poll_id").distinct().count()
    chosen = rows.where((F.col("poll_id") % 17 == 3) | F.col("position_ext").isNull()).orderBy("poll_id").limit(40)
    chosen = chosen.checkpoint(eager=True)
    want = {(r.symbol, r.run): r for r in whole_runs(polls, clean, chosen, params).collect()}
    found = chosen.collect()
    assert found
    for r in found:
        expected = want.get((r.symbol, r.poll_id))
        assert r.timestamp == (expected and expected.timestamp)
        assert same(r.position_ext, expected and expected.position_ext, rel=1e-7)


def test_entries_are_compared(spark):
    day, later = dt.date(2025, 3, 3), dt.date(2025, 3, 4)

    def at(hour, minute=0, on=day):
        return dt.datetime(on.year, on.month, on.day, hour, minute)

    targets = [
        # symbol, poll, polled at, day, target's bar, its date, target
        ("AGREE", 1, at(14), day, at(13, 59), day, 0.0), ("AGREE", 3, at(14, 10), day, at(14, 9), day, 1.5),
        ("AGREE", 2, at(14, 10), day, at(14, 9), day, 1.0), ("AGREE", 4, at(14, 20), day, at(14, 19), day, -2.0),
        ("OPPOSITE", 5, at(15), day, at(14), day, -1.0),
        ("LIVE", 6, at(15), day, at(14), day, 1.0),
        ("BACK", 7, at(15), day, at(14), day, None), ("BACK", 8, at(15), later, at(14), day, 1.0),
        ("FLAT", 9, at(15), day, None, None, None),
    ]
    strategy = [
        ("AGREE", at(14, 5), day, 0.0), ("AGREE", at(14, 6), day, 0.5), ("OPPOSITE", at(15, 1), day, 1.0),
        ("LIVE", at(14), day, None), ("BACK", at(16), day, 2.0), ("BACK", at(16), later, 2.0),
    ]
    targets = spark.createDataFrame(
        targets, "symbol string, poll_id long, polled_at timestamp, day date, timestamp timestamp, date date, position_ext double"
    )
    strategy = spark.createDataFrame(strategy, "symbol string, timestamp timestamp, date date, position_ext double")
    found = {(r.symbol, r.date): r for r in checks.compare_entries(targets, strategy).collect()}
    assert {key: (r.status, r.delay_seconds, r.n_polls) for key, r in found.items()} == {
        ("AGREE", day): ("agree", 240.0, 4), ("OPPOSITE", day): ("opposite", -60.0, 1), ("LIVE", day): ("live_only", None, 1),
        ("BACK", day): ("backtest_only", None, 1), ("BACK", later): ("backtest_only", None, 1), ("FLAT", day): ("flat", None, 1),
    }
    assert (found["AGREE", day].live_position, found["AGREE", day].backtest_position) == (1.0, 0.5)


def test_registered_checks_cover_every_polled_day(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = checks.live_backtest_check(spark, data_dir).collect()
    targets = checks.poll_targets(spark, data_dir)
    days = targets.where("feed = 'poll_history'").groupBy("symbol", F.to_date("polled_at").alias("date")).count().collect()
    assert {(r.symbol, r.date): r.n_polls for r in rows} == {(r.symbol, r.date): r["count"] for r in days}
