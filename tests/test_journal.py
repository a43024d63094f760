"""The trade journal, the audit of the vendor's bars and the test of the sweep's best point."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck, same
from tidemark.operators.trades import trades
from tidemark.plans import backtest, journal
from tidemark.plans import backtest_sql as sql
from tidemark.sources.audit import audit_bars

CASES = [
    ("trades", journal.trade_journal, sql.TRADE_JOURNAL_SQL, ["symbol", "trade_no"]),
    ("audit", journal.bar_history_audit, sql.BAR_HISTORY_AUDIT_SQL, ["symbol", "date"]),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, size, name, job, statement, key):
    data_dir = os.path.join(data_root, size)
    assert_same_rows(job(spark, data_dir), duck(data_dir), statement, key, rel=1e-7, abs_=1e-10)


def at(hour, minute, day=5):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def test_trades_by_hand(spark):
    # Position, return and net return of made-up bars: flat, held, flat, held to the end.
    bars = [(0.0, 0.5, 0.0), (2.0, 0.1, 0.1), (2.0, -0.2, -0.4), (2.0, None, None), (0.0, 0.3, -0.01), (0.0, 0.1, 0.0), (-1.0, 0.2, -0.3)]
    rows = [("A", at(15, i), at(15, i).date(), 100.0 + i, p, r, net, 1.5) for i, (p, r, net) in enumerate(bars)]
    schema = (
        "symbol string, timestamp timestamp, date date, close double, position_ext double, ret double, "
        "strategy_ret_ext double, vol_zscore double"
    )
    first, second = trades(spark.createDataFrame(rows, schema)).orderBy("trade_no").collect()
    assert (first.side, first.size, first.entry_price, first.exit_price, first.exit_reason, first.n_bars) == (
        "long", 2.0, 101.0, 104.0, "flattened", 3,
    )
    assert same(first.net_pnl, -0.31) and same(first.best_pnl, 0.2) and same(first.worst_pnl, -0.2)
    assert (second.side, second.exit_price, second.exit_reason, second.n_bars) == ("short", 106.0, "session_end", 1)
    assert same(second.net_pnl, -0.3) and second.best_pnl == 0.0 and same(second.worst_pnl, -0.2)


def test_trades_add_up_to_the_days(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    run = backtest.Backtest(backtest.clean_bars(spark, data_dir, dated=True), backtest.REPORT_PARAMS, dated=True)
    days = {(r.symbol, r.date): r.daily_pnl for r in run.daily.collect()}
    found = dict.fromkeys(days, 0.0)
    for r in trades(run.strategy).collect():
        found[r.symbol, r.date] += r.net_pnl
    assert days and all(same(found[k], days[k], abs_=1e-12) for k in days)


def test_audit_by_hand(spark):
    def bar(stamp, close, open_=1.0):
        return ("A", stamp, open_, 1.0, 1.0, close, 1.0, 1.0, 1.0)

    nan = float("nan")
    # 14:30 UTC is 09:30 in New York in winter.
    rows = [
        bar(at(14, 30), 1.0), bar(at(14, 30), 1.0), bar(at(14, 30), 2.0), bar(at(14, 40), nan), bar(at(14, 40), None),
        bar(at(14, 41), 1.0, nan), bar(at(2, 0), 4.0), bar(at(20, 59), 1.0), bar(at(21, 0), 1.0), bar(at(3, 0, day=6), -1.0),
    ]
    schema = "symbol string, timestamp timestamp, open double, high double, low double, close double, volume double, trade_count double, vwap double"
    frame = spark.createDataFrame(rows, schema)
    full, unusable = audit_bars(frame).orderBy("date").collect()
    assert tuple(full)[2:10] == (9, 2, 1, 5, 1, 1, 3, 377) and same(full.largest_move, np.log(2))
    assert tuple(unusable)[2:] == (1, 0, 0, 0, 1, 0, 0, 390, None)
    repeated = audit_bars(frame.union(frame)).orderBy("date").first()
    assert (repeated.n_rows, repeated.n_repeats) == (18, 11) and tuple(repeated)[4:] == tuple(full)[4:]


def test_luck_of_the_best_point(spark):
    chance = random.Random(4)
    points = [(1.0, 5, 0.5, 0.0), (1.0, 5, 0.5, 1.0), (2.0, 5, 0.5, 0.0)]
    start = dt.date(2026, 1, 1)
    rows, series = [], {"skill": [], "luck": []}
    for name, gain in (("skill", 1.0), ("luck", 0.0)):
        for day in range(60):
            pnl = [chance.gauss(gain, 1), chance.gauss(0, 1), chance.gauss(0, 1)]
            series[name].append(pnl)
            rows += [(name, start + dt.timedelta(day), *p, v) for p, v in zip(points, pnl)]
    rows += [("flat", start + dt.timedelta(day), *p, 0.0) for day in range(3) for p in points]
    rows += [("skill", start + dt.timedelta(99), *points[0], 1000.0)]  # a day that lacks points
    rows += [("short", start, *p, 1.0) for p in points]
    schema = "symbol string, date date, k_base double, noise_window int, train_ratio double, cost_bps double, daily_pnl double"
    found = {r.symbol: r for r in journal.luck_of_the_best(spark.createDataFrame(rows, schema), 3).collect()}
    assert found.keys() == {"skill", "luck", "flat"}
    assert found["flat"].p_value == 1.0 and (found["flat"].k_base, found["flat"].cost_bps) == (1.0, 0.0)
    for name, days in series.items():
        days = np.array(days)
        assert found[name].n_days == 60 and same(found[name].best_mean_daily, days.mean(axis=0).max())
        draws = days[np.random.default_rng(1).integers(0, 60, (20000, 60))].mean(axis=1) - days.mean(axis=0)
        assert abs(found[name].p_value - (draws.max(axis=1) >= days.mean(axis=0).max()).mean()) < 0.02
    assert found["skill"].p_value < 0.01 < found["luck"].p_value
