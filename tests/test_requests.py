"""Request backtests: each valid request equals a single run on its own range."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.columns import session_date
from tidemark.operators import metrics as met
from tidemark.operators.features import intraday_features
from tidemark.params import ColumnParams, StrategyParams
from tidemark.plans import requests as plan
from tidemark.plans.backtest import Backtest
from tidemark.plans.requests import request_backtests
from tidemark.plans.tables import clean_bars, read_table


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_requests_equal_single_runs(spark, data_root, size):
    d = os.path.join(data_root, size)
    got = {r.request_id: r for r in request_backtests(spark, d).collect()}
    requests = read_table(spark, d, "backtest_requests").collect()
    assert sorted(got) == sorted(r.request_id for r in requests)
    params = {p.param_id: p for p in read_table(spark, d, "param_sets").collect()}
    clean = clean_bars(spark, d).cache()
    symbols = {r.symbol for r in clean.select("symbol").distinct().collect()}
    checked = 0
    for req in requests:
        row = got[req.request_id]
        sym = req.symbol.strip().upper()
        assert row.symbol == sym
        if sym not in symbols:
            assert row.status == "unknown_symbol"
            continue
        if req.param_id not in params:
            assert row.status == "unknown_params"
            continue
        if req.end_date < req.start_date:
            assert row.status == "bad_range"
            continue
        assert row.status == "ok"
        if checked >= 6:
            continue
        p = params[req.param_id]
        sp = StrategyParams(k_base=p.k_base, lam=p.lam, rv_window=p.rv_window, noise_window=p.noise_window,
                            train_ratio=p.train_ratio, max_size=p.max_size, cost_bps=p.cost_bps)
        day = session_date(F.col("timestamp"))
        bars = clean.where((F.col("symbol") == sym) & day.between(F.lit(req.start_date), F.lit(req.end_date)))
        stats = met.performance_stats(Backtest(bars, sp).daily, params=sp).collect()
        if not stats:
            assert row.n_days == 0 and row.sharpe == 0.0 and row.mean_daily is None
        else:
            s = stats[0]
            assert row.n_days == s.n_days
            for c in ("mean_daily", "std_daily", "ann_return", "ann_vol", "sharpe"):
                assert getattr(row, c) == pytest.approx(getattr(s, c), rel=1e-9, abs=1e-12), c
        checked += 1
    assert checked > 0


def _tick_bars():
    """Made-up bars of one symbol in whole cents, which often tie: sessions of uneven
    length past the flat bar at 16:00, one of them without any open."""
    rng, rows, price = random.Random(3), [], 500
    for d in range(24):
        start = dt.datetime(2024, 3, 1, 13, 0, tzinfo=dt.timezone.utc) + dt.timedelta(days=d)
        for k in range(rng.randint(70, 100)):
            price += rng.choice([-1, 0, 0, 1])
            o = None if d == 9 else price / 100
            rows.append(("TICK", start + dt.timedelta(minutes=2 * k), o, price / 100, price / 100,
                         (price + rng.choice([-1, 0, 1])) / 100, 10.0, 1.0, price / 100))
    return rows


def test_runs_take_few_bars_of_a_session(spark):
    bars = spark.createDataFrame(_tick_bars(), schema.BARS).cache()
    sets = [(1, 2.0, 0.0, 2, 2), (2, 1.0, 0.0, 2, 1), (3, 1.5, 0.3, 3, 4)]
    params = spark.createDataFrame(
        [(i, k, lam, rv, nw, 0.7, 2.0, 2.0, None) for i, k, lam, rv, nw in sets], schema.PARAM_SETS
    )
    at, last = dt.datetime(2024, 3, 1), dt.date(2024, 3, 24)
    asked = [(10 * i + d, at, "TICK", dt.date(2024, 3, d), last, i) for i, *_ in sets for d in (1, 7)]
    requests = spark.createDataFrame(asked, schema.BACKTEST_REQUESTS)
    got = {r.request_id: r for r in plan.run_requests(requests, bars, params, 3, [1, 2, 4]).collect()}
    by_id = {i: StrategyParams(k_base=k, lam=lam, rv_window=rv, noise_window=nw) for i, k, lam, rv, nw in sets}
    for request_id, _, _, start, _, i in asked:
        own = bars.where(session_date(F.col("timestamp")) >= F.lit(start))
        want = met.performance_stats(Backtest(own, by_id[i]).daily, params=by_id[i]).first()
        assert got[request_id].n_days == want.n_days > 0
        for c in ("mean_daily", "std_daily", "sharpe"):
            assert getattr(got[request_id], c) == pytest.approx(getattr(want, c), rel=1e-9, abs=1e-12), c
    columns = ColumnParams(max_rv_window=3, max_noise_window=4)
    shared = plan.shared_features(intraday_features(bars), [4], columns)
    assert plan.turning_bars(shared, [4]).where("turn").count() < bars.count() / 5
