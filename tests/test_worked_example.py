"""A hand-checkable five-session example and the method's easy-to-miss rules.

The bars are made up for the test: one symbol, every open 100, four bars a
day at 09:59, 10:00, 16:00 and 16:01 UTC.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.operators import features as feat
from tidemark.operators import pnl
from tidemark.operators import regime as reg
from tidemark.params import StrategyParams
from tidemark.plans.backtest import Backtest

PARAMS = StrategyParams(k_base=1.5, rv_window=2, noise_window=3, train_ratio=0.8, cost_bps=1.0)

CLOSES = {
    dt.date(2024, 1, 2): (100.1, 100.2, 100.1, 100.2),
    dt.date(2024, 1, 3): (100.1, 99.9, 100.1, 100.0),
    dt.date(2024, 1, 4): (100.2, 100.1, 99.9, 100.1),
    dt.date(2024, 1, 5): (100.1, 101.0, 101.2, 101.5),
    dt.date(2024, 1, 8): (99.9, 98.0, 97.9, 97.5),
}
CLOCK = [(9, 59), (10, 0), (16, 0), (16, 1)]


def bars_frame(spark, closes=CLOSES, symbol="EXMP", opens=100.0):
    rows = []
    for day, cs in closes.items():
        for (h, m), c in zip(CLOCK, cs):
            ts = dt.datetime(day.year, day.month, day.day, h, m, tzinfo=dt.timezone.utc)
            rows.append((symbol, ts, opens, max(opens, c), min(opens, c), c, 100.0, 1.0, c))
    return spark.createDataFrame(rows, schema.BARS)


def by_date(df, col):
    return {r["date"]: r[col] for r in df.collect()}


def test_daily_table(spark):
    run = Backtest(bars_frame(spark), PARAMS)
    regime = run.regime
    rv = by_date(regime, "daily_rv")
    expected_rv = [0.022769, 0.034201, 0.040695, 0.076115, 0.174731]
    assert [round(rv[d], 6) for d in sorted(rv)] == expected_rv
    k = by_date(regime, "k_adaptive")
    assert [None if k[d] is None else round(k[d], 6) for d in sorted(k)] == [None, None, 1.667843, 1.667843, 1.667843]
    size = by_date(regime, "pos_size")
    assert [None if size[d] is None else round(size[d], 6) for d in sorted(size)] == [
        None, 1.502083, 1.0, 0.840428, 0.224669
    ]
    split = by_date(regime, "split")
    assert [split[d] for d in sorted(split)] == ["train"] * 4 + ["test"]
    assert round(regime.first()["target_vol"], 6) == 0.034201


def test_daily_pnl_and_equity(spark):
    run = Backtest(bars_frame(spark), PARAMS)
    eq = pnl.with_equity_curve(run.daily).collect()
    got = {r["date"]: (round(r["daily_pnl"], 6), round(r["equity_curve"], 6)) for r in eq}
    assert got == {
        dt.date(2024, 1, 4): (0.0, 1.0),
        dt.date(2024, 1, 5): (0.009758, 1.009758),
        dt.date(2024, 1, 8): (0.005167, 1.014975),
    }


def test_trading_bars(spark):
    run = Backtest(bars_frame(spark), PARAMS)
    rows = run.strategy.where(F.col("date") >= dt.date(2024, 1, 5)).orderBy("timestamp").collect()
    got = [
        (round(r.upper_ext, 6), round(r.lower_ext, 6), r.raw_signal, round(r.position_ext, 6),
         round(r.trade_ext, 6), round(r.strategy_ret_ext, 6))
        for r in rows
    ]
    assert got == [
        (100.222379, 99.777621, None, 0.0, 0.0, 0.0),
        (100.667137, 99.332863, 1.0, 0.840428, 0.840428, 0.007438),
        (100.778327, 99.221673, None, 0.0, 0.840428, -0.000084),
        (100.889516, 99.110484, None, 0.840428, 0.840428, 0.002404),
        (100.222379, 99.777621, None, 0.0, 0.0, 0.0),
        (101.723438, 98.276562, -1.0, -0.224669, 0.224669, 0.004292),
        (101.890222, 98.109778, None, 0.0, 0.224669, -0.000022),
        (102.279385, 97.720615, None, -0.224669, 0.224669, 0.000897),
    ]


def test_offset_timestamps_read_as_utc(spark):
    df = spark.createDataFrame([("2025-03-03 09:30:00-05:00",)], "t string").select(
        F.to_timestamp("t", "yyyy-MM-dd HH:mm:ssXXX").alias("timestamp")
    )
    row = feat.with_session_calendar(df).first()
    assert (row.date, row.time) == (dt.date(2025, 3, 3), "14:30:00")


def test_equity_keeps_sign(spark):
    df = spark.createDataFrame(
        [("S", dt.date(2024, 1, d), p) for d, p in [(1, 0.1), (2, -1.5), (3, 0.2)]], "symbol string, date date, daily_pnl double"
    )
    got = [round(r.equity_curve, 6) for r in pnl.with_equity_curve(df).orderBy("date").collect()]
    assert got == [1.1, -0.55, -0.66]


def test_split_counts_in_binary_floating_point(spark):
    daily = spark.createDataFrame([("S", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(90)],
                                  "symbol string, date date")
    out = reg.with_train_test_split(daily, params=StrategyParams(train_ratio=0.7))
    assert out.where("split = 'train'").count() == 62


def test_order_intents_round_half_to_even(spark):
    ts = [dt.datetime(2024, 1, 2, 15, m, tzinfo=dt.timezone.utc) for m in range(4)]
    df = spark.createDataFrame(
        [("S", ts[0], dt.date(2024, 1, 2), 0.5), ("S", ts[1], dt.date(2024, 1, 2), 1.5),
         ("S", ts[2], dt.date(2024, 1, 2), None), ("S", ts[3], dt.date(2024, 1, 2), -0.5)],
        "symbol string, timestamp timestamp, date date, position_ext double",
    )
    got = [(r.target_shares, r.side, r.qty) for r in pnl.order_intents(df).orderBy("timestamp").collect()]
    assert got == [(2, "buy", 2), (0, "sell", 2)]


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([(1.0,)], "close double")
    with pytest.raises(ValueError, match="open_price"):
        feat.require_columns(df)
    assert feat.missing_columns(df)[0] == ("timestamp", 1)


def test_short_history_gives_empty_output(spark):
    few = {d: c for d, c in list(CLOSES.items())[:2]}
    run = Backtest(bars_frame(spark, few), PARAMS)
    assert run.daily.count() == 0


def test_zero_train_ratio_sizes_are_null_and_pnl_zero(spark):
    run = Backtest(bars_frame(spark), PARAMS.with_(train_ratio=0.0))
    assert all(r.pos_size is None for r in run.regime.collect())
    assert all(r.daily_pnl == 0.0 for r in run.daily.collect())


def test_symbols_do_not_interact(spark):
    one = bars_frame(spark, symbol="AAA")
    two = bars_frame(spark, {d: tuple(c * 2 for c in cs) for d, cs in CLOSES.items()}, symbol="BBB", opens=200.0)
    both = Backtest(one.unionByName(two).repartition(3), PARAMS).daily
    alone = Backtest(one, PARAMS).daily
    got = {r.date: r.daily_pnl for r in both.where("symbol = 'AAA'").collect()}
    want = {r.date: r.daily_pnl for r in alone.collect()}
    assert got == pytest.approx(want, abs=1e-15)
    scaled = {r.date: r.daily_pnl for r in both.where("symbol = 'BBB'").collect()}
    assert scaled == pytest.approx(want, abs=1e-12)


def test_higher_cost_never_raises_pnl(spark):
    cheap = {r.date: r.daily_pnl for r in Backtest(bars_frame(spark), PARAMS).daily.collect()}
    dear = {r.date: r.daily_pnl for r in Backtest(bars_frame(spark), PARAMS.with_(cost_bps=10.0)).daily.collect()}
    assert all(dear[d] <= cheap[d] for d in cheap)


def test_stay_flat_and_lagged_variants(spark):
    import math

    size = 0.840428297  # 01-05's position size (see test_daily_table)
    r = {t: math.log(c) for t, c in zip(CLOCK, CLOSES[dt.date(2024, 1, 5)])}
    rate = 1e-4
    flat = {x.date: x.daily_pnl for x in Backtest(bars_frame(spark), PARAMS.with_(stay_flat_after_close=True)).daily.collect()}
    # Long from 10:00 (earning that bar's own return), flat at 16:00 and after.
    want_flat = size * (r[(10, 0)] - r[(9, 59)]) - 2 * size * rate
    assert flat[dt.date(2024, 1, 5)] == pytest.approx(want_flat, abs=1e-8)
    lagged = {x.date: x.daily_pnl for x in Backtest(bars_frame(spark), PARAMS.with_(execution_lag=True)).daily.collect()}
    # The 10:00 position earns the 16:00 return; 16:00 is flat, 16:01 re-enters.
    want_lag = size * (r[(16, 0)] - r[(10, 0)]) - 3 * size * rate
    assert lagged[dt.date(2024, 1, 5)] == pytest.approx(want_lag, abs=1e-8)
