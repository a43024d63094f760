"""Properties of the strategy on the test tables: results do not depend on
input order or partitioning, a session enters at most once, and the sweep's
stacked evaluation equals one-configuration runs."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.params import DEFAULT_PARAMS
from tidemark.plans.backtest import Backtest
from tidemark.plans.sweep import config_metrics_for, sweep_metrics
from tidemark.plans.tables import clean_bars, raw_bars
from tidemark.operators.features import intraday_features
from tidemark.sources.bars import standardize_bars


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_order_and_partitioning_do_not_matter(spark, odd_dir):
    base = {(r.symbol, r.date): r.daily_pnl for r in Backtest(clean_bars(spark, odd_dir)).daily.collect()}
    shuffled = raw_bars(spark, odd_dir).orderBy(F.rand(3)).repartition(7)
    again = {(r.symbol, r.date): r.daily_pnl for r in Backtest(standardize_bars(shuffled)).daily.collect()}
    assert again.keys() == base.keys()
    assert all(again[k] == pytest.approx(base[k], abs=1e-14) for k in base)


def test_a_session_enters_at_most_once(spark, odd_dir):
    strategy = Backtest(clean_bars(spark, odd_dir)).strategy
    per_session = strategy.groupBy("symbol", "date").agg(F.count("first_signal").alias("n"))
    assert per_session.where("n > 1").count() == 0
    # Positions only take the values flat, long or short times the session's size.
    odd = strategy.where(
        F.col("position_ext").isNotNull()
        & (F.abs(F.col("position_ext")) != F.col("pos_size"))
        & (F.col("position_ext") != 0)
    )
    assert odd.count() == 0


def test_sweep_rows_equal_single_configurations(spark, odd_dir):
    features = intraday_features(clean_bars(spark, odd_dir))
    grid = [(1.8, 10, 0.6, 0.5), (2.2, 20, 0.7, 1.0)]
    swept = {tuple(r)[:5]: r for r in sweep_metrics(features, grid).collect()}
    for k, nw, tr, c in grid:
        single = config_metrics_for(features, DEFAULT_PARAMS.with_(k_base=k, noise_window=nw, train_ratio=tr, cost_bps=c))
        for r in single.collect():
            s = swept[tuple(r)[:5]]
            for name, value in r.asDict().items():
                if isinstance(value, float):
                    assert s[name] == pytest.approx(value, rel=1e-12, abs=1e-15), name
                else:
                    assert s[name] == value, name


def test_selection_picks_the_best_training_row(spark, odd_dir):
    from tidemark.plans.sweep import select_by_training

    features = intraday_features(clean_bars(spark, odd_dir))
    grid = [(1.8, 10, 0.6, 0.5), (2.2, 20, 0.7, 1.0), (2.0, 15, 0.7, 1.0)]
    rows = sweep_metrics(features, grid).collect()
    chosen = {r.symbol: r for r in select_by_training(sweep_metrics(features, grid)).collect()}
    for sym in {r.symbol for r in rows}:
        mine = [r for r in rows if r.symbol == sym]
        scored = [r for r in mine if r.train_mean_daily_pnl is not None]
        best = max(scored, key=lambda r: (r.train_mean_daily_pnl, -r.k_base, -r.noise_window)) if scored else \
            min(mine, key=lambda r: (r.k_base, r.noise_window, r.train_ratio, r.cost_bps))
        got = chosen[sym]
        assert (got.k_base, got.noise_window, got.train_ratio, got.cost_bps) == (
            best.k_base, best.noise_window, best.train_ratio, best.cost_bps)
        assert got.test_mean_daily_pnl == best.test_mean_daily_pnl


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    from tidemark.plans.ingest import ingest_csv_lines
    from tidemark.sources.csv_bars import read_csv_lines

    def snapshot():
        feats = intraday_features(clean_bars(spark, odd_dir)).select(
            "symbol", F.unix_micros("timestamp").alias("us"), "date", "time", "minute", "ret"
        )
        lines = read_csv_lines(spark, os.path.join(odd_dir, "bar_csv_lines.parquet"))
        good = ingest_csv_lines(spark, lines).select("file_name", "line_no", F.unix_micros("timestamp").alias("us"))
        return sorted(tuple(r) for r in feats.collect()), sorted(tuple(r) for r in good.collect())

    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == pacific
