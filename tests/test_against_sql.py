"""Every query with a reference SQL statement agrees with DuckDB on the test tables."""

import os

import pytest

from tests.compare import assert_same_rows, duck
from tidemark.plans import backtest as bt
from tidemark.plans import backtest_sql as sql
from tidemark.plans import ingest, sweep

BAR_KEY = ["symbol", "timestamp"]
DAY_KEY = ["symbol", "date"]

CASES = [
    ("bars_standardize", ingest.bars_standardize, sql.CLEAN_BARS_SQL, BAR_KEY),
    ("bars_scan", ingest.bars_scan, sql.BARS_SCAN_SQL, BAR_KEY),
    ("bars_trailing_range", ingest.bars_trailing_range, sql.BARS_TRAILING_RANGE_SQL, BAR_KEY),
    ("bars_resample", ingest.bars_resample, sql.HOURLY_BARS_SQL, BAR_KEY),
    ("bars_csv_roundtrip", ingest.bars_csv_roundtrip, sql.CLEAN_BARS_SQL, BAR_KEY),
    ("sample_bars_download", ingest.sample_bars_download, sql.SAMPLE_BARS_SQL, BAR_KEY),
    ("trailing_year_download", ingest.trailing_year_download, sql.TRAILING_YEAR_COUNTS_SQL, ["symbol"]),
    ("bar_count", ingest.bar_count, sql.BAR_COUNT_SQL, ["symbol"]),
    ("head_tail", ingest.head_tail, sql.HEAD_TAIL_SQL, ["symbol", "end", "rank"]),
    ("intraday_features", bt.intraday_features, sql.INTRADAY_FEATURES_SQL, BAR_KEY),
    ("session_calendar", bt.session_calendar, sql.SESSION_CALENDAR_SQL, BAR_KEY),
    ("bar_ordinal", bt.bar_ordinal, sql.BAR_ORDINAL_SQL, BAR_KEY),
    ("log_return", bt.log_return, sql.LOG_RETURN_SQL, BAR_KEY),
    ("session_open", bt.session_open, sql.SESSION_OPEN_SQL, DAY_KEY),
    ("move_from_open", bt.move_from_open, sql.MOVE_FROM_OPEN_SQL, BAR_KEY),
    ("session_dates", bt.session_dates, sql.SESSION_DATES_SQL, DAY_KEY),
    ("realized_vol", bt.realized_vol, sql.REALIZED_VOL_SQL, DAY_KEY),
    ("daily_regime", bt.daily_regime, sql.DAILY_REGIME_SQL, DAY_KEY),
    ("train_test_split", bt.train_test_split, sql.TRAIN_TEST_SPLIT_SQL, DAY_KEY),
    ("target_vol", bt.target_vol, sql.TARGET_VOL_SQL, ["symbol"]),
    ("position_size", bt.position_size, sql.POSITION_SIZE_SQL, DAY_KEY),
    ("high_vol_haircut", bt.high_vol_haircut, sql.HIGH_VOL_HAIRCUT_SQL, DAY_KEY),
    ("slot_move", bt.slot_move, sql.SLOT_MOVE_SQL, ["symbol", "minute", "date"]),
    ("noise_profile", bt.noise_profile, sql.NOISE_PROFILE_SQL, ["symbol", "minute", "date"]),
    ("attach_regime", bt.attach_regime, sql.ATTACH_REGIME_SQL, BAR_KEY),
    ("attach_noise", bt.attach_noise, sql.ATTACH_NOISE_SQL, BAR_KEY),
    ("noise_bands", bt.noise_bands, sql.NOISE_BANDS_SQL, BAR_KEY),
    ("warmup_filter", bt.warmup_filter, sql.WARMUP_FILTER_SQL, BAR_KEY),
    ("breakout_signal", bt.breakout_signal, sql.BREAKOUT_SIGNAL_SQL, BAR_KEY),
    ("strategy_bars", bt.strategy_bars, sql.STRATEGY_BARS_SQL, BAR_KEY),
    ("hold_position", bt.hold_position, sql.HOLD_POSITION_SQL, BAR_KEY),
    ("gross_return", bt.gross_return, sql.GROSS_RETURN_SQL, BAR_KEY),
    ("daily_pnl", bt.daily_pnl, sql.DAILY_PNL_SQL, DAY_KEY),
    ("equity_curve", bt.equity_curve, sql.EQUITY_CURVE_SQL, DAY_KEY),
    ("split_membership", bt.split_membership, sql.SPLIT_MEMBERSHIP_SQL, DAY_KEY),
    ("latest_target", bt.latest_target, sql.LATEST_TARGET_SQL, ["symbol"]),
    ("order_intents", bt.order_intents, sql.ORDER_INTENTS_SQL, BAR_KEY),
    ("lagged_execution_pnl", bt.lagged_execution_pnl, sql.LAGGED_EXECUTION_PNL_SQL, DAY_KEY),
    ("stay_flat_pnl", bt.stay_flat_pnl, sql.STAY_FLAT_PNL_SQL, DAY_KEY),
    ("exchange_time_pnl", bt.exchange_time_pnl, sql.EXCHANGE_TIME_PNL_SQL, DAY_KEY),
    ("performance_stats", bt.performance_stats, sql.PERFORMANCE_STATS_SQL, ["symbol"]),
    ("split_performance", bt.split_performance, sql.SPLIT_PERFORMANCE_SQL, ["symbol", "split"]),
    ("entry_rate", bt.entry_rate, sql.ENTRY_RATE_SQL, ["symbol"]),
    ("avg_position_size", bt.avg_position_size, sql.AVG_POSITION_SIZE_SQL, ["symbol"]),
    ("total_net_return", bt.total_net_return, sql.TOTAL_NET_RETURN_SQL, ["symbol"]),
    ("avg_daily_turnover", bt.avg_daily_turnover, sql.AVG_DAILY_TURNOVER_SQL, ["symbol"]),
    ("pnl_distribution", bt.pnl_distribution, sql.PNL_DISTRIBUTION_SQL, ["symbol"]),
    ("win_rate", bt.win_rate, sql.WIN_RATE_SQL, ["symbol"]),
    ("split_pnl_summary", bt.split_pnl_summary, sql.SPLIT_PNL_SUMMARY_SQL, ["symbol", "split"]),
    ("backtest_diagnostics", bt.backtest_diagnostics, sql.BACKTEST_DIAGNOSTICS_SQL, ["symbol"]),
    ("backtest_report", bt.backtest_report, sql.BACKTEST_REPORT_SQL, DAY_KEY),
    ("config_metrics", sweep.config_metrics, sql.CONFIG_METRICS_SQL, ["symbol"]),
    ("parameter_sweep", sweep.parameter_sweep, sql.PARAMETER_SWEEP_SQL,
     ["symbol", "k_base", "noise_window", "train_ratio", "cost_bps"]),
]

SIZES = os.environ.get("TEST_SIZES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("name,job,statement,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, size, name, job, statement, key):
    data_dir = os.path.join(data_root, size)
    con = duck(data_dir)
    assert_same_rows(job(spark, data_dir), con, statement, key, rel=1e-7, abs_=1e-10)
