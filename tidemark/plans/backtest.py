"""Backtest jobs over the stored minute bars of a data folder.

Each public function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; the whole chain from the Parquet scan to the result is one plan.
The operator functions they compose live in :mod:`tidemark.operators`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import features as feat
from tidemark.operators import metrics as met
from tidemark.operators import pnl
from tidemark.operators import regime as reg
from tidemark.operators import signals as sig
from tidemark.params import DEFAULT_PARAMS, StrategyParams
from tidemark.plans.tables import clean_bars, feature_bars, table_path
from tidemark.schema import BAR_COLUMNS

log = logging.getLogger(__name__)

class Backtest:
    """The stages of one strategy run over a bars frame, built lazily and shared.

    The feature bars feed several branches (the daily regime, the noise
    profile, the strategy table).  With ``materialize`` they are checkpointed
    once to the shared checkpoint folder, so the branches read them back,
    partitioned by session, instead of each scanning and shuffling the input
    again; it also cuts the lineage a lost executor would have to replay.
    ``dated`` says the bars carry their UTC ``date`` already.
    """

    def __init__(self, bars: DataFrame, params: StrategyParams = DEFAULT_PARAMS, keys=("symbol",),
                 materialize: bool = False, dated: bool = False):
        self.params = params
        self.keys = list(keys)
        self.bars = bars
        self.materialize = materialize
        self.dated = dated
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def features(self) -> DataFrame:
        def build():
            f = feat.intraday_features(self.bars, self.keys, self.params.session_tz, self.dated)
            return f.checkpoint(eager=True) if self.materialize else f

        return self._get("features", build)

    @property
    def regime(self) -> DataFrame:
        return self._get("regime", lambda: reg.daily_regime(self.features, self.keys, self.params))

    @property
    def strategy(self) -> DataFrame:
        return self._get(
            "strategy",
            lambda: pnl.strategy_bars(feat.require_columns(self.features), self.keys, self.params, self.regime),
        )

    @property
    def daily(self) -> DataFrame:
        return self._get("daily", lambda: pnl.daily_pnl(self.strategy, self.keys))

    @property
    def daily_with_split(self) -> DataFrame:
        return self._get("daily_split", lambda: pnl.with_split(self.daily, self.regime, self.keys))

    @property
    def sessions(self) -> DataFrame:
        return self._get("sessions", lambda: met.session_summary(self.strategy, self.keys))

    def series(self) -> DataFrame:
        """Series that have feature bars (every series of the input).

        Read from the stored features where there are any, so that nothing is cleaned again."""
        bars = self.features if self.materialize else self.bars
        return bars.select(*self.keys).distinct()


def _run(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT_PARAMS) -> Backtest:
    return Backtest(clean_bars(spark, data_dir, dated=True), params, materialize=True, dated=True)


# ----------------------------------------------------------------- features


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with UTC date and time, ordinal, log return, session open and move."""
    cols = BAR_COLUMNS + ["date", "time", "minute", "ret", "open_price", "move_from_open"]
    return feature_bars(spark, data_dir).select(*cols)


def session_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = feat.with_session_calendar(clean_bars(spark, data_dir, dated=True), dated=True)
    return bars.select("symbol", "timestamp", "date", "time")


def bar_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = feat.with_bar_ordinal(feat.with_session_calendar(clean_bars(spark, data_dir, dated=True), dated=True))
    return bars.select("symbol", "timestamp", "date", "minute")


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = feat.with_log_return(feat.with_session_calendar(clean_bars(spark, data_dir, dated=True), dated=True))
    return bars.select("symbol", "timestamp", "ret")


def session_open(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = feat.with_session_open(feat.with_session_calendar(clean_bars(spark, data_dir, dated=True), dated=True))
    return feat.session_opens(bars).select("symbol", "date", "open_price")


def move_from_open(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = feat.with_session_open(feat.with_session_calendar(clean_bars(spark, data_dir, dated=True), dated=True))
    return feat.with_move_from_open(bars).select("symbol", "timestamp", "move_from_open")


def feature_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strategy's required columns that the bars table as stored lacks, with
    their positions.  :func:`tidemark.operators.features.require_columns` is the
    failing form of the same check, run before every strategy."""
    stored = spark.read.parquet(table_path(data_dir, "minute_bars"))
    missing = feat.missing_columns(stored)
    return spark.createDataFrame(missing, "column_name string, position int")


def session_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.session_dates(feature_bars(spark, data_dir)).select("symbol", "date", "n_bars", "session_no")


# ----------------------------------------------------------------- regime


def realized_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.realized_vol(feature_bars(spark, data_dir)).select("symbol", "date", "daily_rv", "n_returns")


def _regime(spark, data_dir) -> DataFrame:
    return _run(spark, data_dir).regime


def previous_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regime(spark, data_dir).select("symbol", "date", "prev_rv")


def rolling_vol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regime(spark, data_dir).select("symbol", "date", "rv_roll_mean", "rv_roll_sd")


def vol_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regime(spark, data_dir).select("symbol", "date", "vol_zscore")


def adaptive_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regime(spark, data_dir).select("symbol", "date", "k_adaptive")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regime(spark, data_dir).select("symbol", "date", "split", "session_no")


def target_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regime(spark, data_dir).groupBy("symbol").agg(F.first("target_vol").alias("target_vol"))


def position_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regime(spark, data_dir).select("symbol", "date", "pos_size_capped")


def high_vol_haircut(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regime(spark, data_dir).select("symbol", "date", "haircut", "pos_size")


def daily_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regime(spark, data_dir).select("symbol", *reg.REGIME_COLUMNS)


# ----------------------------------------------------------------- bands and signals


def slot_move(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.slot_moves(feature_bars(spark, data_dir)).select("symbol", "minute", "date", "move")


def noise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    slots = sig.slot_moves(feature_bars(spark, data_dir))
    return sig.noise_profile(slots).select("symbol", "minute", "date", "avg_move_ext")


def _banded(spark, data_dir) -> DataFrame:
    """Every feature bar with noise, regime and bands; warm-up bars included."""
    run = _run(spark, data_dir)
    bars = sig.with_regime(sig.with_noise(run.features), run.regime)
    return sig.with_bands(bars)


def attach_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return sig.with_regime(run.features, run.regime).select(
        "symbol", "timestamp", "date", "k_adaptive", "pos_size", "vol_zscore"
    )


def attach_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.with_noise(feature_bars(spark, data_dir)).select("symbol", "timestamp", "minute", "avg_move_ext")


def noise_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _banded(spark, data_dir).select("symbol", "timestamp", "upper_ext", "lower_ext")


def warmup_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.surviving(_banded(spark, data_dir)).select("symbol", "timestamp", "date", "minute")


def breakout_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.breakout(sig.surviving(_banded(spark, data_dir))).select("symbol", "timestamp", "raw_signal")


def _strategy(spark, data_dir, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    return _run(spark, data_dir, params).strategy


def entry_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("symbol", "timestamp", "time", "raw_signal")


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("symbol", "timestamp", "first_signal")


def hold_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("symbol", "timestamp", "held")


def flatten_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("symbol", "timestamp", "base_position")


def sized_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("symbol", "timestamp", "position_ext")


def gross_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("symbol", "timestamp", "gross_ret")


def turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("symbol", "timestamp", "trade_ext")


def net_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("symbol", "timestamp", "cost_ext", "strategy_ret_ext")


def strategy_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strategy(spark, data_dir).select("symbol", "timestamp", *pnl.STRATEGY_COLUMNS)


# ----------------------------------------------------------------- profit and loss


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).daily.select("symbol", "date", "daily_pnl")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.with_equity_curve(_run(spark, data_dir).daily).select("symbol", "date", "daily_pnl", "equity_curve")


def split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).daily_with_split.select("symbol", "date", "split", "daily_pnl")


def latest_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.latest_target(_strategy(spark, data_dir)).select("symbol", "timestamp", "date", "position_ext")


def order_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    intents = pnl.order_intents(_strategy(spark, data_dir))
    return intents.select("symbol", "timestamp", "target_shares", "side", "qty")


def lagged_execution_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily P&L without look-ahead: positions earn the next bar's return."""
    return _run(spark, data_dir, DEFAULT_PARAMS.with_(execution_lag=True)).daily.select("symbol", "date", "daily_pnl")


def stay_flat_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily P&L when the position stays flat from the flatten time to the session end."""
    params = DEFAULT_PARAMS.with_(stay_flat_after_close=True)
    return _run(spark, data_dir, params).daily.select("symbol", "date", "daily_pnl")


def exchange_time_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily P&L with sessions and clock rules in New York exchange time."""
    params = DEFAULT_PARAMS.with_(session_tz="America/New_York")
    return _run(spark, data_dir, params).daily.select("symbol", "date", "daily_pnl")


# ----------------------------------------------------------------- statistics


def performance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.performance_stats(_run(spark, data_dir).daily)


def split_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return met.split_performance(run.daily_with_split, run.series())


def _diagnostics(run: Backtest) -> DataFrame:
    return met.run_diagnostics(run.sessions)


def entry_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diagnostics(_run(spark, data_dir)).select("symbol", "days_with_entry_rate")


def avg_position_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diagnostics(_run(spark, data_dir)).select("symbol", "avg_pos_size")


def total_net_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diagnostics(_run(spark, data_dir)).select("symbol", "net_strategy_return")


def avg_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diagnostics(_run(spark, data_dir)).select("symbol", "avg_trades_per_day")


def pnl_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.pnl_distribution(_run(spark, data_dir).daily)


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.win_rate(_run(spark, data_dir).daily)


def split_pnl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return met.split_pnl_summary(run.daily_with_split, run.series()).select(
        "symbol", "split", "mean_daily_pnl", "win_rate", "worst_day", "best_day"
    )


DIAGNOSTIC_COLUMNS = [
    "days_with_entry_rate", "avg_pos_size", "net_strategy_return", "avg_trades_per_day",
    "pnl_count", "pnl_mean", "pnl_std", "pnl_min", "pnl_q25", "pnl_q50", "pnl_q75", "pnl_max", "win_rate",
    "train_mean_daily_pnl", "test_mean_daily_pnl", "train_win_rate", "test_win_rate",
    "train_worst_day", "train_best_day", "test_worst_day", "test_best_day",
]


def diagnostics(run: Backtest) -> DataFrame:
    """Per series: entry rate, sizes, turnover, the daily P&L distribution, win
    rate and train/test summaries.  A series without surviving bars gets its row
    with ``net_strategy_return`` 0.0, ``pnl_count`` 0 and NULL elsewhere."""
    keys = run.keys
    series = run.series()
    split_cols = met.pivot_splits(met.split_pnl_summary(run.daily_with_split, series, keys), keys)
    out = (
        series.join(met.run_diagnostics(run.sessions, keys), keys, "left")
        .join(met.pnl_distribution(run.daily, keys), keys, "left")
        .join(met.win_rate(run.daily, keys), keys, "left")
        .join(split_cols, keys, "left")
    )
    out = out.withColumns(
        {
            "net_strategy_return": F.coalesce("net_strategy_return", F.lit(0.0)),
            "pnl_count": F.coalesce("pnl_count", F.lit(0)).cast("bigint"),
        }
    )
    return out.select(*keys, *DIAGNOSTIC_COLUMNS)


def backtest_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics(_run(spark, data_dir))


# ----------------------------------------------------------------- reports

REPORT_PARAMS = DEFAULT_PARAMS.with_(cost_bps=1.0)


def daily_report(run: Backtest) -> DataFrame:
    """Per session: split, daily P&L and equity curve."""
    return pnl.with_equity_curve(run.daily_with_split, run.keys).select(
        *run.keys, "date", "split", "daily_pnl", "equity_curve"
    )


def write_report(spark: SparkSession, run: Backtest, name: str) -> tuple[DataFrame, DataFrame]:
    """Materialise the daily report once, then write the per-split statistics
    and the equity file from it.  Returns (daily report, statistics), both read
    back from the written tables."""
    from tidemark.session import new_output_dir

    out = new_output_dir(spark, name)
    daily_report(run).write.mode("errorifexists").parquet(f"{out}/daily")
    daily = spark.read.parquet(f"{out}/daily")
    stats = met.split_performance(daily, run.series(), run.keys, run.params)
    stats.write.mode("errorifexists").parquet(f"{out}/stats")
    (
        daily.select(*run.keys, "date", "daily_pnl", "equity_curve")
        .write.mode("errorifexists").option("header", "true").csv(f"{out}/equity_csv")
    )
    log.info("report written to %s", out)
    return daily, spark.read.parquet(f"{out}/stats")


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship backtest over the runner's date range of the stored bars:
    daily P&L, split and equity curve per symbol, with split statistics and the
    equity file written alongside."""
    from tidemark.plans.ingest import backtest_range

    run = Backtest(backtest_range(spark, data_dir, "date"), REPORT_PARAMS, materialize=True, dated=True)
    daily, _ = write_report(spark, run, "backtest_report")
    return daily


def csv_backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest from saved CSV exports: parse, quarantine bad lines, clean,
    run the strategy and report overall, train and test statistics."""
    from tidemark.plans.ingest import ingest_csv_lines
    from tidemark.sources.bars import standardize_bars
    from tidemark.sources.csv_bars import read_csv_lines

    lines = read_csv_lines(spark, table_path(data_dir, "bar_csv_lines"))
    good = ingest_csv_lines(spark, lines, "csv_backtest_ingest")
    run = Backtest(standardize_bars(good, "date"), REPORT_PARAMS, materialize=True, dated=True)
    _, stats = write_report(spark, run, "csv_backtest_report")
    return stats


def full_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest report (split, daily P&L, equity curve) over every stored bar."""
    return daily_report(Backtest(clean_bars(spark, data_dir, dated=True), REPORT_PARAMS, materialize=True, dated=True))
