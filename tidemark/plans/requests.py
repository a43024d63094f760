"""User backtest requests: many symbols, date ranges and parameter sets in one plan.

Every valid request is a *run*: a series keyed by
``(symbol, start_date, end_date, param_id)`` over the symbol's clean bars
dated inside the range.  Client retries name the same run and share its
result.

A run's bars are whole sessions of its symbol, so most of its features equal
those of the symbol's full history, which are computed once and shared by
all runs:

* bar features (ordinal, open, move) are the same; only the run's very first
  return is missing, which changes the first session's realized volatility
  (kept per session as a second statistic over the returns after the first);
* the noise average of a bar equals the full-history one whenever the
  window's oldest session lies inside the run, else it is missing; it is computed
  for every distinct noise window of the parameter table.

What is run-specific happens at session grain (regime, split, target, size:
small) and on the few bars of a session at which a run's position can change
(signals, positions, costs); the bars between them enter as summed returns.
Runs find their sessions by an equi-join on ``(symbol, date)`` against their
dates, clamped to the symbol's data, so no row meets a range it is not in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from tidemark.operators import metrics as met
from tidemark.operators import pnl
from tidemark.operators import regime as reg
from tidemark.operators import signals as sig
from tidemark.operators import turning
from tidemark.operators.features import intraday_features, session_window
from tidemark.params import ColumnParams
from tidemark.plans.tables import clean_bars, read_table
from tidemark.session import new_output_dir

# Its functions run in Python workers, which need no copy of the package this way.
cloudpickle.register_pickle_by_value(turning)

RUN_KEYS = ["symbol", "start_date", "end_date", "param_id"]
# The parameter set fixes the noise window; naming it lets session steps keep the partitioning
# of the join with the turning bars.
SERIES_KEYS = [*RUN_KEYS, "noise_window"]
PARAM_COLUMNS = ["k_base", "lam", "rv_window", "noise_window", "train_ratio", "max_size", "cost_bps"]


def request_status(requests: DataFrame, bars: DataFrame, param_sets: DataFrame) -> DataFrame:
    """Normalise each request's symbol and give it a status:
    'unknown_symbol', 'unknown_params', 'bad_range' or 'ok', checked in that order."""
    req = requests.withColumn("symbol", F.upper(F.trim("symbol")))
    known = bars.select("symbol").distinct().withColumn("_sym_ok", F.lit(True))
    params = param_sets.select("param_id").distinct().withColumn("_par_ok", F.lit(True))
    tagged = req.join(known, "symbol", "left").join(params, "param_id", "left")
    status = (
        F.when(F.col("_sym_ok").isNull(), F.lit("unknown_symbol"))
        .when(F.col("_par_ok").isNull(), F.lit("unknown_params"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("bad_range"))
        .otherwise(F.lit("ok"))
    )
    return tagged.withColumn("status", status).drop("_sym_ok", "_par_ok")


def shared_features(features: DataFrame, noise_windows: list[int], params: ColumnParams) -> DataFrame:
    """What runs need of the full history's bars plus, per noise window, the full-history
    noise average (``avg``) and the day of the oldest session in its window (``since``)."""
    bars = features.select(
        "symbol", "minute", "date", F.unix_date("date").alias("day"), "timestamp", "time", "close", "open_price",
        "ret", "move_from_open", sig.is_flat(params).alias("flat"), sig.is_inside(params).alias("inside"),
    )
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in bars.schema)
    return bars.groupBy("symbol", "minute").applyInArrow(
        lambda slot: turning.slot_averages(slot, noise_windows), f"{kept}, avg array<double>, since array<int>"
    )


def turning_bars(shared: DataFrame, noise_windows: list[int]) -> DataFrame:
    """Per noise window, the bars at which some run's position can turn.

    A position changes at a session's first surviving bar, around the flat bar, and
    at the first touch of a band.  A bar can be the first touch for some multiplier only
    if its move, as a multiple of the noise average, is not below that of an earlier
    bar in the entry window.  All other bars only add their return to the position
    before them: ``before`` is the sum of returns up to a bar, ``total`` the session's.

    Later bars of a session have older windows, so the bars that survive in a run are
    the leading ones.  ``turn`` is false on bars that are kept only because a run that starts
    after ``since``, but not after ``prev_since``, ends its session there."""
    return shared.groupBy("symbol", "date").applyInArrow(
        lambda session: turning.turning_bars(session, noise_windows),
        "symbol string, date date, timestamp timestamp, time string, close double, open_price double, ret double, "
        "noise_window int, avg_move_ext double, since int, prev_since int, turn boolean, before double, total double",
    )


def session_stats(features: DataFrame, params: ColumnParams) -> DataFrame:
    """Per session of the full history: realized volatility over all returns and
    over the returns after the session's first bar."""
    scale = F.sqrt(F.lit(float(params.bars_per_session)))
    later = F.when(F.col("minute") > 1, F.col("ret"))
    return features.groupBy("symbol", "date").agg(
        (F.stddev_samp("ret") * scale).alias("_rv_all"),
        (F.stddev_samp(later) * scale).alias("_rv_later"),
    )


def spread_runs(rows: DataFrame) -> DataFrame:
    """Rows dealt out by run.  A few bytes a run become many sessions with costly windows: a
    set number of partitions keeps Spark from joining them to one task for their small size."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *RUN_KEYS)


def run_sessions(runs: DataFrame, sessions: DataFrame, param_sets: DataFrame) -> DataFrame:
    """Every run's sessions with its parameters; ``_first`` is the run's first session."""
    span = sessions.groupBy("symbol").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    lo = F.greatest("start_date", "_lo")
    hi = F.least("end_date", "_hi")
    run_dates = (
        runs.join(span, "symbol")
        .where(lo <= hi)
        .select(*RUN_KEYS, F.explode(F.sequence(lo, hi)).alias("date"))
    )
    joined = run_dates.join(sessions, ["symbol", "date"]).join(
        param_sets.select("param_id", *PARAM_COLUMNS), "param_id"
    )
    joined = spread_runs(joined)
    first = F.min("date").over(Window.partitionBy(*RUN_KEYS))
    return joined.withColumn("_first", first).withColumn(
        "daily_rv", F.when(F.col("date") == F.col("_first"), F.col("_rv_later")).otherwise(F.col("_rv_all"))
    )


def run_regime(sessions: DataFrame, params: ColumnParams) -> DataFrame:
    """The daily regime of every run (each run is its own series)."""
    daily = reg.with_previous_vol(sessions, RUN_KEYS)
    daily = reg.with_rolling_vol_stats(daily, RUN_KEYS, params)
    daily = reg.with_vol_zscore(daily, params)
    daily = reg.with_adaptive_multiplier(daily, params)
    daily = reg.with_train_test_split(daily, RUN_KEYS, params)
    daily = reg.with_target_vol(daily, RUN_KEYS)
    return reg.with_position_size(daily, params)


def run_strategy(bars: DataFrame, regime: DataFrame, params: ColumnParams) -> DataFrame:
    """The turning bars of every run through signals, positions and costs; each bar's
    ``ret`` covers the surviving bars from it to the next one.

    A run's first session has no volatility before it and never survives, so its
    missing first return needs no care here."""
    live = regime.where(F.col("k_adaptive").isNotNull()).select(
        *RUN_KEYS, "date", "_first", "k_adaptive", "pos_size", "vol_zscore", "noise_window", "cost_bps"
    )
    start = F.unix_date("_first")
    survives = F.col("since") >= start
    stops = ~survives & (F.col("prev_since") >= start)
    bars = bars.join(live, ["symbol", "date", "noise_window"]).where((survives & F.col("turn")) | stops)
    upto = F.coalesce(F.lead("before").over(session_window(SERIES_KEYS)), F.col("total"))
    bars = bars.withColumn("ret", F.when(F.col("ret").isNotNull(), upto - F.col("before"))).where(survives)
    bars = sig.with_bands(sig.surviving(bars))
    bars = sig.in_entry_window(sig.breakout(bars), params)
    bars = sig.sized(sig.flatten_at_close(sig.first_touch(bars, SERIES_KEYS), params))
    bars = pnl.with_gross_return(bars, SERIES_KEYS, params)
    bars = pnl.with_turnover(bars, SERIES_KEYS)
    return pnl.with_net_return(bars, params)


def run_requests(requests: DataFrame, bars: DataFrame, param_sets: DataFrame,
                 max_rv_window: int, noise_windows: list[int], features: DataFrame | None = None) -> DataFrame:
    """One row per request with its status and, for 'ok', the performance
    statistics of its backtest (``n_days`` 0, NULL values and Sharpe 0.0 when
    nothing survives warm-up)."""
    params = ColumnParams(max_rv_window=max_rv_window, max_noise_window=max(noise_windows))
    tagged = request_status(requests, bars, param_sets)
    runs = spread_runs(tagged.where(F.col("status") == "ok").select(*RUN_KEYS)).distinct()
    if features is None:
        features = intraday_features(bars)
    shared = shared_features(features, noise_windows, params)
    regime = run_regime(run_sessions(runs, session_stats(features, params), param_sets), params)
    strategy = run_strategy(turning_bars(shared, noise_windows), regime, params)
    stats = met.performance_stats(pnl.daily_pnl(strategy, SERIES_KEYS), RUN_KEYS, params)
    ok = F.col("status") == "ok"
    out = tagged.join(stats, RUN_KEYS, "left").withColumns(
        {
            "n_days": F.when(ok, F.coalesce("n_days", F.lit(0))).cast("bigint"),
            "sharpe": F.when(ok, F.coalesce("sharpe", F.lit(0.0))),
        }
    )
    return out.select(
        "request_id", "symbol", "param_id", "status",
        "n_days", "mean_daily", "std_daily", "ann_return", "ann_vol", "sharpe",
    )


def request_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run every backtest request of the data folder.

    The distinct window lengths come from the parameter table, a small fixed
    configuration table; the bars never pass through the driver."""
    param_sets = read_table(spark, data_dir, "param_sets")
    sizes = param_sets.agg(F.max("rv_window").alias("rv"), F.collect_set("noise_window").alias("nw")).first()
    noise_windows = sorted(int(n) for n in (sizes["nw"] or [1]))
    bars = clean_bars(spark, data_dir, dated=True)
    features = intraday_features(bars, dated=True).checkpoint(eager=True)
    results = run_requests(
        read_table(spark, data_dir, "backtest_requests"), bars, param_sets,
        int(sizes["rv"] or 1), noise_windows, features,
    )
    out = new_output_dir(spark, "request_results")
    results.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
