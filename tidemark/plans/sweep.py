"""Parameter sweeps in one job.

A grid point is ``(k_base, noise_window, train_ratio, cost_bps)``.  Running
the backtest once per point would read and shuffle the bars once per point.
Instead the sweep exploits how the parameters enter the method:

* the warm-up filter depends only on ``noise_window``: one noise column per
  distinct window, all computed by one window operator;
* the direction held depends only on ``(k_base, noise_window)``: one set of
  session-window columns per such *path*;
* the size depends only on ``train_ratio`` and is constant within a session;
  the cost is linear in ``cost_bps``.

So the bars pass through the plan once, carrying a few columns per path, and
one aggregate produces every grid point's per-session numbers.  Those are
then stacked into rows at session grain (small) and reduced per series.  No
cross join and no copy of the bars per grid point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import full_window_mean, so_far
from tidemark.operators import regime as reg
from tidemark.operators.features import SERIES, intraday_features, require_columns, session_window
from tidemark.operators.signals import slot_window
from tidemark.params import DEFAULT_PARAMS, SWEEP_GRID, StrategyParams
from tidemark.plans.tables import clean_bars
from tidemark.session import new_output_dir

METRIC_COLUMNS = [
    "days_with_entry_rate", "avg_pos_size", "net_strategy_return", "avg_trades_per_day",
    "overall_mean_daily_pnl", "overall_std_daily_pnl", "overall_min_daily_pnl", "overall_max_daily_pnl",
    "overall_win_rate", "train_mean_daily_pnl", "test_mean_daily_pnl", "train_win_rate", "test_win_rate",
    "train_worst_day", "train_best_day", "test_worst_day", "test_best_day",
]
GRID_COLUMNS = ["k_base", "noise_window", "train_ratio", "cost_bps"]


def _tag(x) -> str:
    return str(x).replace(".", "_").replace("-", "m")


def _daily_by_ratio(features: DataFrame, keys, params: StrategyParams, ratios) -> DataFrame:
    """Regime per session with one split / size column pair per train ratio."""
    daily = reg.realized_vol(features, keys, params)
    daily = reg.with_previous_vol(daily, keys)
    daily = reg.with_rolling_vol_stats(daily, keys, params)
    daily = reg.with_vol_zscore(daily, params)
    cols = [*keys, "date", "vol_zscore"]
    for r in ratios:
        t = _tag(r)
        daily = reg.with_train_test_split(daily, keys, params.with_(train_ratio=r), column=f"split_{t}")
        train_prev = F.when(F.col(f"split_{t}") == "train", F.col("prev_rv"))
        daily = daily.withColumn("target_vol", F.median(train_prev).over(Window.partitionBy(*keys)))
        daily = reg.with_position_size(daily, params).withColumn(f"pos_{t}", F.col("pos_size"))
        cols += [f"split_{t}", f"pos_{t}"]
    return daily.select(*cols)


def sweep_sessions(features: DataFrame, grid: Sequence[tuple], keys: Sequence[str] = SERIES,
                   params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per series, grid point and surviving session, with the session's
    P&L, entry flag, turnover, size sums and split."""
    keys = list(keys)
    grid = [tuple(g) for g in grid]
    windows = sorted({g[1] for g in grid})
    ratios = sorted({g[2] for g in grid})
    paths = sorted({(g[0], g[1]) for g in grid})

    noise_w = slot_window(keys)
    bars = features.withColumns(
        {f"avg_{nw}": full_window_mean(F.col("move_from_open"), noise_w, nw) for nw in windows}
    )
    daily = _daily_by_ratio(features, keys, params, ratios)
    bars = bars.join(daily, [*keys, "date"], "left")

    w = session_window(keys)
    upto = so_far(w)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.col("time").between(F.lit(params.entry_start), F.lit(params.entry_end))
    flat = F.col("time") == F.lit(params.flatten_time)
    z = F.col("vol_zscore")

    stage1 = {}
    for nw in windows:
        stage1[f"s_{nw}"] = F.col(f"avg_{nw}").isNotNull() & z.isNotNull()
    for k, nw in paths:
        p = f"{_tag(k)}_{nw}"
        width = F.lit(float(k)) * F.exp(F.lit(params.lam) * z) * F.col(f"avg_{nw}")
        upper = F.col("open_price") * (1 + width)
        lower = F.col("open_price") * (1 - width)
        sig = F.when(F.col("close") > upper, F.lit(1.0)).when(F.col("close") < lower, F.lit(-1.0))
        stage1[f"raw_{p}"] = F.when(F.col(f"avg_{nw}").isNotNull() & z.isNotNull() & inside, sig)
    bars = bars.withColumns(stage1)

    stage2 = {}
    for k, nw in paths:
        p = f"{_tag(k)}_{nw}"
        raw = F.col(f"raw_{p}")
        stage2[f"first_{p}"] = F.when(raw.isNotNull() & (F.count(raw).over(upto) == 1), raw)
        held = F.coalesce(F.first(raw, ignorenulls=True).over(upto), F.lit(0.0))
        stage2[f"base_{p}"] = F.when(flat, F.lit(0.0)).otherwise(held)
    bars = bars.withColumns(stage2)

    stage3 = {}
    for k, nw in paths:
        p = f"{_tag(k)}_{nw}"
        surv_base = F.when(F.col(f"s_{nw}"), F.col(f"base_{p}"))
        stage3[f"prev_{p}"] = F.last(surv_base, ignorenulls=True).over(before)
    bars = bars.withColumns(stage3)

    aggs: list[Column] = [F.first(f"split_{_tag(r)}").alias(f"split_{_tag(r)}") for r in ratios]
    for nw in windows:
        s = F.col(f"s_{nw}")
        aggs.append(F.count(F.when(s, F.lit(1))).alias(f"n_{nw}"))
        for r in ratios:
            pos = F.col(f"pos_{_tag(r)}")
            aggs.append(F.sum(F.when(s, pos)).alias(f"possum_{nw}_{_tag(r)}"))
            aggs.append(F.count(F.when(s, pos)).alias(f"poscnt_{nw}_{_tag(r)}"))
    for k, nw in paths:
        p = f"{_tag(k)}_{nw}"
        s = F.col(f"s_{nw}")
        aggs.append(F.max(F.when(s, F.col(f"first_{p}").isNotNull().cast("int"))).alias(f"entry_{p}"))
        for r in ratios:
            pos = F.col(f"pos_{_tag(r)}")
            position = F.col(f"base_{p}") * pos
            prev_position = F.col(f"prev_{p}") * pos
            trade = F.coalesce(F.abs(position - prev_position), F.abs(position))
            aggs.append(F.sum(F.when(s, trade)).alias(f"trade_{p}_{_tag(r)}"))
            for c in sorted({g[3] for g in grid if (g[0], g[1], g[2]) == (k, nw, r)}):
                net = position * F.col("ret") - trade * F.lit(c / 10000.0)
                aggs.append(F.sum(F.when(s, net)).alias(f"net_{p}_{_tag(r)}_{_tag(c)}"))
    sessions = bars.groupBy(*keys, "date").agg(*aggs)

    points = []
    for k, nw, r, c in grid:
        p, rt = f"{_tag(k)}_{nw}", _tag(r)
        points.append(
            F.struct(
                F.lit(float(k)).alias("k_base"),
                F.lit(int(nw)).alias("noise_window"),
                F.lit(float(r)).alias("train_ratio"),
                F.lit(float(c)).alias("cost_bps"),
                (F.col(f"n_{nw}") > 0).alias("present"),
                F.col(f"split_{rt}").alias("split"),
                F.coalesce(F.col(f"net_{p}_{rt}_{_tag(c)}"), F.lit(0.0)).alias("daily_pnl"),
                F.col(f"entry_{p}").alias("has_entry"),
                F.coalesce(F.col(f"trade_{p}_{rt}"), F.lit(0.0)).alias("turnover"),
                F.col(f"possum_{nw}_{rt}").alias("pos_size_sum"),
                F.col(f"poscnt_{nw}_{rt}").alias("pos_size_bars"),
            )
        )
    stacked = sessions.select(*keys, "date", F.explode(F.array(*points)).alias("_g"))
    return stacked.select(*keys, "date", "_g.*").where(F.col("present")).drop("present")


def session_metrics(sessions: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The seventeen run metrics per series and grid point, from rows as :func:`sweep_sessions` gives them."""
    p = F.col("daily_pnl")
    win = (p > 0).cast("double")

    def on(split: str, c: Column) -> Column:
        return F.when(F.col("split") == split, c)

    return sessions.groupBy(*keys, *GRID_COLUMNS).agg(
        F.avg(F.col("has_entry").cast("double")).alias("days_with_entry_rate"),
        F.try_divide(F.sum("pos_size_sum"), F.sum("pos_size_bars")).alias("avg_pos_size"),
        F.sum(p).alias("net_strategy_return"),
        F.avg("turnover").alias("avg_trades_per_day"),
        F.avg(p).alias("overall_mean_daily_pnl"),
        F.stddev_samp(p).alias("overall_std_daily_pnl"),
        F.min(p).alias("overall_min_daily_pnl"),
        F.max(p).alias("overall_max_daily_pnl"),
        F.avg(win).alias("overall_win_rate"),
        F.avg(on("train", p)).alias("train_mean_daily_pnl"),
        F.avg(on("test", p)).alias("test_mean_daily_pnl"),
        F.avg(on("train", win)).alias("train_win_rate"),
        F.avg(on("test", win)).alias("test_win_rate"),
        F.min(on("train", p)).alias("train_worst_day"),
        F.max(on("train", p)).alias("train_best_day"),
        F.min(on("test", p)).alias("test_worst_day"),
        F.max(on("test", p)).alias("test_best_day"),
    )


def sweep_metrics(features: DataFrame, grid: Sequence[tuple], keys: Sequence[str] = SERIES,
                  params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per series and grid point with the seventeen run metrics.  A
    series without surviving bars still gets its rows (net return 0.0, other
    metrics NULL)."""
    keys = list(keys)
    agg = session_metrics(sweep_sessions(features, grid, keys, params), keys)
    grid_rows = F.array(
        *[
            F.struct(
                F.lit(float(k)).alias("k_base"), F.lit(int(nw)).alias("noise_window"),
                F.lit(float(r)).alias("train_ratio"), F.lit(float(c)).alias("cost_bps"),
            )
            for k, nw, r, c in grid
        ]
    )
    series = features.select(*keys).distinct().select(*keys, F.explode(grid_rows).alias("_g")).select(*keys, "_g.*")
    out = series.join(agg, [*keys, *GRID_COLUMNS], "left").withColumn(
        "net_strategy_return", F.coalesce("net_strategy_return", F.lit(0.0))
    )
    return out.select(*keys, *GRID_COLUMNS, *METRIC_COLUMNS)


def config_metrics_for(features: DataFrame, params: StrategyParams, keys: Sequence[str] = SERIES) -> DataFrame:
    """The metrics row of one configuration per series (a one-point sweep)."""
    point = (params.k_base, params.noise_window, params.train_ratio, params.cost_bps)
    return sweep_metrics(features, [point], keys, params)


CONFIG_PARAMS = DEFAULT_PARAMS.with_(cost_bps=1.0)


def checkpointed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature bars of all clean bars, checkpointed once: the daily branch and the
    bar branch of the sweep both read them, and the bars are read only once."""
    bars = clean_bars(spark, data_dir, dated=True)
    return require_columns(intraday_features(bars, dated=True)).checkpoint(eager=True)


def config_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run metrics of the default configuration with a cost of 1 basis point."""
    return config_metrics_for(checkpointed_features(spark, data_dir), CONFIG_PARAMS)


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of the 36-point grid for every symbol, read once, in one job.

    The rows are stored once, written as CSV (one row per symbol and parameter
    set, no ranking) and returned as read back from the stored table."""
    out = new_output_dir(spark, "parameter_sweep")
    sweep_metrics(checkpointed_features(spark, data_dir), SWEEP_GRID).write.mode("errorifexists").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    rows.write.mode("errorifexists").option("header", "true").csv(f"{out}/csv")
    return rows


SELECTION_COLUMNS = [
    "k_base", "noise_window", "train_ratio", "cost_bps", "train_mean_daily_pnl", "train_win_rate",
    "test_mean_daily_pnl", "test_win_rate", "test_worst_day", "test_best_day", "net_strategy_return",
]


def select_by_training(metrics: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series, the grid point with the highest training mean daily P&L
    (ties to the smaller parameters), with how it then did on the test days.

    The ranking is over each series' grid rows only (a few dozen), so the
    window holds no more than the grid."""
    keys = list(keys)
    order = [F.col("train_mean_daily_pnl").desc_nulls_last(), *[F.col(c).asc() for c in GRID_COLUMNS]]
    ranked = metrics.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).select(*keys, *SELECTION_COLUMNS)


def sweep_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configuration a sweep would pick per symbol from its training days,
    and its out-of-sample (test) performance."""
    return select_by_training(sweep_metrics(checkpointed_features(spark, data_dir), SWEEP_GRID))
