"""Daily volatility regime: realized volatility, its z-score, the band
multiplier, the train/test split, the target volatility and position size.

Everything here is at session grain (one row per series and date), so the
windows partition by series: a series holds a few hundred sessions a year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import full_window_mean, full_window_stddev
from tidemark.operators.features import SERIES
from tidemark.params import DEFAULT_PARAMS, as_col


def _by_date(keys):
    return Window.partitionBy(*keys).orderBy("date")


def _window_len(params, name: str):
    """A window length: an int, or ``(column, bound)`` for per-row lengths."""
    value = getattr(params, name)
    if isinstance(value, int):
        return value
    return value, getattr(params, f"max_{name}")


def realized_vol(features: DataFrame, keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS) -> DataFrame:
    """``daily_rv``: sample deviation of the session's returns times sqrt(bars per session);
    NULL under two returns.  ``n_returns`` counts the non-null returns."""
    extra = [k for k in _param_columns(params) if k in features.columns]
    return features.groupBy(*keys, "date", *extra).agg(
        (F.stddev_samp("ret") * F.sqrt(F.lit(float(params.bars_per_session)))).alias("daily_rv"),
        F.count("ret").alias("n_returns"),
    )


def _param_columns(params) -> list[str]:
    """Names of per-row parameter columns that travel with session rows."""
    if isinstance(params.k_base, (int, float)):
        return []
    return ["k_base", "lam", "rv_window", "noise_window", "train_ratio", "max_size", "cost_bps"]


def with_previous_vol(daily: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``prev_rv``: ``daily_rv`` of the previous session present."""
    return daily.withColumn("prev_rv", F.lag("daily_rv").over(_by_date(keys)))


def with_rolling_vol_stats(daily: DataFrame, keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS) -> DataFrame:
    """Rolling mean and sample deviation of ``prev_rv`` over the last ``rv_window`` sessions,
    NULL unless the window is full and free of NULLs."""
    n = _window_len(params, "rv_window")
    w = _by_date(keys)
    return daily.withColumns(
        {
            "rv_roll_mean": full_window_mean(F.col("prev_rv"), w, n),
            "rv_roll_sd": full_window_stddev(F.col("prev_rv"), w, n),
        }
    )


def with_vol_zscore(daily: DataFrame, params=DEFAULT_PARAMS) -> DataFrame:
    eps = F.lit(params.epsilon)
    return daily.withColumn(
        "vol_zscore", (F.col("prev_rv") - F.col("rv_roll_mean")) / (F.col("rv_roll_sd") + eps)
    )


def with_adaptive_multiplier(daily: DataFrame, params=DEFAULT_PARAMS) -> DataFrame:
    """``k_adaptive = k_base * exp(lam * vol_zscore)``."""
    return daily.withColumn(
        "k_adaptive", as_col(params.k_base) * F.exp(as_col(params.lam) * F.col("vol_zscore"))
    )


def with_train_test_split(daily: DataFrame, keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS,
                          column: str = "split", eligible=None) -> DataFrame:
    """First ``floor(n * train_ratio)`` sessions by date are 'train', the rest 'test'.

    ``n`` counts every session of the series, warm-up included, and the
    product is taken in binary floating point (90 x 0.7 gives 62).  With
    ``eligible`` (a boolean column true on a leading run of sessions) only
    those sessions are counted and can train; the rest are test.  Live
    trading uses it to freeze the split on the stored history.
    """
    if eligible is None:
        n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    else:
        n = F.count(F.when(eligible, F.lit(1))).over(Window.partitionBy(*keys))
    n_train = F.floor(n.cast("double") * as_col(params.train_ratio).cast("double"))
    return daily.withColumns(
        {
            "session_no": F.row_number().over(_by_date(keys)),
        }
    ).withColumn(column, F.when(F.col("session_no") <= n_train, F.lit("train")).otherwise(F.lit("test")))


def with_target_vol(daily: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``target_vol``: exact median of ``prev_rv`` over the series' training sessions."""
    train_prev = F.when(F.col("split") == "train", F.col("prev_rv"))
    return daily.withColumn("target_vol", F.median(train_prev).over(Window.partitionBy(*keys)))


def capped_size(params=DEFAULT_PARAMS):
    """``min(target_vol / (prev_rv + eps), max_size)``, NULL when either input is."""
    ratio = F.col("target_vol") / (F.col("prev_rv") + F.lit(params.epsilon))
    return F.when(ratio.isNotNull(), F.least(ratio, as_col(params.max_size).cast("double")))


def haircut_flag(params=DEFAULT_PARAMS):
    """``prev_rv > threshold * target_vol``, false when either is NULL."""
    return F.coalesce(F.col("prev_rv") > F.lit(params.haircut_threshold) * F.col("target_vol"), F.lit(False))


def with_position_size(daily: DataFrame, params=DEFAULT_PARAMS) -> DataFrame:
    """``pos_size_capped``, ``haircut`` and ``pos_size`` (the capped size, halved on haircut days)."""
    return (
        daily.withColumn("pos_size_capped", capped_size(params))
        .withColumn("haircut", haircut_flag(params))
        .withColumn(
            "pos_size",
            F.col("pos_size_capped")
            * F.when(F.col("haircut"), F.lit(params.haircut_factor)).otherwise(F.lit(1.0)),
        )
    )


def daily_regime(features: DataFrame, keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS,
                 eligible_before: DataFrame | None = None) -> DataFrame:
    """The daily regime table, one row per session.

    ``eligible_before`` (series keys plus ``first_day``) freezes the split:
    only sessions dated before ``first_day`` count and can train."""
    daily = realized_vol(features, keys, params)
    daily = with_previous_vol(daily, keys)
    daily = with_rolling_vol_stats(daily, keys, params)
    daily = with_vol_zscore(daily, params)
    daily = with_adaptive_multiplier(daily, params)
    if eligible_before is None:
        daily = with_train_test_split(daily, keys, params)
    else:
        daily = daily.join(eligible_before.select(*keys, "first_day"), list(keys), "left")
        eligible = F.col("first_day").isNull() | (F.col("date") < F.col("first_day"))
        daily = with_train_test_split(daily, keys, params, eligible=eligible).drop("first_day")
    daily = with_target_vol(daily, keys)
    return with_position_size(daily, params)


REGIME_COLUMNS = [
    "date", "split", "daily_rv", "prev_rv", "rv_roll_mean", "rv_roll_sd",
    "vol_zscore", "k_adaptive", "target_vol", "pos_size",
]
