"""Noise profile, bands, breakout signals and positions.

The noise profile is a window over ``(series, bar ordinal)`` ordered by date;
everything after the warm-up filter is a window over the session.  Joining
the daily regime re-partitions the bars on the session key once, and the
session windows and the daily P&L aggregate then reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import full_window_mean, so_far
from tidemark.operators.features import SERIES, session_window
from tidemark.operators.regime import _window_len
from tidemark.params import DEFAULT_PARAMS

REGIME_ON_BARS = ["k_adaptive", "pos_size", "vol_zscore"]


def slot_moves(features: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean move from the open per ``(series, minute, date)``.  The ordinal is
    unique within a session, so each group holds exactly one bar."""
    return features.groupBy(*keys, "minute", "date").agg(F.avg("move_from_open").alias("move"))


def slot_window(keys: Sequence[str] = SERIES):
    return Window.partitionBy(*keys, "minute").orderBy("date")


def noise_profile(slots: DataFrame, keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS,
                  value: str = "move") -> DataFrame:
    """``avg_move_ext``: mean of ``value`` over this session and the previous
    ``noise_window - 1`` sessions having the same ordinal; NULL unless all
    ``noise_window`` of them exist and are non-null."""
    n = _window_len(params, "noise_window")
    return slots.withColumn("avg_move_ext", full_window_mean(F.col(value), slot_window(keys), n))


def with_noise(features: DataFrame, keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS) -> DataFrame:
    """Attach ``avg_move_ext`` to every bar; computed on the bars directly,
    since the ordinal is unique within a session."""
    return noise_profile(features, keys, params, value="move_from_open")


def with_regime(bars: DataFrame, daily: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Many-to-one left join of the session's ``k_adaptive``, ``pos_size``, ``vol_zscore``.
    The strategy left to Spark: the daily table grows with series x sessions."""
    return bars.join(daily.select(*keys, "date", *REGIME_ON_BARS), [*keys, "date"], "left")


def with_bands(bars: DataFrame) -> DataFrame:
    width = F.col("k_adaptive") * F.col("avg_move_ext")
    return bars.withColumns(
        {
            "upper_ext": F.col("open_price") * (1 + width),
            "lower_ext": F.col("open_price") * (1 - width),
        }
    )


def surviving(bars: DataFrame) -> DataFrame:
    """Drop warm-up bars: those without a noise average or a band multiplier."""
    return bars.where(F.col("avg_move_ext").isNotNull() & F.col("k_adaptive").isNotNull())


def breakout(bars: DataFrame) -> DataFrame:
    """``raw_signal``: 1.0 above the upper band, -1.0 below the lower band (strict), else NULL."""
    return bars.withColumn(
        "raw_signal",
        F.when(F.col("close") > F.col("upper_ext"), F.lit(1.0)).when(F.col("close") < F.col("lower_ext"), F.lit(-1.0)),
    )


def is_inside(params=DEFAULT_PARAMS):
    """Whether a bar's clock time lies in ``[entry_start, entry_end]``."""
    return F.col("time").between(F.lit(params.entry_start), F.lit(params.entry_end))


def in_entry_window(bars: DataFrame, params=DEFAULT_PARAMS) -> DataFrame:
    """Blank ``raw_signal`` outside ``[entry_start, entry_end]`` clock time (rows kept)."""
    return bars.withColumn("raw_signal", F.when(is_inside(params), F.col("raw_signal")))


def first_touch(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``first_signal``: the session's first non-null ``raw_signal``, NULL elsewhere;
    ``held``: that signal from its bar on, 0.0 before it."""
    w = so_far(session_window(keys))
    return bars.withColumns(
        {
            "first_signal": F.when(
                F.col("raw_signal").isNotNull() & (F.count("raw_signal").over(w) == 1), F.col("raw_signal")
            ),
            "held": F.coalesce(F.first("raw_signal", ignorenulls=True).over(w), F.lit(0.0)),
        }
    )


def is_flat(params=DEFAULT_PARAMS):
    """Whether a bar's clock time forces its position flat."""
    t = F.col("time")
    return t >= F.lit(params.flatten_time) if params.stay_flat_after_close else t == F.lit(params.flatten_time)


def flatten_at_close(bars: DataFrame, params=DEFAULT_PARAMS) -> DataFrame:
    """``base_position``: 0.0 on the bar stamped exactly ``flatten_time`` (the position
    resumes on the next bar), or on every bar from then on when ``stay_flat_after_close``."""
    return bars.withColumn("base_position", F.when(is_flat(params), F.lit(0.0)).otherwise(F.col("held")))


def sized(bars: DataFrame) -> DataFrame:
    """``position_ext = base_position * pos_size``."""
    return bars.withColumn("position_ext", F.col("base_position") * F.col("pos_size"))


def signal_bars(features: DataFrame, daily: DataFrame, keys: Sequence[str] = SERIES,
                params=DEFAULT_PARAMS) -> DataFrame:
    """Feature bars through noise, regime, bands, warm-up filter, signals and position."""
    bars = with_noise(features, keys, params)
    bars = with_regime(bars, daily, keys)
    bars = with_bands(bars)
    bars = surviving(bars)
    bars = breakout(bars)
    bars = in_entry_window(bars, params)
    bars = first_touch(bars, keys)
    bars = flatten_at_close(bars, params)
    return sized(bars)
