"""Per-bar session features.

A *series* is identified by ``keys`` (``("symbol",)`` unless many runs share
one plan) and a *session* by ``keys + ("date",)``.  Every bar-grain window is
partitioned by session, never by series alone, so no task ever holds a whole
symbol's history; the one value that crosses sessions, the previous close, is
carried by a small daily-grain lag and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import clock_time, positive_log, session_date

REQUIRED_COLUMNS = ["timestamp", "date", "time", "minute", "close", "open_price", "ret", "move_from_open"]

SERIES = ("symbol",)


def session_window(keys: Sequence[str] = SERIES):
    return Window.partitionBy(*keys, "date").orderBy("timestamp")


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[tuple[str, int]]:
    """``(name, position)`` of every required column absent from ``df``; names compare exactly."""
    present = set(df.columns)
    return [(c, i) for i, c in enumerate(required, start=1) if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail with ``ValueError`` naming every missing required column; else return ``df``."""
    missing = [c for c, _ in missing_columns(df, required)]
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
    return df


def with_session_calendar(bars: DataFrame, tz: str | None = None, dated: bool = False) -> DataFrame:
    """Add ``date`` and ``time`` (``HH:MM:SS``): UTC unless ``tz`` is given.
    With ``dated`` the frame already carries its UTC ``date`` and keeps it."""
    ts = F.col("timestamp")
    if dated and tz is None:
        return bars.withColumn("time", clock_time(ts, tz))
    return bars.withColumns({"date": session_date(ts, tz), "time": clock_time(ts, tz)})


def with_bar_ordinal(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``minute``: position of the bar in its session from 1 (a row count, not a clock minute)."""
    return bars.withColumn("minute", F.row_number().over(session_window(keys)))


def with_session_open(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``open_price``: the session's first non-null open, on every bar."""
    w = session_window(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return bars.withColumn("open_price", F.first("open", ignorenulls=True).over(w))


def with_move_from_open(bars: DataFrame) -> DataFrame:
    """``move_from_open = |close / open_price - 1|``; NULL without an open."""
    return bars.withColumn("move_from_open", F.abs(F.try_divide(F.col("close"), F.col("open_price")) - 1.0))


def with_log_return(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``ret``: log close minus the log close of the series' previous bar, across sessions.

    Within a session it is a lag over the session window.  A session's first
    bar takes the last log close of the previous session present, from a
    daily-grain lag joined back on the session key.
    """
    lc = positive_log(F.col("close"))
    with_lc = bars.withColumn("_lc", lc)
    sessions = (
        with_lc.groupBy(*keys, "date")
        .agg(F.max_by("_lc", "timestamp").alias("_last_lc"))
        .withColumn("_prev_lc", F.lag("_last_lc").over(Window.partitionBy(*keys).orderBy("date")))
        .select(*keys, "date", "_prev_lc")
    )
    prev_in_session = F.lag("_lc").over(session_window(keys))
    first_in_session = F.row_number().over(session_window(keys)) == 1
    return (
        with_lc.join(sessions, [*keys, "date"], "left")
        .withColumn("ret", F.col("_lc") - F.when(first_in_session, F.col("_prev_lc")).otherwise(prev_in_session))
        .drop("_lc", "_prev_lc")
    )


def intraday_features(bars: DataFrame, keys: Sequence[str] = SERIES, tz: str | None = None,
                      dated: bool = False) -> DataFrame:
    """Clean bars plus ``date``, ``time``, ``minute``, ``ret``, ``open_price``, ``move_from_open``.

    ``dated`` says the bars already carry their UTC ``date`` (as
    :func:`tidemark.sources.bars.standardize_bars` can keep it), which lets
    the session windows reuse the cleaning step's partitioning."""
    df = with_session_calendar(bars, tz, dated)
    df = with_log_return(df, keys)
    df = with_bar_ordinal(df, keys)
    df = with_session_open(df, keys)
    return with_move_from_open(df)


def session_dates(features: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per session: ``n_bars`` and ``session_no`` (1-based by date)."""
    return (
        features.groupBy(*keys, "date")
        .agg(F.count(F.lit(1)).alias("n_bars"))
        .withColumn("session_no", F.row_number().over(Window.partitionBy(*keys).orderBy("date")))
    )


def session_opens(features: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per session with its ``open_price``."""
    return features.groupBy(*keys, "date").agg(F.first("open_price").alias("open_price"))


