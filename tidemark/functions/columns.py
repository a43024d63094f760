"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Clock arithmetic works on epoch seconds, which makes the
result independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _local_seconds(ts: Column, tz: str | None) -> Column:
    """Epoch seconds of ``ts`` read on the wall clock of ``tz`` (UTC when None)."""
    shifted = ts if tz is None else F.from_utc_timestamp(ts, tz)
    return F.unix_seconds(shifted)


def session_date(ts: Column, tz: str | None = None) -> Column:
    """Calendar date of an instant in UTC (or in ``tz``)."""
    secs = _local_seconds(ts, tz)
    days = F.floor((secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def clock_time(ts: Column, tz: str | None = None) -> Column:
    """Time of day of an instant as zero-padded 24-hour ``HH:MM:SS``."""
    sod = F.pmod(_local_seconds(ts, tz), F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(sod / 3600).cast("int"),
        F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )


def minute_of_day(ts: Column, tz: str | None = None) -> Column:
    """Whole minutes since midnight in UTC (or in ``tz``)."""
    return F.floor(F.pmod(_local_seconds(ts, tz), F.lit(SECONDS_PER_DAY)) / 60)


def usable_price(c: Column) -> Column:
    """NaN and non-positive prices read as NULL."""
    return F.when(~F.isnan(c) & (c > 0), c)


def not_nan(c: Column) -> Column:
    """NaN reads as NULL (Spark would otherwise order NaN above every number)."""
    return F.when(~F.isnan(c), c)


def positive_log(c: Column) -> Column:
    """Natural log of a positive value; NULL otherwise."""
    return F.when(c > 0, F.log(c))


def last_n(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), 0)


def so_far(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, 0)


def full_window_mean(value: Column, w: WindowSpec, n) -> Column:
    """Mean of ``value`` over this row and the ``n - 1`` before it.

    NULL unless the frame holds ``n`` rows that are all non-null, as a fixed-size
    rolling window does.  ``n`` is an int, or a ``(column, bound)`` pair when the
    length varies per row (see :func:`_full_window_array`).
    """
    if isinstance(n, int):
        frame = last_n(w, n)
        return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))
    vals, n_col = _full_window_array(value, w, n)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, s: acc + s["v"])
    return F.when(_complete(vals, n_col), total / n_col)


def full_window_stddev(value: Column, w: WindowSpec, n) -> Column:
    """Sample standard deviation over the same frame as :func:`full_window_mean`."""
    if isinstance(n, int):
        frame = last_n(w, n)
        return F.when(F.count(value).over(frame) == n, F.stddev_samp(value).over(frame))
    vals, n_col = _full_window_array(value, w, n)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, s: acc + s["v"]) / n_col
    # Bound as a lambda's variable, the mean is computed once and not for every value.
    ss = F.transform(
        F.array(mean), lambda m: F.aggregate(vals, F.lit(0.0), lambda acc, s: acc + (s["v"] - m) * (s["v"] - m))
    )[0]
    return F.when(_complete(vals, n_col) & (n_col > 1), F.sqrt(ss / (n_col - 1)))


def _full_window_array(value: Column, w: WindowSpec, n):
    """The last ``n`` values of a frame bounded by ``bound`` rows, nulls kept."""
    n_col, bound = n
    frame = last_n(w, bound)
    collected = F.collect_list(F.struct(value.alias("v"))).over(frame)
    n_int = n_col.cast("int")
    recent = F.when(F.size(collected) >= n_int, F.slice(collected, -n_int, n_int))
    return recent, n_col.cast("double")


def _complete(vals: Column, n_col: Column) -> Column:
    return vals.isNotNull() & (F.size(F.filter(vals, lambda s: s["v"].isNull())) == 0) & (n_col >= 1)
