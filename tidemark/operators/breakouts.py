"""What a session would have earned under any band multiplier, from one pass over its bars.

A bar leaves the bands of every multiplier below a certain one: its move from the
open over the width that a multiplier of 1 gives.  The first touch under a
multiplier is therefore the first bar that beats it, and such a bar also beats all
bars before it.  So it is enough to keep a session's record bars, a handful as a
rule, each with what a position taken there goes through until the session ends.
Any number of multipliers is then looked up in one row per session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import full_window_mean, so_far
from tidemark.operators.features import SERIES, session_window
from tidemark.operators.signals import slot_window
from tidemark.params import DEFAULT_PARAMS


def breaking_multiplier(noise: Column, params=DEFAULT_PARAMS) -> Column:
    """The base multiplier up to which a bar's close is outside its bands."""
    width = F.exp(F.lit(params.lam) * F.col("vol_zscore")) * noise
    return F.when(width > 0, F.col("move_from_open") / width).when(F.col("move_from_open") > 0, F.lit(float("inf")))


def session_records(features: DataFrame, daily: DataFrame, noise_windows: Sequence[int],
                    keys: Sequence[str] = SERIES, params=DEFAULT_PARAMS) -> DataFrame:
    """One row per session with a column ``path_<n>`` for each noise window of ``n`` sessions.

    It holds the number of surviving bars, totals over them, and the ``records``.
    ``daily`` gives each session's ``vol_zscore``.  A position is flat on the bars of
    ``flatten_time``; a delayed execution isn't supported."""
    noise = {n: full_window_mean(F.col("move_from_open"), slot_window(keys), n) for n in noise_windows}
    bars = features.withColumns({f"avg_{n}": mean for n, mean in noise.items()})
    bars = bars.join(daily.select(*keys, "date", "vol_zscore"), [*keys, "date"], "left")

    w = session_window(keys)
    upto, before = so_far(w), w.rowsBetween(Window.unboundedPreceding, -1)
    time = F.col("time")
    inside = time.between(F.lit(params.entry_start), F.lit(params.entry_end))
    late = time >= F.lit(params.flatten_time) if params.stay_flat_after_close else time == F.lit(params.flatten_time)
    flat, paid = late.cast("int"), F.col("ret").isNotNull()

    stage = {}
    for n in noise_windows:
        survives = F.col(f"avg_{n}").isNotNull() & F.col("vol_zscore").isNotNull()
        stage[f"in_{n}"] = survives
        stage[f"at_{n}"] = F.when(survives & inside, breaking_multiplier(F.col(f"avg_{n}"), params))
        # Turnover of one unit held over this bar and the surviving one before it.
        was_flat = F.last(F.when(survives, flat), ignorenulls=True).over(before)
        stage[f"switch_{n}"] = F.when(survives, F.coalesce(F.abs(flat - was_flat), F.lit(0)))
        stage[f"ret_{n}"] = F.when(survives & (flat == 0), F.col("ret"))
    bars = bars.withColumns(stage)

    records = {}
    for n in noise_windows:
        at, switch = F.col(f"at_{n}"), F.col(f"switch_{n}")
        record = F.struct(
            at.alias("at"),
            F.signum(F.col("close") - F.col("open_price")).alias("side"),
            F.coalesce(F.sum(f"ret_{n}").over(before), F.lit(0.0)).alias("ret_before"),
            (F.lit(1) - flat).alias("bought"),
            F.when(paid, F.lit(1) - flat).otherwise(0).alias("bought_paid"),
            F.sum(switch).over(upto).alias("switched"),
            F.coalesce(F.sum(F.when(paid, switch)).over(upto), F.lit(0)).alias("switched_paid"),
        )
        records[f"record_{n}"] = F.when(at > F.coalesce(F.max(at).over(before), F.lit(0.0)), record)
    bars = bars.withColumns(records)

    paths = []
    for n in noise_windows:
        switch = F.col(f"switch_{n}")
        path = F.struct(
            F.count_if(f"in_{n}").alias("n_bars"),
            F.coalesce(F.sum(f"ret_{n}"), F.lit(0.0)).alias("ret"),
            F.coalesce(F.sum(switch), F.lit(0)).alias("switched"),
            F.coalesce(F.sum(F.when(paid, switch)), F.lit(0)).alias("switched_paid"),
            F.sort_array(F.collect_list(f"record_{n}")).alias("records"),
        )
        paths.append(path.alias(f"path_{n}"))
    return bars.groupBy(*keys, "date").agg(*paths)


def unit_result(path: Column, k_base: Column) -> Column:
    """What one unit of position does in a session under a multiplier: ``entered``, its gross
    return ``ret``, its ``turnover`` and the part of it that is ``charged``.

    NULL for a session without surviving bars; zeros where no bar leaves the bands."""
    entry = F.get(F.filter(path["records"], lambda record: record["at"] > k_base), F.lit(0))
    entered = entry.isNotNull()
    return F.when(
        path["n_bars"] > 0,
        F.struct(
            entered.alias("entered"),
            F.when(entered, entry["side"] * (path["ret"] - entry["ret_before"])).otherwise(0.0).alias("ret"),
            F.when(entered, entry["bought"] + path["switched"] - entry["switched"]).otherwise(0).alias("turnover"),
            F.when(entered, entry["bought_paid"] + path["switched_paid"] - entry["switched_paid"])
            .otherwise(0).alias("charged"),
        ),
    )


def unit_pnl(result: Column, cost_rate: float) -> Column:
    """Net return of one unit; a session's P&L is this times its position size."""
    return result["ret"] - result["charged"] * F.lit(cost_rate)
