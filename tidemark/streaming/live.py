"""Live trading from bar polls, as Structured Streaming queries.

A live poller fetches, once a minute per symbol, all of the day's bars so
far; bars arrive late and are revised between polls.  Three queries build on
that feed:

* **session bars** - a stateful aggregation keyed by ``(symbol, timestamp)``
  keeps the newest polled version of each bar of the day (from 13:30 UTC on)
  and when it was first seen.  Spark's state store and checkpoint make the
  result independent of how polls are grouped into micro-batches.
* **targets** - each micro-batch stores the updated bars, then re-runs the
  strategy for the touched symbols over stored history plus the live bars,
  with the train/test split and target volatility frozen on the history,
  and appends the latest target per symbol to a targets table.
* **order intents** - every poll's target (the strategy as of that poll) is
  appended to a per-poll targets table; a second stream keeps the shares held
  per symbol in checkpointed state and emits an intent when the rounded target
  changes.  No order is ever submitted.

Sink tables are appended with the micro-batch id; a replayed batch writes the
same rows again and readers collapse exact repeats, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schema
from tidemark.functions.columns import clock_time, positive_log, session_date
from tidemark.operators import features as feat
from tidemark.operators import pnl
from tidemark.operators import regime as reg
from tidemark.params import DEFAULT_PARAMS, StrategyParams
from tidemark.sources.bars import clean_values

SESSION_START = "13:30:00"
LIVE_PARAMS = DEFAULT_PARAMS.with_(cost_bps=1.0)
BAR_VALUES = schema.BAR_COLUMNS[2:]

SESSION_BARS_COLUMNS = [*schema.BAR_COLUMNS, "polled_at", "first_seen_at"]

STORED_BARS = T.StructType(
    [*schema.BARS.fields, T.StructField("polled_at", T.TimestampType()),
     T.StructField("first_seen_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
     T.StructField("day", T.DateType())]
)
POLL_TARGETS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("position_ext", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

INTENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("target_position", T.DoubleType()),
        T.StructField("target_shares", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("qty", T.LongType()),
    ]
)
_TARGET_BAR = T.StructType(
    [T.StructField("timestamp", T.TimestampType()), T.StructField("date", T.DateType()),
     T.StructField("position_ext", T.DoubleType())]
)
TARGETS = T.StructType(
    [T.StructField("symbol", T.StringType()), *_TARGET_BAR.fields, T.StructField("batch_id", T.LongType())]
)
DAY_CONTEXT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("_prev_lc", T.DoubleType()),
        T.StructField("_fb", _TARGET_BAR),
        T.StructField("k_adaptive", T.DoubleType()),
        T.StructField("pos_size", T.DoubleType()),
        T.StructField("vol_zscore", T.DoubleType()),
        T.StructField("_in_session", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
NOISE_CONTEXT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("_sum", T.DoubleType()),
        T.StructField("_valid", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
HOLDING_STATE = T.StructType(
    [
        T.StructField("holding", T.LongType()),
        T.StructField("last_polled_at", T.TimestampType()),
        T.StructField("last_poll_id", T.LongType()),
    ]
)


# ----------------------------------------------------------------- feed


def read_poll_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Bar polls as a stream of Parquet files in ``folder`` (those matching the
    file-name glob ``pattern``, when given), with the declared schema."""
    reader = spark.readStream.schema(schema.POLLS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def relevant_polls(polls: DataFrame) -> DataFrame:
    """Poll rows whose bar is on the poll's UTC date and at or after 13:30 UTC."""
    ts = F.col("timestamp")
    return polls.where(
        (session_date(ts) == session_date(F.col("polled_at"))) & (clock_time(ts) >= F.lit(SESSION_START))
    )


def session_bars_state(polls: DataFrame) -> DataFrame:
    """Newest version of each ``(symbol, timestamp)`` and when it was first seen.
    Works on a batch or a stream; on a stream Spark keeps it as keyed state."""
    newest = F.max_by(F.struct(*[F.col(c) for c in BAR_VALUES], F.col("polled_at")), "polled_at")
    agg = relevant_polls(polls).groupBy("symbol", "timestamp").agg(
        newest.alias("_v"), F.min("polled_at").alias("first_seen_at")
    )
    return agg.select("symbol", "timestamp", *[F.col(f"_v.{c}").alias(c) for c in BAR_VALUES],
                      F.col("_v.polled_at").alias("polled_at"), "first_seen_at")


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Append a micro-batch's rows, tagged with its id (optionally partitioned)."""
    writer = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def append_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows to an existing table, unless an earlier attempt at the batch did."""
    if df.sparkSession.read.parquet(path).where(F.col("batch_id") == batch_id).isEmpty():
        append_batch(df, path, batch_id)


def latest_rows(df: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """Per key, the row with the greatest ``order`` (by default the batch; replayed repeats collapse)."""
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*(order or ("batch_id",))))
    return df.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


# ----------------------------------------------------------------- frozen strategy


def first_polled_days(live: DataFrame, at: str = "first_seen_at") -> DataFrame:
    """Per symbol, the UTC date of its first poll."""
    return live.groupBy("symbol").agg(F.min(session_date(F.col(at))).alias("first_day"))


def seeded_history(clean: DataFrame, first_days: DataFrame) -> DataFrame:
    """Stored clean bars of each polled symbol dated before its first polled
    day, cut at 13:30 UTC like the live feed, so that ordinals and opens line up."""
    ts = F.col("timestamp")
    return clean.join(first_days, "symbol").where(
        (session_date(ts) < F.col("first_day")) & (clock_time(ts) >= F.lit(SESSION_START))
    ).select(*schema.BAR_COLUMNS)


def live_clean(bars: DataFrame) -> DataFrame:
    """Live bar versions cleaned like stored bars; rows without a usable close dropped."""
    return clean_values(bars.select(*schema.BAR_COLUMNS)).where(F.col("close").isNotNull())


def frozen_run(history: DataFrame, live: DataFrame, first_days: DataFrame,
               params: StrategyParams = LIVE_PARAMS, materialize: bool = False):
    """Features, regime and strategy over history plus live bars, the split
    and target fitted on the history alone (live sessions are test).  With
    ``materialize`` the features are checkpointed once for the branches."""
    bars = history.unionByName(live_clean(live))
    features = feat.intraday_features(bars)
    if materialize:
        features = features.checkpoint(eager=True)
    regime = reg.daily_regime(features, params=params, eligible_before=first_days)
    strategy = pnl.strategy_bars(features, params=params, daily=regime)
    return features, regime, strategy


def latest_targets(history: DataFrame, live: DataFrame, first_days: DataFrame,
                   params: StrategyParams = LIVE_PARAMS) -> DataFrame:
    """Latest target per polled symbol: the position on the last surviving bar."""
    _, _, strategy = frozen_run(history, live, first_days, params)
    return pnl.latest_target(strategy)


# ----------------------------------------------------------------- per-poll targets


def _poll_index(versions: DataFrame) -> DataFrame:
    polls = versions.select("symbol", "day", "poll_id", "polled_at").distinct()
    return polls.withColumn(
        "idx", F.row_number().over(Window.partitionBy("symbol", "day").orderBy("polled_at", "poll_id"))
    )


def snapshots_from_versions(versions: DataFrame, evaluate: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Expand poll versions into the bars each poll knows.

    Returns ``(snapshots, polls)``: snapshot rows ``(symbol, day, snap,
    timestamp, bar values)`` with ``snap`` the poll's index within its symbol
    and day, and the evaluated polls ``(symbol, day, poll_id, polled_at, snap)``.
    A version is valid from its poll to the key's next appearance, so the
    expansion is an explode over poll indexes, not a range join."""
    v = versions.withColumn("day", session_date(F.col("polled_at")))
    polls = _poll_index(v)
    last_idx = polls.groupBy("symbol", "day").agg(F.max("idx").alias("_last"))
    v = v.join(polls, ["symbol", "day", "poll_id", "polled_at"]).join(last_idx, ["symbol", "day"])
    key_w = Window.partitionBy("symbol", "day", "timestamp").orderBy("idx")
    v = v.withColumn("_until", F.coalesce(F.lead("idx").over(key_w) - 1, F.col("_last")))
    snap = v.select(
        "symbol", "day", "timestamp", *BAR_VALUES, F.explode(F.sequence("idx", "_until")).alias("snap")
    )
    targets = polls
    if evaluate is not None:
        targets = polls.join(evaluate.select("symbol", "poll_id"), ["symbol", "poll_id"], "left_semi")
    targets = targets.withColumnRenamed("idx", "snap")
    snap = snap.join(targets.select("symbol", "day", "snap"), ["symbol", "day", "snap"], "left_semi")
    return snap, targets


def day_contexts(history: DataFrame, live: DataFrame, first_days: DataFrame, days: DataFrame,
                 params: StrategyParams = LIVE_PARAMS) -> tuple[DataFrame, DataFrame]:
    """What a live day D takes from the sessions before it, per ``(symbol, day)``.

    From one *base* run over history plus the live bars known (split and
    target frozen on the history): the previous session's last log close, D's
    regime (which depends only on earlier sessions), the latest surviving bar
    before D (the target while D has none), and per bar ordinal the sum of the
    last ``noise_window - 1`` moves before D and whether all are present.
    Returns ``(day_context, noise_context)``; both are small and can be kept
    for the rest of the day."""
    nw = int(params.noise_window)
    base_features, base_regime, base_strategy = frozen_run(history, live, first_days, params, materialize=True)
    closes = base_features.groupBy("symbol", "date").agg(
        F.max_by(positive_log(F.col("close")), "timestamp").alias("_prev_lc")
    )
    prev_close = _before_each_day(closes, days, ["_prev_lc"])
    last_bars = base_strategy.groupBy("symbol", "date").agg(
        F.max_by(F.struct("timestamp", "date", "position_ext"), "timestamp").alias("_fb")
    )
    fallback = _before_each_day(last_bars, days, ["_fb"])
    regime = base_regime.select(
        "symbol", F.col("date").alias("day"), "k_adaptive", "pos_size", "vol_zscore", F.lit(True).alias("_in_session")
    )
    day_ctx = (
        days.select("symbol", "day").join(prev_close, ["symbol", "day"], "left")
        .join(fallback, ["symbol", "day"], "left").join(regime, ["symbol", "day"], "left")
    )
    if nw > 1:
        max_minute = base_features.groupBy("symbol").agg(F.max("minute").alias("_m")).join(
            days.select("symbol", "day"), "symbol"
        )
        noise_ctx = _noise_context(base_features, max_minute, nw)
    else:
        noise_ctx = days.select("symbol", "day").withColumns(
            {"minute": F.lit(None).cast("int"), "_sum": F.lit(0.0), "_valid": F.lit(True)}
        ).where(F.lit(False))
    return day_ctx, noise_ctx


def evaluate_snapshots(snap: DataFrame, day_ctx: DataFrame, noise_ctx: DataFrame,
                       params: StrategyParams = LIVE_PARAMS) -> DataFrame:
    """The latest target of every snapshot of a live day, given the day's context.

    Each snapshot (the bars of ``(symbol, day, snap)``) is run through the
    session features, noise average, warm-up filter, signals and position on
    its own; when none of its bars survives, the latest surviving bar before
    the day stands.  Returns ``(symbol, day, snap, _t)`` with ``_t`` the
    ``(timestamp, date, position_ext)`` of the target bar."""
    nw = int(params.noise_window)
    keys = snap.select("symbol", "day", "snap").distinct()
    snap = clean_values(snap).where(F.col("close").isNotNull())
    sw = Window.partitionBy("symbol", "day", "snap").orderBy("timestamp")
    s = snap.join(day_ctx, ["symbol", "day"], "left").withColumns(
        {
            "minute": F.row_number().over(sw),
            "time": clock_time(F.col("timestamp")),
            "open_price": F.first("open", ignorenulls=True).over(
                sw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "_lc": positive_log(F.col("close")),
        }
    )
    s = s.withColumn(
        "ret", F.col("_lc") - F.when(F.col("minute") == 1, F.col("_prev_lc")).otherwise(F.lag("_lc").over(sw))
    ).withColumn("move_from_open", F.abs(F.try_divide(F.col("close"), F.col("open_price")) - 1.0))
    if nw > 1:
        s = s.join(noise_ctx, ["symbol", "day", "minute"], "left")
        avg = F.when(F.col("_valid") & F.col("move_from_open").isNotNull(),
                     (F.col("_sum") + F.col("move_from_open")) / F.lit(float(nw)))
    else:
        avg = F.col("move_from_open")
    s = s.withColumn("avg_move_ext", avg)
    width = F.col("k_adaptive") * F.col("avg_move_ext")
    s = s.where(F.col("avg_move_ext").isNotNull() & F.col("k_adaptive").isNotNull()).withColumns(
        {"upper_ext": F.col("open_price") * (1 + width), "lower_ext": F.col("open_price") * (1 - width)}
    )
    inside = F.col("time").between(F.lit(params.entry_start), F.lit(params.entry_end))
    raw = F.when(inside, F.when(F.col("close") > F.col("upper_ext"), F.lit(1.0))
                 .when(F.col("close") < F.col("lower_ext"), F.lit(-1.0)))
    upto = sw.rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("raw_signal", raw).withColumn(
        "held", F.coalesce(F.first("raw_signal", ignorenulls=True).over(upto), F.lit(0.0))
    )
    t = F.col("time")
    flat = t >= F.lit(params.flatten_time) if params.stay_flat_after_close else t == F.lit(params.flatten_time)
    s = s.withColumn("position_ext", F.when(flat, F.lit(0.0)).otherwise(F.col("held")) * F.col("pos_size"))
    in_day = s.withColumn("date", F.col("day")).groupBy("symbol", "day", "snap").agg(
        F.max_by(F.struct("timestamp", "date", "position_ext"), "timestamp").alias("_in")
    )
    return (
        keys.join(in_day, ["symbol", "day", "snap"], "left")
        .join(day_ctx.select("symbol", "day", "_fb"), ["symbol", "day"], "left")
        .select("symbol", "day", "snap", F.coalesce("_in", "_fb").alias("_t"))
    )


def poll_targets(history: DataFrame, versions: DataFrame, first_days: DataFrame,
                 evaluate: DataFrame | None = None, params: StrategyParams = LIVE_PARAMS,
                 contexts: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The strategy's latest target as of every poll, as the live loop would see it.

    ``versions`` are relevant poll rows (see :func:`relevant_polls`) up to the
    last poll to evaluate; ``evaluate`` (``symbol``, ``poll_id``) limits which
    polls are evaluated (all when None).  For a poll P on day D the bars are the
    history, the final bars of earlier polled days, and the newest version of
    each of D's bars seen at or before P.

    Sessions before D do not depend on P, so they enter once, through
    :func:`day_contexts` (pass ``contexts`` to reuse ones already built); what
    P changes is day D alone, evaluated per snapshot.  Polls whose snapshot
    and history give no surviving bar have no target: their last columns are NULL.
    """
    snap, polls = snapshots_from_versions(versions, evaluate)
    if contexts is None:
        days = polls.select("symbol", "day").distinct()
        contexts = day_contexts(history, newest_versions(versions), first_days, days, params)
    targets = evaluate_snapshots(snap, *contexts, params)
    out = polls.join(targets, ["symbol", "day", "snap"], "left")
    return out.select("symbol", "poll_id", "polled_at", "day", "_t.timestamp", "_t.date", "_t.position_ext")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Each polled bar as the last poll that returned it saw it; of polls at one time the one
    with the higher id is later."""
    rows = versions.select(*schema.BAR_COLUMNS, "polled_at", "poll_id")
    return latest_rows(rows, ["symbol", "timestamp"], "polled_at", "poll_id").select(*schema.BAR_COLUMNS)


def _before_each_day(daily: DataFrame, days: DataFrame, cols: list[str]) -> DataFrame:
    """For each ``(symbol, day)`` of ``days``, the ``cols`` of the latest row of
    ``daily`` dated strictly before it (marker rows, ordered before real rows
    of the same date, pick up the last real value)."""
    real = daily.select("symbol", "date", *cols, F.lit(0).alias("_marker"))
    marks = days.select("symbol", F.col("day").alias("date"), *[F.lit(None).alias(c) for c in cols],
                        F.lit(1).alias("_marker"))
    w = Window.partitionBy("symbol").orderBy("date", F.col("_marker").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    both = real.unionByName(marks, allowMissingColumns=True)
    picked = both.select(
        "symbol", "date", "_marker", *[F.last(F.col(c), ignorenulls=True).over(w).alias(c) for c in cols]
    )
    return picked.where(F.col("_marker") == 1).select("symbol", F.col("date").alias("day"), *cols)


def _noise_context(base_features: DataFrame, max_minute: DataFrame, nw: int) -> DataFrame:
    """Per ``(symbol, day, minute)``: the sum of the last ``nw - 1`` moves at that
    ordinal before the day and whether they are all present."""
    slot_w = Window.partitionBy("symbol", "minute").orderBy("date")
    frame = slot_w.rowsBetween(-(nw - 2), 0)
    real = base_features.select("symbol", "minute", "date", "move_from_open").withColumns(
        {
            "_sum": F.sum("move_from_open").over(frame),
            "_valid": F.count("move_from_open").over(frame) == (nw - 1),
        }
    ).select("symbol", "minute", "date", F.struct("_sum", "_valid").alias("_c"), F.lit(0).alias("_marker"))
    marks = max_minute.select(
        "symbol", F.col("day").alias("date"), F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("minute")
    ).select("symbol", "minute", "date", F.lit(None).cast(real.schema["_c"].dataType).alias("_c"),
             F.lit(1).alias("_marker"))
    w = Window.partitionBy("symbol", "minute").orderBy("date", F.col("_marker").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    picked = real.unionByName(marks).withColumn("_prev", F.last("_c", ignorenulls=True).over(w))
    return picked.where(F.col("_marker") == 1).select(
        "symbol", F.col("date").alias("day"), "minute",
        F.col("_prev._sum").alias("_sum"), F.coalesce(F.col("_prev._valid"), F.lit(False)).alias("_valid"),
    )


def intents_from_targets(targets: DataFrame) -> DataFrame:
    """Order intents from per-poll targets, polls taken in time order per symbol."""
    out = pnl.order_intents(targets.withColumnRenamed("position_ext", "target_position"), ["symbol"],
                            order="polled_at", target="target_position", session="day")
    return out.select("symbol", "poll_id", "polled_at", "target_position", "target_shares", "side", "qty")
