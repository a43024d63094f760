"""Streaming jobs over a data folder's bar polls.

Each job runs its streaming queries with ``availableNow`` (consume what is
there, then stop), under a fresh folder below the shared folder, and returns
the final state read back from the sink tables.  In production the same
queries run with a processing-time trigger (one poll a minute) and restart
from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from pyspark import cloudpickle

from tidemark import schema
from tidemark.functions.columns import session_date
from tidemark.params import StrategyParams
from tidemark.plans.tables import clean_bars
from tidemark.session import new_output_dir
from tidemark.streaming import holding, live

# The state function runs in Python workers; shipping its module by value
# means executors need no copy of the package.
cloudpickle.register_pickle_by_value(holding)


def _ensure_table(spark: SparkSession, path: str, schema, partition_by: str | None = None) -> None:
    """Make sure a table exists (an empty append keeps it readable before any batch;
    a partitioned one needs its schema to be read)."""
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def poll_source(data_dir: str) -> tuple[str, str | None]:
    """Where a data folder's poll table is, as a source for the streams below.

    A table is one Parquet file or a folder of part files.  A file stream takes a
    single file only by a pattern, and the braces make one that fits just this name."""
    return f"{data_dir.rstrip('/')}/{{bar_polls.parquet}}", None


def run_session_bars(spark: SparkSession, polls: tuple[str, str | None], out: str, files_per_trigger: int | None = 1,
                     on_batch=None, trigger: dict | None = None) -> None:
    """Stream polls into the keyed session-bars store at ``out``.  ``on_batch``
    (micro-batch rows, batch id) runs after each batch is stored.  A micro-batch takes
    ``files_per_trigger`` files, or all that are there when it is None.

    By default the stream takes what is there and ends.  With a ``trigger`` such as
    ``{"processingTime": "60 seconds"}`` it goes on polling at that interval until the
    query is stopped, as in live trading."""
    store = f"{out}/session_bars"
    _ensure_table(spark, store, live.STORED_BARS, partition_by="day")
    stream = live.read_poll_stream(spark, *polls, files_per_trigger=files_per_trigger)
    state = live.session_bars_state(stream)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        dated = df.withColumn("day", session_date(F.col("timestamp")))
        live.append_batch(dated, store, batch_id, partition_by="day")
        if on_batch is not None:
            on_batch(dated, batch_id)

    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint_bars")
        .foreachBatch(per_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def read_session_bars(spark: SparkSession, out: str, upto_batch: int | None = None,
                      days: DataFrame | None = None) -> DataFrame:
    """The stored session bars (newest state per key) as of a batch, optionally
    only for some ``(symbol, day)`` pairs; the store is partitioned by day, so
    a batch reads only the days it needs."""
    rows = spark.read.schema(live.STORED_BARS).parquet(f"{out}/session_bars")
    if upto_batch is not None:
        rows = rows.where(F.col("batch_id") <= upto_batch)
    if days is not None:
        rows = rows.join(days, ["symbol", "day"], "left_semi")
    return live.latest_rows(rows.drop("day"), ["symbol", "timestamp"]).select(*live.SESSION_BARS_COLUMNS)


def stream_session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each bar of the day from 13:30 UTC on, from the poll stream."""
    out = new_output_dir(spark, "session_bars")
    run_session_bars(spark, poll_source(data_dir), out, files_per_trigger=None)
    return read_session_bars(spark, out)


class DayContexts:
    """Per-(symbol, day) contexts of live days, built once and kept in tables.

    A live day's context depends only on the sessions before it, so it is
    computed when the day's first usable bar is seen and read back afterwards:
    each micro-batch then evaluates only the polled day's bars.  Bars that arrive
    late for an earlier day have the contexts of the days after it built again."""

    def __init__(self, spark: SparkSession, out: str, clean: DataFrame, params=live.LIVE_PARAMS):
        self.spark, self.clean, self.params = spark, clean, params
        self.day_path, self.noise_path = f"{out}/context_day", f"{out}/context_noise"
        _ensure_table(spark, self.day_path, live.DAY_CONTEXT)
        _ensure_table(spark, self.noise_path, live.NOISE_CONTEXT)

    def for_days(self, days: DataFrame, live_bars: DataFrame, first_days: DataFrame, stored: DataFrame, batch_id: int):
        """Contexts of ``days`` (``symbol``, ``day``), building the missing ones from
        the stored history and the live bars known now.  ``stored`` are the
        rows that batches up to now brought."""
        contexts = live.latest_rows(self.spark.read.parquet(self.day_path), ["symbol", "day"])
        changes = stored.groupBy("symbol", "day").agg(F.max("batch_id").alias("batch_id"))
        c, changed = contexts.where("_in_session").alias("c"), changes.alias("changed")
        outdated = (
            (F.col("c.symbol") == F.col("changed.symbol")) & (F.col("changed.day") < F.col("c.day"))
            & (F.col("changed.batch_id") > F.col("c.batch_id"))
        )
        known = c.join(changed, outdated, "left_anti")
        missing = days.join(known, ["symbol", "day"], "left_anti")
        if not missing.isEmpty():
            history = live.seeded_history(self.clean, first_days)
            day_ctx, noise_ctx = live.day_contexts(history, live_bars, first_days, missing, self.params)
            live.append_batch(day_ctx, self.day_path, batch_id)
            live.append_batch(noise_ctx, self.noise_path, batch_id)
        keys = ["symbol", "day"]
        day_ctx = live.latest_rows(
            self.spark.read.parquet(self.day_path).join(days, keys, "left_semi"), keys
        ).drop("batch_id")
        noise_ctx = live.latest_rows(
            self.spark.read.parquet(self.noise_path).join(days, keys, "left_semi"), [*keys, "minute"]
        ).drop("batch_id")
        return day_ctx, noise_ctx


def run_live_targets(spark: SparkSession, polls: tuple[str, str | None], clean: DataFrame, out: str,
                     files_per_trigger: int | None = 1, params: StrategyParams = live.LIVE_PARAMS,
                     trigger: dict | None = None) -> None:
    """Stream polls; after storing each batch's bars, evaluate the touched symbols'
    latest live day over its cached context and append their latest targets.

    ``trigger`` is as for :func:`run_session_bars`."""
    targets = f"{out}/targets"
    _ensure_table(spark, targets, live.TARGETS)
    contexts = DayContexts(spark, out, clean, params)

    def evaluate(df: DataFrame, batch_id: int) -> None:
        # The latest live day of each touched symbol, which a late file doesn't change.
        stored = spark.read.schema(live.STORED_BARS).parquet(f"{out}/session_bars")
        stored = stored.where(F.col("batch_id") <= batch_id)
        stored = stored.join(df.select("symbol").distinct(), "symbol", "left_semi")
        latest = stored.groupBy("symbol").agg(F.max("day").alias("day"))
        day_bars = read_session_bars(spark, out, batch_id, latest).withColumn(
            "day", session_date(F.col("timestamp"))
        )
        # Every live bar of the touched symbols, needed only to build a new day's context.
        all_bars = read_session_bars(spark, out, batch_id).join(latest.select("symbol"), "symbol", "left_semi")
        first = live.first_polled_days(all_bars)
        ctx = contexts.for_days(latest, all_bars.select(*schema.BAR_COLUMNS), first, stored, batch_id)
        snap = day_bars.withColumn("snap", F.lit(batch_id))
        snap = snap.select("symbol", "day", "snap", *schema.BAR_COLUMNS[1:])
        result = live.evaluate_snapshots(snap, *ctx, params)
        live.append_once(
            result.where(F.col("_t").isNotNull()).select("symbol", "_t.timestamp", "_t.date", "_t.position_ext"),
            targets, batch_id,
        )

    run_session_bars(spark, polls, out, files_per_trigger, on_batch=evaluate, trigger=trigger)


def live_target_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest target position per polled symbol, from the poll stream seeded with history."""
    out = new_output_dir(spark, "live_targets")
    run_live_targets(spark, poll_source(data_dir), clean_bars(spark, data_dir), out, files_per_trigger=None)
    rows = spark.read.parquet(f"{out}/targets")
    return live.latest_rows(rows, ["symbol"]).select("symbol", "timestamp", "date", "position_ext")


def run_poll_targets(spark: SparkSession, polls: tuple[str, str | None], clean: DataFrame, out: str,
                     files_per_trigger: int | None = 1, params: StrategyParams = live.LIVE_PARAMS,
                     trigger: dict | None = None) -> None:
    """Stream polls into a version log (partitioned by poll day) and append
    every poll's target, each evaluated over its day's cached context.

    ``trigger`` is as for :func:`run_session_bars`."""
    log_path, targets = f"{out}/poll_log", f"{out}/poll_targets"
    _ensure_table(spark, targets, live.POLL_TARGETS)
    contexts = DayContexts(spark, out, clean, params)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        rel = live.relevant_polls(df).withColumn("day", session_date(F.col("polled_at")))
        live.append_batch(rel, log_path, batch_id, partition_by="day")
        days = rel.select("symbol", "day").distinct()
        log = (
            spark.read.parquet(log_path).join(days, ["symbol", "day"], "left_semi")
            .where(F.col("batch_id") <= batch_id).drop("batch_id", "day").distinct()
        )
        evaluate = rel.select("symbol", "poll_id").distinct()
        # Every live day of the touched symbols so far: a new day's context
        # needs the final bars of the earlier polled days too.
        touched_log = (
            spark.read.parquet(log_path).join(days.select("symbol").distinct(), "symbol", "left_semi")
            .where(F.col("batch_id") <= batch_id)
        )
        first = live.first_polled_days(touched_log, at="polled_at")
        ctx = contexts.for_days(days, live.newest_versions(touched_log), first, touched_log, batch_id)
        result = live.poll_targets(None, log, first, evaluate, params, ctx)
        live.append_once(result.where(F.col("timestamp").isNotNull()), targets, batch_id)

    stream = live.read_poll_stream(spark, *polls, files_per_trigger=files_per_trigger)
    query = (
        stream.writeStream.option("checkpointLocation", f"{out}/checkpoint_polls")
        .foreachBatch(per_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def run_intents(spark: SparkSession, out: str) -> None:
    """Second stream: per-poll targets to order intents, holding kept as state."""
    targets = spark.readStream.schema(live.POLL_TARGETS).parquet(f"{out}/poll_targets")
    intents = targets.groupBy("symbol").applyInPandasWithState(
        holding.hold_shares, live.INTENTS, live.HOLDING_STATE, "append", GroupStateTimeout.NoTimeout
    )
    query = (
        intents.writeStream.format("parquet")
        .option("path", f"{out}/intents")
        .option("checkpointLocation", f"{out}/checkpoint_intents")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def live_order_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order intents of the live loop: each poll's target, rounded to shares,
    against the shares held."""
    out = new_output_dir(spark, "live_intents")
    run_poll_targets(spark, poll_source(data_dir), clean_bars(spark, data_dir), out, files_per_trigger=None)
    run_intents(spark, out)
    return spark.read.schema(live.INTENTS).parquet(f"{out}/intents")
