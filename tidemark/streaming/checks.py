"""What the live loop would have done over recorded polls, and how the backtest compares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import clock_time, session_date
from tidemark.operators import features as feat
from tidemark.operators import pnl
from tidemark.operators import regime as reg
from tidemark.params import StrategyParams
from tidemark.plans.tables import clean_bars, read_table
from tidemark.streaming import live

FEEDS = ("bar_polls", "poll_history")


def recorded_targets(polls: DataFrame, clean: DataFrame, params: StrategyParams = live.LIVE_PARAMS) -> DataFrame:
    """The target after every recorded poll that had bars of its own day, from nothing that was
    polled later.  The target and its bar are NULL where no bar survives the warm-up."""
    first_days = live.first_polled_days(polls, at="polled_at")
    history = live.seeded_history(clean, first_days)
    return live.poll_targets(history, live.relevant_polls(polls), first_days, params=params)


def poll_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every poll's target position, for the current feed and for the recorded one."""
    clean = clean_bars(spark, data_dir)
    found = None
    for feed in FEEDS:
        rows = recorded_targets(read_table(spark, data_dir, feed), clean).select(
            F.lit(feed).alias("feed"), "symbol", "poll_id", "polled_at",
            F.col("timestamp").alias("bar_timestamp"), F.col("position_ext").alias("target_position"),
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def first_entries(rows: DataFrame, at: str, position: str, order: list[str], name: str) -> DataFrame:
    """Per symbol and date, when a position was first other than zero, and the position."""
    entry = F.min_by(F.struct(F.col(at).alias("at"), F.col(position).alias("position")), F.struct(*order))
    entries = rows.where(F.col(position) != 0).groupBy("symbol", "date").agg(entry.alias("_e"))
    return entries.select(
        "symbol", "date", F.col("_e.at").alias(f"{name}_entry_at"), F.col("_e.position").alias(f"{name}_position")
    )


def compare_entries(targets: DataFrame, strategy: DataFrame) -> DataFrame:
    """One row per symbol and polled day: the first entry live and in the backtest, and whether
    they agree.

    ``targets`` are rows of :func:`recorded_targets`, ``strategy`` is a strategy table.  A
    target that still stands on an earlier day's bar is no entry."""
    days = targets.groupBy("symbol", F.col("day").alias("date")).agg(F.count(F.lit(1)).alias("n_polls"))
    own = targets.where(F.col("date") == F.col("day"))
    entered_live = first_entries(own, "polled_at", "position_ext", ["polled_at", "poll_id"], "live")
    entered_back = first_entries(strategy, "timestamp", "position_ext", ["timestamp"], "backtest")
    rows = days.join(entered_live, ["symbol", "date"], "left").join(entered_back, ["symbol", "date"], "left")
    mine, other = F.col("live_position"), F.col("backtest_position")
    delay = F.unix_micros("live_entry_at") - F.unix_micros("backtest_entry_at")
    status = (
        F.when(mine.isNull() & other.isNull(), "flat")
        .when(other.isNull(), "live_only")
        .when(mine.isNull(), "backtest_only")
        .when(F.signum(mine) == F.signum(other), "agree")
        .otherwise("opposite")
    )
    return rows.withColumns({"delay_seconds": delay / F.lit(1e6), "status": status})


def live_backtest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the live loop entered on the days it polled as the backtest says, and how much later."""
    clean, params = clean_bars(spark, data_dir), live.LIVE_PARAMS
    polls = read_table(spark, data_dir, "poll_history")
    session = clean.where(clock_time(F.col("timestamp")) >= F.lit(live.SESSION_START))
    features = feat.intraday_features(session).checkpoint(eager=True)
    # The split and the target volatility are those that the live loop goes by.
    regime = reg.daily_regime(features, params=params, eligible_before=live.first_polled_days(polls, at="polled_at"))
    strategy = pnl.strategy_bars(features, params=params, daily=regime)
    return compare_entries(recorded_targets(polls, clean, params), strategy).select(
        "symbol", "date", "n_polls", "live_entry_at", "live_position",
        "backtest_entry_at", "backtest_position", "delay_seconds", "status",
    )
