"""What is wrong with the bars a vendor delivered, session by session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schema
from tidemark.functions.columns import minute_of_day, not_nan, session_date
from tidemark.operators.features import SERIES, session_window
from tidemark.sources.bars import VERSION_RANK, clean_values

EXCHANGE_ZONE = "America/New_York"
# The regular session, 09:30 to 15:59 exchange time, in minutes of the day.
FIRST_MINUTE, LAST_MINUTE = 570, 959


def audit_bars(raw: DataFrame) -> DataFrame:
    """One row per symbol and UTC date of raw bars, also where no bar is usable.

    Counts rows, exact repeats, timestamps with conflicting versions, clean bars,
    timestamps without one and clean bars without an open; then how much of the
    regular session is covered, its longest gap, and the largest log move between
    neighbouring clean bars.  The clean bar of a timestamp is the one that
    :func:`tidemark.sources.bars.standardize_bars` picks.

    Bars are shuffled once, by session; all steps after that stay within it."""
    values = schema.BAR_COLUMNS[2:]
    session = [*SERIES, "date"]
    rows = raw.select(*SERIES, "timestamp", *[not_nan(F.col(c)).alias(c) for c in values])
    rows = rows.withColumn("date", session_date(F.col("timestamp"))).repartition(*session)
    versions = rows.groupBy(*session, "timestamp", *values).agg(F.count(F.lit(1)).alias("copies"))
    usable = F.when(F.col("close").isNotNull(), F.struct(*VERSION_RANK))
    stamps = clean_values(versions).groupBy(*session, "timestamp").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("open", "close"), usable).alias("bar"),
    )

    minute = minute_of_day(F.col("timestamp"), EXCHANGE_ZONE)
    regular = F.col("bar").isNotNull() & minute.between(FIRST_MINUTE, LAST_MINUTE)
    stamps = stamps.withColumn("minute", F.when(regular, minute)).withColumn("close", F.col("bar.close"))
    earlier = session_window(SERIES).rowsBetween(Window.unboundedPreceding, -1)
    last_minute = F.coalesce(F.last("minute", ignorenulls=True).over(earlier), F.lit(FIRST_MINUTE - 1))
    stamps = stamps.withColumns(
        {
            "gap": F.col("minute") - last_minute - 1,
            "move": F.abs(F.log(F.col("close") / F.last("close", ignorenulls=True).over(earlier))),
        }
    )
    final_gap = LAST_MINUTE - F.coalesce(F.max("minute"), F.lit(FIRST_MINUTE - 1))
    return stamps.groupBy(*session).agg(
        F.sum("rows").alias("n_rows"),
        (F.sum("rows") - F.sum("versions")).alias("n_repeats"),
        F.count_if(F.col("versions") > 1).alias("n_conflicts"),
        F.count("bar").alias("n_bars"),
        F.count_if(F.col("bar").isNull()).alias("n_unusable"),
        F.count_if(F.col("bar").isNotNull() & F.col("bar.open").isNull()).alias("n_missing_open"),
        F.count_distinct("minute").alias("regular_minutes"),
        F.greatest(F.max("gap"), final_gap).cast("bigint").alias("longest_gap"),
        F.max("move").alias("largest_move"),
    )
