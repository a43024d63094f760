"""Mixing the sources of a corpus to target shares of words.

Each source gets a number of words by weight.  Entropy balancing then finds, for
every source, the document rates that meet this number while staying as close as
possible to taking each document once: rates tilted exponentially in a feature of
the document, here the logarithm of its size, and held at the largest number of
times a document may repeat.  The one unknown of a source, its tilt, solves a
convex problem; Newton steps on sums over size classes find it, for all sources
at once.  The rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.work_tables import written

WORD = r"[^\x20\x09-\x0D]+"

# Size classes per doubling of the size, Newton steps, and how many documents of
# a size class are ranked together when copies are dealt out.
CLASSES_PER_DOUBLING = 16
NEWTON_STEPS = 40
RANKED_TOGETHER = 1000


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    The sources, by code point and null last, take the weights in turn.  Together
    they get ``share`` times all words, by weight; none gets over ``most`` times
    its own words, and what is above is shared among the others by weight.

    Sharing out repeatedly ends where every source gets its weight times one
    common level, or its limit.  Sources reach their limits in the order of limit
    by weight, so the level is found by looking at each source in that order as
    the first one that stays below its limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    so_far = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    turn = F.array(*map(F.lit, weights))
    leveled = (
        sources.withColumn("weight", F.element_at(turn, (F.row_number().over(order) - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("left", F.col("budget") - F.sum("limit").over(so_far) + F.col("limit"))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(so_far) + F.col("weight"))
        .withColumn("level", F.col("left") / F.col("open_weight"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
    )
    target = F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit")))
    return leveled.select("source", "source_size", target.cast("double").alias("target"))


def _tilt(classes: Column, target: Column, most: float) -> Column:
    """The tilt at which the rates of a source's size classes meet its target.

    A rate is ``exp(tilt * feature)``, ``most`` at the highest.  The words taken
    grow with the tilt, so each Newton step is kept inside the interval that is
    known to hold the solution, and replaced by its middle where it leaves it.
    """

    def step(state: Column, _: Column) -> Column:
        sums = F.aggregate(
            classes,
            F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")),
            lambda acc, c: _add(acc, c, _rate(state["tilt"], c["feature"], most), most),
        )
        return F.transform(F.array(sums), lambda s: _next(state, s, target))[0]

    start = F.struct(F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["tilt"]


def _rate(tilt: Column, feature: Column, most: float) -> Column:
    return F.least(F.exp(tilt * feature), F.lit(float(most)))


def _add(acc: Column, c: Column, rate: Column, most: float) -> Column:
    slope = F.when(rate < most, c["words"] * rate * c["feature"]).otherwise(0.0)
    return F.struct((acc["words"] + c["words"] * rate).alias("words"), (acc["slope"] + slope).alias("slope"))


def _next(state: Column, sums: Column, target: Column) -> Column:
    above = sums["words"] > target
    low = F.when(above, state["low"]).otherwise(state["tilt"])
    high = F.when(above, state["tilt"]).otherwise(state["high"])
    newton = state["tilt"] - (sums["words"] - target) / F.nullif(sums["slope"], F.lit(0.0))
    inside = (newton > low) & (newton < high)
    return F.struct(
        F.when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
        low.alias("low"),
        high.alias("high"),
    )


def _copies_by_class(classes: Column, tilt: Column, most: int) -> Column:
    """Whole copies for each size class, from the largest documents to the smallest.

    What rounding leaves of the words wanted so far is passed on to the next
    class, where the documents are smaller, so the error shrinks along the way.
    """

    def deal(acc: Column, c: Column) -> Column:
        wanted = acc["owed"] + c["words"] * _rate(tilt, c["feature"], most)
        copies = F.least(F.greatest(F.round(wanted * c["docs"] / c["words"]), F.lit(0.0)), c["docs"] * most).cast("long")
        return F.transform(
            F.array(F.struct(wanted.alias("wanted"), copies.alias("copies"))),
            lambda x: F.struct(
                (x["wanted"] - x["copies"] * c["words"] / c["docs"]).alias("owed"),
                F.concat(acc["dealt"], F.array(F.struct(c["class"].alias("class"), x["copies"].alias("copies"), c["docs"].alias("docs")))).alias("dealt"),
            ),
        )[0]

    nothing = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<class:int,copies:bigint,docs:bigint>>").alias("dealt"))
    return F.aggregate(F.reverse(classes), nothing, deal)["dealt"]


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: int = 2,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """How often each document is taken so that the sources meet their targets.

    Returns the key with ``source``, ``size`` (words; a null text has none),
    ``source_size``, ``target``, ``copies`` (0 to ``most``) and ``taken``, the
    words that the copies hold.  Documents without words aren't taken.  The choice
    depends on the keys and sizes alone, so it is the same in every run; rows that
    repeat a key are dealt with one by one.  Other columns are ignored.
    """
    sizes = written(
        docs.select(
            F.col(key).alias("id"),
            F.col(source).cast("string").alias("source"),
            F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ).withColumn("class", F.floor(F.log2(F.greatest("size", F.lit(1))) * CLASSES_PER_DOUBLING).cast("int")),
        "mix-sizes",
    )
    by_class = sizes.groupBy("source", "class").agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    feature = 1 + F.col("class") / F.lit(float(CLASSES_PER_DOUBLING))
    described = F.struct("class", "docs", F.col("words").cast("double").alias("words"), feature.alias("feature"))
    by_source = by_class.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.array_sort(F.collect_list(F.when(F.col("words") > 0, described))).alias("classes"),
    )
    targets = source_targets(by_source.select("source", "source_size"), weights, share, most)
    solved = by_source.join(targets.select(F.col("source").alias("of"), "target"), F.col("source").eqNullSafe(F.col("of")))
    plan = written(
        solved.withColumn("tilt", _tilt(F.col("classes"), F.col("target"), most)).select(
            "source", "source_size", "target", _copies_by_class(F.col("classes"), F.col("tilt"), most).alias("dealt")
        ),
        "mix-plan",
    )
    dealt = plan.select("source", F.inline("dealt"))
    copies = _deal_out(sizes, dealt)
    of_source = plan.select(F.col("source").alias("of"), "source_size", "target")
    return copies.join(of_source, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(key),
        F.col("source").alias(source),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def _deal_out(sizes: DataFrame, dealt: DataFrame) -> DataFrame:
    """Gives the copies of each size class to its documents: all get the same number, some one more.

    Which ones get more is decided by rank in the order of a hash of the key.
    Large classes are ranked in groups of about ``RANKED_TOGETHER``; each group
    gets its part of the extra copies.
    """
    dealt = dealt.select(
        F.col("source").alias("of"),
        F.col("class").alias("size_class"),
        (F.col("copies") / F.col("docs")).cast("long").alias("each"),
        (F.col("copies") % F.col("docs")).alias("extra"),
        "docs",
    )
    place = F.shiftrightunsigned(F.xxhash64("id", "size"), 1) / F.lit(float(1 << 63))
    grouped = sizes.join(
        dealt, F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("size_class")), "left"
    ).withColumn("place", place).withColumn("part", F.floor(F.col("place") * F.ceil(F.col("docs") / RANKED_TOGETHER)))
    part = ["source", "class", "part"]
    parts = grouped.groupBy(*part).agg(F.count("*").alias("here"), F.first("extra").alias("extra"), F.first("docs").alias("docs"))
    upto = F.sum("here").over(Window.partitionBy("source", "class").orderBy("part"))
    def share(docs: Column) -> Column:
        return F.floor(F.col("extra") * docs / F.col("docs"))

    parts = parts.withColumn("upto", upto).select(
        *(F.col(c).alias(f"{c}_") for c in part), (share(F.col("upto")) - share(F.col("upto") - F.col("here"))).alias("more")
    )
    same = F.col("source").eqNullSafe(F.col("source_")) & (F.col("class") == F.col("class_")) & F.col("part").eqNullSafe(F.col("part_"))
    rank = F.row_number().over(Window.partitionBy(*part).orderBy("place", "id", "size"))
    ranked = grouped.withColumn("rank", rank).join(parts, same)
    copies = F.col("each") + (F.col("rank") <= F.col("more")).cast("long")
    copies = F.when(F.col("size") > 0, F.coalesce(copies, F.lit(0))).otherwise(0).cast("long")
    return ranked.select("id", "source", "size", copies.alias("copies"))
