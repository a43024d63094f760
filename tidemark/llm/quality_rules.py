"""Text statistics of documents, and rejection of those that are far from their peers.

Fixed rules drop texts that are very short or repeat themselves.  The others are
compared with the texts of the same language and source.  What is usual there is
estimated by the minimum covariance determinant: the centre and spread of the
three quarters of the texts that lie closest together, so that junk, even much of
it, does not shift what counts as normal.  A text at too large a Mahalanobis
distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.work_tables import written

BREAK = r"[\x20\x09-\x0D]+"
REPEATED_WORDS = 8

# The share of texts that the estimate rests on, and the factor that makes its
# spread that of all texts if these are normally distributed in three dimensions.
CORE = 0.75
CORE_SPREAD = 1.61
REFINEMENTS = 6

# Texts are counted in cells of this width; spreads below the least one count as
# it, so that statistics that hardly vary don't make every other value an outlier.
CELL = 1 / 16
LEAST_SPREAD = 0.25

# What is usual in a language weighs as much as this many texts of a source.
LANGUAGE_WEIGHT = 50

_AXES = ("symbols", "word_size", "repetition")
_PAIRS = [(a, b) for i, a in enumerate(_AXES) for b in _AXES[i:]]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts of words, their characters, symbols, repeated lines and repeated words to each row."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, BREAK), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    with_arrays = docs.withColumn("words", words).withColumn("lines", lines)
    runs = F.when(
        F.size("words") >= REPEATED_WORDS,
        F.transform(
            F.sequence(F.lit(1), F.size("words") - REPEATED_WORDS + 1),
            lambda i: F.xxhash64(F.slice("words", i, REPEATED_WORDS)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    return (
        with_arrays.withColumn("runs", runs)
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.array_join("words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_repeat_words": F.when(F.size(F.array_distinct("runs")) == F.size("runs"), F.lit(0))
                .otherwise(_covered(F.col("runs")))
                .cast("long"),
            }
        )
        .drop("words", "lines", "runs")
    )


def _covered(runs: Column) -> Column:
    """How many words stand in a run that occurs more than once.

    Sorted by hash, equal runs are neighbours; their places, in text order, tell
    how many words each adds to those before.
    """
    placed = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

    def repeated(found: Column) -> Column:
        return F.filter(
            found,
            lambda x, i: (x["run"] == F.get(found, i - 1)["run"]) | (x["run"] == F.get(found, i + 1)["run"]),
        )

    places = F.array_sort(F.transform(F.transform(F.array(placed), repeated)[0], lambda x: x["at"]))
    total = F.aggregate(
        places,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda done, at: F.struct(
            (at + REPEATED_WORDS).alias("end"),
            (done["words"] + at + REPEATED_WORDS - F.greatest(done["end"], at)).alias("words"),
        ),
    )
    return total["words"]


def _position(rows: DataFrame) -> DataFrame:
    """Adds the three axes on which texts are compared, on logarithmic scales."""
    per_word = (F.col("n_repeat_words") + F.col("n_dup_lines")) / F.col("n_words")
    return rows.withColumns(
        {
            "symbols": F.log1p(100 * F.col("n_symbols") / F.col("word_chars")),
            "word_size": 2 * F.log(F.col("word_chars") / F.col("n_words")),
            "repetition": F.log1p(10 * per_word),
        }
    )


def _distance(centre: str = "centre", spread: str = "spread") -> Column:
    """The squared Mahalanobis distance of a row from the centre of its peers."""
    a, b, c = (F.col(x) - F.col(centre)[x] for x in _AXES)
    s = {pair: F.col(spread)["_".join(pair)] for pair in _PAIRS}
    (xx, xy, xz, yy, yz, zz) = (s[p] for p in _PAIRS)
    cofactors = (yy * zz - yz * yz, xz * yz - xy * zz, xy * yz - xz * yy, xx * zz - xz * xz, xy * xz - xx * yz, xx * yy - xy * xy)
    determinant = xx * cofactors[0] + xy * cofactors[1] + xz * cofactors[2]
    squares = (a * a, 2 * a * b, 2 * a * c, b * b, 2 * b * c, c * c)
    return sum((q * f for q, f in zip(squares, cofactors)), F.lit(0.0)) / determinant


def _estimate(factor: float) -> tuple[Column, Column]:
    """Centre and spread from the sums of grouped cells."""
    n = F.sum("texts")
    mean = {x: F.sum(f"sum_{x}") / n for x in _AXES}
    centre = F.struct(*(mean[x].alias(x) for x in _AXES))
    spread = []
    for x, y in _PAIRS:
        value = factor * (F.sum(f"sum_{x}_{y}") / n - mean[x] * mean[y])
        spread.append((F.greatest(value, F.lit(0.0)) + LEAST_SPREAD**2 if x == y else value).alias(f"{x}_{y}"))
    return centre.alias("centre"), F.struct(*spread).alias("spread")


def statistic_cells(rows: DataFrame, peers: list[str]) -> DataFrame:
    """Counts and sums of the texts in each small cell of the three axes, by group of peers."""
    sums = [F.sum(x).alias(f"sum_{x}") for x in _AXES]
    sums += [F.sum(F.col(x) * F.col(y)).alias(f"sum_{x}_{y}") for x, y in _PAIRS]
    corner = [F.floor(F.col(x) / CELL).alias(f"cell_{x}") for x in _AXES]
    return rows.groupBy(*peers, *corner).agg(F.count("*").alias("texts"), *sums)


def usual_texts(cells: DataFrame, peers: list[str]) -> DataFrame:
    """The centre and spread of each group of peers, by minimum covariance determinant.

    The search starts at the medians and repeats one step: take the texts closest
    to the present centre until they make up three quarters of the group, and
    estimate from these.  No step enlarges the determinant.  It works on counts and
    sums of small cells, whose number is bounded however many texts there are.
    """
    corner = [f"cell_{x}" for x in _AXES]
    summed = [c for c in cells.columns if c == "texts" or c.startswith("sum_")]
    cells = cells.groupBy(*peers, *corner).agg(*(F.sum(c).alias(c) for c in summed))
    cells = written(cells.withColumns({x: F.col(f"sum_{x}") / F.col("texts") for x in _AXES}), "statistic-cells")

    median = [F.percentile(F.col(x), F.lit(0.5), F.col("texts")).alias(x) for x in _AXES]
    even = F.struct(*(F.lit(float(x == y)).alias(f"{x}_{y}") for x, y in _PAIRS)).alias("spread")
    usual = cells.groupBy(*peers).agg(F.struct(*median).alias("centre"), F.sum("texts").alias("all"), even)
    nearest = Window.partitionBy(*peers).orderBy("distance", *corner)
    for _ in range(REFINEMENTS):
        near = cells.join(usual, peers).withColumn("distance", _distance())
        near = near.withColumn("closer", F.sum("texts").over(nearest) - F.col("texts")).where(F.col("closer") < CORE * F.col("all"))
        usual = near.groupBy(*peers).agg(F.first("all").alias("all"), *_estimate(CORE_SPREAD))
    return usual


def usual_by_source(cells: DataFrame, lang: str, source: str) -> DataFrame:
    """The centre and spread of each source's texts in each language.

    Both are those of a mixture of the source's own texts and ``LANGUAGE_WEIGHT``
    texts of its language, so a source with few texts leans on its language and
    one with many stands for itself, without a size at which the rule changes.
    """
    own = written(usual_texts(cells, [lang, source]), "usual-by-source")
    wide = written(usual_texts(cells, [lang]), "usual-by-language")
    wide = wide.select(lang, F.col("centre").alias("wide"), F.col("spread").alias("wide_spread"))
    share = F.col("all") / (F.col("all") + LANGUAGE_WEIGHT)
    apart = {x: F.col("centre")[x] - F.col("wide")[x] for x in _AXES}
    centre = [(F.col("wide")[x] + share * apart[x]).alias(x) for x in _AXES]
    spread = []
    for x, y in _PAIRS:
        name = f"{x}_{y}"
        within = share * F.col("spread")[name] + (1 - share) * F.col("wide_spread")[name]
        spread.append((within + share * (1 - share) * apart[x] * apart[y]).alias(name))
    return own.join(wide, lang).select(lang, source, F.struct(*centre).alias("centre"), F.struct(*spread).alias("spread"))


def judge_documents(
    docs: DataFrame,
    farthest: float = 45.0,
    text: str = "text",
    key: str = "doc_id",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Statistics of every whole text and whether the document is kept.

    Returns the key with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or over
    30% of them in repeated runs of eight), ``distance`` (squared, from the peers)
    and ``kept``.  A text is compared with those of its language and source; the
    fewer they are, the more what is usual in the language counts.  Null languages
    and sources are groups of their own.  Null and empty texts have no words and
    fail.  Rows that repeat a key are judged each; other columns are ignored.
    """
    named = docs.select(
        F.col(key).alias("id"), *(F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(f"by_{c}") for c in (lang, source)),
        F.col(text).alias("text"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = text_statistics(named).drop("text").withColumn("base_failed", failed)
    rows = written(rows, "text-statistics")
    by = [f"by_{lang}", f"by_{source}"]
    judged = _position(rows.where("not base_failed"))
    usual = usual_by_source(written(statistic_cells(judged, by), "text-cells"), *by)
    near = judged.join(usual, by, "left").withColumn("distance", _distance())
    columns = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    near = near.select(*columns, (F.coalesce("distance", F.lit(0.0)) <= farthest).alias("kept"), "distance")
    rest = rows.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return near.union(rest).withColumnRenamed("id", key)
