"""Drawing the documents that resemble a target, by hashed n-gram importance weights.

A document's weight is the sum of its features' gains: how much more frequent each
feature's bucket is in the target than in the corpus.  The gains are one array, so
scoring a document is a look-up per feature.  Adding Gumbel noise to the weights and
taking the highest scores draws documents without replacement in proportion to
their weights.

The draw never sorts the corpus.  Exact counts over the stored scores narrow down the
score of the last document drawn, and its id where scores tie; only the documents
above that are sorted, to rank them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_buffers import LOWER_ASCII, TextSlice, text_slices
from tidemark.llm.work_tables import written
from tidemark.llm.workers import map_batches

# Letters, digits and everything beyond ASCII make up words.
_WORD_BYTES = np.zeros(256, dtype=bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Thresholds that one pass over the scores counts at; each pass narrows the range by as much.
THRESHOLDS = 64
_LAST = (1 << 63) - 1


def words_in(part: TextSlice) -> tuple[pa.Array, np.ndarray]:
    """The words of a slice in lower case, and the text that each stands in."""
    data = LOWER_ASCII[part.data]
    inside = np.concatenate(([False], _WORD_BYTES[data], [False]))
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # Two texts never share a word.
    edges = part.offsets[1:-1]
    edges = edges[inside[edges] & inside[edges + 1]]
    begins[edges] = ends[edges] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    letters = pa.py_buffer(data[inside[1:-1]])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), letters])
    return words, np.searchsorted(part.offsets, starts, side="right") - 1


def buckets_of(part: TextSlice, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ..., ``longest`` words, the bucket of each and the text that it stands in."""
    words, texts = words_in(part)
    runs = words
    for size in range(1, longest + 1):
        if size > 1:
            runs = pc.binary_join_element_wise(runs[: len(words) - size + 1], words[size - 1 :], pa.scalar(b" ", pa.large_binary()))
            within = texts[: len(runs)] == texts[size - 1 :]
        else:
            within = np.ones(len(runs), dtype=bool)
        coded = runs.dictionary_encode()
        crcs = np.fromiter(map(zlib.crc32, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        yield (crcs % buckets)[coded.indices.to_numpy()][within], texts[: len(runs)][within]
        if len(runs) < 2:
            return


def count_buckets(texts: DataFrame, longest: int, buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; each task adds up its own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                for which, _ in buckets_of(part, longest, buckets):
                    found += np.bincount(which, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    sums = map_batches(texts.select(text), count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, dtype=np.int64)
    for row in sums.collect():  # one row per bucket at most
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    gains = [
        math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ]
    return np.array(gains, dtype=np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, longest: int, text: str, key: str) -> DataFrame:
    """Number of words and features of each text, and the sum of its features' gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, len(batch)), dtype=np.int64)
            for part in text_slices(batch.column(1)):
                mine = sums[:, part.first : part.first + len(part)]
                for size, (which, texts) in enumerate(buckets_of(part, longest, len(gains))):
                    found = np.bincount(texts, minlength=len(part))
                    mine[0] += found if size == 0 else 0
                    mine[1] += found
                    # Sums of whole numbers this small are exact in doubles.
                    mine[2] += np.bincount(texts, gains[which], minlength=len(part)).astype(np.int64)
            yield pa.record_batch([batch.column(0), *map(pa.array, sums)], names=[key, "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), weigh, f"`{key}` {kind}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(key: str, seed: int) -> Column:
    """A thousand times standard Gumbel noise, rounded down, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share))).cast("bigint")


def last_value_taken(rows: DataFrame, value: str, wanted: int) -> tuple[int, int]:
    """The highest whole number that at least ``wanted`` rows reach, and how many rows are above it.

    ``rows`` must hold ``wanted`` rows or more, and at least one.  Each pass counts
    the rows at thresholds spread over the range that is left.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    high += 1  # no row reaches this
    while high - low > 1:
        steps = min(THRESHOLDS, high - low - 1)
        tried = [low + (high - low) * k // (steps + 1) for k in range(1, steps + 1)]
        counts = rows.agg(*[F.count_if(F.col(value) >= F.lit(t)) for t in tried]).first()
        for at, count in zip(tried, counts):
            if count >= wanted:
                low = at
            else:
                high, above = at, count
                break
    return low, above


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Rows with their ``rank`` in an order, sorted in ranges, none of which needs the others."""
    spark = rows.sparkSession
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    placed = sorted_.withColumns({"_range": F.shiftright(place, 33), "_at": place.bitwiseAND(F.lit((1 << 33) - 1))})
    placed = written(placed, "ranked-rows")
    sizes = placed.groupBy("_range").count().orderBy("_range").collect()  # one row per task
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    firsts = spark.createDataFrame([(r["_range"], n) for r, n in zip(sizes, before)], "_range bigint, _before bigint")
    joined = placed.join(F.broadcast(firsts), "_range")
    return joined.withColumn("rank", F.col("_before") + F.col("_at") + 1).drop("_range", "_at", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    shortest: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Draws a share of the documents, those that resemble the texts of ``target`` being likelier.

    Features are all runs of up to ``longest_run`` words.  Of the documents with at
    least ``shortest`` words, ``percent`` in a hundred (rounded down) are drawn.  Returns the key,
    which must be a whole number, with ``n_features``, ``weight``, ``score`` and the
    ``rank`` in the draw (null: not drawn) for every row.

    Null and empty texts have no features and weigh 0.  Ties go to the smaller key,
    rows without a key come last among them, and rows that repeat a key are drawn each.
    An empty target makes common features weigh less than rare ones.  Other columns
    are ignored.
    """
    gains = bucket_gains(count_buckets(docs, longest_run, buckets, text), count_buckets(target, longest_run, buckets))
    weighed = weigh_texts(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), gains, longest_run, "_text", "_key")
    scored = weighed.withColumns(
        {
            "score": F.col("weight") + gumbel_noise("_key", seed),
            # Highest where the key is smallest.
            "_tie": F.bitwise_not(F.coalesce(F.col("_key").cast("bigint"), F.lit(_LAST))),
        }
    )
    scored = written(scored, "scored-documents")
    eligible = scored.where(F.col("n_words") >= shortest)
    columns = [F.col("_key").alias(key), "n_features", "weight", "score"]
    wanted = percent * eligible.count() // 100
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    score, above = last_value_taken(eligible, "score", wanted)
    tie, _ = last_value_taken(eligible.where(F.col("score") == score), "_tie", wanted - above)
    taken = (F.col("n_words") >= shortest) & (
        (F.col("score") > score) | ((F.col("score") == score) & (F.col("_tie") >= tie))
    )
    drawn = ranked(scored.where(taken), [F.col("score").desc(), F.col("_tie").desc()])
    # Rows that repeat the last key drawn can be more than are wanted.
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = scored.where(~taken).withColumn("rank", F.lit(None).cast("bigint"))
    return drawn.unionByName(rest).select(*columns, "rank")
