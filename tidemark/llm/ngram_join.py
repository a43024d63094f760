"""Near duplicates: documents whose sets of word shingles are similar, found exactly.

A grouped prefix join.  Every set is sorted by one common order, rare shingles
first.  Sets that are similar enough share a shingle in their prefixes, the first
quarter or so of each.  Documents with the same prefix and size form one group,
so that only groups are joined; pairs of groups that can't be similar are
dropped by size and by how much their prefixes share, and the others are expanded to their members and verified.

Copies of copies need no comparison of all pairs.  First each group is compared
with its neighbour in every list of groups that share a shingle, which already
joins families of near copies.  Only what then still lies in different components
is compared in full.

Sketches keep both comparisons small.  A sketch has a bit for each remainder of a
shingle's hash, set if an odd number of the set's shingles has it.  Two sketches
differ in no more bits than the sets differ in shingles, so that a pair whose
sketches differ too much is dropped without loss before its sets are fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.text_buffers import LOWER_ASCII, TextSlice, mixed, span_hashes, text_slices, words_of
from tidemark.llm.work_tables import written
from tidemark.llm.workers import map_batches

# Counters for how often shingles occur.  They only decide the order of the
# shingles, on which speed depends but not the result.
COUNTERS = 1 << 21
_BLOCKS = 64
_CLASSES = 64

# 64-bit words of the sketch that goes with a group into the join.  Sets so large
# that such a sketch can't rule anything out have none.
SKETCH_WORDS = 8

# How far apart in a shingle's list groups are compared at first.
DISTANCES = (1, 2, 4, 8)

# A pair of groups is passed on from a shingle that they share unless they also share
# one of so many before it: near copies share a hundred, of which one is enough.
RECENT = 12

# Bits of the bitmap that tells which documents' sets are compared. With very many of
# them it lets others through, which costs time but changes no result.
PLACES = 1 << 25


def shingle_hashes(part: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a slice in text order, and the number before each text.

    A text with fewer words than ``width`` has its whole sequence of words as its
    one shingle, a text without words none.
    """
    words = words_of(part)
    hashes = span_hashes(LOWER_ASCII[part.data], words.starts, words.ends)
    n_words = np.diff(words.before)
    count = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    before = np.concatenate(([0], np.cumsum(count)))
    first = np.repeat(words.before[:-1] - before[:-1], count) + np.arange(before[-1])
    size = np.repeat(np.minimum(n_words, width), count)
    found = size.astype(np.uint64)
    for k in range(width):
        here = k < size
        at = np.where(here, first + k, 0)
        found = np.where(here, mixed(found * np.uint64(0xD6E8FEB86659FD93) + hashes[at]) if len(hashes) else found, found)
    return found, before


def _frequency_order(docs: DataFrame, width: int) -> np.ndarray:
    """A class for each counter: 0 for ordinary shingles, more for ones that occur far more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                found, _ = shingle_hashes(part, width)
                counts += np.bincount((found & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        if counts.any():
            yield _blocks({block: values for block, values in enumerate(counts.reshape(_BLOCKS, -1))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + _counts(values)
        if sums:
            yield _blocks(sums)

    schema = "block int, counts binary"
    counted = map_batches(docs.select("text"), count, schema)
    counts = np.zeros((_BLOCKS, COUNTERS // _BLOCKS))
    for block, values in map_batches(counted.repartition(_BLOCKS, "block"), add, schema).collect():
        counts[block] = _counts(values)
    counts = counts.ravel()
    above = np.log2(np.maximum(counts, 1) / max(counts.mean(), 1.0))
    return np.clip(np.round(4 * above), 0, _CLASSES - 1).astype(np.uint8)


def _blocks(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    stored = [v.astype(np.min_scalar_type(v.max())).tobytes() for v in counts.values()]
    return pa.record_batch([pa.array(list(counts), pa.int32()), pa.array(stored, pa.binary())], names=["block", "counts"])


def _counts(stored: bytes) -> np.ndarray:
    """The counts of a block, which are stored in as few bytes each as the largest takes."""
    return np.frombuffer(stored, dtype=f"u{len(stored) * _BLOCKS // COUNTERS}").astype(np.int64)


def _sets(part: TextSlice, width: int, order: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's set of shingles as sorted 64-bit keys: frequency class, then hash."""
    found, before = shingle_hashes(part, width)
    classes = order[(found & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
    keys = (classes << np.uint64(57)) | (found >> np.uint64(7))
    for begin, end in zip(before[:-1].tolist(), before[1:].tolist()):
        yield np.unique(keys[begin:end]).view(np.int64)


def _hash_of(keys: np.ndarray, seed: int) -> int:
    spread = mixed(keys.view(np.uint64) + np.uint64(seed))
    return int(np.add.reduce(spread, dtype=np.uint64).view(np.int64))


def _sketch(keys: np.ndarray, bits: int) -> np.ndarray:
    """For each remainder of the keys by ``bits``, a power of two, whether an odd number of keys has it; packed."""
    return np.packbits(np.bincount(keys & (bits - 1), minlength=bits) & 1, bitorder="little")


def _fitting_sketch(keys: np.ndarray) -> np.ndarray:
    """A sketch with four bits or more for each key, a sixteenth or so of the keys' size."""
    return _sketch(keys, 4 << max(len(keys) - 1, 15).bit_length())


def _sketch_distance(x: np.ndarray, y: np.ndarray) -> int:
    """In how many bits two sketches differ, once the longer one is folded to the shorter one's length."""
    x, y = sorted((x, y), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)))).sum())


def _near_enough(distance, total, percent: int):
    """Whether sets of ``total`` shingles together that differ in at least ``distance`` can be similar."""
    return distance * (100 + percent) <= total * (100 - percent)


def _prefix_size(n: int, percent: int) -> int:
    """A set similar to one of n shingles holds at least one of so many of them, whichever they are."""
    return n + (-percent * n // 100) + 1 if n else 0


def _of_sets(
    docs: DataFrame, width: int, order, describe: Callable[[np.ndarray], tuple], columns: pa.Schema, ids: DataFrame | None = None
) -> DataFrame:
    """The key of each document and what ``describe`` returns for its set.

    With ``ids``, only of the documents that have one of these, and perhaps a few others.
    The texts stay where they are: a bitmap of the ids' hashes tells which to take.
    """
    bitmap = None
    if ids is not None:
        place = 1 + F.pmod(F.xxhash64("id"), F.lit(PLACES))
        docs = docs.withColumn("place", place)
        bits = F.bitmap_construct_agg(F.bitmap_bit_position("place"))
        taken = np.zeros((PLACES >> 15, 1 << 12), np.uint8)
        for bucket, found in ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place")).agg(bits).collect():
            taken[bucket - 1] = np.frombuffer(found, np.uint8)
        bitmap = docs.sparkSession.sparkContext.broadcast(taken.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if bitmap is not None:
                at = batch.column(2).to_numpy() - 1
                batch = batch.filter(pa.array((bitmap.value[at >> 3] >> (at & 7) & 1).astype(bool)))
            for part in text_slices(batch.column(1)):
                found = zip(*map(describe, _sets(part, width, order.value)))
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.record_batch(
                    [ids, *(pa.array(values, field.type) for values, field in zip(found, columns))],
                    names=["id", *columns.names],
                )

    schema = ", ".join(["id bigint", *(f"{field.name} {_SQL_TYPES[field.type]}" for field in columns)])
    return map_batches(docs, run, schema)


_SQL_TYPES = {pa.int64(): "bigint", pa.binary(): "binary", pa.list_(pa.int64()): "array<bigint>"}


def _described(docs: DataFrame, width: int, percent: int, order) -> DataFrame:
    """For each document its set's size, two hashes of the whole set, the hash of its prefix and size, and its sketch."""
    bits = 64 * SKETCH_WORDS

    def describe(keys: np.ndarray) -> tuple:
        n = len(keys)
        # Sketches of unrelated sets differ in half of their bits.
        sketch = _sketch(keys, bits).view(np.int64) if not _near_enough(bits // 2, 2 * n, percent) else None
        return n, _hash_of(keys, 1), _hash_of(keys, 2), _hash_of(keys[: _prefix_size(n, percent)], 3 + n), sketch

    columns = [(c, pa.int64()) for c in ("n", "set_a", "set_b", "group")]
    return _of_sets(docs, width, order, describe, pa.schema([*columns, ("sketch", pa.list_(pa.int64()))]))


def _prefixes(docs: DataFrame, width: int, percent: int, order, ids: DataFrame) -> DataFrame:
    def describe(keys: np.ndarray) -> tuple:
        return len(keys), keys[: _prefix_size(len(keys), percent)]

    return _of_sets(docs, width, order, describe, pa.schema([("n", pa.int64()), ("prefix", pa.list_(pa.int64()))]), ids)


def _sets_of(docs: DataFrame, pairs: DataFrame, width: int, order, stored: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The size of each set that occurs in the pairs and what ``stored`` makes of it; a few others may be among them."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    columns = pa.schema([("size", pa.int64()), ("stored", pa.binary())])
    describe = lambda keys: (len(keys), stored(keys).tobytes())
    return written(_of_sets(docs, width, order, describe, columns, ids), "sets")


def _enough(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether two sets of n and m shingles with this overlap are similar: overlap / union >= percent / 100."""
    return overlap * (100 + percent) >= (n + m) * percent


def _differing(x: str, y: str) -> Column:
    """In how many bits two sketches in array columns differ; null without one of them."""
    return sum((F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k])) for k in range(SKETCH_WORDS)), F.lit(0))


def _kept_pairs(pairs: DataFrame, sets: DataFrame, similar: Callable[[np.ndarray, np.ndarray, int], bool]) -> DataFrame:
    """The pairs (a, b) for which ``similar`` holds, given what is stored of both sets and their sizes' sum."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                similar(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8), total)
                for x, y, total in zip(batch.column(2), batch.column(3), batch.column(4).to_pylist())
            ]
            yield batch.select([0, 1]).filter(pa.array(found, pa.bool_()))

    x = sets.select(F.col("id").alias("a"), F.col("stored").alias("x"), F.col("size").alias("n"))
    y = sets.select(F.col("id").alias("b"), F.col("stored").alias("y"), F.col("size").alias("m"))
    both = pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y", F.col("n") + F.col("m"))
    return map_batches(both, check, "a bigint, b bigint")


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int, order) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar: the sketches of most others tell, the sets decide."""

    def may_be_similar(x: np.ndarray, y: np.ndarray, total: int) -> bool:
        return _near_enough(_sketch_distance(x, y), total, percent)

    def similar(x: np.ndarray, y: np.ndarray, total: int) -> bool:
        overlap = len(np.intersect1d(x.view(np.int64), y.view(np.int64), assume_unique=True))
        return overlap * (100 + percent) >= total * percent

    sketches = _sets_of(docs, pairs, width, order, _fitting_sketch)
    likely = written(_kept_pairs(pairs, sketches, may_be_similar), "likely-pairs")
    return _kept_pairs(likely, _sets_of(docs, likely, width, order, np.asarray), similar)


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """The group of near duplicates of each document.

    A document's set holds its distinct shingles of ``width`` words, lower-cased in
    A to Z; words are what stands between white space.  Two documents are linked
    if their sets' intersection is ``percent`` of their union or more.  Returns one
    row per document: the key (a whole number), ``n_shingles`` and
    ``component_id``, the smallest key that links lead to.  Documents without
    words, null texts included, have no shingles and are linked with nothing.
    Rows that repeat a key are returned each; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    order = spark.sparkContext.broadcast(_frequency_order(docs, width))
    described = written(_described(docs, width, percent, order), "shingle-sets")

    # Equal sets are one member, named by its smallest key; equal prefixes and
    # sizes are one group, named by its first member.
    members = described.where("n > 0").groupBy("set_a", "set_b", "n", "group", "sketch").agg(F.min("id").alias("member"))
    groups = members.groupBy("group", "n").agg(F.min("member").alias("first"), F.min_by("sketch", "member").alias("first_sketch"))
    members = written(members.join(groups, ["group", "n"]), "set-members")
    firsts = members.where("member = first").select(F.col("first").alias("id"))
    if not described.groupBy("id").count().where("count > 1").isEmpty():
        docs = written(docs.dropDuplicates(["id"]), "texts")
    shared = written(_shared_shingles(_prefixes(docs, width, percent, order, firsts)), "shared-shingles")

    inside = members.where("member != first").select(F.col("first").alias("a"), F.col("member").alias("b"))
    pairs = written(inside.union(_neighbours(shared, percent)).distinct(), "near-pairs")
    links = written(_verified(pairs, docs, width, percent, order), "near-links")
    joined = connected_components(links)
    rest = written(_between_components(shared, members, joined, percent), "near-pairs")
    if not rest.isEmpty():
        more = _verified(rest, docs, width, percent, order)
        joined = connected_components(written(links.union(more), "near-links"))

    component = F.coalesce("component", "member")
    of_set = members.join(joined, F.col("member") == F.col("node"), "left").select("set_a", "set_b", "n", component.alias("of"))
    same_set = ["set_a", "set_b", "n"]
    return described.select("id", *same_set).join(of_set, same_set, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("of", "id").alias("component_id")
    )


def _shared_shingles(prefixes: DataFrame) -> DataFrame:
    """The prefix shingles that several groups have: shingle, first member of the group and its set's size."""
    places = prefixes.select(F.explode("prefix").alias("shingle"), F.col("id").alias("first"), F.col("n").cast("int").alias("n"))
    alone = F.count("*").over(Window.partitionBy("shingle")) == 1
    return places.withColumn("alone", alone).where("not alone").drop("alone")


def _possible(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m shingles whose prefixes share so many can be similar.

    Up to where the first of the two prefixes ends, all shared shingles are known;
    behind it at most the rest of that set is shared.
    """
    rest = F.greatest(*(F.ceil(F.lit(percent) * size / 100) - 1 for size in (n, m)))
    return _enough(F.least(shared + rest, n, m), n, m, percent)


def _neighbours(shared: DataFrame, percent: int) -> DataFrame:
    """Some of the pairs of groups that may be similar: those close to each other in many lists.

    The lists are ordered by size.  Near copies are rarely at the same distance in
    all lists that they share, so a quarter of the lists needed is enough here.
    """
    in_list = Window.partitionBy("shingle").orderBy("n", "first")
    near = F.array(*(F.lag(F.struct(F.col("first").alias("a"), F.col("n").alias("m")), d).over(in_list) for d in DISTANCES))
    pairs = shared.select("first", "n", near.alias("near")).select(
        F.col("first").alias("b"), "n", F.inline(F.filter("near", lambda x: x.isNotNull()))
    )
    pairs = pairs.groupBy("a", "b", "n", "m").agg(F.count("*").alias("lists"))
    return pairs.where(_possible(4 * F.col("lists"), F.col("n"), F.col("m"), percent)).select("a", "b")


def _between_components(shared: DataFrame, members: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of members that may be similar but lie in different components.

    A group is joined by the sketch of its first member.  No other member's sketch
    is farther from that than ``spread``, which the comparison allows for.  The first
    shingle that two groups share has no shared one before it, so no pair is missed.
    """
    placed = members.join(joined, F.col("member") == F.col("node"), "left").select(
        "first", "first_sketch", "member", "sketch", "n", F.coalesce("component", "member").alias("component")
    )
    spread = F.max(_differing("sketch", "first_sketch")).alias("spread")
    heads = placed.groupBy("first", "component", F.col("first_sketch").alias("sketch")).agg(spread)
    parts = shared.select("shingle", "first", "n").join(heads, "first")
    open_ = parts.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    parts = parts.join(open_.where("low < high").select("shingle"), "shingle", "left_semi")
    before = Window.partitionBy("first", "component").orderBy("shingle").rowsBetween(-RECENT, -1)
    parts = written(parts.withColumn("recent", F.collect_list("shingle").over(before)), "open-shingles")

    def side(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(c if c == "shingle" else f"{c}_{suffix}") for c in rows.columns))

    n, m = F.col("n_x"), F.col("n_y")
    apart = F.col("component_x") < F.col("component_y")
    distance = _differing("sketch_x", "sketch_y")
    near = F.coalesce(_near_enough(distance - F.col("spread_x") - F.col("spread_y"), n + m, percent), F.lit(True))
    new = ~F.arrays_overlap("recent_x", "recent_y")
    pairs = side(parts, "x").join(side(parts, "y"), "shingle").where(apart & _enough(F.least(n, m), n, m, percent) & near & new)
    pairs = pairs.select("first_x", "component_x", "first_y", "component_y").distinct()

    a, b = (side(placed.select("first", "component", "member", "n", "sketch"), s) for s in "xy")
    expanded = pairs.join(a, ["first_x", "component_x"]).join(b, ["first_y", "component_y"])
    inside = a.join(b, F.col("first_x") == F.col("first_y")).where(apart)
    near = F.coalesce(_near_enough(distance, n + m, percent), F.lit(True))
    return expanded.where(near).select("member_x", "member_y").union(inside.where(near).select("member_x", "member_y")).toDF("a", "b").distinct()
