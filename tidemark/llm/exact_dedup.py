"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Every input partition is a run: its distinct digests in order, each with the
identifier that stays and the number of rows.  The runs then exchange shares in
rounds.  Runs and shares are numbered by digits; round r joins the runs whose
numbers differ in digit r alone, and each of them comes out with the share of the
digests that has its digit r.  After the last round a run holds one share of all
digests, merged from every input partition.

A task sends to as many others as a digit has values, not to all, and copies are
combined at every level, so a text that fills a third of the table is one row of
each run from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.work_tables import written
from tidemark.llm.workers import map_batches

# Two texts count as equal when their SHA-256, their size and a second,
# unrelated hash agree.
_DIGEST = ["digest", "n_bytes", "second"]

# A text with more than one in so many rows is joined by broadcast; there are fewer such texts than this.
COMMON = 1000


def digests(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(key).alias("id"),
        F.unhex(F.sha2(whole, 256)).alias("digest"),
        F.octet_length(whole).cast("long").alias("n_bytes"),
        F.xxhash64(whole).alias("second"),
    )


def merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each digest of a sorted run: its last one, with the sizes of all added up.

    Only the row that the next batch may continue is held back.
    """
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        differs = np.zeros(batch.num_rows - 1, dtype=bool)
        for name in _DIGEST:
            values = batch.column(name)
            differs |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        lasts = np.append(np.flatnonzero(differs), batch.num_rows - 1)
        sizes = np.add.reduceat(batch.column("group_size").to_numpy(), np.append(0, lasts[:-1] + 1))
        merged = batch.take(pa.array(lasts))
        at = batch.schema.get_field_index("group_size")
        merged = merged.set_column(at, batch.schema.field(at), pa.array(sizes))
        yield merged[:-1]
        held = merged[-1:]
    if held is not None:
        yield held


def merge_runs(rows: DataFrame, fan_in: int | None = None, rounds: int = 2) -> DataFrame:
    """One row per distinct text with ``keep_id``, the largest identifier, and ``group_size``.

    ``fan_in`` is how many runs each round merges into one; there are ``fan_in ** rounds``
    runs, by default about as many as the session's shuffle partitions.
    """
    if fan_in is None:
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fan_in = int(np.ceil(partitions ** (1 / rounds)))
    count = fan_in**rounds
    runs = rows.select(
        *_DIGEST,
        F.pmod(F.spark_partition_id(), F.lit(count)).alias("run"),
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    share = F.pmod(F.col("second"), F.lit(count))
    schema = ", ".join(f"{name} {kind}" for name, kind in runs.dtypes)
    merged = map_batches(runs.sortWithinPartitions(*_DIGEST, "keep_id"), merge_equal, schema)
    for place in (fan_in**r for r in range(rounds)):
        own, new = (F.floor(number / place) % fan_in for number in (F.col("run"), share))
        exchanged = merged.withColumn("run", (F.col("run") + (new - own) * place).cast("int")).repartitionById(count, "run")
        merged = map_batches(exchanged.sortWithinPartitions(*_DIGEST, "keep_id"), merge_equal, schema)
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per document with ``keep_id`` (the largest key of its group),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are compared as they are;
    a null text equals an empty one.  Rows that repeat a key and its text count
    in ``group_size`` and are kept or dropped together.  A row without a key stays
    only where no row of its group has one.  Other columns are ignored.
    """
    rows = written(digests(docs, text, key), "text-digests")
    groups = written(merge_runs(rows), "text-groups")
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    common = F.col("group_size") * COMMON > total
    few = F.broadcast(groups.where(common))
    joined = rows.join(few, _DIGEST).unionByName(
        rows.join(few, _DIGEST, "left_anti").join(groups.where(~common), _DIGEST)
    )
    return joined.select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
