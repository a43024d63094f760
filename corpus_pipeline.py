"""From raw documents to encoded training text, in five stages.

Each stage works on all that the one before kept, and its result is written before
the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.ngram_join import near_duplicates
from tidemark.llm.queries import read_table, tokenizer_file
from tidemark.llm.source_mix import mix_sources
from tidemark.llm.token_codec import encode_texts
from tidemark.llm.toxicity import score_toxicity
from tidemark.llm.work_tables import written


def identified(docs: DataFrame) -> DataFrame:
    """Adds ``own_id``, which is ``doc_id`` where every document has one of its own.

    Otherwise it is made of id and text, documents without an id being told apart by
    their text alone, and rows that repeat both are taken once.
    """
    if docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return docs.withColumn("own_id", F.col("doc_id"))
    number = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, " ")
    own_id = F.concat(number, F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))
    return docs.withColumn("own_id", own_id).dropDuplicates(["own_id"])


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    others = [name for name in docs.columns if name != "doc_id"]
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"), carried=tuple(others))
    return scored.where("predicted = 0").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = identified(docs)
    kept = exact_duplicates(rows, key="own_id").where("kept").select("own_id")
    return rows.join(kept, "own_id", "left_semi").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = identified(docs)
    if dict(rows.dtypes)["own_id"] == "string":
        rows = written(rows.orderBy("own_id").withColumn("own_id", F.monotonically_increasing_id()), "numbered-documents")
    kept = near_duplicates(rows, key="own_id").where("component_id = own_id").select("own_id")
    return rows.join(kept, "own_id", "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of the sources takes it."""
    rows = identified(docs)
    copies = mix_sources(rows, key="own_id").where("copies > 0").select("own_id", "copies")
    repeated = rows.join(copies, "own_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    ids = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
