"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    exact_dedup,
    fill_in_middle,
    importance_resampling,
    main_text,
    ngram_join,
    pii_surrogates,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    source_mix,
    token_codec,
    token_counts,
    toxicity,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, and where a budget of 512 tokens ends."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def source_mix_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    mix = source_mix.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_round_trip_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = token_codec.encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality_classifier.score_quality(docs, labels)


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.score_toxicity(docs, labels)


def quality_rules_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def surrogates_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its personal data replaced by made-up data of the same kind."""
    secret = os.environ.get("SURROGATE_SECRET", "not secret: for trial runs")
    return pii_surrogates.replace_personal_data(read_table(spark, data_dir, "documents"), secret)


def middles_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill in its middle, with digests of the result."""
    outputs = fill_in_middle.fill_in_middle(fill_in_middle.store_frames(read_table(spark, data_dir, "documents")))
    described = ("n", "form", "prefix_chars", "middle_chars", "sha256")
    texts = fill_in_middle.restore_texts(outputs, *described)
    return texts.select(
        "doc_id", *described[:-1], F.col("sha256").alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that is drawn for its likeness to the benchmark's texts."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return importance_resampling.resample(docs, target)


def piece_round_trip_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    encoded = sentencepiece_codec.encode_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    )
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
