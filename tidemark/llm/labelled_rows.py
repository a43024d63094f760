"""Labelled documents, all or a bounded sample, and scores turned into probabilities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workers import map_batches


SENT_LABELS = 2_000_000


def fold_of(key: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its key as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)).cast("int")


def with_labels(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, text: str, key: str) -> DataFrame:
    """``text``, ``label`` and ``part`` (0 to 3) of every document that is labelled outside the held-out fold.

    Only labels 0 and 1 count; documents with both are left out.  Up to
    ``SENT_LABELS`` labels are sent to the documents, more are joined by key.
    """
    one = labels.where(F.col(label).isin(0, 1) & (fold_of(key, folds) != held_out)).groupBy(F.col(key).alias("labelled_key"))
    one = one.agg(F.min(label).cast("int").alias("label"), F.max(label).alias("other")).where("label = other").drop("other")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    part = F.pmod(F.xxhash64(F.lit("part"), F.col("labelled_key")), F.lit(4)).cast("int")
    if labels.count() <= SENT_LABELS:
        one = F.broadcast(one)
    return rows.join(one, F.col("key") == F.col("labelled_key")).select("text", "label", part.alias("part"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, at_most: int, folds: int, held_out: int, text: str, key: str
) -> DataFrame:
    """``label`` and ``text`` of up to ``at_most`` labelled documents outside the held-out fold.

    The choice goes by a hash of the key, so it is the same in every run.  Only
    labels 0 and 1 count; documents with both are left out.  The sample's keys,
    whose number is bounded, are sent to the documents.
    """
    one = labels.where(F.col(label).isin(0, 1) & (fold_of(key, folds) != held_out)).groupBy(key)
    one = one.agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    chosen = one.select(F.col(key).alias("labelled_key"), "label").orderBy(F.xxhash64("labelled_key")).limit(at_most)
    return docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("labelled_key")).select(
        F.col("label").cast("int").alias("label"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(4)).cast("int").alias("part"),
    )


def fit_logistic(values: np.ndarray, labels: np.ndarray, strength: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights, the constant last, that turn rows of values into log-odds of label 1."""
    x = np.column_stack([values, np.ones(len(values))])
    weights = np.zeros(x.shape[1])
    ridge = strength * np.eye(x.shape[1])
    for _ in range(steps):
        p = probability(x @ weights)
        slope = x.T @ (p - labels) + ridge @ weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
        change = np.linalg.solve(curve, slope)
        weights -= change * min(1.0, 5.0 / max(np.abs(change).max(), 1e-12))
    return weights


def fit_logistic_by_task(rows: DataFrame, width: int, strength: float = 1e-2, steps: int = 50) -> np.ndarray:
    """``fit_logistic`` for a table of ``label`` and an array of ``width`` values; each task adds up its own rows."""
    weights = np.zeros(width + 1)
    ridge = strength * np.eye(width + 1)
    for _ in range(steps):

        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((width + 1, width + 2))
            for batch in batches:
                x = np.array(batch.column(1).to_pylist(), dtype=float).reshape(-1, width)
                x = np.column_stack([x, np.ones(len(x))])
                p = probability(x @ weights)
                sums[:, 0] += x.T @ (p - batch.column(0).to_numpy())
                sums[:, 1:] += (x * (p * (1 - p))[:, None]).T @ x
            yield pa.record_batch([pa.array([sums.ravel()], pa.list_(pa.float64()))], names=["sums"])

        found = map_batches(rows, add_up, "sums array<double>").toArrow()["sums"].to_pylist()
        sums = np.sum(found, axis=0).reshape(width + 1, width + 2)
        change = np.linalg.solve(sums[:, 1:] + ridge, sums[:, 0] + ridge @ weights)
        weights = weights - change * min(1.0, 5.0 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-6:
            break
    return weights


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))
