"""Text quality from n-grams: a linear model on features scaled by Naive Bayes.

Every text is a set of n-grams that it holds or not: of bytes, which see symbols
and letter case, and of word shapes, which see layout and repetition.  Each
n-gram's indicator is scaled by the logarithm of how much more often it occurs in
good than in poor texts.  A linear model with hinge loss is fitted to the scaled
indicators by dual coordinate descent, and its margins are turned into
probabilities on labelled texts that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.labelled_rows import fit_logistic, fold_of, labelled_sample, probability
from tidemark.llm.text_buffers import TextSlice, span_hashes, text_slices, words_of
from tidemark.llm.workers import map_batches

# N-grams are hashed to this many features, and at most this many labelled texts
# are used; both bound what the driver holds.
FEATURES = 1 << 16
LABELLED_TEXTS = 6000

_UPPER, _LOWER, _DIGIT, _SYMBOL, _WIDE = 1, 2, 4, 8, 16
_KINDS = np.full(256, _SYMBOL, dtype=np.uint8)
_KINDS[ord("A") : ord("Z") + 1] = _UPPER
_KINDS[ord("a") : ord("z") + 1] = _LOWER
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[128:] = _WIDE


def _slots(values: np.ndarray, salt: int) -> np.ndarray:
    spread = (values.astype(np.uint64) + np.uint64(salt << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(48)).astype(np.int64) & (FEATURES - 1)


def text_features(part: TextSlice) -> Iterator[np.ndarray]:
    """The features that each text of a slice has, in order."""
    data = part.data.astype(np.uint32)
    grams = [data, data[:-1] << 8 | data[1:], data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
    grams = [_slots(g, n) for n, g in enumerate(grams, 1)]
    words = words_of(part)
    hashes = span_hashes(part.data, words.starts, words.ends)
    shapes = np.zeros(0, np.uint32)
    if len(hashes):
        first, last = _KINDS[part.data[words.starts]], _KINDS[part.data[words.ends - 1]]
        inner = np.bitwise_or.reduceat(_KINDS[part.data], np.column_stack([words.starts, words.ends - 1]).ravel())[::2]
        repeats = np.zeros(len(hashes), np.uint32)
        repeats[1:] = hashes[1:] == hashes[:-1]
        size = np.minimum(np.log2(words.ends - words.starts).astype(np.uint32), 7)
        shapes = inner | first.astype(np.uint32) << 5 | last.astype(np.uint32) << 10 | repeats << 15 | size << 16
    runs = [_slots(shapes, 4), _slots(shapes[:-1].astype(np.uint64) << np.uint64(20) | shapes[1:], 5)]
    has = np.zeros(FEATURES, dtype=bool)
    for row in range(len(part)):
        has[:] = False
        begin, end = part.offsets[row : row + 2]
        for n, slots in enumerate(grams):
            has[slots[begin : max(begin, end - n)]] = True
        begin, end = words.before[row : row + 2]
        for n, slots in enumerate(runs):
            has[slots[begin : max(begin, end - n)]] = True
        yield np.flatnonzero(has).astype(np.int32)


def log_count_ratios(texts: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """For each feature the logarithm of its share among texts with label 1 over that among the others."""
    shares = []
    for label in (1, 0):
        held = [f for f, y in zip(texts, labels) if y == label]
        counts = smoothing + np.bincount(np.concatenate([np.zeros(0, np.int32), *held]), minlength=FEATURES)
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def fit_hinge(texts: list[np.ndarray], labels: np.ndarray, scales: np.ndarray, cost: float = 1.0, rounds: int = 20) -> np.ndarray:
    """Weights of a linear model with squared hinge loss, fitted by dual coordinate descent."""
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [scales[f] / max(np.linalg.norm(scales[f]), 1e-12) for f in texts]
    weights, duals = np.zeros(FEATURES), np.zeros(len(texts))
    softness = 1 / (2 * cost)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(texts)):
            slope = signs[i] * (weights[texts[i]] @ values[i]) - 1 + softness * duals[i]
            dual = max(duals[i] - slope / (1 + softness), 0.0)
            if dual != duals[i]:
                weights[texts[i]] += (dual - duals[i]) * signs[i] * values[i]
                duals[i] = dual
    return weights


def margins(texts: Iterator[np.ndarray] | list[np.ndarray], weights: np.ndarray, scales: np.ndarray) -> np.ndarray:
    return np.array([weights[f] @ scales[f] / max(np.linalg.norm(scales[f]), 1e-12) for f in texts])


def _features_of(rows: DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                features = pa.array([f.tobytes() for f in text_features(part)], pa.binary())
                here = slice(part.first, part.first + len(part))
                yield pa.record_batch([batch.column(0)[here], features, batch.column(2)[here]], names=["label", "features", "part"])

    found = map_batches(rows, describe, "label int, features binary, part int").toArrow().sort_by([("features", "ascending")])
    features = [np.frombuffer(f, dtype=np.int32) for f in found["features"].to_pylist()]
    return features, found["label"].to_numpy(), found["part"].to_numpy()


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    folds: int = 5,
    held_out: int = 0,
    threshold: float = 0.3,
    labelled_texts: int = LABELLED_TEXTS,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """How likely each whole text is of good quality.

    The model learns from at most ``labelled_texts`` labelled documents, none of
    them in the fold ``held_out``.  Returns the key with ``held_out``, ``score`` (0
    to 1) and ``predicted`` (1 from ``threshold`` on).  Null texts are scored like
    empty ones.  Without labelled documents of both kinds every score is 0.5.
    Rows that repeat a key are scored each; other columns are ignored.
    """
    sample = labelled_sample(docs, labels, label, labelled_texts, folds, held_out, text, key)
    features, known, part = _features_of(sample)
    scales, weights, line = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(2)
    if len(set(known.tolist())) == 2:
        seen = part > 0
        if len(set(known[seen].tolist())) < 2 or len(set(known[~seen].tolist())) < 2:
            seen = np.ones(len(known), dtype=bool)
        learnt = [f for f, s in zip(features, seen) if s]
        scales = log_count_ratios(learnt, known[seen])
        weights = fit_hinge(learnt, known[seen], scales)
        other = ~seen if not seen.all() else seen
        line = fit_logistic(margins([f for f, o in zip(features, other) if o], weights, scales)[:, None], known[other])
    model = docs.sparkSession.sparkContext.broadcast((weights * scales, scales**2, line))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, square, (slope, constant) = model.value
        for batch in batches:
            for part in text_slices(batch.column(2)):
                margin = np.array([product[f].sum() / max(np.sqrt(square[f].sum()), 1e-12) for f in text_features(part)])
                scores = probability(slope * margin + constant)
                here = slice(part.first, part.first + len(part))
                predicted = pa.array((scores >= threshold).astype(np.int32))
                yield pa.record_batch(
                    [batch.column(0)[here], batch.column(1)[here], pa.array(scores), predicted],
                    names=[key, "held_out", "score", "predicted"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, (fold_of(key, folds) == held_out).alias("held_out"), text)
    return map_batches(rows, score, f"`{key}` {kind}, held_out boolean, score double, predicted int")
