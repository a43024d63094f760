"""Toxicity from two Kneser-Ney language models, one of toxic and one of ordinary text.

Each model reads a word in groups of letters: its first four, the next three, the
rest.  It gives a group's probability after those before it from the counts of its
class.  From each count a discount is taken, and the mass so won is spread by the
shorter context, in which a group counts as often as there are different groups that
it follows.  These backoff counts are shared by both models, so what is rare is
judged alike by both, and only what one class clearly prefers tells them apart.

The two log-likelihoods are compared per word: over the whole text, and over the
passage where toxic language leads most, so that a long text can't hide it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled_rows import fit_logistic_by_task, fold_of, probability, with_labels
from tidemark.llm.text_buffers import LOWER_ASCII, TextSlice, Words, mixed, span_hashes, text_slices, words_of
from tidemark.llm.work_tables import written
from tidemark.llm.workers import map_batches

# Bytes of a word in the first steps of the model; the last step is the whole word.
STEPS = (4, 7)
DISCOUNT = 3

# Words in the passages that are looked for: single words and short runs.
PASSAGES = (1, 4)

# Models of up to this many expressions are sent to every task; larger ones are
# joined to the expressions of blocks of 2 ** BLOCK_BITS texts.
SENT_EXPRESSIONS = 4_000_000
BLOCK_BITS = 8

_ROOT = 0


def expressions(part: TextSlice) -> tuple[Words, tuple[np.ndarray, np.ndarray], list[np.ndarray]]:
    """The words of a slice, where each begins and ends, and for each step a number for what is read of it.

    Symbols around a word are not part of it.
    """
    data = LOWER_ASCII[part.data]
    words = words_of(part)
    letter = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    at = np.flatnonzero(letter)
    if len(at):
        starts = at[np.minimum(np.searchsorted(at, words.starts), len(at) - 1)]
        ends = at[np.searchsorted(at, words.ends) - 1] + 1
        bare = (starts >= words.starts) & (starts < words.ends) & (ends > starts)
        starts, ends = np.where(bare, starts, words.starts), np.where(bare, ends, words.ends)
    else:
        starts, ends = words.starts, words.ends
    read = [span_hashes(data, starts, np.minimum(starts + size, ends)) for size in STEPS]
    read.append(span_hashes(data, starts, ends))
    return words, (starts, ends), [mixed(r + np.uint64(step)).view(np.int64) for step, r in enumerate(read, 1)]


class Model(NamedTuple):
    """For known expressions, by number, how much more likely the toxic model finds their last group."""

    numbers: np.ndarray
    leads: np.ndarray

    def word_leads(self, steps: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(steps[0]))
        if len(self.numbers):
            before = np.full(len(total), _ROOT, np.int64)
            for step in steps:
                _, first, which = np.unique(step, return_index=True, return_inverse=True)
                leads = self._known(~before[first], np.zeros(len(first)))
                total += self._known(step[first], leads)[which]
                before = step
        return total

    def _known(self, numbers: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.numbers, numbers), len(self.numbers) - 1)
        return np.where(self.numbers[at] == numbers, self.leads[at], otherwise)

    def compare(self, part: TextSlice) -> np.ndarray:
        """For each text the toxic model's lead per word: over all of it, and in its most toxic passages."""
        words, _, steps = expressions(part)
        sums = np.concatenate(([0.0], np.cumsum(self.word_leads(steps))))
        rows = np.zeros((len(part), 1 + len(PASSAGES)))
        for row, (begin, end) in enumerate(zip(words.before[:-1].tolist(), words.before[1:].tolist())):
            if end > begin:
                rows[row, 0] = (sums[end] - sums[begin]) / (end - begin)
                for column, size in enumerate(PASSAGES, 1):
                    length = min(size, end - begin)
                    passages = sums[begin + length : end + 1] - sums[begin : end + 1 - length]
                    rows[row, column] = passages.max() / size
        return rows


def _shorter(part: TextSlice, spans: tuple[np.ndarray, np.ndarray], steps: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each step, what is left of the expression and of its context without their oldest group."""
    starts, ends = spans
    data = LOWER_ASCII[part.data]
    second = np.minimum(starts + STEPS[0], ends)
    middle = mixed(span_hashes(data, second, np.minimum(starts + STEPS[1], ends)) + np.uint64(101)).view(np.int64)
    rest = mixed(span_hashes(data, second, ends) + np.uint64(102)).view(np.int64)
    return [(steps[0], np.full_like(middle, 1)), (middle, np.full_like(middle, 2)), (rest, middle)]


def _counted(rows: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts each expression occurs after its context ``begin``.

    ``shorter`` and ``shorter_begin`` are both without their oldest group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words, spans, steps = expressions(part)
                if not len(words.starts):
                    continue
                label = batch.column(0)[part.first : part.first + len(part)].to_numpy()
                row = np.repeat(np.arange(len(part)), np.diff(words.before))
                begin = np.full(len(row), _ROOT, np.int64)
                for step, (shorter, shorter_begin) in zip(steps, _shorter(part, spans, steps)):
                    number, first, which = np.unique(step, return_index=True, return_inverse=True)
                    held, text = np.divmod(np.unique(which * len(part) + row), len(part))
                    counts = [np.bincount(held[label[text] == k], minlength=len(number)) for k in (1, 0)]
                    columns = [number, begin[first], shorter[first], shorter_begin[first], *counts]
                    yield pa.record_batch(list(map(pa.array, columns)), names=[*keys, "toxic", "ordinary"])
                    begin = step

    keys = ["number", "begin", "shorter", "shorter_begin"]
    schema = ", ".join(f"{name} bigint" for name in [*keys, "toxic", "ordinary"])
    return map_batches(rows, count, schema).groupBy(*keys).agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit_leads(rows: DataFrame) -> DataFrame:
    """Both language models, from all rows of ``label`` and ``text``, reduced to what tells them apart.

    Returns ``number`` and ``lead``, how much more likely the toxic model finds an
    expression after its context.  Expressions that neither class has more often than
    the discount differ only by how much mass their context passes on; that is kept
    once, under the inverse of the context's number."""
    counted = written(_counted(rows), "expressions")
    kinds = ("toxic", "ordinary")
    kept = {kind: F.greatest(F.col(kind) - DISCOUNT, F.lit(0)) for kind in kinds}
    frequent = counted.where(F.greatest(*kinds) > DISCOUNT)

    followed = counted.groupBy("begin").agg(
        *(F.sum(kind).alias(f"all_{kind}") for kind in kinds), *(F.sum(own).alias(f"kept_{kind}") for kind, own in kept.items())
    )
    followed = followed.where("kept_toxic + kept_ordinary > 0")

    def passed_on(kind: str) -> Column:
        everything = F.col(f"all_{kind}")
        return F.when(everything == 0, 1.0).otherwise((everything - F.col(f"kept_{kind}")) / everything)

    # A first group follows the texts that it occurs in, the others the groups before them.
    follows = F.when(F.col("begin") == _ROOT, F.col("toxic") + F.col("ordinary")).otherwise(1)
    shorter = counted.groupBy("shorter", "shorter_begin").agg(F.sum(follows).alias("here"))
    all_shorter = shorter.groupBy("shorter_begin").agg(F.sum("here").alias("anywhere"))

    def likelihood(kind: str) -> Column:
        everything = F.greatest(f"all_{kind}", F.lit(1))
        return kept[kind] / everything + passed_on(kind) * F.col("here") / F.col("anywhere")

    lead = F.log(likelihood("toxic") / likelihood("ordinary"))
    of_frequent = frequent.join(followed, "begin").join(shorter, ["shorter", "shorter_begin"]).join(all_shorter, "shorter_begin")
    of_rare = followed.select(F.bitwise_not("begin").alias("number"), F.log(passed_on("toxic") / passed_on("ordinary")).alias("lead"))
    return written(of_frequent.select("number", lead.alias("lead")).union(of_rare), "expression-leads")


def _model(leads: pa.Table) -> Model:
    leads = leads.sort_by("number")
    return Model(leads["number"].to_numpy(), leads["lead"].to_numpy())


def compare_texts(rows: DataFrame, leads: DataFrame, at_most_sent: int = SENT_EXPRESSIONS) -> DataFrame:
    """The rows with ``leads``, what ``Model.compare`` finds in their column ``text``."""
    columns, at = rows.columns, rows.columns.index("text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "leads array<double>"])

    def compared(batch: pa.RecordBatch, model: Model) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batch.column(at)):
            found = pa.array(list(model.compare(part)), pa.list_(pa.float64()))
            here = batch.slice(part.first, len(part)).columns[: len(columns)]
            yield pa.record_batch([*here, found], names=[*columns, "leads"])

    if leads.count() <= at_most_sent:
        model = rows.sparkSession.sparkContext.broadcast(_model(leads.toArrow()))
        return map_batches(rows, lambda batches: (b for batch in batches for b in compared(batch, model.value)), schema)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                words, _, steps = expressions(part)
                steps = [*steps, np.full_like(steps[0], ~_ROOT), *(~step for step in steps[:-1])]
                block = np.repeat(batch.column(0)[part.first : part.first + len(part)].to_numpy(), np.diff(words.before))
                for one in np.unique(block):
                    numbers = np.unique(np.concatenate([step[block == one] for step in steps]))
                    yield pa.record_batch([pa.array(np.full(len(numbers), one)), pa.array(numbers)], names=["block", "number"])

    def compare_block(texts: pa.Table, known: pa.Table) -> pa.Table:
        model = _model(known)
        return pa.Table.from_batches([b for batch in texts.to_batches() for b in compared(batch, model)])

    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("text block")
    blocks = written(rows.select("*", block), "text-blocks")
    of_block = map_batches(blocks.select("text block", "text"), needed, "block bigint, number bigint").distinct()
    known = of_block.join(leads, "number").groupBy("block")
    return blocks.groupBy("text block").cogroup(known).applyInArrow(compare_block, schema)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    folds: int = 3,
    held_out: int = 1,
    threshold: float = 0.7,
    text: str = "text",
    key: str = "doc_id",
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """How likely each whole text is toxic.

    The models learn from all labelled documents outside the fold ``held_out``; a
    quarter of these turns leads into probabilities.  Returns the key with
    ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on),
    and the columns ``carried`` as they are.  Null texts are scored like empty
    ones.  Without labelled documents of both kinds every score is 0.5.  Rows that
    repeat a key are scored each; other columns are ignored.
    """
    known = with_labels(docs, labels, label, folds, held_out, text, key)
    leads = fit_leads(known.where("part > 0").select("label", "text"))
    trial = written(compare_texts(known.where("part = 0").select("label", "text"), leads).select("label", "leads"), "known-leads")
    both = trial.agg(F.count_distinct("label")).first()[0] == 2
    line = fit_logistic_by_task(trial, 1 + len(PASSAGES)) if both else np.zeros(2 + len(PASSAGES))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array(batch.column(2).to_pylist(), dtype=float).reshape(-1, 1 + len(PASSAGES))
            scores = probability(found @ line[:-1] + line[-1])
            predicted = pa.array((scores >= threshold).astype(np.int32))
            columns = [batch.column(0), batch.column(1), pa.array(scores), predicted, *batch.columns[3:]]
            yield pa.record_batch(columns, names=[key, "held_out", "score", "predicted", *carried])

    kept = [F.col(name).alias(f"carried {i}") for i, name in enumerate(carried)]
    rows = docs.select(F.col(key).alias("key"), (fold_of(key, folds) == held_out).alias("held_out"), F.col(text).alias("text"), *kept)
    compared = compare_texts(rows, leads).select("key", "held_out", "leads", *(f"`carried {i}`" for i in range(len(carried))))
    types = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in carried)
    return map_batches(compared, score, f"`{key}` {docs.schema[key].dataType.simpleString()}, held_out boolean, score double, predicted int{types}")
