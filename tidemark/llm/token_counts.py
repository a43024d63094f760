"""Exact token counts of texts and of all their prefixes under byte-level BPE.

BPE has a property that allows dynamic programming over prefixes: the last
token of a prefix's encoding, taken off, leaves the encoding of the shorter
prefix.  So for each prefix it is enough to find its one last token, the one
that may stand next to the last token of what precedes it; the count is then
one more than that of the shorter prefix.  Truncation and budget questions are
look-ups in these counts; nothing is encoded again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe_vocabulary import Neighbours, Vocabulary, read_json
from tidemark.llm.text_buffers import (
    SPACE,
    TextSlice,
    character_classes,
    code_points,
    distinct_spans,
    pieces_of,
    text_slices,
)
from tidemark.llm.workers import broadcast_file, map_batches, remembered

# Pieces whose counts a worker remembers; beyond that it starts afresh.
REMEMBERED_PIECES = 1_500_000

_LONG_CONTRACTIONS = (b"'re", b"'ve", b"'ll")


class PrefixCounts:
    """Token counts of pieces and texts, with every prefix's count on the way."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids = vocabulary.ids
        self._longest = vocabulary.longest
        self._stands = Neighbours(vocabulary)
        self._special = vocabulary.special
        self._totals: dict[bytes, int] = {}

    def of_pieces(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """For each piece the counts of its prefixes of 0, 1, 2, ... bytes.

        The yielded list is reused; of sorted pieces, only what differs from the
        piece before is worked out.
        """
        ids, stands, longest = self._ids, self._stands, self._longest
        before, last, counts = b"", [0], [0]
        for piece in pieces:
            shared = len(commonprefix((before, piece)))
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(piece) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(piece[start:end])
                    if token is not None and (not start or stands[last[start] << 20 | token]):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            before = piece
            yield counts

    def of_slice(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of a slice begin, and the token count of each."""
        starts = pieces_of(part, self._special)
        if not len(starts):
            return starts, np.zeros(0, np.int64)
        pieces, which = distinct_spans(part.data, starts)
        if len(self._totals) > REMEMBERED_PIECES:
            self._totals.clear()
        totals = self._totals
        new = sorted(piece for piece in pieces if piece not in totals)
        for piece, counts in zip(new, self.of_pieces(new)):
            totals[piece] = 1 if piece == self._special else counts[-1]
        return starts, np.fromiter(map(totals.__getitem__, pieces), np.int64, len(pieces))[which]

    def of_prefixes(self, text: str) -> list[int]:
        """The token count of ``text[:k]`` for k = 0, 1, ..., len(text)."""
        return self.prefix_array(_one_text(text)).tolist()

    def prefix_array(self, whole: TextSlice) -> np.ndarray:
        """The token counts of all prefixes of one text, character by character.

        A prefix is split into the same pieces as the text but for its last ones:
        cutting a text after white space, inside a contraction or inside the
        special string changes how its end is split.  There the last pieces are
        looked up for the prefix itself.
        """
        if not len(whole.data):
            return np.zeros(1, np.int64)
        starts = pieces_of(whole, self._special)
        pieces, which = distinct_spans(whole.data, starts)
        order = sorted(range(len(pieces)), key=pieces.__getitem__)
        inside: list[np.ndarray] = [None] * len(pieces)
        for at, counts in zip(order, self.of_pieces(pieces[at] for at in order)):
            inside[at] = np.array(counts[1:], np.int64)
            if pieces[at] == self._special:
                inside[at][-1] = 1
        totals = np.array([counts[-1] for counts in inside])[which]
        before = np.cumsum(totals) - totals
        lengths = np.diff(np.append(starts, len(whole.data)))
        at_byte = np.repeat(before, lengths) + np.concatenate([inside[piece] for piece in which])

        points, lead = code_points(whole.data)
        ends = np.append(lead[1:], len(whole.data))
        found = np.append(0, at_byte[ends - 1])
        piece_at = np.searchsorted(starts, ends) - 1
        space = character_classes()[points] == SPACE
        resplit = (lead == starts[piece_at]) & space
        resplit[1:] &= space[:-1]
        resplit[0] = False
        cut = ends < np.append(starts[1:], len(whole.data))[piece_at]
        fragile = np.array([piece in _LONG_CONTRACTIONS or piece == self._special for piece in pieces])
        resplit |= cut & fragile[which[piece_at]]
        for k in np.flatnonzero(resplit):
            # Neither white space nor a contraction reaches back over more than one piece.
            piece = max(0, piece_at[k] - 1)
            tail = whole.data[starts[piece] : ends[k]]
            found[k + 1] = before[piece] + self.of_slice(TextSlice(0, tail, np.array([0, len(tail)])))[1].sum()
        return found

    def within(self, part: TextSlice, row: int, starts: np.ndarray, before: np.ndarray, budget: int) -> int:
        """Bytes of the longest run of whole pieces from the text's begin that has ``budget`` tokens at most."""
        first, last = np.searchsorted(starts, part.offsets[row : row + 2])
        fits = int(np.searchsorted(before[first : last + 1], before[first] + budget, side="right")) - 1
        end = starts[first + fits] if first + fits < last else part.offsets[row + 1]
        return int(end - part.offsets[row])


def _one_text(text: str) -> TextSlice:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return TextSlice(0, data, np.array([0, len(data)]))


@remembered
def _counter(vocabulary: bytes) -> PrefixCounts:
    return PrefixCounts(read_json(vocabulary))


def count_tokens(docs: DataFrame, vocabulary_file: str, budget: int = 512, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Size, token count and truncation point of every text.

    Returns the key with ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more
    than ``budget`` tokens) and ``budget_bytes``: how many bytes from the begin
    fit the budget when the text is cut between two words.  Null and empty texts
    have no tokens.  Repeated rows are counted each; other columns are ignored.
    ``vocabulary_file`` is read on the driver and sent along with the tasks.
    """
    vocabulary = broadcast_file(docs.sparkSession, vocabulary_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], []]
            for part in text_slices(batch.column(1)):
                starts, counts = counter.of_slice(part)
                before = np.concatenate(([0], np.cumsum(counts)))
                n_tokens = np.diff(before[np.searchsorted(starts, part.offsets)])
                kept = np.diff(part.offsets)
                for row in np.flatnonzero(n_tokens > budget):
                    kept[row] = counter.within(part, row, starts, before, budget)
                for column, values in zip(columns, (np.diff(part.offsets), n_tokens, kept)):
                    column.append(values)
            n_bytes, n_tokens, kept = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns)
            yield pa.record_batch(
                [batch.column(0), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > budget), pa.array(kept)],
                names=names,
            )

    names = [key, "n_bytes", "n_tokens", "over_limit", "budget_bytes"]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean, budget_bytes bigint"
    return map_batches(docs.select(key, text), count, schema)


def prefix_counts(docs: DataFrame, vocabulary_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The token count of every prefix of every text, to be kept beside the texts.

    Returns the key with ``counts``, an array of int that has the count of the
    first k characters at index k, from 0 to the whole text.  With it
    :func:`longest_within` answers any budget without encoding.  Null and empty
    texts have the count of the empty prefix only.  Repeated rows are counted
    each; other columns are ignored.
    """
    vocabulary = broadcast_file(docs.sparkSession, vocabulary_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                counts = []
                for begin, end in zip(part.offsets, part.offsets[1:]):
                    one = TextSlice(0, part.data[begin:end], np.array([0, end - begin]))
                    counts.append(counter.prefix_array(one).astype(np.int32))
                offsets = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                keys = batch.column(0).slice(part.first, len(part))
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(counts))
                yield pa.record_batch([keys, lists], names=[key, "counts"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), count, f"`{key}` {kind}, counts array<int>")


def longest_within(counts: Column, budget: Column | int) -> Column:
    """How many characters the longest prefix has that takes ``budget`` tokens at most.

    A longer prefix may take fewer tokens than a shorter one, as when its last
    letter completes a common word, so all prefixes are looked at.
    """
    return F.array_max(F.transform(counts, lambda n, k: F.when(n <= budget, k)))
