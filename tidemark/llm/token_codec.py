"""Byte-level BPE as a transducer: bytes in, token ids out, and back.

The merges are compiled into a deterministic transducer that reads a piece of
text byte by byte.  Its state has, for each border at which a token may have
begun that is still open, the bytes since then, as a node in the tree of all
tokens, and the token before it.  A border stays open for no more bytes than the
longest token has.  Each byte ends exactly one token, the last one of what was
read so far; going back from a piece's last byte, these are its output.

All distinct pieces of a slice of texts are read at the same time, so that a
step is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.bpe_vocabulary import Vocabulary, read_ranks
from tidemark.llm.text_buffers import TextSlice, pieces_of, span_dictionary, text_slices
from tidemark.llm.workers import map_batches, remembered

# Pairs of tokens that a worker remembers; each has one place, which a later pair may take.
REMEMBERED_PAIRS = 1 << 20

# Longer pieces than two windows are read in windows of so many bytes, which is a whole
# number of repeats of most patterns, and as many more as it takes to agree with the next.
WINDOW = 2520
OVERLAP = 512

_NEVER = np.iinfo(np.int32).max


class Tables(NamedTuple):
    """A vocabulary compiled to arrays.

    The tree of tokens has a node for each beginning of a token: ``steps`` has
    node and next byte, sorted, ``nodes`` where that leads, ``token`` the id of a
    node's bytes or -1, and ``inner`` whether longer tokens begin so.  The first 256
    steps are those from the root.  ``pairs`` has the ids that merge, sorted, and ``when``
    the time of each merge.  By id, ``order`` says when a token is made (-1: it is
    a byte), ``left`` and ``right`` of what, and ``starts`` and ``sizes`` where its
    bytes are in ``data``; ids without a token have size -1.  The last id, which no
    text has, stands for the begin of a piece.
    """

    steps: np.ndarray
    nodes: np.ndarray
    token: np.ndarray
    inner: np.ndarray
    pairs: np.ndarray
    when: np.ndarray
    order: np.ndarray
    left: np.ndarray
    right: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    data: np.ndarray


def compiled(vocabulary: Vocabulary) -> Tables:
    steps = {byte: byte + 1 for byte in range(256)}
    token = [-1] * 257
    for spelled, i in vocabulary.ids.items():
        node = 0
        for byte in spelled:
            node = steps.setdefault(node << 8 | byte, len(token))
            if node == len(token):
                token.append(-1)
        token[node] = i
    keys = np.array(sorted(steps), np.int64)
    inner = np.zeros(len(token), bool)
    inner[keys >> 8] = True
    merges = sorted((left << 20 | right, vocabulary.order[whole]) for (left, right), whole in vocabulary.merged.items())
    pairs, when = np.array(merges, np.int64).reshape(-1, 2).T
    count = max(vocabulary.ids.values()) + 2
    order, left, right, starts, sizes = (np.full(count, -1, np.int32) for _ in range(5))
    order[list(vocabulary.order)] = list(vocabulary.order.values())
    wholes = list(vocabulary.halves)
    left[wholes], right[wholes] = np.array(list(vocabulary.halves.values()), np.int32).reshape(-1, 2).T
    ids = list(vocabulary.ids.values())
    sizes[ids] = lengths = np.array([len(spelled) for spelled in vocabulary.ids])
    starts[ids] = np.cumsum(lengths) - lengths
    return Tables(
        keys,
        np.array([steps[key] for key in keys.tolist()], np.int32),
        np.array(token, np.int32),
        inner,
        pairs.copy(),
        when.astype(np.int32),
        order,
        left,
        right,
        starts,
        sizes,
        np.frombuffer(b"".join(vocabulary.ids), np.uint8),
    )


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Transducer:
    """Reads pieces byte by byte and writes their BPE tokens."""

    def __init__(self, tables: Tables) -> None:
        self._tables = tables
        self._begin = len(tables.order) - 1
        self._known = np.full(REMEMBERED_PAIRS, -1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of pieces that aren't empty, one after the other, and where each piece's begin."""
        tables, first, at = self._tables, offsets[:-1], offsets[1:] - 1
        long = at - first >= 2 * WINDOW
        last = self._read(data, first[~long], at[~long])
        for begin, end in zip(first[long], offsets[1:][long]):
            last[begin:end] = self._read_in_windows(data[begin:end])
        if len(last) and last.min() < 0:
            raise ValueError("the vocabulary has no token for a byte of the text")
        written = np.zeros(len(data), bool)
        while len(at):
            written[at] = True
            at = at - tables.sizes[last[at]]
            inside = at >= first
            at, first = at[inside], first[inside]
        return last[written], np.concatenate(([0], np.cumsum(written)))[offsets]

    def _read(self, data: np.ndarray, at: np.ndarray, final: np.ndarray) -> np.ndarray:
        """The token that ends with each byte of the pieces, whose first and final bytes are given."""
        tables = self._tables
        last = np.full(len(data), -1, np.int32)
        goes_on = np.ones(len(data), bool)
        goes_on[final] = False
        before = np.full(len(at), self._begin, np.int32)
        # The open borders: the next byte to read, the node and the token before.
        byte, node, previous = at[:0], before[:0], before[:0]
        while len(at):
            node = _looked_up(tables.steps, tables.nodes, node.astype(np.int64) << 8 | data[byte], -1)
            open_ = np.flatnonzero(node >= 0)
            byte = np.concatenate((byte[open_], at))
            node = np.concatenate((node[open_], tables.nodes[data[at]]))
            previous = np.concatenate((previous[open_], before))
            token = tables.token[node]
            ends = np.flatnonzero(token >= 0)
            ends = ends[self._stand(previous[ends], token[ends])]
            last[byte[ends]] = token[ends]
            open_ = np.flatnonzero(goes_on[byte] & tables.inner[node])
            byte, node, previous = byte[open_] + 1, node[open_], previous[open_]
            at = at[goes_on[at]]
            before = last[at]
            at = at + 1
        return last

    def _read_in_windows(self, piece: np.ndarray) -> np.ndarray:
        """As ``_read`` for one long piece, of which overlapping windows are read at the same time.

        What follows depends on no more of the last tokens than the longest token
        has bytes.  Where two windows agree on these, they agree from there on.
        """
        begins = np.arange(0, len(piece) - OVERLAP, WINDOW)
        sizes = np.minimum(WINDOW + OVERLAP, len(piece) - begins)
        ends = np.cumsum(sizes)
        last = self._read(piece[_runs(begins, sizes)], ends - sizes, ends - 1)
        state = ends[:-1, None] - np.arange(1, self._tables.sizes.max() + 1)
        if (last[state] != last[state + OVERLAP]).any():
            return self._read(piece, np.array([0]), np.array([len(piece) - 1]))
        again = ends[:-1, None] + np.arange(OVERLAP)
        return np.delete(last, again.ravel())

    def _stand(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE can leave the left token directly before the right one."""
        pairs = left.astype(np.int64) << 20 | right
        places = (pairs * 0x9E3779B1 >> 16) % REMEMBERED_PAIRS
        known = self._known[places]
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            known[new] = pairs[new] << 1 | self._work_out(left[new], right[new])
            self._known[places[new]] = known[new]
        return (known & 1).astype(bool)

    def _work_out(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """As ``_stand``, from the merges.

        The merges that made the two tokens are undone, the latest first.  The
        border stands if what is on its sides at any time doesn't merge before
        one of the two merges with something else.
        """
        tables = self._tables
        stands = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left_until = right_until = np.full(len(left), _NEVER, np.int32)
        while len(rows):
            when = _looked_up(tables.pairs, tables.when, left.astype(np.int64) << 20 | right, _NEVER)
            # Of equal merges the leftmost comes first.
            merge = (when < left_until) & (when <= right_until)
            stands[rows[merge]] = False
            made = tables.order[left], tables.order[right]
            rest = np.flatnonzero(~merge & (np.maximum(*made) >= 0))
            rows, left, right, left_until, right_until = (x[rest] for x in (rows, left, right, left_until, right_until))
            left_made, right_made = (x[rest] for x in made)
            undo = left_made > right_made
            left_until, right_until = np.where(undo, left_made, left_until), np.where(undo, right_until, right_made)
            left, right = np.where(undo, tables.right[left], left), np.where(undo, right, tables.left[right])
        return stands


class Codec:
    """Encodes whole texts and decodes token ids."""

    def __init__(self, tables: Tables) -> None:
        self._tables = tables
        self._transducer = Transducer(tables)

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of a slice of texts, one text after the other, and where each text's begin."""
        starts = pieces_of(part)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(part) + 1, np.int64)
        pieces, which = span_dictionary(part.data, starts)
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(pieces) + 1]
        tokens, begins = self._transducer.encode(np.frombuffer(data, np.uint8)[: offsets[-1]], offsets)
        counts = np.diff(begins)[which]
        before = np.concatenate(([0], np.cumsum(counts)))
        return tokens[_runs(begins[which], counts)], before[np.searchsorted(starts, part.offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of token ids that begin at the offsets.

        A character's bytes may be spread over tokens.  Ids without a token, and
        ids of a text that aren't UTF-8 together, raise an error.
        """
        tables = self._tables
        sizes = tables.sizes[ids.view(np.uint32)]
        if len(sizes) and sizes.min() < 0:
            raise ValueError("there are ids that the vocabulary doesn't have")
        data = tables.data[_runs(tables.starts[ids], sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))[offsets]
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.large_string()).cast(pa.string())


def _broadcast_tables(spark: SparkSession, ranks_file: str) -> Broadcast:
    """The compiled vocabulary, which is worked out once for all workers."""
    with open(ranks_file, "rb") as file:
        return spark.sparkContext.broadcast(compiled(read_ranks(file.read())))


@remembered
def _codec(tables: Broadcast) -> Codec:
    return Codec(tables.value)


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The token ids of every whole text, and the text that they decode to.

    Returns the key with ``ids`` (array of int) and ``decoded``.  Null and empty
    texts have no ids and decode to an empty text.  Strings that look like
    special tokens are ordinary text.  Repeated rows are encoded each; other
    columns are ignored.  ``ranks_file`` is read on the driver and sent along
    with the tasks.
    """
    tables = _broadcast_tables(docs.sparkSession, ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tables)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                ids, offsets = codec.encode(part)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(part.first, len(part)),
                        pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                        codec.decode(ids, offsets),
                    ],
                    names=[key, "ids", "decoded"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), encode, f"`{key}` {kind}, ids array<int>, decoded string")


def decode_ids(encoded: DataFrame, ranks_file: str, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """The text of every row of token ids, as ``text`` beside the key; null ids give an empty text."""
    tables = _broadcast_tables(encoded.sparkSession, ranks_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tables)
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            found = lists.flatten().to_numpy(zero_copy_only=True)
            texts = codec.decode(found, np.concatenate(([0], np.cumsum(sizes))))
            yield pa.record_batch([batch.column(0), texts], names=[key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return map_batches(encoded.select(key, ids), decode, f"`{key}` {kind}, text string")
