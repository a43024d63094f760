"""Word and piece positions of whole Arrow text columns, computed with numpy.

Spark hands a batch of texts to Python as one UTF-8 buffer with row offsets.
The functions here work on slices of that buffer, so that finding and hashing
the words of a thousand documents is a few array operations.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this many bytes; a longer text is a
# slice of its own.
SLICE_BYTES = 1 << 20

# The white space that separates words: space and \t \n \v \f \r.
WORD_BREAKS = np.zeros(256, dtype=bool)
WORD_BREAKS[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


class TextSlice(NamedTuple):
    """Consecutive texts: the row of the first one, their bytes and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices; a null text counts as an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Begin and end of each word in a slice, and the number of words before each text."""

    starts: np.ndarray
    ends: np.ndarray
    before: np.ndarray


def words_of(part: TextSlice) -> Words:
    """Maximal runs of bytes other than the six word breaks, never across two texts."""
    inside = ~WORD_BREAKS[part.data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    edges = part.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(start)
    return Words(starts, np.flatnonzero(end) + 1, np.searchsorted(starts, part.offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_PRIME = np.uint64((1 << 31) - 1)
_BASES = (0x2545F491, 0x1B873593)
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64)) % _PRIME


def _folded(values: np.ndarray) -> np.ndarray:
    """Values below 2**62 brought near the prime; equal modulo it."""
    return (values & _PRIME) + (values >> np.uint64(31))


def _powers(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each base its powers 0, 1, ..., ``size`` modulo the prime, and their inverses."""
    tables = []
    for base in _BASES:
        pair = []
        for step in (base, pow(base, -1, int(_PRIME))):
            table = np.ones(1, dtype=np.uint32)
            while len(table) <= size:
                more = table[: size + 1 - len(table)] * np.uint64(pow(step, len(table), int(_PRIME))) % _PRIME
                table = np.concatenate((table, more.astype(np.uint32)))
            pair.append(table)
        tables.append(tuple(pair))
    return tables


# The tables for a slice are kept; those for a longer text are not.
_slice_powers = functools.lru_cache(maxsize=1)(lambda: _powers(SLICE_BYTES))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans hash alike wherever they stand.

    Two polynomials modulo a prime tell the spans apart.  One modulo 2**64 would be
    cheaper, but texts as short as a thousand letters defeat it whatever its base.
    """
    tables = _slice_powers() if len(data) <= SLICE_BYTES else _powers(len(data))
    values = _BYTE_VALUES[data]
    found = (ends - starts).astype(np.uint64)
    for powers, inverses in tables:
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_folded(values * powers[: len(data)]), out=sums[1:])
        found = mixed(found) ^ ((sums[ends] - sums[starts]) % _PRIME * inverses[starts] % _PRIME)
    return mixed(found)


def span_dictionary(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct spans of a buffer that is cut without gaps at ``starts``, and which one each span is."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    spans = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    return spans.dictionary, spans.indices.to_numpy()


def distinct_spans(data: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """As :func:`span_dictionary`, with the spans as a list."""
    spans, which = span_dictionary(data, starts)
    return spans.to_pylist(), which


# Classes of characters, as the split pattern of byte-level BPE sees them.
SPACE, LETTER, NUMBER, OTHER = range(4)
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    first = np.array(first)
    classes[first == "L"] = LETTER
    classes[first == "N"] = NUMBER
    classes[_SPACES] = SPACE
    return classes


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of valid UTF-8 and the byte at which each begins."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[lead].astype(np.int32)
    long = np.flatnonzero(points >= 0x80)
    if len(long):
        at, head = lead[long], points[long]
        extra = (head >= 0xC0).astype(np.int8) + (head >= 0xE0) + (head >= 0xF0)
        value = head & (0x3F >> extra)
        for k in (1, 2, 3):
            more = extra >= k
            value[more] = (value[more] << 6) | (data[at[more] + k] & 0x3F)
        points[long] = value
    return points, lead


def pieces_of(part: TextSlice, special: bytes = b"") -> np.ndarray:
    """Where the pieces begin that byte-level BPE encodes one by one.

    The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.  They leave no gap, so each ends where
    the next one begins.  An occurrence of ``special`` is a piece of its own, and
    what stands on either side of it is split as separate texts.
    """
    if not len(part.data):
        return np.zeros(0, np.int64)
    points, lead = code_points(part.data)
    kind = character_classes()[points]
    n = len(points)
    edge = np.zeros(n + 1, dtype=bool)
    edge[np.searchsorted(lead, part.offsets)] = True
    inner = _special_spans(part, special, lead, edge) if special else []

    space = kind == SPACE
    begins = edge[:-1].copy()
    before_text = np.zeros(n, dtype=bool)  # a space that a word, number or symbol of the same text follows
    before_text[:-1] = space[:-1] & ~space[1:] & ~edge[1:-1]
    begins |= before_text
    begins[1:] |= np.where(
        space[:-1],
        ~space[1:] & (points[:-1] != 0x20),
        kind[1:] != kind[:-1],
    )
    _split_contractions(points, begins, edge)
    for first, last in inner:
        begins[first + 1 : last] = False
    return lead[begins]


def _split_contractions(points: np.ndarray, begins: np.ndarray, edge: np.ndarray) -> None:
    n = len(points)
    at = np.flatnonzero(begins & (points == ord("'")))
    at = at[at + 1 < n]
    at = at[~edge[at + 1]]
    one = points[at + 1]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = at[~short & (at + 2 < n)]
    long = long[~edge[long + 2]]
    pair = points[long + 1] * 256 + np.minimum(points[long + 2], 255)
    long = long[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]
    for where, length in ((at[short], 2), (long, 3)):
        begins[where + 1] = False
        after = where + length
        begins[after[after < n]] = True


def _special_spans(part: TextSlice, special: bytes, lead: np.ndarray, edge: np.ndarray) -> list[tuple[int, int]]:
    spans, data, at = [], part.data.tobytes(), 0
    while (at := data.find(special, at)) >= 0:
        end = at + len(special)
        row = int(np.searchsorted(part.offsets, at, side="right")) - 1
        if end <= part.offsets[row + 1]:
            first, last = np.searchsorted(lead, (at, end))
            edge[first] = edge[last] = True
            spans.append((int(first), int(last)))
            at = end
        else:
            at += 1
    return spans
