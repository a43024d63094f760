"""Fill-in-the-middle training texts, assembled from seekable compressed frames.

A text is stored as independent Zstandard frames with the number of characters up
to the end of each.  Any part of it is then a list of frames: those that lie within
are taken as they are, and only the ones at its two ends are decompressed and cut.
Rearranging a text, however long, thus touches four frames at most, and what
needs all of its characters reads them frame by frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workers import map_batches

FRAME_CHARS = 1 << 16
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")

_FRAMES = "array<binary>"


class Frames(NamedTuple):
    """A text as compressed frames; ``ends`` counts the characters up to the end of each."""

    data: list[bytes]
    ends: list[int]

    def part(self, begin: int, end: int) -> Iterator[tuple[bytes, int]]:
        """The frames of ``text[begin:end]`` with their lengths; frames that lie within are not decompressed."""
        for at in range(bisect_right(self.ends, begin), bisect_left(self.ends, end) + 1 if begin < end else 0):
            first = self.ends[at - 1] if at else 0
            if begin <= first and self.ends[at] <= end:
                yield self.data[at], self.ends[at] - first
            else:
                text = unpacked(self.data[at])[max(begin - first, 0) : end - first]
                yield packed(text), len(text)

    def chunks(self, begin: int, end: int) -> Iterator[str]:
        """``text[begin:end]``, one frame after the other."""
        for at in range(bisect_right(self.ends, begin), bisect_left(self.ends, end) + 1 if begin < end else 0):
            first = self.ends[at - 1] if at else 0
            yield unpacked(self.data[at])[max(begin - first, 0) : end - first]


def packed(text: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(text.encode())


def unpacked(frame: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(frame).decode()


def frames_of(text: str) -> Frames:
    parts = [text[at : at + FRAME_CHARS] for at in range(0, len(text), FRAME_CHARS)]
    return Frames([packed(part) for part in parts], list(accumulate(map(len, parts))))


def joined(parts: list[tuple[bytes, int]]) -> Frames:
    return Frames([data for data, _ in parts], list(accumulate(size for _, size in parts)))


def arranged(text: Frames, form: str, first: int, second: int) -> Frames:
    """The text cut after ``first`` and ``second`` characters, in the order of a form, with its markers."""
    if form == "plain":
        return text
    end = text.ends[-1]
    marked = {PREFIX: (0, first), SUFFIX: (second, end), MIDDLE: (first, second)}
    order = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    parts = []
    for marker in order:
        parts += [(packed(marker), len(marker)), *text.part(*marked[marker])]
    return joined(parts)


def restored(output: Frames, form: str) -> Iterator[str]:
    """The chunks of the text that a form was made of, found by its markers."""
    end = output.ends[-1] if output.ends else 0
    if form == "plain":
        yield from output.chunks(0, end)
        return
    found, before, tail = {}, 0, ""
    for chunk in output.chunks(0, end):
        chunk = tail + chunk
        for marker in MARKERS:
            if marker not in found and (at := chunk.find(marker)) >= 0:
                found[marker] = before + at
        # A marker may begin in one frame and end in the next.
        tail = chunk[-2:]
        before += len(chunk) - len(tail)
    borders = sorted([*found.values(), end])
    for marker in (PREFIX, MIDDLE, SUFFIX):
        begin = found[marker]
        yield from output.chunks(begin + len(marker), borders[borders.index(begin) + 1])


def _drawn(key: str, seed: int, group: int) -> Column:
    """The ``group``-th 32 bits of an id's digest, as a whole number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("bigint")


def store_frames(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every text as frames: the key with ``n`` (characters), ``marked`` (whether it holds a marker),
    ``frames`` and ``ends``.  Null and empty texts have no frames."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored = [frames_of(row.as_py() or "") for row in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], *_columns(stored)], names=[key, "n", "marked", "frames", "ends"])

    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.greatest(*[F.contains(whole, F.lit(marker)) for marker in MARKERS])
    rows = docs.select(key, F.char_length(whole).cast("bigint").alias("n"), marked.alias("marked"), whole.alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return map_batches(rows, store, f"`{key}` {kind}, n bigint, marked boolean, frames {_FRAMES}, ends array<bigint>")


def _columns(stored: list[Frames]) -> list[pa.Array]:
    return [
        pa.array([frames.data for frames in stored], pa.list_(pa.binary())),
        pa.array([frames.ends for frames in stored], pa.list_(pa.int64())),
    ]


def fill_in_middle(
    stored: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1, key: str = "doc_id"
) -> DataFrame:
    """Rearranges ``rate`` percent of the texts of :func:`store_frames` into prefix, suffix and middle.

    Of these, ``suffix_first`` percent begin with the suffix ("spm"), the others with
    the prefix ("psm").  Where a text is cut follows from ``seed`` and its key alone.
    Empty texts and texts that hold a marker stay "plain".  Returns the key with
    ``n``, ``form``, ``prefix_chars``, ``middle_chars`` (null if plain), the output as
    ``frames`` and ``ends``, and its ``sha256``.  One after the other, the frames are
    a regular Zstandard file.  Rows without a key are all cut by the same numbers;
    rows that repeat one are handled each.
    """
    cuts = [F.pmod(_drawn(key, seed, group), F.col("n") + 1) for group in (0, 1)]
    plain = (F.col("n") == 0) | F.col("marked") | (_drawn(key, seed, 2) % 100 >= rate)
    form = F.when(plain, "plain").when(_drawn(key, seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    planned = stored.select(
        key, "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"), "frames", "ends"
    )

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, digests = [], []
            for row in batch.select(["frames", "ends", "form", "first", "second"]).to_pylist():
                output = arranged(Frames(row["frames"], row["ends"]), row["form"], row["first"], row["second"])
                digest = hashlib.sha256()
                for chunk in output.chunks(0, output.ends[-1] if output.ends else 0):
                    digest.update(chunk.encode())
                outputs.append(output)
                digests.append(digest.hexdigest())
            columns = [*batch.columns[:5], *_columns(outputs), pa.array(digests, pa.string())]
            yield pa.record_batch(columns, names=[key, "n", "form", "first", "second", "frames", "ends", "sha256"])

    kind = stored.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n bigint, form string, first bigint, second bigint, frames {_FRAMES}, ends array<bigint>, sha256 string"
    cut = F.col("form") != "plain"
    return map_batches(planned, arrange, schema).select(
        key, "n", "form",
        F.when(cut, F.col("first")).alias("prefix_chars"),
        F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"),
        "frames", "ends", "sha256",
    )


def restore_texts(outputs: DataFrame, *carried: str, key: str = "doc_id") -> DataFrame:
    """The texts that :func:`fill_in_middle` rearranged, found from ``frames``, ``ends`` and ``form`` alone.

    Returns the key and the ``carried`` columns with ``text``."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                "".join(restored(Frames(row["frames"], row["ends"]), row["form"]))
                for row in batch.select(["frames", "ends", "form"]).to_pylist()
            ]
            yield pa.record_batch([*batch.select([key, *carried]).columns, pa.array(texts, pa.string())], names=[key, *carried, "text"])

    columns = list(dict.fromkeys([key, *carried, "frames", "ends", "form"]))
    types = dict(outputs.dtypes)
    return map_batches(outputs.select(columns), restore, ", ".join(f"`{c}` {types[c]}" for c in (key, *carried)) + ", text string")
