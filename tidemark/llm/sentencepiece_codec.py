"""SentencePiece encoding and decoding by a table of distinct chunks.

A SentencePiece model sees a text as one string in which a marker stands for
each space and before the first word.  Where no piece of the model reaches from
a letter across a marker behind it, the runs of markers with the word behind
them can be segmented one by one.  So each distinct chunk is segmented once, and
a text's ids are those of its chunks, joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tidemark.llm.text_buffers import TextSlice, distinct_spans, text_slices
from tidemark.llm.workers import broadcast_file, map_batches, remembered

MARKER = "▁"

# What a worker remembers before it starts afresh; longer chunks aren't remembered.
REMEMBERED_CHUNKS = 600_000
LONGEST_REMEMBERED = 64


def chunks_stand_alone(model: bytes) -> bool:
    """Whether a model segments the chunks of a text independently of each other.

    It does if it leaves texts as they are but for the markers, and no piece has a
    marker behind another character.
    """
    stored = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = stored.normalizer_spec
    return (
        not rules.precompiled_charsmap
        and rules.add_dummy_prefix
        and rules.escape_whitespaces
        and not rules.remove_extra_whitespaces
        and not stored.trainer_spec.treat_whitespace_as_suffix
        and not any(re.search(f"[^{MARKER}]{MARKER}", piece.piece) for piece in stored.pieces)
    )


class ChunkTable:
    """The ids of the chunks met so far."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._alone = chunks_stand_alone(model)
        self._known: dict[bytes, list[int]] = {}

    def _segmented(self, chunks: list[bytes]) -> list[list[int]]:
        """The ids of each chunk, which begins with the space that the library would put before it."""
        ids = self.library.encode([chunk[1:].decode() for chunk in chunks], num_threads=1)
        return [found or [self.library.piece_to_id(MARKER)] for found in ids]

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice's texts, and where each text's ids begin and end.

        Each text that isn't empty begins with a space of its own making.
        """
        if not len(part.data):
            return np.zeros(0, np.int32), np.zeros(len(part.offsets), np.int64)
        begins = np.zeros(len(part.data) + 1, dtype=bool)
        if self._alone:
            space = part.data == 0x20
            begins[1:-1] = space[1:] & ~space[:-1]
        begins[part.offsets] = True
        starts = np.flatnonzero(begins[:-1])
        chunks, which = distinct_spans(part.data, starts)
        if len(self._known) > REMEMBERED_CHUNKS:
            self._known.clear()
        new = [chunk for chunk in chunks if chunk not in self._known]
        ids = dict(zip(new, self._segmented(new)))
        table = pa.array([ids.get(chunk) or self._known[chunk] for chunk in chunks], pa.large_list(pa.int32()))
        self._known.update((chunk, found) for chunk, found in ids.items() if len(chunk) <= LONGEST_REMEMBERED)
        joined = table.take(pa.array(which))
        borders = np.searchsorted(starts, part.offsets)
        return joined.flatten().to_numpy(), joined.offsets.to_numpy()[borders] - joined.offsets[0].as_py()


@remembered
def _chunk_table(model: Broadcast) -> ChunkTable:
    return ChunkTable(model.value)


def _with_leading_space(texts: pa.Array) -> pa.Array:
    """Texts with spaces for markers, and one more space before those that aren't empty."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARKER, " ")
    nothing, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    return pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(nothing, texts, space))


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The piece ids of every whole text, and the text that they decode to.

    Returns the key with ``n_tokens``, ``ids`` (binary: unsigned 32-bit integers,
    little-endian, the begin and end ids included) and ``decoded``.  Null and
    empty texts have the begin and end ids alone and decode to an empty text.
    Strings that look like control symbols are ordinary text.  Repeated rows are
    encoded each; other columns are ignored.  ``model_file`` is read on the
    driver and sent along with the tasks.  A model whose pieces cross markers, or
    that rewrites texts, gets each whole text as one chunk.
    """
    model = broadcast_file(docs.sparkSession, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _chunk_table(model)
        library = table.library
        for batch in batches:
            for part in text_slices(_with_leading_space(batch.column(1))):
                ids, borders = table.encode(part)
                ids = np.insert(ids, borders[:-1], library.bos_id())
                borders = borders + np.arange(len(borders))
                ids = np.insert(ids, borders[1:], library.eos_id()).astype("<u4")
                borders = borders + np.arange(len(borders))
                decoded = [library.decode(ids[a:b].tolist()) for a, b in zip(borders[:-1], borders[1:])]
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(borders.astype(np.int64) * 4), pa.py_buffer(ids)]
                )
                yield pa.record_batch(
                    [
                        batch.column(0).slice(part.first, len(part)),
                        pa.array(np.diff(borders).astype(np.int64)),
                        packed.cast(pa.binary()),
                        pa.array(decoded, pa.string()),
                    ],
                    names=[key, "n_tokens", "ids", "decoded"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), encode, f"`{key}` {kind}, n_tokens bigint, ids binary, decoded string")


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """The text of every row of packed ids, as ``text`` beside the key; null ids give an empty text."""
    model = broadcast_file(encoded.sparkSession, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _chunk_table(model).library
        for batch in batches:
            texts = [library.decode(np.frombuffer(row.as_py() or b"", "<u4").tolist()) or "" for row in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=[key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return map_batches(encoded.select(key, ids), decode, f"`{key}` {kind}, text string")
