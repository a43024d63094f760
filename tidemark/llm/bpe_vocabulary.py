"""Vocabularies of byte-level BPE tokenizers and which tokens may stand side by side."""

from __future__ import annotations

import base64
import json
import sys
from typing import NamedTuple

NEVER = sys.maxsize

# Pairs of tokens that a worker remembers before it starts afresh.
REMEMBERED_PAIRS = 250_000


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary.

    ``ids`` maps a token's bytes to its id, ``merged`` maps two neighbouring ids
    to the id they merge into, ``halves`` is its inverse, ``order`` says when a
    merge takes place (-1 for single bytes) and ``special`` is a string that is
    one token whenever it occurs.
    """

    ids: dict[bytes, int]
    merged: dict[tuple[int, int], int]
    halves: dict[int, tuple[int, int]]
    order: dict[int, int]
    special: bytes = b""

    @property
    def longest(self) -> int:
        return max(map(len, self.ids))


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary stored as JSON."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_json(content: str | bytes) -> Vocabulary:
    """The vocabulary of a ``tokenizers`` file of the byte-level BPE kind."""
    stored = json.loads(content)
    model, letters = stored["model"], _byte_letters()
    special = [t["content"] for t in stored["added_tokens"] if t["special"]]
    if len(special) > 1:
        raise ValueError("only one special token is supported")
    ids = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    pairs = [(model["vocab"][a], model["vocab"][b], model["vocab"][a + b]) for a, b in merges]
    return _with_merges(ids, pairs, special[0].encode() if special else b"")


def read_ranks(content: bytes) -> Vocabulary:
    """The vocabulary of a ``tiktoken`` rank file, in which a token's id is its rank.

    The file lists no merges: a token is made of the two that the merges of
    lower rank leave of its bytes.
    """
    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    pairs = []
    for token, rank in sorted(ids.items(), key=lambda item: item[1]):
        if len(token) > 1:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                best, at = min((ids.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
                if best >= rank:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == 2:
                pairs.append((ids[parts[0]], ids[parts[1]], rank))
    return _with_merges(ids, pairs, b"")


def _with_merges(ids: dict[bytes, int], pairs: list[tuple[int, int, int]], special: bytes) -> Vocabulary:
    order = {i: -1 for token, i in ids.items() if len(token) == 1}
    merged, halves = {}, {}
    for place, (left, right, whole) in enumerate(pairs):
        merged[left, right] = whole
        halves.setdefault(whole, (left, right))
        order.setdefault(whole, place)
    reached = {token: i for token, i in ids.items() if i in order}
    return Vocabulary(reached, merged, halves, order, special)


class Neighbours(dict):
    """Tells whether BPE can leave one token directly before another.

    ``neighbours[left << 20 | right]`` is worked out at the first request.

    Merging works from the lowest merge up.  Seen from the border between two
    tokens, the token on its left grows through the right halves it was made
    of, the one on its right through its left halves.  The border stands if no
    two of these stages that exist at the same time would merge with each other.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._merged = {left << 20 | right: vocabulary.order[whole] for (left, right), whole in vocabulary.merged.items()}
        self._halves, self._order = vocabulary.halves, vocabulary.order

    def _stages_at(self, token: int, side: int) -> list[tuple[int, int]]:
        """The stages of a token at its left (0) or right (1) edge, each with the time at which it ends."""
        found = [(token, NEVER)]
        while token in self._halves:
            until = self._order[token]
            token = self._halves[token][side]
            found.append((token, until))
        return found

    def __missing__(self, pair: int) -> bool:
        if len(self) > REMEMBERED_PAIRS:
            self.clear()
        merged, rights = self._merged, self._stages_at(pair & 0xFFFFF, 0)
        stands = True
        for a, a_until in self._stages_at(pair >> 20, 1):
            a <<= 20
            for b, b_until in rights:
                # Of equal merges the leftmost comes first.
                if (a | b) in merged and (when := merged[a | b]) < a_until and when <= b_until:
                    stands = False
        self[pair] = stands
        return stands
