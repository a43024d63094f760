"""The main text of web pages, found by a conditional random field over their blocks.

A page is read as a sequence of leaf blocks: runs of text that no block-level tag
interrupts.  A linear-chain conditional random field labels the sequence.  It
sees for each block the tags around it, the words of their classes, and the shape
of the text, and it knows that articles and menus are longer than one block.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.labelled_pages import MARK, labelled_pages
from tidemark.llm.workers import map_batches

TRAINING_PAGES = 400
TRAINING_ROUNDS = 12

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var "
    "math annotation annotation-xml merror mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
_SILENT = set("script style noscript template title iframe object svg select textarea annotation annotation-xml".split())
# What an opening tag ends when it is still open.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_WITHIN = set("ul ol dl table div section article main aside".split())


class Block(NamedTuple):
    """A leaf block: its text, what encloses it, and how many of its characters are links."""

    text: str
    path: tuple[tuple[str, ...], ...]
    linked: int


class BlockParser(HTMLParser):
    """Cuts a page into leaf blocks; unclosed and stray tags are put up with as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, ...]] = []
        self._text: list[str] = []
        self._path: tuple[tuple[str, ...], ...] = ()
        self._linked = 0

    def _finish_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(Block(text, self._path, self._linked))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in _INLINE and tag != "br":
            self._finish_block()
        if tag in _VOID:
            return
        if tag == "body":
            self._open = [element for element in self._open if element[0] == "html"]
        if tag not in _INLINE:
            self._close({"p"} | _ENDS.get(tag, set()), stop=_WITHIN)
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self._open.append((tag, *re.findall(r"[a-z]+", names.lower())))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._finish_block()
        self._close({tag})

    def _close(self, tags: set[str], stop: set[str] = frozenset()) -> None:
        """Close the innermost open element with one of these tags, and all inside it."""
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] in tags:
                del self._open[at:]
                return
            if self._open[at][0] in stop:
                return

    def handle_data(self, data: str) -> None:
        if any(element[0] in _SILENT for element in self._open):
            return
        if not self._text or not "".join(self._text).strip():
            self._path = tuple(self._open)
        self._text.append(data)
        if any(element[0] == "a" for element in self._open):
            self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._finish_block()


def leaf_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


def block_features(blocks: list[Block]) -> Iterator[set[str]]:
    """What the model sees of each block."""
    before: tuple = ()
    for block in blocks:
        words = block.text.count(" ") + 1
        found = {"every block", f"words {min(words.bit_length(), 8)}", f"linked {4 * block.linked // len(block.text)}"}
        for tag, *names in block.path:
            found.add(f"in {tag}")
            found.update(f"named {name}" for name in names)
        if block.path:
            found.add(f"tag {next((e[0] for e in reversed(block.path) if e[0] not in _INLINE), 'none')}")
        found.add("sentence" if block.text[-1] in ".!?…\"'”»。" else "no sentence")
        if "©" in block.text:
            found.add("copyright")
        if block.path[:-1] == before[:-1]:
            found.add("beside the block before")
        before = block.path
        yield found


class ChainModel:
    """A linear-chain conditional random field with two labels, 1 for main text."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.moves = np.zeros((2, 2))

    def _scores(self, features: list[set[str]]) -> np.ndarray:
        nothing = np.zeros(2)
        return np.array([sum((self.weights.get(f, nothing) for f in found), nothing) for found in features])

    def label(self, features: list[set[str]]) -> list[int]:
        """The most likely sequence of labels (Viterbi)."""
        scores = self._scores(features).tolist()
        (aa, ab), (ba, bb) = self.moves.tolist()
        a, b = scores[0]
        came = []
        for here_a, here_b in scores[1:]:
            came.append((int(b + ba > a + aa), int(b + bb > a + ab)))
            a, b = max(a + aa, b + ba) + here_a, max(a + ab, b + bb) + here_b
        labels = [int(b > a)]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def learn(self, features: list[set[str]], labels: list[int], rate: float) -> None:
        """One step of gradient ascent on the likelihood of a labelled page."""
        scores = self._scores(features)
        n = len(scores)
        forth, back = np.zeros((n, 2)), np.zeros((n, 2))
        forth[0] = scores[0]
        for i in range(1, n):
            forth[i] = np.logaddexp(*(forth[i - 1][:, None] + self.moves)) + scores[i]
        for i in range(n - 2, -1, -1):
            back[i] = np.logaddexp(*(self.moves + scores[i + 1] + back[i + 1]).T)
        total = np.logaddexp(*forth[-1])
        gaps = -np.exp(forth + back - total)
        gaps[np.arange(n), labels] += 1
        for found, gap in zip(features, gaps):
            for f in found:
                self.weights[f] = self.weights.get(f, 0.0) * (1 - 1e-4 * rate) + rate * gap
        if n > 1:
            pairs = forth[:-1, :, None] + self.moves + (scores[1:] + back[1:])[:, None, :] - total
            slope = -np.exp(pairs).sum(axis=0)
            np.add.at(slope, (labels[:-1], labels[1:]), 1)
            self.moves += rate * slope


@functools.lru_cache(maxsize=1)
def trained_model(pages: int = TRAINING_PAGES, rounds: int = TRAINING_ROUNDS) -> ChainModel:
    model, examples = ChainModel(), []
    for page in labelled_pages(pages):
        blocks = leaf_blocks(page)
        labels = [int(MARK in block.text) for block in blocks]
        blocks = [block._replace(text=block.text.replace(MARK, "")) for block in blocks]
        examples.append((list(block_features(blocks)), labels))
    for done in range(rounds):
        for features, labels in examples:
            model.learn(features, labels, rate=0.1 / (1 + done))
    return model


def main_text(html: str, model: ChainModel) -> str:
    """The article's blocks in page order, with an empty line between them."""
    blocks = leaf_blocks(html)
    if not blocks:
        return ""
    labels = model.label(list(block_features(blocks)))
    return "\n\n".join(block.text for block, label in zip(blocks, labels) if label)


def extract_main_text(pages: DataFrame, html: str = "html", key: str = "page_id", url: str = "url") -> DataFrame:
    """The main text of every whole page.

    Returns the key and URL with ``text`` and ``n_chars``.  Character references
    are decoded and white space within a block is one space.  Pages without main
    text, and null pages, have an empty text.  Rows that repeat a key are handled
    each; other columns are ignored.
    """
    model = pages.sparkSession.sparkContext.broadcast(trained_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", model.value) for page in batch.column(2)]
            sizes = pa.array([len(text) for text in texts], pa.int64())
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], names=[key, url, "text", "n_chars"]
            )

    kind = pages.schema[key].dataType.simpleString()
    return map_batches(pages.select(key, url, html), extract, f"`{key}` {kind}, `{url}` string, text string, n_chars bigint")
