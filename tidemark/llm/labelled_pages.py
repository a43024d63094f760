"""Labelled web pages for training: made-up pages in which it is known what the article is.

A page is put together from regions as sites have them, in semantic tags or in
plain ``div``s with telling class names.  The texts are filler; only their shape
resembles real ones.  Text of the article is marked with a private character.
"""

from __future__ import annotations

import random

MARK = "\ue000"

_CONTAINERS = [
    ("<main><article>", "</article></main>"),
    ("<article>", "</article>"),
    ("<article class='post'>", "</article>"),
    ("<main>", "</main>"),
    ("<div class='content'>", "</div>"),
    ("<div id='main-content'><div class='article-body'>", "</div></div>"),
    ("<div class='post'><div class='entry-content'>", "</div></div>"),
    ("<section class='story'>", "</section>"),
    ("<div>", "</div>"),
]
_BEFORE = [
    "<header><a href='/'>{w}</a><p>{s}</p></header>",
    "<div class='header'><h2>{w}</h2></div>",
    "<nav><ul>{l}</ul></nav>",
    "<div class='menu'><ul>{l}</ul></div>",
    "<div id='navigation'>{l}</div>",
    "<div class='breadcrumbs'><a href='/'>{w}</a> &gt; <a href='/a'>{w}</a></div>",
    "<div class='cookie-notice'><p>{s}</p><button>{w}</button></div>",
    "<div class='banner notice'>{s}</div>",
    "<div class='ad'>{s}</div>",
    "<div class='advert sponsored'><p>{p}</p></div>",
]
_WITHIN = [
    "<div class='ad'>{s}</div>",
    "<div class='advertisement'>{p}</div>",
    "<aside><p>{s}</p></aside>",
    "<div class='share social'><a href='/s'>{w}</a> <a href='/t'>{w}</a></div>",
    "<form class='newsletter'><label>{s}</label><input><button>{w}</button></form>",
    "<div class='related'><ul>{l}</ul></div>",
]
_AFTER = [
    "<aside class='sidebar'><h3>{w}</h3><ul>{l}</ul><p>{p}</p></aside>",
    "<div class='sidebar'><p>{p}</p></div>",
    "<section class='comments'><h3>{w}</h3><div class='comment'><p>{p}</p></div><div class='comment'><p>{s}</p></div></section>",
    "<div id='comments'><ol><li><b>{w}</b> <p>{p}</p></li><li><p>{p}</p></li></ol></div>",
    "<form><p>{s}</p><input><button>{w}</button></form>",
    "<div class='related-posts'><h3>{w}</h3><ul>{l}</ul></div>",
]
_LAST = [
    "<footer>&copy; {w} &middot; {s}</footer>",
    "<footer><p>{s}</p><ul>{l}</ul></footer>",
    "<div class='footer'>&copy; {s}</div>",
    "",
]
_ARTICLE = [
    *["<p>{p}</p>"] * 8,
    "<p>{s}</p>",
    "<p>{w}.</p>",
    "<p><b>{p}<br>",
    "<p>{p} <a href='/x'>{x}</a> {x}</p>",
    "<h2>{h}</h2>",
    "<ul><li>{s}</li><li>{s}</li></ul>",
    "<blockquote><p>{p}</p></blockquote>",
    "<pre>{s}</pre>",
    "<table><tr><th>{w}</th><td>{s}</td></tr></table>",
    "<figure><figcaption>{s}</figcaption></figure>",
]


def _words(chance: random.Random, count: int) -> str:
    return " ".join("".join(chance.choices("aeiounrstlmd", k=chance.randint(2, 9))) for _ in range(count))


def _filled(chance: random.Random, region: str, mark: str = "") -> str:
    """A region with filler for {w} a word or two, {h} a heading, {s} a sentence, {p} a paragraph, {l} links."""

    def sentence(low: int, high: int) -> str:
        return _words(chance, chance.randint(low, high)).capitalize() + "."

    out = []
    for part in region.replace("{", "}").split("}"):
        if part == "w":
            out.append(mark + _words(chance, chance.randint(1, 2)).capitalize())
        elif part == "h":
            out.append(mark + _words(chance, chance.randint(2, 9)).capitalize())
        elif part == "s":
            out.append(mark + sentence(3, 14))
        elif part == "p":
            out.append(mark + " ".join(sentence(3, 20) for _ in range(chance.randint(1, 8))))
        elif part == "x":
            out.append(_words(chance, chance.randint(1, 3)))
        elif part == "l":
            out.append("".join(f"<li><a href='/{k}'>{_words(chance, chance.randint(1, 3))}</a></li>" for k in range(chance.randint(2, 7))))
        else:
            out.append(part)
    return "".join(out)


def labelled_pages(count: int, seed: int = 7) -> list[str]:
    chance = random.Random(seed)
    pages = []
    for _ in range(count):
        begin, end = chance.choice(_CONTAINERS)
        regions = [_filled(chance, r) for r in chance.sample(_BEFORE, chance.randint(0, 4))]
        regions.append(begin)
        if chance.random() < 0.9:
            regions.append(_filled(chance, "<h1>{h}</h1>", MARK))
        for _ in range(chance.randint(1, 12)):
            regions.append(_filled(chance, chance.choice(_ARTICLE), MARK))
            if chance.random() < 0.08:
                regions.append(_filled(chance, chance.choice(_WITHIN)))
        regions.append(end)
        regions += [_filled(chance, r) for r in chance.sample(_AFTER, chance.randint(0, 3))]
        regions.append(_filled(chance, chance.choice(_LAST)))
        pages.append(f"<html><head><title>{_words(chance, 4)}</title></head><body>{''.join(regions)}</body></html>")
    return pages
