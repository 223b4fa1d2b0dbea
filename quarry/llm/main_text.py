"""Main text of web pages from their flat text blocks.

A page is read as a flat list of text blocks. Each has its number of words and
its link density (the share of words inside links), and so have its neighbours:
articles are runs of long blocks with few links. Where the page marks its parts
(``nav``, ``article``, ``class="comments"``), that is a further feature. A
decision tree trained on a small labelled table tells article blocks from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.arrow import map_texts, utf8
from quarry.llm.example_pages import PAGES

#: Elements that part text into blocks. The second group can hold whole parts of a page.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figcaption hr address caption".split())
PARTS = frozenset("html body div section article main nav header footer aside form ul ol dl table figure fieldset dialog menu details".split())
OUTSIDE = frozenset("nav footer aside form dialog menu".split())
#: Words in class, id or role that mark a part as outside the article.
OUTSIDE_HINTS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie
    cookies copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo promoted recommended related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that such a name may have besides inside an article: ``related-posts`` is a
#: list of links, but ``related-work`` can be a section of the text.
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content form group icons inner items left links list
    main outer page panel post posts right section site stories top wrap wrapper""".split()
)
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    # Comments, and elements whose text isn't markup.
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|iframe|textarea)\b.*?(?:</\1\s*>|\Z)"
    # Controls and drawings; one that is closed at once, or never, is just a tag.
    rf"|<(svg|select|button|object)\b{_ATTRIBUTES}(?<!/)>(?:[^<]|<(?!/?\2\b))*+</\2\s*>"
    rf"|<(/?)([a-z][a-z0-9]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/a-z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


class Block(NamedTuple):
    """part: 1 inside the article, -1 outside, 0 unknown."""

    text: str
    words: int
    linked: int
    part: int


class Part:
    """An element that can hold blocks. One that wraps the article takes no hints:
    ``class="has-sidebar"`` then tells of the page's layout."""

    def __init__(self, tag: str, attributes: str, parent: Part | None):
        self.tag, self.parent = tag, parent
        found = {name.lower(): "".join(values).lower() for name, *values in _ATTRIBUTE.findall(attributes)}
        self.hidden = "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", "")) is not None
        self.names = [set(re.split("[^a-z]+", name)) - {""} for a in ("class", "id", "role") for name in found.get(a, "").split()]
        self.wraps = tag in ("html", "body")

    def place(self, within: int) -> int:
        """1 inside the article, -1 outside, 0 unknown; ``within`` is the parent's place."""
        if within < 0 or self.tag in OUTSIDE or self.tag == "header" and not within or self.hidden:
            return -1
        own = self.tag in ("article", "main")
        if not self.wraps:
            hints = (words & OUTSIDE_HINTS and (words <= OUTSIDE_HINTS | LAYOUT_WORDS or not (own or within)) for words in self.names)
            if any(hints) or not within and any("header" in words for words in self.names):
                return -1
        return 1 if own else within


def _places(parts: list[Part]) -> dict[Part | None, int]:
    """The place of each part; parents come before their children. The wrappers are
    those of the first main element and of the first article (inside it, if there is
    one): later articles can be comments or teasers, whose lists keep their hints."""
    own = [p for p in parts if p.tag in ("article", "main") and p.place(0) > 0]
    main = next((p for p in own if p.tag == "main"), None)
    inside = {main}  # without a main element, None: the parent of the outermost parts
    for part in parts:
        if part.parent in inside:
            inside.add(part)
    article = next((p for p in own if p.tag == "article" and p in inside), None)
    for part in (main, article):
        while part := part and part.parent:
            part.wraps = True
    places: dict[Part | None, int] = {None: 0}
    for part in parts:
        places[part] = part.place(places[part.parent])
    return places


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, white space made single spaces."""
    blocks: list[tuple[str, int, int, Part | None]] = []
    parts: list[Part] = []
    opened: list[Part] = []
    pieces: list[str] = []
    held: Counter = Counter()  # open parts by tag
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if words := "".join(pieces).split():
            blocks.append((" ".join(words), len(words), min(linked, len(words)), opened[-1] if opened else None))
        pieces.clear()
        linked = 0

    def read(end: int) -> None:
        nonlocal linked
        if end > at:
            pieces.append(unescape(html[at:end]))
            linked += in_link and len(pieces[-1].split())

    for m in _MARKUP.finditer(html):
        read(m.start())
        at = m.end()
        tag = (m[4] or "").lower()
        if tag == "a":
            in_link = not m[3]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS or tag in PARTS:
            close()
            if tag in PARTS and not m[3]:
                opened.append(Part(tag, m[5], opened[-1] if opened else None))
                parts.append(opened[-1])
                held[tag] += 1
            elif held[tag]:
                while (last := opened.pop().tag) != tag:
                    held[last] -= 1
                held[tag] -= 1
    read(len(html))
    close()
    places = _places(parts)
    return [Block(*block, places[part]) for *block, part in blocks]


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Part, and words and link density of each block, the one before and the one after."""
    own = [(0.0, 0.0), *((float(b.words), b.linked / b.words) for b in blocks), (0.0, 0.0)]
    return [(b.part, *own[i + 1], *own[i], *own[i + 2]) for i, b in enumerate(blocks)]


#: (feature, largest value on the left, left, right), or the answer.
Tree = tuple[int, float, "Tree", "Tree"] | bool


def train(x: np.ndarray, y: np.ndarray, depth: int = 5) -> Tree:
    """Decision tree by least Gini impurity; ties go to the first feature and cut."""
    if depth == 0 or y.all() or not y.any():
        return bool(2 * y.sum() > len(y))
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            left = x[:, feature] <= cut
            impurity = sum(s.sum() * (1 - s.mean()) for s in (y[left], y[~left]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, float(cut), left
    if best is None:
        return bool(2 * y.sum() > len(y))
    _, feature, cut, left = best
    return feature, cut, train(x[left], y[left], depth - 1), train(x[~left], y[~left], depth - 1)


def decide(tree: Tree, row: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def trained_tree(pages: tuple[str, ...] = PAGES) -> Tree:
    """Tree of labelled pages, whose blocks start with + or -."""
    read = [text_blocks(page) for page in pages]
    return train(np.array([f for b in read for f in features(b)]), np.array([x.text[0] == "+" for b in read for x in b]))


def main_text(html: str, tree: Tree) -> str:
    """The article's blocks, one to a line."""
    blocks = text_blocks(html)
    return "\n".join(b.text for b, row in zip(blocks, features(blocks), strict=True) if decide(tree, row))


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Null and empty pages have an empty text, and so have pages without an
    article. Repeated rows are read each by itself; further columns are ignored.
    """
    tree = trained_tree()

    def run(batch: pa.RecordBatch) -> dict:
        texts = [main_text(x.decode(), tree) for x in utf8(batch, "html")]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": list(map(len, texts))}

    return map_texts(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string, n_chars long", "html")
