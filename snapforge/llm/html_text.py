"""Main text of web pages: boosted trees over DOM nodes and a consistent choice of subtrees.

Each element gets a probability of holding main text, from the text and links below
it, its attribute words, depth and siblings. The choice of what to keep then runs over
the whole tree at once: main text begins at some element, may have parts cut out
below, and nothing inside a part that was cut comes back.

The trees learn from pages put together by ``sample_page``: common layouts with
random text, in which it is known what belongs to the article.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
from pyspark.sql import DataFrame

from snapforge.llm.boosted_trees import BoostedTrees
from snapforge.llm.words import map_texts

#: Generated pages to learn from.
TRAIN_PAGES = 600
#: What a change between main text and the rest costs, in log probability.
CHANGE = 1.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
SILENT = frozenset("head script style noscript template svg math iframe object canvas select textarea button option title".split())
#: Elements whose start ends a paragraph, and those a new element of the same kind ends.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
ENDS_SELF = frozenset("li dt dd tr td th option p".split())
SCOPE = frozenset("html body article aside blockquote div footer form header main nav section table td ul ol dl".split())


@dataclass
class Node:
    tag: str
    words: list[str]
    parent: int
    depth: int
    pieces: int = 0
    children: list[int] = field(default_factory=list)


#: A comment, a script or style with its content, a tag (its slash, name and attributes), or other markup.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>|<[a-zA-Z!/][^>]*\Z""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class PageTree:
    """Elements in page order, and text pieces as (element, text); None as text ends a block."""

    def __init__(self, html: str):
        self.nodes, self.text, self.open = [Node("", [], -1, 0)], [], [0]
        done = 0
        for found in _MARKUP.finditer(html):
            if found.start() > done:
                self.text.append((self.open[-1], unescape(html[done : found.start()])))
            done = found.end()
            _, slash, tag, rest = found.groups()
            if tag:
                tag = tag.lower()
                if tag not in INLINE:
                    self.text.append((self.open[-1], None))
                if slash:
                    self._end(tag)
                else:
                    self.start(tag, rest)
        if done < len(html):
            self.text.append((self.open[-1], unescape(html[done:])))

    def _end(self, tag: str, within: frozenset = frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            name = self.nodes[self.open[k]].tag
            if name == tag:
                del self.open[k:]
                return
            if name in within:
                return

    def start(self, tag: str, rest: str) -> None:
        if tag in ENDS_P:
            self._end("p", SCOPE)
        elif tag in ENDS_SELF:
            self._end(tag, SCOPE)
        if tag in VOID:
            return
        parent = self.open[-1]
        names = " ".join(filter(None, (x for m in _NAMES.findall(rest) for x in m))) if "=" in rest else ""
        words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()) if names else []
        self.nodes.append(Node(tag, words, parent, self.nodes[parent].depth + 1))
        self.nodes[parent].children.append(len(self.nodes) - 1)
        self.open.append(len(self.nodes) - 1)


def node_features(tree: PageTree, odds: dict[str, float]) -> tuple[np.ndarray, list[int]]:
    """A row of features for each element, and the characters of its own text (-1: never shown).

    ``odds``: how much an attribute word or tag speaks for main text.
    """
    nodes, n = tree.nodes, len(tree.nodes)
    own, marks, silent, link = [0] * n, [0] * n, [False] * n, [False] * n
    for k in range(1, n):
        node = nodes[k]
        silent[k] = silent[node.parent] or node.tag in SILENT
        link[k] = link[node.parent] or node.tag == "a"
    for k, piece in tree.text:
        if piece and not silent[k]:
            own[k] += len(piece.strip())
            marks[k] += piece.count(",") + piece.count(".")
    text, linked, tags, paragraphs = own[:], [o if x else 0 for o, x in zip(own, link)], [1] * n, [x.tag == "p" for x in nodes]
    for k in range(n - 1, 0, -1):
        up = nodes[k].parent
        text[up] += text[k]
        linked[up] += linked[k]
        tags[up] += tags[k]
        marks[up] += marks[k]
        paragraphs[up] += paragraphs[k]
    rows, best, worst = [], [0.0] * n, [0.0] * n
    whole = max(text[0], 1)
    for k, node in enumerate(nodes):
        high = low = 0.0
        for word in node.words:
            said = odds.get(word, 0.0)
            high, low = max(high, said), min(low, said)
        tag, up, length = odds.get("<" + node.tag, 0.0), max(node.parent, 0), max(text[k], 1)
        best[k], worst[k] = max(best[up], high, tag), min(worst[up], low, tag)
        rows.append((
            length, text[k] / whole, linked[k] / length, text[k] / tags[k], marks[k] / length, paragraphs[k],
            node.depth, len(nodes[up].children), text[k] / max(text[up], 1), high, low, tag, best[k], worst[k],
        ))
    return np.array(rows, np.float32), [-1 if x else o for x, o in zip(silent, own)]


def choose(tree: PageTree, p: np.ndarray, own: list[int]) -> list[bool]:
    """The elements whose own text is main text, in the likeliest choice without contradictions.

    From the root down, an element is before (0), in (1) or cut from (2) the main text;
    the state never falls.
    """
    n, nodes = len(tree.nodes), tree.nodes
    size = np.array(own)
    weight = np.where(size < 0, 0, 0.2 + np.log1p(np.maximum(size, 0)))
    before = (np.log(np.clip(1 - p, 1e-4, 1)) * weight).tolist()
    inside, after = (np.log(np.clip(p, 1e-4, 1)) * weight).tolist(), before[:]
    for k in range(n - 1, 0, -1):
        up = nodes[k].parent
        before[up] += max(before[k], inside[k] - CHANGE)
        inside[up] += max(inside[k], after[k] - CHANGE)
        after[up] += after[k]
    state = [0] * n
    for k in range(1, n):
        up = state[nodes[k].parent]
        state[k] = (int(before[k] < inside[k] - CHANGE), 1 + (inside[k] < after[k] - CHANGE), 2)[up]
    return [s == 1 and o >= 0 for s, o in zip(state, own)]


def kept_text(tree: PageTree, keep: list[bool]) -> str:
    """Text of the chosen elements: blocks joined by one space, white space inside them made one."""
    return " ".join("".join(" " if t is None else t for k, t in tree.text if t is None or keep[k]).split())


_SYLLABLES = "an be co da el fi ga ho in jo ka le mi no or pa qui ra se ti un va wo xi yo ze".split()
#: Names that page authors give to the parts of a page.
_MAIN = ["article", "main", "div.content", "div.post-content", "div.entry-content", "div.article-body", "div#main", "div.story", "section.post", "div.text", "div", "section"]
_REST = {
    "menu": ["nav", "ul.menu", "div.navbar", "div#navigation", "div.breadcrumbs", "nav.main-nav"],
    "header": ["header", "div.header", "div#top", "div.site-header", "div.masthead"],
    "footer": ["footer", "div.footer", "div#footer", "div.copyright", "div.site-footer"],
    "side": ["aside", "div.sidebar", "div.widget", "div.related", "aside.sidebar", "div.recommended", "section.related-posts"],
    "notice": ["div.cookie-notice", "div.notice", "div.alert", "div#cookie-banner", "div.newsletter", "div.disclaimer", "div.popup"],
    "ad": ["div.ad", "div.ads", "div.advert", "div.sponsored", "aside.promo", "div.banner", "section.advertisement"],
    "form": ["form", "form.search", "div.subscribe", "form.login"],
    "share": ["div.share", "div.social", "ul.tags", "div.author-bio", "div.byline-tools"],
    "comments": ["div.comments", "section#comments", "ol.comment-list", "div#disqus", "div.replies", "section.comments"],
}


def sample_page(rng: np.random.Generator) -> str:
    """A page with invented words; the elements of its article carry the attribute ``data-main``."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    word = lambda: "".join(pick(_SYLLABLES) for _ in range(int(rng.integers(1, 4))))
    words = lambda a, b: " ".join(word() for _ in range(int(rng.integers(a, b))))
    prose = lambda a, b: ". ".join(words(4, 15).capitalize() + ("," if rng.random() < 0.4 else "") + " " + words(1, 6) for _ in range(int(rng.integers(a, b)))) + "."

    def element(name: str, inside: str, mark: str = "") -> str:
        tag, kind, value = re.match(r"(\w+)([.#]?)(.*)", name).groups()
        return f"<{tag}{f' {'class' if kind == '.' else 'id'}=\"{value}\"' if kind else ''}{mark}>{inside}</{tag}>"

    def rest(kind: str) -> str:
        links = "".join(f"<li><a href='#'>{words(1, 4)}</a></li>" for _ in range(int(rng.integers(2, 9))))
        if kind in ("menu", "share") or kind == "side" and rng.random() < 0.5:
            inside = links if rng.random() < 0.4 else f"<ul>{links}</ul>"
        elif kind == "comments":
            inside = "".join(f"<div class='{pick(['comment', 'reply', 'c'])}'><b>{word()}</b><p>{prose(1, 5)}</p></div>" for _ in range(int(rng.integers(1, 7))))
        elif kind == "form":
            inside = f"<label>{words(1, 4)}</label><input name='q'><p>{words(2, 9)}</p>"
        else:
            inside = pick([words(2, 12), prose(1, 4), f"<p>{prose(1, 3)}</p>", f"<h3>{words(1, 4)}</h3><p>{prose(1, 3)}</p>"])
        return element(pick(_REST[kind]), inside)

    mark = " data-main"
    parts = [f"<h1{mark}>{words(2, 9)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(int(rng.choice([1, 2, 3, 6, 15]))):
        text = prose(1, 9) if rng.random() < 0.85 else words(1, 6)
        parts.append(pick([f"<p{mark}>{text}</p>"] * 8 + [f"<p{mark}><b{mark}>{text}<br>", f"<h2{mark}>{words(1, 6)}</h2>", f"<ul{mark}><li{mark}>{text}</li><li{mark}>{words(2, 9)}</li></ul>", f"<blockquote{mark}>{text}</blockquote>", f"<p{mark}>{text} <a{mark} href='#'>{words(1, 4)}</a> {words(1, 5)}</p>", f"{text}<br>", f"<div{mark}>{text}</div>", f"<table{mark}><tr{mark}><td{mark}>{words(1, 5)}</td><td{mark}>{words(1, 5)}</td></tr></table>"]))
        if rng.random() < 0.08:
            parts.append(rest(pick(["ad", "share", "side", "form", "notice"])))
    main = element(pick(_MAIN), "".join(parts) + (rest("comments") if rng.random() < 0.15 else ""), mark)
    before = [rest(k) for k in ("header", "menu", "notice", "ad", "form") if rng.random() < 0.5]
    after = [rest(k) for k in ("side", "comments", "ad", "share", "footer") if rng.random() < 0.5]
    body = "".join(before) + main + "".join(after)
    if rng.random() < 0.4:
        body = element(pick(["div.wrapper", "div#page", "div.container", "div"]), body)
    return f"<html><head><title>{words(2, 6)}</title></head><body>{body}</body></html>"


class MarkedTree(PageTree):
    """A generated page, with the elements that belong to its article."""

    def __init__(self, html: str):
        self.marked = [False]
        super().__init__(html)

    def start(self, tag: str, rest: str) -> None:
        before = len(self.nodes)
        super().start(tag, rest)
        if len(self.nodes) > before:
            self.marked.append("data-main" in rest)


@lru_cache(maxsize=2)
def learn_pages(pages: int = TRAIN_PAGES, seed: int = 17) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees, and what attribute words and tags say, from generated pages."""
    rng = np.random.default_rng(seed)
    trees = [MarkedTree(sample_page(rng)) for _ in range(pages)]
    seen: dict[str, list[int]] = {}
    for tree in trees:
        for k, node in enumerate(tree.nodes[1:], 1):
            for word in {*node.words, "<" + node.tag}:
                seen.setdefault(word, [1, 1])[tree.marked[k]] += 1
    odds = {word: math.log(yes / no) for word, (no, yes) in seen.items()}
    rows = [node_features(tree, odds)[0] for tree in trees]
    y = np.array([tree.marked[k] for tree in trees for k in range(len(tree.nodes))], float)
    return BoostedTrees().fit(np.concatenate(rows), y), odds


def main_texts(pages: list[str | None], model: tuple[BoostedTrees, dict[str, float]]) -> list[str]:
    trees, odds = model
    parsed = [PageTree(html or "") for html in pages]
    found = [node_features(tree, odds) for tree in parsed]
    p = trees.predict(np.concatenate([rows for rows, _ in found]))
    bounds = np.cumsum([0, *(len(rows) for rows, _ in found)])
    return [kept_text(tree, choose(tree, p[a:b], own)) for tree, (_, own), a, b in zip(parsed, found, bounds, bounds[1:])]


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars, its code points.

    Null and empty pages, and pages without main text, give an empty text. Markup that
    breaks off or is not closed is read as browsers do. Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(learn_pages())

    def work(batch):
        texts = main_texts(batch["html"].to_pylist(), shared.value)
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_texts(pages.select("page_id", "url", "html"), work, "page_id long, url string, text string, n_chars long", "html")
