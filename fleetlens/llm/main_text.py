"""Main text of web pages: boosted trees judge every element, a decoder keeps them consistent.

A page becomes a tree of elements. Each one is described by its subtree (text, links, tags,
sentence marks), the words in its tag, class, id and role, its depth and its siblings, and
gets log-odds of belonging to the article. Elements are then chosen together: a part can stay
only if all that encloses it stays, and of all such choices the one with the largest sum of
log-odds wins, so a menu inside an article goes and a short line inside it stays.

The trees are trained on page layouts whose parts are labelled by hand, filled with made-up
words of varying amount.
"""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlens.llm.boosted_trees import BoostedTrees, fit
from fleetlens.llm.common import extended, slices

#: What a tag holds after its name. As in browsers, quotes enclose a value only right after "=";
#: elsewhere, or never closed, they are ordinary characters.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|annotation-xml|annotation|select)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{ATTRIBUTES})>
    |<[!?][^>]*>
    |(?P<text>[^<]+|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Formulas are read as part of the text around them.
MATH = frozenset(
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt"
    " mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: The tag of text that stands directly in the body; it is an element of its own, like a paragraph.
BARE_TEXT = "#text"
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words of tags, classes, ids and roles that speak for and against an article.
ARTICLE_WORDS = frozenset("article main content post entry story body text".split())
OTHER_WORDS = frozenset(
    "nav navigation menu menubar header banner masthead footer contentinfo aside sidebar complementary ad ads advert advertisement"
    " sponsor sponsored promo cookie cookies consent notice alert popup modal newsletter subscribe signup login form search"
    " button comment comments disqus reply replies respond share social related recommended breadcrumb breadcrumbs pagination"
    " pager toolbar widget tags legal copyright hidden dialog".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class Element:
    tag: str
    depth: int
    place: int
    good_words: int = 0
    other_words: int = 0
    in_good: int = 0
    in_other: int = 0
    children: list[Element] = field(default_factory=list)
    #: what stands directly in the element, in page order: blocks of text and child elements
    parts: list[str | Element] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    words: int = 0
    stops: int = 0


def parse(page: str) -> Element:
    """The tree of a page's block elements with their text; bare text in the body counts as one."""
    root = Element("html", 0, 0)
    open_elements = [root]
    line: list[str] = []
    links = link_chars = inline_tags = 0

    def add_child(tag: str) -> Element:
        parent = open_elements[-1]
        new = Element(tag, parent.depth + 1, len(parent.children))
        new.in_good = parent.in_good + (parent.good_words > 0)
        new.in_other = parent.in_other + (parent.other_words > 0)
        parent.children.append(new)
        parent.parts.append(new)
        return new

    def end_block() -> None:
        nonlocal link_chars, inline_tags
        here = open_elements[-1]
        if line:
            if text := " ".join(html.unescape("".join(line)).split()):
                if here is root:
                    here = add_child(BARE_TEXT)
                here.parts.append(text)
                here.chars += len(text)
                here.link_chars += min(link_chars, len(text))
                here.words += text.count(" ") + 1
                here.stops += sum(map(text.count, ".!?"))
            line.clear()
        here.tags += inline_tags
        link_chars = inline_tags = 0

    for m in MARKUP.finditer(page):
        if text := m["text"]:
            line.append(text)
            link_chars += len(text) * (links > 0)
            continue
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in MATH:
            continue
        if tag in INLINE:
            inline_tags += 1
            if tag == "a":
                links = 0 if m["close"] else 1
            elif tag == "br":
                line.append("\n")
            continue
        end_block()
        links = 0
        if m["close"]:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].tag == tag:
                    del open_elements[i:]
                    break
            continue
        ended = ENDS.get(tag, {"p"})
        if open_elements[-1].tag in ended or open_elements[-1].tag == "p":
            open_elements.pop()
            if open_elements[-1].tag in ended and len(open_elements) > 1 and tag == "tr":
                open_elements.pop()
        if tag in VOID or tag in ("html", "body", "head"):
            continue
        new = add_child(tag)
        words = [w.lower() for value in ATTRIBUTE.findall(m["attributes"]) for w in TOKEN.findall(value)] + [tag]
        new.good_words = sum(w in ARTICLE_WORDS for w in words)
        new.other_words = sum(w in OTHER_WORDS for w in words)
        open_elements.append(new)
    end_block()
    return root


def elements(root: Element) -> list[Element]:
    """All elements, parents first, with the counts of their subtrees summed up."""
    out = [root]
    for e in out:
        out.extend(e.children)
    for e in reversed(out):
        for c in e.children:
            e.chars += c.chars
            e.link_chars += c.link_chars
            e.tags += c.tags
            e.words += c.words
            e.stops += c.stops
    return out


def features(nodes: list[Element]) -> np.ndarray:
    siblings = {id(c): len(e.children) for e in nodes for c in e.children}
    around = {id(c): e.chars for e in nodes for c in e.children}
    return np.array(
        [
            (
                e.good_words,
                e.other_words,
                e.in_good,
                e.in_other,
                e.chars / e.tags,
                e.link_chars / (e.chars + 1),
                e.stops / (e.words + 1),
                min(e.words, 1000),
                min(e.depth, 20),
                e.place / siblings.get(id(e), 1),
                siblings.get(id(e), 1),
                e.chars / (around.get(id(e), e.chars) + 1),
                e.tag in HEADINGS,
                e.tag in ("p", BARE_TEXT),
            )
            for e in nodes
        ],
        float,
    )


def choose(nodes: list[Element], log_odds: np.ndarray) -> set[int]:
    """The elements kept (by ``id``): with each, everything that encloses it."""
    value = dict(zip(map(id, nodes), log_odds.tolist()))
    for e in reversed(nodes):
        value[id(e)] += sum(max(0.0, value[id(c)]) for c in e.children)
    kept = {id(nodes[0])}
    for e in nodes:
        if id(e) in kept:
            kept.update(id(c) for c in e.children if value[id(c)] > 0)
    return kept


def text_blocks(root: Element, kept: set[int]) -> list[str]:
    out: list[str] = []
    ahead: list[str | Element] = [root]
    while ahead:
        part = ahead.pop()
        if isinstance(part, str):
            out.append(part)
        elif id(part) in kept:
            ahead.extend(reversed(part.parts))
    return out


def extract(pages: list[str], model: BoostedTrees) -> list[str]:
    """Each page's article: its blocks in page order with a blank line between them.

    A page of bare text alone is all article.
    """
    trees = [elements(parse(page)) for page in pages]
    ends = np.cumsum([len(nodes) for nodes in trees])
    log_odds = np.split(model.log_odds(np.vstack([features(nodes) for nodes in trees])), ends[:-1])
    texts = []
    for nodes, odds in zip(trees, log_odds):
        bare = all(e.tag == BARE_TEXT for e in nodes[1:])
        texts.append("\n\n".join(text_blocks(nodes[0], set(map(id, nodes)) if bare else choose(nodes, odds))))
    return texts


#: Layouts to learn from. ``+`` marks elements of the article, ``-`` all others; {p} stands for
#: a few paragraphs, {s} for a short line, {m} for a list of links and {l} for a line of them.
#: Paragraphs outside all other elements stand for bare text, too.
LAYOUTS = (
    "<nav ->{m}</nav><div - class='ad'>{s}</div><article +><h1 +>{s}</h1>{p}</article><footer ->{s}</footer>",
    "<header - class='site-header'><div - class='logo'>{s}</div>{m}</header><main +><h1 +>{s}</h1>{p}</main><aside - class='sidebar'><h3 ->{s}</h3>{m}</aside><footer ->{s}{m}</footer>",
    "<div - id='menu'>{m}</div><div + id='content'><h2 +>{s}</h2>{p}<div - class='share'>{m}</div></div><div - id='footer'>{s}</div>",
    "<div - class='cookie-notice'><p ->{s}</p></div><div + class='page'><div - class='breadcrumb'>{m}</div><div + class='post-body'>{p}</div><section - id='comments'><h3 ->{s}</h3>{q}</section></div>",
    "<form - class='search'>{s}</form><article + class='story'><h1 +>{s}</h1>{p}<aside - class='related'>{m}</aside>{p}<div - class='advert'><p ->{s}</p></div>{p}</article><div - class='comments'>{q}</div>",
    "<div - class='nav'>{m}</div><div +><h1 +>{s}</h1>{p}</div><div - class='newsletter'><p ->{s}</p></div><div - class='copyright'>{s}</div>",
    "<article +>{p}<ul +><li +>{s}</li><li +>{s}</li></ul><blockquote +><p +>{s}</p></blockquote><form - id='reply'><p ->{s}</p></form></article>",
    "<article +><header +><h1 +>{s}</h1></header>{p}<footer - class='tags'>{m}</footer></article><section - class='comments'><article - class='comment'><p ->{s}</p>{q}</article></section>",
    "<main +><table +><tr +><td +>{s}</td><td +>{s}</td></tr></table>{p}</main><div - role='dialog'><p ->{s}</p></div>",
    "<p ->{l}</p><article +><h1 +>{s}</h1>{p}</article><p ->{s}</p>",
    "<p ->{l}</p><h1 +>{s}</h1>{p}<div - class='footer'>{s}</div>",
    "<div - class='nav'>{m}</div><h2 +>{s}</h2>{p}<p ->{l}</p>",
)


def training_pages(n: int = 240, seed: int = 7) -> list[str]:
    """Layouts filled with made-up words; the marks ``+`` and ``-`` stay in the tags."""
    rng = random.Random(seed)

    def line(longest: int) -> str:
        words = ["".join(rng.choices("aeiounrstlm", k=rng.randint(1, 9))) for _ in range(rng.randint(1, longest))]
        return " ".join(words) + rng.choice((".", ".", "", "!"))

    def fill(m: re.Match) -> str:
        if m[1] == "m":
            links = [f"<a>{line(3)}</a>" for _ in range(rng.randint(2, 8))]
            if rng.random() < 0.3:
                return f"<div ->{' '.join(links)}</div>"
            return "<ul ->" + "".join(f"<li ->{link}</li>" for link in links) + "</ul>"
        if m[1] == "l":
            return " | ".join(f"<a>{line(3)}</a>" for _ in range(rng.randint(2, 8)))
        if m[1] == "s":
            return line(12)
        sign = "+" if m[1] == "p" else "-"
        return "".join(f"<p {sign}>{line(rng.choice((3, 40, 150)))}</p>" for _ in range(rng.randint(1, 6)))

    return [re.sub(r"\{(\w)\}", fill, LAYOUTS[i % len(LAYOUTS)]) for i in range(n)]


@lru_cache(maxsize=1)
def load_model() -> BoostedTrees:
    """The trees trained on the labelled layouts: the same in every process."""
    x, y = [], []
    for page in training_pages():
        nodes = elements(parse(page))
        # elements are listed level by level, tags in page order: sort both by their place in the page
        marks = re.findall(r"<\w+ ([+-])", page)
        order: list[Element] = []
        ahead = [nodes[0]]
        while ahead:
            order.append(e := ahead.pop())
            ahead.extend(reversed(e.children))
        labels = {id(e): mark == "+" for e, mark in zip(order[1:], marks, strict=True)}
        x.append(features(nodes)[1:])
        y += [labels[id(e)] for e in nodes[1:]]
    return fit(np.vstack(x), np.array(y, float))


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (html and any other columns) with html replaced by ``text`` and ``n_chars``.

    A page that is null or empty, or has no article, gives an empty text. Pages are judged one
    by one, so repeated rows get equal texts. Columns of these names are replaced.
    """
    pages = pages.drop("text", "n_chars")
    others = pages.drop("html")
    names = others.columns

    def run(batches):
        model = load_model()
        for batch in slices(batches, "html"):
            texts = extract([page or "" for page in batch.column("html").to_pylist()], model)
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*names, "text", "n_chars"],
            )

    return pages.mapInArrow(run, extended(others, text=T.StringType(), n_chars=T.LongType()))
