"""The main text of HTML pages, by a graphical model over the DOM tree.

Every block element of a page is a node that is content or not. A node's own
evidence is its tag, the words of its class, id and role, and how much of its
text is link text; a parent-child potential says how often a block is like
the block around it. Sum-product messages pass up the tree and down again,
after which each node has its exact marginal, and the text of the nodes that
are more likely content than not is the article. All potentials are counts
from labelled pages, in which ``data-main`` marks where the main text starts
(``data-main="1"``) and where something else interrupts it (``"0"``).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(data-main|class|id|role|hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.IGNORECASE)
_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Elements inside a line of text; every other element starts and ends a block.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends an open one in the same list or container.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = set("ul ol dl table".split())
_PAGE = {"root", "html", "body"}
_ANYTHING = _PAGE | {"div", "section", "ul", "ol", "dl", "li"}

# What sites name the parts around and inside an article, and words that go
# with either. The labelled pages at the end are made up from these words.
AROUND = (
    "menu nav navbar navigation breadcrumb header masthead banner footer copyright sidebar aside widget ad ads advert advertisement sponsor sponsored promo "
    "notice cookie consent alert popup modal comment comments reply respond discussion disqus share social related recommended newsletter subscribe signup login search pagination tags hidden"
).split()
INSIDE = "content article post entry body story text main section chapter figure quote".split()
NEUTRAL = "area bar block box bottom container form group inner item items left link links list outer page panel posts right row site slot thread top unit wrap wrapper zone".split()
_LAYOUT = {*AROUND, *INSIDE, *NEUTRAL}


def _name_signs(name: str) -> set[str]:
    """The layout words of a class, id or role, marked if a word of another kind is among them.

    ``comment-list`` names a part of the page, but ``social-science`` may well name a topic.
    """
    parts = [p.lower() for p in _PART.findall(name)]
    mark = "" if all(p in _LAYOUT for p in parts) else "~"
    return {p + mark for p in parts if p in _LAYOUT}
# Added to every count of a sign. Little, as a name that only ever marks one side is strong evidence.
SMOOTHING = 0.01


@dataclass
class Block:
    parent: int
    tag: str
    names: frozenset[str]
    label: bool | None
    chars: int = 0
    linked: int = 0

    def signs(self) -> list[str]:
        """What the block itself shows; a div, a list or the whole body can be anything."""
        share = "" if not self.chars else "links" if 2 * self.linked > self.chars else "prose" if self.chars >= 80 else "short"
        return [*([] if self.tag in _ANYTHING else [f"<{self.tag}>"]), *sorted(self.names), *([f"({share})"] if share else [])]


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    lines: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Blocks of a page, parents first, and its lines of text with the block that holds them.

    Takes any text: unknown and unclosed tags, stray end tags and bare text
    (which belongs to the root) do no harm.
    """
    page, stack, run, links, end = Page([Block(-1, "root", frozenset(), None)]), [0], [], 0, 0

    def add(text: str) -> None:
        if text:
            run.append(text)
            size = len(text.strip())
            page.blocks[stack[-1]].chars += size
            page.blocks[stack[-1]].linked += size if links else 0

    def finish() -> None:
        line = " ".join("".join(run).split())
        if line:
            page.lines.append((stack[-1], line))
        run.clear()

    for token in _TOKEN.finditer(html):
        add(unescape(html[end : token.start()]))
        end = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if tag == "a" else links
            if tag == "br":
                run.append(" ")
            continue
        finish()
        links = 0
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if page.blocks[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
        elif tag not in _VOID:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = page.blocks[stack[depth]].tag
                if open_tag in _ENDS.get(tag, {"p"}):
                    del stack[depth:]
                    break
                if open_tag in _HOLDERS or tag not in _ENDS:
                    break
            found = {k.lower(): v.strip("\"'") for k, v in _NAMES.findall(token[4])}
            names = {sign for k in ("class", "id", "role") for name in found.get(k, "").split() for sign in _name_signs(name)}
            names |= {"hidden"} if "hidden" in found else set()
            page.blocks.append(Block(stack[-1], tag, frozenset(names), found["data-main"] == "1" if "data-main" in found else None))
            stack.append(len(page.blocks) - 1)
    add(unescape(html[end:]))
    finish()
    return page


@dataclass
class TextModel:
    """Log odds of each sign for content, and the log potentials of ``[parent, child]`` being content.

    There are two sets of potentials: for blocks inside others, and for those straight
    in the page, which often mixes both kinds.
    """

    signs: dict[str, float]
    pair: np.ndarray

    def marginals(self, page: Page) -> list[float]:
        """The probability of content for every block, by one pass up the tree and one down."""
        blocks, pair = page.blocks, np.exp(self.pair).tolist()
        pairs = [pair[blocks[b.parent].tag in _PAGE] for b in blocks]
        own = []
        for b in blocks:
            odds = float(np.exp(np.clip(sum(self.signs.get(s, 0.0) for s in b.signs()), -30, 30)))
            own.append((1 / (1 + odds), odds / (1 + odds)))
        belief, message = [list(o) for o in own], [(1.0, 1.0)] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):
            (b0, b1), ((same0, up), (down, same1)) = belief[i], pairs[i]
            m0, m1 = same0 * b0 + up * b1, down * b0 + same1 * b1
            message[i] = m0 / (m0 + m1), m1 / (m0 + m1)
            p = belief[blocks[i].parent]
            p0, p1 = p[0] * message[i][0], p[1] * message[i][1]
            p[0], p[1] = p0 / (p0 + p1), p1 / (p0 + p1)
        for i in range(1, len(blocks)):
            p, m, ((same0, up), (down, same1)) = belief[blocks[i].parent], message[i], pairs[i]
            p0, p1 = p[0] / max(m[0], 1e-300), p[1] / max(m[1], 1e-300)  # the parent without this child
            b0, b1 = belief[i][0] * (p0 * same0 + p1 * down), belief[i][1] * (p0 * up + p1 * same1)
            belief[i] = [b0 / (b0 + b1), b1 / (b0 + b1)]
        return [b[1] for b in belief]

    def main_text(self, html: str | None) -> str:
        """The content lines of a page, joined by line feeds; empty for null or when nothing is content."""
        page = parse(html or "")
        content = self.marginals(page)
        return "\n".join(line for i, line in page.lines if content[i] > 0.5)


def fit_text_model(labelled: list[str]) -> TextModel:
    """Count signs and parent-child pairs over labelled pages; blocks without a label take their parent's."""
    seen, sizes, pairs = (Counter(), Counter()), [0, 0], np.ones((2, 2, 2))
    for html in labelled:
        labels: list[bool] = []
        blocks = parse(html).blocks
        for b in blocks:
            labels.append(b.label if b.label is not None else b.parent >= 0 and labels[b.parent])
            if b.parent >= 0:
                pairs[int(blocks[b.parent].tag in _PAGE), int(labels[b.parent]), int(labels[-1])] += 1
                seen[labels[-1]].update(set(b.signs()))
                sizes[labels[-1]] += 1
    signs = {s: float(np.log((seen[1][s] + SMOOTHING) / (sizes[1] + 1)) - np.log((seen[0][s] + SMOOTHING) / (sizes[0] + 1))) for s in {*seen[0], *seen[1]}}
    return TextModel(signs, np.log(pairs / pairs.sum(2, keepdims=True)))


def labelled_pages() -> list[str]:
    """Made-up pages in common layouts, with the main text marked.

    Every name of a part occurs around and inside articles that have a
    container of their own or stand straight in the body; mixed with other
    words it also names sections of the article itself.
    """
    prose = "<p>" + "Words of a sentence that goes on for a while, as an article's do. " * 3 + "</p>"
    links = "<ul>" + '<li><a href="/a">A link</a></li>' * 12 + "</ul>"
    body = f'<h1>A title</h1>{prose * 3}<h2>A heading</h2>{prose * 3}<ul><li>A point</li><li>{prose}</li></ul>{links}<p><a href="/b">A link</a></p><blockquote>{prose}</blockquote><table><tr><td>A cell</td></tr></table><pre>Lines</pre><p>Short.</p>'
    menu = f'<nav data-main="0">{links}</nav>'
    before = f'<header data-main="0"><h2>Site</h2>{menu}</header>'
    after = (
        f'<aside data-main="0"><p>{"More to read. " * 8}</p></aside><form data-main="0"><p>Your name</p><input><button>Send</button><select><option>One</option></select></form>'
        f'<footer data-main="0"><p>&copy; The site</p>{menu}</footer>'
    )
    shells = [("article", ""), ("main", ""), ("div", "content"), ("section", ""), ("", "")]
    pages = []
    for i, name in enumerate(AROUND * 5):
        tag = ("div", "section", "aside", "div")[i % 4]
        outer, given = shells[i % len(shells)]
        given = given and INSIDE[i % len(INSIDE)]
        item = "article" if name == "comment" else "div"
        inside = (f"<h3>Other</h3>{prose}", f'<{item} class="{name}">{prose}</{item}>' * 2, '<p>Short.</p><ul><li><a href="/x">A link</a></li></ul>')[i % 3]
        part = f'<{tag} class="{name}{"" if i % 4 else "-brand"}" data-main="0">{inside}</{tag}>'
        topic = f'<div class="{name}-topic">{prose}</div>' if i % 2 else ""
        title = "" if i % 3 else "<header><h1>A title</h1></header>"
        text = f"{title}{body}{topic}{part}{prose}"
        if outer:
            pages.append(f'<html><body><div id="page">{before}{part}<{outer} class="{given}" data-main="1">{text}</{outer}>{after}</div></body></html>')
        else:
            pages.append(f'<html data-main="1"><body>{before}{part}{text}{after}</body></html>')
    for name in INSIDE:
        pages.append(f'<html><body>{menu}<div class="{name}" data-main="1">{body}<div class="{name}"><div>{prose}{prose}</div></div></div>{after}</body></html>')
    return [*pages, f'<div data-main="1">{prose * 3}</div>']


def main_text_of(model: TextModel):
    """A column function of the html."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.main_text(page.as_py()) for page in pages], pa.string())

    return extract


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    texts = pages.select("page_id", "url", main_text_of(fit_text_model(labelled_pages()))("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
