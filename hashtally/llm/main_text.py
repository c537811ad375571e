"""The main text of web pages, found by ratios of their tag paths.

A page is read as blocks of text, each at the end of a path of tags from the root.  Running
text has long blocks with many punctuation marks, while menus and notices have short ones
with few, and blocks on one path are mostly of one kind.  So text length and marks are
averaged by path, smoothed among neighbours of the same parent, multiplied, and compared with
the page's best.  Elements that say what they are (navigation, adverts, comments, forms)
never count, whatever their ratios.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.llm.tables import by_bytes

#: Elements that start and end a block of text; all others run on inside one.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements whose text is never part of an article.
OUTSIDE = frozenset("aside button dialog footer head label legend menu nav option select".split())
#: Words in an element's class, id or role that say the same.
OUTSIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Elements that an opening tag closes if they are the innermost open one.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
              "tr": {"td", "th", "tr"}, "body": {"head"}}
#: Comments, elements without markup inside, declarations and tags.  Each alternative may run
#: to the end of the page, so reading it takes linear time however broken it is.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|math)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MARKS = re.compile(r"[.,;:!?…。，、；：！？]")
#: A path is content if its ratio reaches this share of the best path's.
LEAST_SHARE = 0.15
#: A path is a list of links if they make up this share of its text.
LINK_SHARE = 0.7


@dataclass
class _Element:
    tag: str
    number: int
    path: int
    outside: bool = False
    form: bool = False
    article: int = 0
    last: int = 1 << 60  # the number of the last element inside it


@dataclass
class Block:
    """One block of text and where it stands in the page."""

    text: str
    links: int
    element: _Element
    parent: _Element
    score: float = field(default=0.0)


def _is_outside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it is no part of an article."""
    if tag in OUTSIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article") and not in_article:
        return False
    for name, *values in _NAMED.findall(attributes):
        for value in "".join(values).lower().split():
            words = re.findall("[a-z]+", value)
            if words and words[0] not in ("has", "with", "no") and not OUTSIDE_WORDS.isdisjoint(words):
                return True
    return False


def blocks_of(html: str) -> list[Block]:
    """The page's blocks of text in order, without scripts, styles and comments."""
    paths: dict[tuple[int, str], int] = {}
    stack = [_Element("", 0, 0)]
    opened: Counter[str] = Counter()
    found: list[Block] = []
    text: list[str] = []
    links = in_link = elements = 0

    def end_block() -> None:
        nonlocal links
        words = " ".join("".join(text).split())
        if words:
            found.append(Block(words, links, stack[-1], stack[-2] if len(stack) > 1 else stack[-1]))
        text.clear()
        links = 0

    def close() -> None:
        element = stack.pop()
        element.last = elements
        opened[element.tag] -= 1

    def add(raw: str) -> None:
        nonlocal links
        if raw:
            text.append(unescape(raw))
            if in_link:
                links += len(text[-1].strip())

    at = 0
    for token in _MARKUP.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        ending, tag = token[2], (token[3] or "").lower()
        if tag == "a":
            in_link = not ending
        elif tag in ("br", "img"):
            text.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if ending:
            if opened[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        in_link = 0
        if stack[-1].tag == "p":
            close()
        while stack[-1].tag in _CLOSED_BY.get(tag, ()):
            close()
        if tag == "hr":
            continue
        above, elements = stack[-1], elements + 1
        path = paths.setdefault((above.path, tag), len(paths) + 1)
        outside = above.outside or _is_outside(tag, token[4], above.article > 0)
        article = elements if tag in ("article", "main") else above.article
        stack.append(_Element(tag, elements, path, outside, above.form or tag == "form", article))
        opened[tag] += 1
    add(html[at:])
    end_block()
    return found


def _score(blocks: list[Block]) -> None:
    """Give every block its path's length and marks per block, smoothed and multiplied."""
    by_path = defaultdict(lambda: [0, 0, 0, 0])
    for block in blocks:
        total = by_path[block.element.path]
        for i, value in enumerate((1, len(block.text), len(_MARKS.findall(block.text)), block.links)):
            total[i] += value
    ratios = {path: (0.0, 0.0) if links > LINK_SHARE * length else (length / n, 1 + marks / n)
              for path, (n, length, marks, links) in by_path.items()}
    for before, block, after in zip([None, *blocks], blocks, [*blocks[1:], None]):
        own = ratios[block.element.path]
        near = [ratios[b.element.path] for b in (before, after) if b and b.parent is block.parent and own[0]]
        length, marks = (sum(r[i] for r in (own, own, *near)) / (2 + len(near)) for i in (0, 1))
        block.score = length * marks


def _without_forms(blocks: list[Block]) -> list[Block]:
    """The blocks outside forms, unless the page is one large form."""
    outside = [b for b in blocks if not b.element.form]
    in_article = any(b.element.article for b in outside)
    return outside if in_article or 4 * sum(len(b.text) for b in outside) >= sum(len(b.text) for b in blocks) else blocks


def _by_ratio(blocks: list[Block]) -> list[Block]:
    """The blocks on content paths, and those among them in the same elements."""
    _score(blocks)
    enough = LEAST_SHARE * max((b.score for b in blocks), default=0.0)
    content = [i for i, b in enumerate(blocks) if b.score and b.score >= enough]
    if not content:
        return []
    start, end = content[0], content[-1]
    around = blocks[start].parent
    # A title stands before the text, at its start in the same element or right above it.
    titles = [i for i in range(start) if blocks[i].element.tag in HEADINGS and (i == start - 1 or blocks[i].parent is around)]
    start = titles[0] if titles else start
    reached, kept = 0, []  # elements are numbered in page order, so those inside one follow it
    parents = {b.element.number: b.parent for b in (blocks[i] for i in content)}
    inside = deque(sorted({(p.number, p.last) for p in parents.values()}))
    for block in blocks[start : end + 1]:
        while inside and inside[0][0] <= block.element.number:
            reached = max(reached, inside.popleft()[1])
        among = block.element.number <= reached or block.element.tag in HEADINGS
        if block.score >= enough or (among and block.links <= LINK_SHARE * len(block.text)):
            kept.append(block)
    return kept


def main_text(html: str) -> str:
    """The text of a page's article, a line for each block; empty if it has none."""
    blocks = _without_forms([b for b in blocks_of(html) if not b.element.outside])
    marked: Counter[int] = Counter()
    for block in blocks:
        if block.element.article:
            marked[block.element.article] += len(block.text)
    if marked:
        # The page says where its article is; headings, lists and short lines belong to it.
        chosen = max(marked, key=marked.get)
        _score(content := [b for b in blocks if b.element.article == chosen])
        content = [b for b in content if b.score or b.links <= LINK_SHARE * len(b.text)]
    else:
        content = _by_ratio(blocks)
    return "\n".join(b.text for b in content)


def extract_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of their whole html in column ``into``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line feeds.  NULL and empty pages give an empty text.  Every row is
    handled on its own, so repeated rows stay, and other columns keep their values.
    """
    by_bytes(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.fillna("").map(main_text)

    return pages.withColumn(into, extracted(F.col(html_column)))
