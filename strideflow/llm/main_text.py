"""Main text of web pages, chosen by the ratios of their tag paths.

A page is read as blocks of text, each with the path of elements from the root to
it. Per path the text length and the punctuation of its blocks are summed and set
against the number of blocks. These ratios are smoothed with those of the element
that encloses the path, fused into one score, and compared with a share of the
page's best score. Paths below the element that holds nearly all text of the chosen
paths belong to the article too, so its headings and short lists stay. If only the page's
body holds it all, everything between its first and last block does, with the headings
before and the sentences after it. Elements that name themselves as something else (menus,
forms, adverts, comments) are left out first; a name that also says something else, such as
"related-work", does not count, and nor do ids within an article, which are link targets.

Paths are nodes of a tree that is built while reading, so every sum is one pass over it.

Defined results: a null or empty page, or one without text, gives an empty text;
elements without end tag end as HTML says; a column named like a result is replaced.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strideflow.llm.frames import add_columns, read_table

#: Share of the page's best path score from which a path is content.
CONTENT_SHARE = 0.5
#: Share of the chosen paths' text that the article's element has to hold.
ARTICLE_SHARE = 0.9

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that flow within a block of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q "
                    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
_OTHER = frozenset("head nav footer aside form button select dialog menu noscript object".split())
#: Words in a class, id or role that mark an element as no part of the article.
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead topbar cookie cookies consent gdpr notice alert popup modal "
    "overlay newsletter subscribe signup login search form comment comments commentlist disqus reply replies "
    "respond share sharing social related recommended widget toolbar pagination pager complementary contentinfo".split())
#: Words that say nothing about what an element holds, so a name may have them beside the others.
_PLAIN_NAMES = frozenset(
    "area bar block body box bottom button column container content desktop fixed footer global group header inner item "
    "items left link links list main media message mobile outer page panel post primary right row secondary section site "
    "slot sticky text top unit user wrap wrapper".split())
#: When the first begins, open elements of the second kind end, unless one of the third is in between.
_LISTS = frozenset("ul ol dl menu table".split())
_TABLE = frozenset(["table"])
_ENDS = {"li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, _LISTS), "dd": ({"dt", "dd"}, _LISTS), "option": ({"option"}, {"select"}),
         "tr": ({"tr"}, _TABLE), "td": ({"td", "th"}, _TABLE | {"tr"}), "th": ({"td", "th"}, _TABLE | {"tr"}),
         **{t: ({"thead", "tbody", "tfoot"}, _TABLE) for t in ("thead", "tbody", "tfoot")}}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PUNCTUATION = ".,;:!?"


def _names_other(name: str) -> bool:
    """Whether a class, id or role says that an element is no part of the article, and nothing else."""
    parts = [p for p in re.split(r"[-_]+", name) if p]
    return any(p in _OTHER_NAMES for p in parts) and all(p in _OTHER_NAMES or p in _PLAIN_NAMES for p in parts)


def _is_other(tag: str, names: list[str], inside_article: bool) -> bool:
    if tag in _OTHER:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    if tag == "header" or any(re.split(r"[-_]", n)[0] == "header" for n in names):
        return not inside_article
    return any(map(_names_other, names))


class Open(NamedTuple):
    """An open element: its tag, its node in the tree of paths, and whether it lies in
    something left out or in an article."""

    tag: str
    node: int
    left_out: bool
    in_article: bool


class Page(NamedTuple):
    """Blocks in page order (node, text, characters in links), and per node of the tree of
    paths its parent and tag. Parents come first; the root is node 0."""

    blocks: list[tuple[int, str, int]]
    parents: list[int]
    tags: list[str]


def text_blocks(page: str) -> Page:
    """The page's blocks, without elements that name themselves as something else."""
    found = Page([], [0], [""])
    nodes: dict[tuple[int, str], int] = {}
    stack = [Open("", 0, False, False)]
    current: list[str] = []
    linked, in_link, end = 0, False, 0

    def flush() -> None:
        nonlocal linked
        if current:
            if not stack[-1].left_out and (text := " ".join(html.unescape("".join(current)).split())):
                found.blocks.append((stack[-1].node, text, min(linked, len(text))))
            current.clear()
        linked = 0

    def close(tags, borders=()) -> None:
        """End the innermost open element with one of these tags, and all within it."""
        for at in range(len(stack) - 1, 0, -1):
            if stack[at].tag in tags:
                del stack[at:]
                return
            if stack[at].tag in borders:
                return

    for mark in _MARKUP.finditer(page):
        if mark.start() > end:
            current.append(page[end:mark.start()])
            linked += in_link * (mark.start() - end)
        end = mark.end()
        if not mark[3]:
            continue
        tag, closing = mark[3].lower(), bool(mark[2])
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                current.append(" ")
            continue
        flush()
        if closing:
            close({tag})
            continue
        if stack[-1].tag == "p":
            stack.pop()
        if tag in _ENDS:
            close(*_ENDS[tag])
        if tag in _VOID or mark[4].endswith("/"):
            continue
        outer = stack[-1]
        named = [(m[1].lower(), n) for m in _NAMES.finditer(mark[4]) for n in (m[2] or m[3] or m[4] or "").lower().split()]
        telling = [n for kind, n in named if kind != "id" or not outer.in_article]
        key = outer.node, ".".join([tag, *(n for _, n in named)])
        if key not in nodes:
            nodes[key] = len(found.parents)
            found.parents.append(outer.node)
            found.tags.append(tag)
        stack.append(Open(tag, nodes[key], outer.left_out or _is_other(tag, telling, outer.in_article),
                          outer.in_article or tag in ("article", "main")))
    if end < len(page):
        current.append(page[end:])
    flush()
    return found


def content_nodes(page: Page) -> tuple[set[int], bool]:
    """The nodes that hold the article, and whether it has an element of its own."""
    size = len(page.parents)
    own, around = [[0, 0, 0] for _ in range(size)], [[0, 0, 0] for _ in range(size)]
    for node, text, linked in page.blocks:
        for sums in (own[node], around[page.parents[node]]):
            sums[0] += max(len(text) - 2 * linked, 0)
            sums[1] += sum(map(text.count, _PUNCTUATION))
            sums[2] += 1
    scores = {}
    for node in {b[0] for b in page.blocks}:
        (length, marks, n), near = own[node], around[page.parents[node]]
        smooth = [(mine / n + other / near[2]) / 2 for mine, other in zip((length, marks), near)]
        scores[node] = (smooth[0] * (1 + smooth[1])) ** 0.5
    best = max(scores.values(), default=0)
    chosen = {node for node, score in scores.items() if score >= CONTENT_SHARE * best}
    # Text of the chosen nodes below each node, from the leaves up; then depths from the root down.
    below = [0] * size
    for node in range(size - 1, 0, -1):
        below[page.parents[node]] += below[node] + (own[node][0] if node in chosen else 0)
    total, depth, article = sum(own[n][0] for n in chosen), [0] * size, 0
    for node in range(1, size):
        depth[node] = depth[page.parents[node]] + 1
        if below[node] >= ARTICLE_SHARE * total and depth[node] > depth[article]:
            article = node
    has_element = page.tags[article] not in ("", "html", "body")
    if has_element:
        inside = [node == article for node in range(size)]
        for node in range(article + 1, size):
            inside[node] = inside[page.parents[node]]
        chosen |= {node for node in scores if inside[node]}
    return chosen, has_element


def whole_range(page: Page, places: list[int]) -> range:
    """For an article that stands directly in the body: from the headings before its first
    block to the last of the sentences after its last one."""
    first, last = places[0], places[-1]
    while first and page.tags[page.blocks[first - 1][0]] in _HEADINGS:
        first -= 1
    for at in range(last + 1, len(page.blocks)):
        _, text, linked = page.blocks[at]
        if 2 * linked > len(text) or text[-1] not in ".!?" or text[0] == "©":
            break
        last = at
    return range(first, last + 1)


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one a line."""
    found = text_blocks(page or "")
    chosen, has_element = content_nodes(found)
    places = [i for i, (node, _, _) in enumerate(found.blocks) if node in chosen]
    if places and not has_element:
        places = whole_range(found, places)
    return "\n".join(found.blocks[i][1] for i in places)


def extract_main_text(pages: DataFrame, column: str = "html", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add text, the article of each whole page, and n_chars, its length in code points."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [main_text(page.as_py()) for page in batch.column(column)]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return add_columns(pages, "text string, n_chars long", compute, drop)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: its article's text and length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, drop=("html",))
