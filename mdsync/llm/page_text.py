"""Main text of web pages by tag-path ratios.

Boilerplate and article differ in the paths from the root to their text: all
paragraphs of an article share one path with much text and punctuation in each
node, a menu's items share one with little. Each path gets the ratio of its text
length and of its punctuation to its nodes; the ratios are smoothed over page
order and fused. Paths whose ratio times their whole text is over the page's mean
are content. The article is the page's main article element, or else the innermost
section around most content. Short paragraphs, headings, lists and quotes in it
stay; other paths are left out if they hold nothing but links with a low ratio, as
buttons to share or buy do.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A comment, an element whose content is no text, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[!?/a-z][^<>]*>", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr input link meta param source track".split())
SKIPPED = frozenset("nav footer aside form button select menu dialog head".split())
# Words in an element's class, id or role that mark it as no part of the article.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|side|footer|masthead|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|"
    r"recommended|comments?|replies|respond|disqus|widget|pagination|pager|skip)(?:$|[\s_-])", re.I)
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
STOPS = re.compile(r"[.,;:!?。，！？؟،]")
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
HEADING = re.compile(r"h[1-6](?:\.|$)")
MOST = 0.6
CONTAINERS = frozenset("html body article main section div form".split())
# Parts of an article, however much of its text they hold.
PARTS = frozenset("ul ol li dl dt dd blockquote table caption thead tbody tfoot tr td th figure details p pre".split())


class Block(NamedTuple):
    """A text with the labels and the numbers of the elements around it. `linked`
    tells whether all of it is in links."""
    path: tuple[str, ...]
    text: str
    nodes: tuple[int, ...]
    linked: bool


class Region(NamedTuple):
    """What a boilerplate element holds besides further ones in it; the first
    region is what no such element holds."""
    around: tuple[int, ...]
    tag: str
    names: str


class Open(NamedTuple):
    """An element whose end is not reached, with the region that it is in and the
    number of the innermost article or main element of that region around it."""
    tag: str
    label: str
    region: int
    subject: int | None
    node: int


def article_regions(regions: list[Region], found: list[tuple[int, int | None, Block]]) -> set[int]:
    """The regions whose text can be the article's.

    A boilerplate element is kept if it is around the page's article or main
    element. Of several long ones, such as a post and a reply to it, the one in the
    fewest boilerplate elements counts. In a page without, a form or an element
    marked by its names is kept if it holds most text. One for replies is kept only
    if no sentence is outside.
    """
    subjects, sizes, sentences = defaultdict(int), defaultdict(int), set()
    for region, subject, block in found:
        sizes[region] += len(block.text)
        if subject is not None:
            subjects[region, subject] += len(block.text)
        if STOPS.search(block.text):
            sentences.add(region)
    if subjects:
        long = [s for s in subjects if 2 * subjects[s] >= max(subjects.values())]
        kept = min(long, key=lambda s: (len(regions[s[0]].around), -subjects[s]))[0]
    else:
        kept = max(sizes, key=sizes.get, default=0)
        region = regions[kept]
        if (2 * sizes[kept] <= sum(sizes.values()) or kept not in sentences or region.tag in SKIPPED - {"form"}
                or REPLIES.search(region.names) and 0 in sentences):
            kept = 0
    return {0, kept, *regions[kept].around}


def blocks(page: str) -> list[Block]:
    """The text blocks of a page outside of boilerplate elements, with the tags
    and class names that lead to them. Markup may be left open or be wrong."""
    found: list[tuple[int, int | None, Block]] = []
    regions = [Region((), "", "")]
    stack: list[Open] = []
    parts: list[str] = []
    at = 0
    link, plain = False, False

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            region, subject = stack[-1][2:4] if stack else (0, None)
            found.append((region, subject, Block(tuple(e.label for e in stack), text, tuple(e.node for e in stack), not plain)))
        parts.clear()

    for m in MARKUP.finditer(page):
        parts.append(page[at:m.start()])
        plain = plain or not link and bool(parts[-1].strip())
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            link = not m[2]
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            parts.append(" ")
            continue
        flush()
        plain = False
        if m[2]:
            # A link that is never closed ends with the element around it.
            link = False
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].tag == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        closed = CLOSED_BY.get(tag, set()) | {"p"}
        while stack and stack[-1].tag in closed:
            stack.pop()
        names = " ".join("".join(n) for n in NAMES.findall(m[4]))
        if m[4].endswith("/"):
            continue
        region, subject = stack[-1][2:4] if stack else (0, None)
        inside = any(e.tag in ("article", "main") for e in stack)
        if (tag in SKIPPED or tag == "header" and not inside
                or tag not in ("html", "body", "article", "main") and MARKED.search(names)):
            regions.append(Region((*regions[region].around, region), tag, names))
            region, subject = len(regions) - 1, None
        elif tag in ("article", "main"):
            subject = m.start()
        stack.append(Open(tag, f"{tag}.{names}" if names else tag, region, subject, m.start()))
    parts.append(page[at:])
    plain = plain or not link and bool(parts[-1].strip())
    flush()
    kept = article_regions(regions, found)
    return [block for region, _, block in found if region in kept]


def fused_ratios(found: list[Block]) -> dict[tuple[str, ...], float]:
    """Each path's text and punctuation for each of its nodes, smoothed and fused."""
    nodes, length, stops = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in found:
        nodes[b.path] += 1
        length[b.path] += len(b.text)
        stops[b.path] += len(STOPS.findall(b.text))
    ratio = [(length[b.path] / nodes[b.path], stops[b.path] / nodes[b.path]) for b in found]
    out = defaultdict(list)
    for k, b in enumerate(found):
        near = [(2 if j == k else 1, *ratio[j]) for j in range(max(0, k - 1), min(len(found), k + 2))]
        weight = sum(w for w, _, _ in near)
        text, stop = (sum(n[0] * n[c] for n in near) / weight for c in (1, 2))
        out[b.path].append((text * (1 + stop)) ** 0.5)
    return {path: sum(v) / len(v) for path, v in out.items()}


def is_container(path: tuple[str, ...]) -> bool:
    """Whether a whole article can be in the element at the end of a path."""
    tags = [label.split(".")[0] for label in path]
    return not tags or tags[-1] in CONTAINERS and PARTS.isdisjoint(tags)


def article_element(content: list[Block]) -> int | None:
    """The number of the element that holds the article, None for the whole page.

    An article element with twice the content of any other is the article, whatever
    is beside it. Else it is the innermost container of most content, or the article
    or main element around that.
    """
    weight, path, articles = defaultdict(int), {}, defaultdict(int)
    for b in content:
        for depth, node in enumerate(b.nodes, 1):
            weight[node] += len(b.text)
            if node not in path:
                path[node] = b.path[:depth]
        outer = next((n for n in b.nodes if path[n][-1].split(".")[0] == "article"), None)
        if outer is not None:
            articles[outer] += len(b.text)
    total = sum(len(b.text) for b in content)
    first, second = sorted([0, 0, *articles.values()])[:-3:-1]
    if first >= 2 * second and 2 * first >= total - sum(articles.values()) and first:
        return max(articles, key=articles.get)
    fitting = [n for n, w in weight.items() if w >= MOST * total and is_container(path[n])]
    inner = max(fitting, key=lambda n: len(path[n]), default=None)
    around = next((b.nodes[:len(path[inner])] for b in content if inner in b.nodes), ())
    tags = [path[n][-1].split(".")[0] for n in around]
    whole = next((t for t in ("article", "main") if t in tags), None)
    return around[tags.index(whole)] if whole else inner


def main_text(page: str | None) -> str:
    """The article's blocks in page order, two line feeds between them."""
    found = blocks(page or "")
    if not found:
        return ""
    scores, length = fused_ratios(found), defaultdict(int)
    for b in found:
        length[b.path] += len(b.text)
    mean = sum(scores[p] * length[p] for p in scores) / len(scores)
    content = {p for p in scores if scores[p] * length[p] >= mean * (1 - 1e-9)}
    written = content | {b.path for b in found if not b.linked or STOPS.search(b.text) or HEADING.match(b.path[-1] if b.path else "")}
    article = article_element([b for b in found if b.path in content])
    return "\n\n".join(b.text for b in found if b.path in written and (article is None or article in b.nodes))


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; null and empty pages give an empty one.
    A column named like `text_col` is replaced."""
    pages = pages.drop(text_col)
    at = pages.columns.index(html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text_col])

    return pages.mapInArrow(run, T.StructType([*pages.schema, T.StructField(text_col, T.StringType())]))
