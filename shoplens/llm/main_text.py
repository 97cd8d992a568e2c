"""The main text of web pages by tag-path ratios.

A page is read into blocks of text, each with the path of elements from the root to
it. Blocks of one path are added up: text outside links, punctuation and number of
blocks. The text per block is smoothed with the paths beside it, fused with the
punctuation, and weighed by the path's place in the page: text in a menu, footer, form
or the like, by its tag or by what its class or id calls it, weighs next to nothing.
Paths near the best value are taken as content. The article is the smallest element
around them; what else it holds (headings, short paragraphs, lists) belongs to it,
except link lists and what stands in such a place.

Edge cases: a null or empty page has an empty text; unclosed and stray tags are
tolerated; a page without any markup is its own text; repeated rows are read one
by one; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textbatch import text_blocks
from shoplens.session import ship_package

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"                                       # comment
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"<]*\"|'[^'<]*'|[^>\"'])*+>|[^>]*(?:>|\Z))"  # tag
    r"|<[!?][^>]*(?:>|\Z)", re.S)                              # declaration
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?、。，]")

# Elements whose content is raw text up to their end tag, and never shown.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "xmp"}
# Elements around text that is seldom the article's.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "canvas", "object"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var"}
# An element of the first kind ends when one of the second opens.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
               "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Words in a class or id that mark boilerplate, and words that mark a wrapper of the article.
BOILERPLATE = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo promoted recommended related share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
WRAPPER = set("article body content entry main page post story text wrapper".split())
# Words that may stand beside a boilerplate word in one name. Any other word makes it
# another thing: "share-buttons" are boilerplate, a "share-price" is not.
NEUTRAL = set("""area bar block bottom box button buttons column container extra group holder icons inline inner item items left
    link links list module outer panel posts right row section site slot social text this title top unit us wrap zone""".split())

LEAST_SHARE = 0.2
LEAST_VALUE = 1.0
ASIDE_WEIGHT = 1e-6
SMOOTHING = 0.3


@dataclass
class Block:
    """A run of text in one element; ``path`` names the elements around it, each
    with its own number so that two of a kind are told apart. ``aside`` tells whether it
    stands where articles seldom do."""

    path: tuple[tuple[str, int], ...]
    text: str
    linked: int
    aside: bool

    @property
    def tag_path(self) -> tuple[bool, tuple[str, ...]]:
        return self.aside, tuple(tag for tag, _ in self.path)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text) per row of ``pages`` (page_id, url, html)."""
    ship_package(pages.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("html")):
                rows = batch.slice(block.first_row, block.rows)
                texts = [main_text(html or "") for html in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())],
                    ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        read, "page_id long, url string, text string")


def main_text(html: str) -> str:
    """The article of one page, a line per block."""
    return "\n".join(b.text for b in select_content(read_blocks(html)))


def read_blocks(html: str) -> list[Block]:
    """All blocks of text that a page shows, in page order."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, bool]] = []  # tag, number, aside
    parts: list[str] = []
    linked = number = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            path = tuple((t, n) for t, n, _ in stack if t not in INLINE)
            blocks.append(Block(path, text, linked, aside=bool(stack and stack[-1][2])))
        parts.clear()
        linked = 0

    def close_to(depth: int) -> None:
        if any(t not in INLINE for t, _, _ in stack[depth:]):
            close_block()
        del stack[depth:]

    while at < len(html):
        found = _TOKEN.search(html, at)
        text = html[at: found.start() if found else len(html)]
        if text:
            text = unescape(text)
            parts.append(text)
            if any(t == "a" for t, _, _ in stack):
                linked += len(text)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close_to(depth)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in EMPTY:
            parts.append(" ")
            continue
        if tag not in INLINE:
            ending = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == "p"
                           or tag in ENDS_BEFORE.get(stack[i][0], ())), None)
            if ending is not None and all(t not in ("table", "ul", "ol", "dl") for t, _, _ in stack[ending + 1:]):
                close_to(ending)
            close_block()
        number += 1
        if not found[3].endswith("/>") or tag in INLINE:
            stack.append((tag, number, bool(stack and stack[-1][2]) or _is_aside(tag, found[3], stack)))
    close_block()
    return blocks


def select_content(blocks: list[Block]) -> list[Block]:
    """The blocks of the smallest element around the paths with the best ratios."""
    values = path_values(blocks)
    limit = max(LEAST_SHARE * max(values.values(), default=0), LEAST_VALUE)
    content = [b for b in blocks if values[b.tag_path] >= limit]
    if not content:
        return []
    around = content[0].path[:-1]
    for block in content:
        same = next((i for i, (a, b) in enumerate(zip(around, block.path[:-1])) if a != b),
                    min(len(around), len(block.path) - 1))
        around = around[:same]
    # An article element around all of it also holds its heading.
    tags = [t for t, _ in around]
    whole = next((tags.index(t) + 1 for t in ("article", "main") if t in tags), len(tags))
    around = around[:whole]
    return [b for b in blocks if b.path[: len(around)] == around
            and (values[b.tag_path] >= limit or not b.aside and 2 * b.linked <= len(b.text))]


def path_values(blocks: list[Block]) -> dict[tuple[bool, tuple[str, ...]], float]:
    """How much every tag path looks like the article's."""
    paths: dict[tuple[bool, tuple[str, ...]], list[Block]] = defaultdict(list)
    for block in blocks:
        paths[block.tag_path].append(block)
    # Linked text counts a tenth, so that a page of one link still has a text.
    own = {p: sum(len(b.text) - 0.9 * min(b.linked, len(b.text)) for b in found) / len(found) for p, found in paths.items()}
    beside: dict[tuple[bool, tuple[str, ...]], list[float]] = defaultdict(list)
    for (aside, path), ratio in own.items():
        beside[aside, path[:-1]].append(ratio)
    values = {}
    for (aside, path), found in paths.items():
        near = beside[aside, path[:-1]]
        smooth = (1 - SMOOTHING) * own[aside, path] + SMOOTHING * sum(near) / len(near)
        marks = sum(len(_PUNCTUATION.findall(b.text)) for b in found) / len(found)
        values[aside, path] = smooth * (1 + marks) * (ASIDE_WEIGHT if aside else 1)
    return values


def _is_aside(tag: str, attributes: str, stack: list[tuple[str, int, bool]]) -> bool:
    """Whether an element is boilerplate by its tag, class, id or role."""
    if tag in ASIDE or (tag == "header" and not any(t in ("article", "main") for t, _, _ in stack)):
        return True
    if tag in INLINE or tag in ("html", "body", "main", "article") or "=" not in attributes:
        return False
    names = [set(re.split(r"[^a-z]+", name)) - {""} for found in _NAMED.findall(attributes)
             for name in "".join(found).lower().split()]
    return any(words & BOILERPLATE and words <= BOILERPLATE | NEUTRAL for words in names) and not set().union(*names) & WRAPPER
