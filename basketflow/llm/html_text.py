"""Main text of web pages by line-block distribution."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Neighbouring lines whose text lengths are summed.
BLOCK_LINES = 3
#: A block rises out of the page's noise at this share of the densest block.
SURGE = 0.2

# No repeat can give back what it took, so a page is read in time that grows in line with its size.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s\"'=/]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s\"']++))?")

#: Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on inside a line.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup td th time tt u var wbr".split()
)
#: Elements whose end tag may be left out: which starts end them, and which elements such an end stays inside.
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_AROUND = {"head", "nav", "footer", "aside", "form", "button", "menu", "dialog"}
_MAIN = {"article", "main"}
#: Headings and paragraphs: text however short they are.
_PROSE = set("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id or role that mark an element beside the main text.
_BESIDE = set(
    "ad ads advert advertisement adverts advertising adsense sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs pagination pager header masthead banner footer copyright sidebar aside widget widgets "
    "complementary contentinfo notice notices cookie cookies consent gdpr disclaimer alert popup modal overlay "
    "newsletter subscribe subscription signup login search form comment comments disqus replies reply discussion "
    "share sharing social related recommended recommendations".split()
)


#: Those of them that make an article a reader's comment.
_COMMENTS = set("comment comments disqus replies reply discussion".split())


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Markup is stripped into lines, one per block element. What stands beside the text by its kind or
    name (menus, headers, footers, sidebars, notices, adverts, forms, reader comments, hidden parts,
    scripts, styles) is cut out. Then the lengths of neighbouring lines are summed, links counting
    nothing: the sums surge where the main text begins and dive where it ends. On a page that marks
    articles, those with such a passage are kept whole. Elsewhere the text begins with the first
    passage, heading or paragraph and ends with the last; in between, only lines that are wholly
    links are left out, unless they are headings or paragraphs.

    Returns page_id, url, text string (character references decoded, white space inside a block
    turned into one space, blocks joined by line ends; empty if there is none) and n_chars long
    (its code points). NULL pages count as empty. Rows are independent of each other: repeated ids
    need no rule. Extra columns are left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array(list(map(len, texts)), pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars long"
    )


def main_text(page: str | None) -> str:
    """The main text of one page."""
    lines = _Page(page or "").lines()
    if not lines:
        return ""
    articles = {line.article for line in lines if line.article and line.text}
    if articles:
        lines = _apart([line for line in lines if line.article])
    passages = _passages(np.array([line.length for line in lines], np.int64))
    if articles:
        dense = {line.article for line, inside in zip(lines, passages) if inside} or articles
        return "\n".join(line.text for line in lines if line.text and line.article in dense)
    begins = passages | [line.block in _HEADINGS or (line.block in _PROSE and line.length > 0) for line in lines]
    if not begins.any():
        return ""
    first, last = np.flatnonzero(begins)[[0, -1]]
    return "\n".join(line.text for line in lines[first : last + 1] if line.text and (line.length or line.block in _PROSE))


def _apart(lines: list[_Line]) -> list[_Line]:
    """The lines of articles, with gaps between them, so that no block reaches into the next article."""
    spaced: list[_Line] = []
    for line in lines:
        if spaced and line.article != spaced[-1].article:
            spaced += [_Line("", 0, line.article, "")] * BLOCK_LINES
        spaced.append(line)
    return spaced


def _passages(lengths: np.ndarray) -> np.ndarray:
    """Which lines lie between a surge and a dive of the block lengths."""
    kept = np.zeros(len(lengths), bool)
    if not lengths.any():
        return kept
    sums = np.convolve(lengths, np.ones(BLOCK_LINES, np.int64), "full")[BLOCK_LINES // 2 :][: len(lengths)]
    full = np.concatenate([[False], lengths > 0, [False]])
    for surge, dive in np.flatnonzero(full[1:] != full[:-1]).reshape(-1, 2):
        kept[surge:dive] = sums[surge:dive].max() >= SURGE * sums.max()
    return kept


class _Line(NamedTuple):
    text: str
    #: Outside links.
    length: int
    #: The number of the outermost marked article around it, or 0.
    article: int
    #: The name of the block element that holds the text.
    block: str


class _Open(NamedTuple):
    """An element that hasn't ended, with what holds for the text in it."""

    name: str
    article: int
    #: The number of the innermost element beside the text, or 0.
    beside: int
    block: str


class _Page:
    """One pass over a page's tags; then lines without what stands beside the text."""

    def __init__(self, page: str):
        self._stack = [_Open("", 0, 0, "")]
        self._count: Counter[str] = Counter()
        self._lines: list[tuple[list[tuple[str, int, bool]], _Open]] = []
        self._parts: list[tuple[str, int, bool]] = []
        #: Of each element beside the text: the one around it, its name, its text's length, whether it holds an article.
        self._around, self._names, self._sizes, self._holds = [0], [""], [0], [False]
        self._articles, self._in_link = 0, False
        at = 0
        for token in _TOKEN.finditer(page):
            self._add(page[at : token.start()])
            at = token.end()
            if token[3]:
                self._end(token[3].lower()) if token[2] else self._start(token[3].lower(), token[4])
        self._add(page[at:])
        self._close_line()

    def lines(self) -> list[_Line]:
        """Each block of the page; one without text where text was cut out."""
        for k in range(len(self._around) - 1, 0, -1):
            self._sizes[self._around[k]] += self._sizes[k]
            self._holds[self._around[k]] |= self._holds[k]
        cut = [False]
        for k in range(1, len(self._around)):
            # Some pages lie in one form as a whole.
            is_page = self._holds[k] or (self._names[k] == "form" and 2 * self._sizes[k] > self._sizes[0])
            cut.append(cut[self._around[k]] or not is_page)
        found = []
        for parts, place in self._lines:
            parts = [part for part in parts if not cut[part[1]]]
            text = " ".join(html.unescape("".join(part[0] for part in parts)).split())
            linked = sum(len(part[0]) for part in parts if part[2])
            found.append(_Line(text, max(0, len(text) - linked), place.article, place.block))
        return found

    def _add(self, text: str) -> None:
        if text:
            beside = self._stack[-1].beside
            self._parts.append((text, beside, self._in_link))
            self._sizes[beside] += len(text) - text.count(" ")

    def _close_line(self) -> None:
        if any(not part[0].isspace() for part in self._parts):
            self._lines.append((self._parts, self._stack[-1]))
        self._parts = []

    def _start(self, name: str, attributes: str) -> None:
        if name == "a":
            self._in_link = True
        if name in _INLINE:
            if name in ("br", "td", "th"):
                self._add(" ")
        else:
            self._close_line()
            self._in_link = False  # a link that is never closed ends with its block
            self._end_implied(name)
        if name in _VOID:
            return
        top = self._stack[-1]
        words = _labels(name, attributes) if attributes.strip() and name not in ("html", "body") else frozenset()
        is_article = name in _MAIN and not words & _COMMENTS
        if is_article:
            self._holds[top.beside] = True
            self._articles += not top.article
        article = top.article or (self._articles if is_article else 0)
        # An article's own header holds its title.
        around = name in _AROUND or (name == "header" and not top.article)
        labelled = words - {"header"} if article else words
        beside = top.beside
        if not is_article and (around or labelled):
            beside = len(self._around)
            self._around.append(top.beside)
            self._names.append("" if labelled else name)
            self._sizes.append(0)
            self._holds.append(False)
        if name not in _INLINE or beside != top.beside:
            self._stack.append(_Open(name, article, beside, top.block if name in _INLINE else name))
            self._count[name] += 1

    def _end(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        if name not in _INLINE:
            self._close_line()
        if self._count[name]:
            # An inline element's end tag doesn't end the block around it.
            k = len(self._stack) - 1
            while self._stack[k].name != name and (name not in _INLINE or self._stack[k].name in _INLINE):
                k -= 1
            if self._stack[k].name == name:
                self._cut_stack(k)

    def _end_implied(self, name: str) -> None:
        if self._count["p"] and self._stack[-1].name not in ("button", "object"):
            k = next((k for k in range(len(self._stack) - 1, 0, -1) if self._stack[k].name not in _INLINE), 0)
            if self._stack[k].name == "p":
                self._cut_stack(k)
        ended, inside = _ENDED_BY.get(name, ((), ()))
        if any(self._count[other] for other in ended):
            for k in range(len(self._stack) - 1, 0, -1):
                if self._stack[k].name in ended:
                    self._cut_stack(k)
                    break
                if self._stack[k].name in inside:
                    break

    def _cut_stack(self, k: int) -> None:
        for element in self._stack[k:]:
            self._count[element.name] -= 1
        del self._stack[k:]


@lru_cache(maxsize=10_000)
def _labels(name: str, attributes: str) -> frozenset[str]:
    """The words by which an element is marked as standing beside the text; "hidden" if it isn't shown."""
    values = {key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)}
    if (
        "hidden" in values
        or values.get("aria-hidden", "").lower() == "true"
        or re.search(r"display\s*+:\s*+none", values.get("style", ""), re.IGNORECASE)
    ):
        return frozenset({"hidden"})
    # The ids of headings and paragraphs are places to link to, and say what the text is about.
    keys = ("class", "role", "itemprop") if name in _PROSE else ("class", "id", "role", "itemprop")
    found = set()
    for label in " ".join(values.get(key, "") for key in keys).split():
        words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)]
        # "has-sidebar" describes the element around.
        if words and words[0] not in ("has", "with", "no"):
            found.update(_BESIDE.intersection(words))
    return frozenset(found)
