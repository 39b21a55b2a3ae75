"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of one host that lie close together by URL path share their template.  The
text lines of a page and of its nearest neighbour are aligned by their longest
common subsequence, and what they share is deleted; inside a marked article,
only if it recurs on most pages around.  Elements that never hold
main text (menus, forms, adverts, comments and the like) go by their names.
"""

from __future__ import annotations

import html
import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.tables import read_table

_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "noscript", "template", "iframe", "svg")}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_NEVER_MAIN = set("head nav footer header aside form menu dialog button select fieldset".split())
_ARTICLE = {"article", "main"}
#: Words in the class, id or role of elements that hold no main text.
_NOT_MAIN_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter"
    r"|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")

#: So many different pages on each side are looked at.
AROUND = 4
#: A line of an article must recur on so many of them at least to count as template.
LEAST_RECURRING = 3
_BATCH_CHARACTERS = 1 << 22

Line = tuple[str, bool, bool]


def page_lines(source: str) -> list[Line]:
    """The text blocks of a page, in order: text, whether it may be main text, whether it is marked as the article."""
    lines: list[Line] = []
    open_tags: list[tuple[str, bool, bool]] = []
    text: list[str] = []
    main, article, at = True, False, 0

    def end_line() -> None:
        if text:
            line = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            if line:
                lines.append((line, main, article))
            text.clear()

    while found := _MARKUP.search(source, at):
        text.append(source[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_line()
        elif name == "br":
            text.append(" ")
        if found[1]:
            if any(tag == name for tag, _, _ in open_tags):
                end_line() if name in _INLINE and open_tags[-1][1:] != (main, article) else None
                while (last := open_tags.pop())[0] != name:
                    pass
                main, article = last[1:]
        elif name in _RAW:
            end = _RAW[name].search(source, at)
            at = end.end() if end else len(source)
        elif name not in _VOID and not found[3].endswith("/"):
            if name == "p" and open_tags and open_tags[-1][0] == "p":
                main, article = open_tags.pop()[1:]
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])) if found[3] else ""
            aside = name in _NEVER_MAIN or bool(names and name not in ("html", "body", *_ARTICLE) and _NOT_MAIN_WORDS.search(names))
            if aside and main:
                end_line()
            open_tags.append((name, main, article))
            main, article = main and not aside, article or name in _ARTICLE
    text.append(source[at:])
    end_line()
    return lines


def _rows(a: list[int], b: list[int]) -> Iterator[int]:
    """For each further item of ``a``, the places of ``b`` (as bits) where the common subsequence does not grow."""
    places: dict[int, int] = {}
    for j, item in enumerate(b):
        places[item] = places.get(item, 0) | 1 << j
    every = row = (1 << len(b)) - 1
    for item in a:
        hits = row & places.get(item, 0)
        row = ((row + hits) | (row - hits)) & every
        yield row


def _growth(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with each beginning of ``b``."""
    row = (1 << len(b)) - 1
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), dtype=np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[: len(b)].astype(np.int64))])


def common_subsequence(a: list[int], b: list[int], most_bits: int = 1 << 28) -> list[int]:
    """The places in ``a`` of a longest common subsequence with ``b``; tables over ``most_bits`` are halved first."""
    if len(a) > 1 and len(a) * len(b) > most_bits:
        half = len(a) // 2
        cut = int((_growth(a[:half], b) + _growth(a[half:][::-1], b[::-1])[::-1]).argmax())
        return common_subsequence(a[:half], b[:cut], most_bits) + [half + i for i in common_subsequence(a[half:], b[cut:], most_bits)]
    rows = list(_rows(a, b))
    found, i, j = [], len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if a[i] == b[j]:
            found.append(i)
            i, j = i - 1, j - 1
        elif rows[i] >> j & 1:
            j -= 1
        else:
            i -= 1
    return found[::-1]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """The places in ``own`` of its longest common subsequence with ``other``."""
    numbers = {line: i for i, line in enumerate(set(own) & set(other))}
    places = [i for i, line in enumerate(own) if line in numbers]
    return {places[i] for i in common_subsequence([numbers[own[i]] for i in places], [numbers[line] for line in other if line in numbers])}


@dataclass
class Page:
    """A page of a host, or several in a row with the same lines."""

    host: str | None
    path: str
    lines: list[Line]
    rows: list[tuple[int | None, str | None]]

    def __post_init__(self) -> None:
        self.texts = frozenset(text for text, _, _ in self.lines)
        marked = {text: len(text) for text, main, article in self.lines if main and article}
        self.body = marked or {text: len(text) for text, main, _ in self.lines if main}
        #: Another page with more than this part of the body is a copy; without a marked article, the body includes the template.
        self.copied = 0.5 if marked else 0.8

    def is_copied_by(self, other: Page) -> bool:
        return sum(n for text, n in self.body.items() if text in other.texts) > self.copied * sum(self.body.values())


def main_text(page: Page, around: list[Page]) -> str:
    """A page's main text, given other pages of its host, the nearest first.

    What the page shares with the nearest one that is no copy of it is deleted.
    Inside a marked article a shared line must also recur on most pages around,
    and on three at least, else it is a quotation or a common heading.
    """
    others = [other for other in around if not page.is_copied_by(other)]
    shared = shared_lines([line[0] for line in page.lines], [line[0] for line in others[0].lines]) if others else set()
    for i in list(shared):
        text, _, article = page.lines[i]
        recurs = sum(text in other.texts for other in others)
        if article and (recurs < LEAST_RECURRING or 2 * recurs <= len(others)):
            shared.remove(i)
    rest = [line for i, line in enumerate(page.lines) if line[1] and i not in shared]
    return "\n\n".join(text for text, _, _ in [line for line in rest if line[2]] or rest)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Pages are compared with those before and after them in the order of URL
    paths within the host; the more of the path two share, the nearer they are.
    Null or empty html gives an empty text; a null URL has no neighbours.
    Repeated rows are answered each; an empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window: deque[Page] = deque()
        at = 0  # the first page of the window without a result

        def result() -> Iterator[pa.RecordBatch]:
            page = window[at]
            around = [p for p in window if p is not page and page.host is not None and p.host == page.host]
            text = main_text(page, sorted(around, key=lambda p: -len(os.path.commonprefix([p.path, page.path]))))
            for i in range(0, len(page.rows), most := max(1, _BATCH_CHARACTERS // (len(text) + 1))):
                ids, urls = zip(*page.rows[i : i + most])
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array([text] * len(ids)), pa.array([len(text)] * len(ids), pa.int64())], ["page_id", "url", "text", "n_chars"])

        for batch in batches:
            for page_id, url, source, host, path in zip(*batch.columns):
                page_id, url, host, path = (x.as_py() for x in (page_id, url, host, path))
                lines = page_lines(source.as_py() or "")
                if window and window[-1].host == host and window[-1].lines == lines:
                    window[-1].rows.append((page_id, url))
                    continue
                window.append(Page(host, path or "", lines, [(page_id, url)]))
                if len(window) - at > AROUND + 1:
                    yield from result()
                    at += 1
                if at > AROUND:
                    window.popleft()
                    at -= 1
        while at < len(window):
            yield from result()
            at += 1

    place = F.regexp_extract("url", r"^(?:[^/?#]*:)?//(?:www\.)?([^/?#]*)([^?#]*)", 1), F.regexp_extract("url", r"^(?:[^/?#]*:)?//([^/?#]*)([^?#]*)", 2)
    located = pages.select(F.col("page_id").cast("long"), "url", "html", place[0].alias("host"), place[1].alias("path"))
    ordered = located.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the crawl."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
