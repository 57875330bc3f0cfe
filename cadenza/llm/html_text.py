"""Main text of web pages: what a page doesn't share with its neighbour on the site.

The nearest page of the same host by URL path shows what belongs to the site: the
lines of both are aligned by their longest common subsequence, and shared lines
go. Of the articles that a page marks, the one with the most text of its own is
its story; it is then kept whole, as stories may share lines too. Menus, footers,
adverts and the like go in either case by their tags, classes and roles.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
DROPPED = frozenset("aside button canvas datalist dialog footer form head header iframe menu nav noscript object script select style svg template textarea title video audio".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
#: Class names and ids that mark what isn't part of an article. Only whole names count, so ``has-sidebar`` marks nothing.
DROPPED_NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|post|article|global|reader|user)[_-]?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?:[_-]?(?:area|banner|bar|block|box|container|content|form|inner|links?|list|menu|section|slot|unit|widget|wrap|wrapper))?"
)
#: Elements whose end tag may be left out: what ends them when it starts, and what they never reach out of.
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split()
)
LEFT_OPEN = {
    "p": (PARAGRAPH_ENDS, {"button", "td", "th", "caption", "table", "object"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    "th": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    "tr": ({"tr", "tbody", "tfoot"}, {"table"}),
    "option": ({"option", "optgroup"}, {"select", "datalist"}),
}


@dataclass
class Element:
    tag: str
    parent: Element | None
    #: Whether it is something other than an article's text, by its tag, role or names.
    beside: bool = False
    #: ``article`` or ``main``, by its tag or role.
    kind: str | None = None

    def around(self) -> Iterator[Element]:
        """The element and all that hold it, from the inside out."""
        element: Element | None = self
        while element:
            yield element
            element = element.parent


class Page(HTMLParser):
    """Collects a page's text with the elements that hold it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None)]
        #: Text with the element around it; None ends a line.
        self.text: list[tuple[Element, str | None]] = []
        self.articles: list[Element] = []

    def end_line(self) -> None:
        self.text.append((self.open[-1], None))

    def close_from(self, tags: frozenset[str] | set[str], scope: frozenset[str] | set[str] = frozenset()) -> None:
        """Close the innermost open element of these tags, and all within it, unless one of ``scope`` stands in between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            for left_open, (ends, scope) in LEFT_OPEN.items():
                if tag in ends:
                    self.close_from({left_open}, scope)
        if tag in VOID:
            return
        of = dict(attrs)
        role = (of.get("role") or "").lower()
        names = f"{of.get('class') or ''} {of.get('id') or ''}".lower().split()
        element = Element(tag, self.open[-1])
        element.kind = next((k for k in ("article", "main") if k in (tag, role)), None)
        named = tag not in ("html", "body") and any(map(DROPPED_NAMES.fullmatch, names))
        element.beside = tag in DROPPED or role in DROPPED_ROLES or named
        self.open.append(element)
        if element.kind:
            self.articles.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.close_from({tag})

    def handle_data(self, data: str) -> None:
        self.text.append((self.open[-1], data))

    def lines(self, root: Element | None = None) -> list[str]:
        """The lines of ``root`` or the whole page, without what stands beside the text and without articles inside ``root``."""
        kept: dict[int, bool] = {id(root): True, id(None): root is None}

        def keep(element: Element | None) -> bool:
            path = []
            while id(element) not in kept:
                path.append(element)
                element = element.parent
            found = kept[id(element)]
            for e in reversed(path):
                found = kept[id(e)] = found and not e.beside and not (root and e.kind == "article")
            return found

        found, line = [], []
        for element, text in [*self.text, (self.open[0], None)]:
            if text is not None:
                if keep(element):
                    line.append(text)
            elif line:
                if joined := " ".join("".join(line).split()):
                    found.append(joined)
                line = []
        return found

    def marked(self) -> list[list[str]]:
        """The lines of each article that the page marks and that has text.

        Those beside the text count only if there are no others. Without an
        ``article``, ``main`` takes its place.
        """
        for kind in ("article", "main"):
            of_kind = [e for e in self.articles if e.kind == kind]
            for some in ([e for e in of_kind if not any(x.beside for x in e.around())], of_kind):
                if found := [lines for lines in map(self.lines, some) if lines]:
                    return found
        return []


def read_lines(html: str) -> tuple[list[str], list[list[str]]]:
    """All lines of text of a page, and those of each article that it marks."""
    page = Page()
    page.feed(html)
    page.close()
    return page.lines(), page.marked()


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """The lines of ``a``, by number, in a longest common subsequence with ``b``.

    Each line looks up its places in ``b``, last one first; the longest row of
    rising places is the subsequence.
    """
    places: dict[str, list[int]] = {}
    for i in range(len(b) - 1, -1, -1):
        places.setdefault(b[i], []).append(i)
    ends: list[int] = []
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(lines: list[str], articles: list[list[str]], neighbour: list[str] | None) -> str:
    """A page's text. A page whose every line is shared is a copy, and keeps them.

    Of several articles, those with less text that the neighbour lacks are teasers
    or comments; between equals the longest is meant.
    """
    shared = shared_lines(lines, neighbour) if neighbour else set()
    own = [x for i, x in enumerate(lines) if i not in shared] or lines
    if len(articles) > 1:
        of_page = set(own)
        size = lambda found: sum(map(len, found))
        return " ".join(max(articles, key=lambda found: (size(x for x in found if x in of_page), size(found))))
    return " ".join(articles[0] if articles else own)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[^/?#]*:)?//([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:(?:[^/?#]*:)?//[^/?#]*)?([^?#]*)", 1)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every whole page.

    Returns ``id_col``, ``url_col``, ``text`` and ``n_chars``. Character
    references are decoded, white space in a block becomes one space, and blocks
    are joined by one space. Null pages have no text. Repeated rows and pages with
    one URL are neighbours; a page that shares every line keeps them all. Further
    columns of ``pages`` are ignored.

    Pages are dealt out and ordered by host and path, so that a host of any size
    is spread over tasks. The nearest page is the one before; the first page of
    a host or task takes the one after. Two pages are held at a time.
    """
    ordered = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    keys = ["host", "path", "id"]
    ordered = ordered.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))).repartitionByRange(*keys).sortWithinPartitions(*keys)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        before = waiting = None
        for batch in batches:
            for i, url, html, host in zip(*(batch.column(c) for c in ("id", "url", "html", "host"))):
                page = (i, url, host.as_py(), *read_lines(html.as_py() or ""))
                same = before is not None and before[2] == page[2]
                if waiting:
                    yield *waiting[:2], main_text(*waiting[3:], page[3] if same else None)
                    waiting = None
                if same:
                    yield i, url, main_text(*page[3:], before[3])
                else:
                    waiting = page
                before = page
        if waiting:
            yield *waiting[:2], main_text(*waiting[3:], None)

    kind = ordered.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for row in texts(batches):
            rows.append(row)
            size += len(row[2])
            if size > 4 << 20:
                yield packed(rows)
                rows, size = [], 0
        if rows:
            yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        ids, urls, found = zip(*rows)
        columns = [pa.array([x.as_py() for x in ids], ids[0].type), pa.array([x.as_py() for x in urls], pa.string()), pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["id", "url", "text", "n_chars"])

    return ordered.mapInArrow(run, f"id {kind}, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})
