"""Main text of web pages by comparing pages of one host that have neighbouring URLs.

Pages of a host share their frame. Each page is read into lines of text, one
for each block of markup, and aligned with its neighbours in URL order by the
longest common subsequence of lines; what they share is frame and is deleted.
A copy shares its text too and tells nothing about the frame, so the nearest
pages that are no near duplicates of the page are its neighbours.

Markup says what is compared. Menus, forms, adverts and the like are dropped
even where two pages fill them differently. A page that marks its article is
compared by whole article elements: one that is shared line for line, such as a
list of the latest news, is frame, while an article with text of its own stays
whole. Pages without such marks are compared line by line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.chosen_path import near_duplicates
from reelframe.llm.lines import row_key
from reelframe.llm.url_filter import url_host, url_path
from reelframe.operators.ordering import positions_within, running_max_before
from reelframe.runtime import materialize

#: Elements that are not part of a page's text.
FRAME = frozenset(
    "aside button canvas datalist dialog footer form iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Words in an element's class, id or role that say the same.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice popup promo related responses search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

LINES = "row_key long, page_id long, url string, site string, path string, marked boolean, lines array<string>, line_hash array<long>, part array<int>"


#: Frame that may hold the article by mistake, as when its end tag is missing or its name describes a part of it.
MAY_HOLD = frozenset(
    "banner consent cookie cookies form header masthead menu modal nav navbar navigation notice search share sharing sidebar toolbar widget".split()
)
#: Words before a frame name that speak of an element's layout, as in has-sidebar.
LAYOUT = frozenset("has no with without".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
    "hr main menu nav ol p pre search section table ul".split()
)
#: Elements whose end tag may be missing: which start tags end them, and inside which element that holds.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option", "optgroup"}, {"select", "datalist"}),
    "td": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    "th": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    "tr": ({"tr", "tbody", "tfoot"}, {"table"}),
}


def frame_name(tag: str, named: str, in_article: bool) -> str:
    """The word that makes an element frame, or an empty text."""
    if tag in ("html", "body"):
        return ""
    if tag in FRAME or (tag == "header" and not in_article):  # an article's own header holds its title
        return tag
    for name in named.lower().split():
        parts = re.split("[^a-z]+", name)
        if parts[0] not in LAYOUT:
            for part in parts:
                if part in FRAME_NAMES:
                    return part
    return ""


class PageLines(HTMLParser):
    """Reads a page into lines: those of its article, and those outside that no markup marks as frame.

    Elements without an end tag end where HTML says so. ``held`` has the lines of
    articles inside frame that may hold one by mistake. Each line comes with the number
    of its article element; what an article holds belongs to it, a main element is only its own lines.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.article: list[tuple[str, int]] = []
        self.held: list[tuple[str, int]] = []
        self.open: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.elements: list[tuple[str, tuple[int, bool, str, int]]] = []  # open ones, each with the state outside it
        self.articles = 0
        self.within = False  # whether the article lies inside frame that may hold it
        self.frame = ""  # name of the frame that the reader is in
        self.part = self.parts = 0  # the article element that the reader is in, and how many there were

    def finish_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            (self.open if not self.articles else self.held if self.within else self.article).append((line, self.part))
        self.text = []

    def leave(self, at: int) -> None:
        """End the open element at a place, and all inside it."""
        if not self.frame:
            self.finish_line()
        self.articles, self.within, self.frame, self.part = self.elements[at][1]
        del self.elements[at:]

    def end_unclosed(self, tag: str) -> None:
        for at in range(len(self.elements) - 1, -1, -1):
            name = self.elements[at][0]
            if name == "p" and tag in ENDS_PARAGRAPH:
                return self.leave(at)
            ended, inside = ENDED_BY.get(name, ((), ()))
            if tag in ended:
                return self.leave(at)
            if any(tag in tags and name in holders for tags, holders in ENDED_BY.values()):
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH or tag in STARTS_ANEW:
            self.end_unclosed(tag)
        if not self.frame:
            if tag == "br":
                self.text.append(" ")
            elif tag not in INLINE:
                self.finish_line()
        if tag in EMPTY:
            return
        self.elements.append((tag, (self.articles, self.within, self.frame, self.part)))
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")) if attrs else ""
        name = frame_name(tag, named, self.articles > 0)
        if tag in ("article", "main") and not name and (not self.frame or (self.frame in MAY_HOLD and not self.articles)):
            self.within = self.within or bool(self.frame)
            self.articles, self.frame = self.articles + 1, ""
            if all(outer != "article" for outer, _ in self.elements[:-1]):
                self.part = self.parts = self.parts + 1
        elif name and (not self.frame or name not in MAY_HOLD):
            self.frame = name

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.elements) - 1, -1, -1):
            name = self.elements[at][0]
            if name == tag:
                if tag in INLINE and not self.elements[at][1][2] and not self.frame:
                    del self.elements[at:]  # goes on in the same line
                else:
                    self.leave(at)
                return
            if tag in INLINE and name not in INLINE:
                return  # an inline element ends with the block that it is in

    def handle_data(self, data: str) -> None:
        if not self.frame:
            self.text.append(data)


STARTS_ANEW = frozenset().union(*(tags for tags, _ in ENDED_BY.values()))


def page_lines(html: str | None) -> tuple[list[str], list[str], list[int]]:
    """Lines of a page's article, its other lines that may or may not be frame, and the article element of each of the first."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.finish_line()
    article = page.article or page.held
    return [line for line, _ in article], [line for line, _ in page.open], [part for _, part in article]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's article, or all its open lines if it marks none; these are parts of their own."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            piece = batch.slice(at, 500)
            pages = [page_lines(html.as_py()) for html in piece["html"]]
            lines = [article or open_ for article, open_, _ in pages]
            hashes = [[xxhash.xxh3_64_intdigest(line) - (1 << 63) for line in own] for own in lines]
            parts = [part or range(len(open_)) for _, open_, part in pages]
            columns = [piece[name] for name in ("row_key", "page_id", "url", "host", "path")]
            columns += [pa.array([bool(article) for article, _, _ in pages]), pa.array(lines, pa.list_(pa.string()))]
            columns += [pa.array(hashes, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in LINES.split(", ")])


def common_lines(one: np.ndarray, other: np.ndarray) -> tuple[list[int], list[int]]:
    """Numbers of the lines in the longest common subsequence of two pages.

    Of the table of lengths only two rows are held, and two bits for each pair of lines that both pages have.
    """
    mine, theirs = np.flatnonzero(np.isin(one, other)), np.flatnonzero(np.isin(other, one))
    one, other = one[mine], other[theirs]
    below = np.zeros(len(other) + 1, np.int32)
    steps = []
    for line in one[::-1]:  # row by row: a match, or the better of leaving out either line
        same = other == line
        row = np.zeros_like(below)
        step = np.maximum(below[:-1], np.where(same, below[1:] + 1, 0))
        row[:-1] = np.maximum.accumulate(step[::-1])[::-1]
        steps.append((np.packbits(same & (row[:-1] == below[1:] + 1)), np.packbits(below[:-1] >= row[1:])))
        below = row
    bit = lambda bits, j: bits[j >> 3] >> (7 - (j & 7)) & 1
    i = j = 0
    found: tuple[list[int], list[int]] = ([], [])
    while i < len(one) and j < len(other):
        match, down = steps[len(one) - 1 - i]
        if bit(match, j):
            found[0].append(int(mine[i]))
            found[1].append(int(theirs[j]))
            i, j = i + 1, j + 1
        elif bit(down, j):
            i += 1
        else:
            j += 1
    return found


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["lines"].to_pylist(), batch["other_lines"].to_pylist())
        shared = [common_lines(np.array(lines), np.array(other))[0] for lines, other in pairs]
        yield pa.RecordBatch.from_arrays([batch["row_key"], pa.array(shared, pa.list_(pa.int32()))], ["row_key", "shared"])


def _nearest_unlike(ordered: DataFrame, step: int) -> DataFrame:
    """For each page the nearest one of another class before it (step 1) or after it (-1): pos, other."""
    pages = ordered.select((F.col("pos") * step).alias("at"), "site", "marked", "first_key")
    following = pages.select((F.col("at") - 1).alias("at"), *[F.col(c).alias(f"next_{c}") for c in ("site", "marked", "first_key")])
    ends = (F.col("site") != F.col("next_site")) | (F.col("marked") != F.col("next_marked")) | (F.col("first_key") != F.col("next_first_key"))
    runs = pages.join(following, "at", "left").select("at", F.when(ends, F.col("at")).alias("end"))
    found = running_max_before(runs, "at", "end", "other", bucket_width=1 << 16).where("other IS NOT NULL")
    return found.select((F.col("at") * step).alias("pos"), (F.col("other") * step).alias("other"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: row_key, page_id, url, text.

    Lines are joined by one line break; blanks inside a line become one space.
    ``pages`` has page_id, url and html; other columns are ignored, and each row
    gives one row. A null html gives an empty text. Pages that mark their article
    are neighbours of each other, and so are those that do not. A page without a URL, or whose
    host has no other such pages but near duplicates of it, has no neighbour and keeps
    its lines outside frame markup, as does a page whose marked articles are all
    shared; rows that repeat in full are one page.
    """
    rows = pages.select(
        row_key("page_id", "url", "html").alias("row_key"),
        F.col("page_id").cast("long"),
        "url",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "html",
    )
    read = materialize(rows.mapInArrow(_read, LINES), "page-lines", compression="zstd")
    placed = read.where((F.size("lines") > 0) & (F.col("site") != ""))
    texts = placed.select(F.col("row_key").alias("doc_id"), F.array_join("lines", "\n").alias("text"))
    classes = near_duplicates(texts).select(F.col("doc_id").alias("row_key"), "first_key").dropDuplicates(["row_key"])
    different = placed.select("row_key", "site", "marked", "path", "url", "line_hash", "part").dropDuplicates(["row_key"])
    ordered = positions_within(different.join(classes, "row_key"), [], ["site", "marked", "path", "url", "row_key"])
    others = ordered.select(F.col("pos").alias("other"), "site", "marked", F.col("line_hash").alias("other_lines"))
    shared = (
        ordered.select("pos", "site", "marked", "row_key", F.col("line_hash").alias("lines"))
        .join(_nearest_unlike(ordered, 1).unionAll(_nearest_unlike(ordered, -1)), "pos")
        .join(others, ["other", "site", "marked"])
        .where(F.arrays_overlap("lines", "other_lines"))
        .select("row_key", "lines", "other_lines")
        .mapInArrow(_align, "row_key long, shared array<int>")
        .groupBy("row_key")
        .agg(F.flatten(F.collect_list("shared")).alias("shared"))
    )
    # A part stays if it has a line that no neighbour shares.
    own = F.array_distinct(F.filter("part", lambda part, at: ~F.array_contains("shared", at)))
    told = ordered.join(shared, "row_key").select("row_key", "marked", "part", own.alias("own"))
    framed = told.where((F.size(F.array_except("part", "own")) > 0) & ~(F.col("marked") & (F.size("own") == 0)))
    framed = materialize(framed.select("row_key", "own"), "page-frames")
    stays = lambda line, at: F.col("own").isNull() | F.array_contains("own", F.get("part", at))
    return read.join(framed, "row_key", "left").select(
        "row_key", "page_id", "url", F.array_join(F.filter("lines", stays), "\n").alias("text")
    )
