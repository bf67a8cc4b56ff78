"""Main text of web pages by comparing each page with its nearest neighbour by URL.

A page is read into lines, one per block of text, each with its place in the
structure: inside the article, inside a part that is never content (menus,
forms, adverts, comments and so on), or neither. Pages are put in order of host
and path and each is compared with the one before it: the lines of both are
aligned by their longest common subsequence, and what they share is page
furniture and goes. Lines inside an article element stay even when shared,
since two pages may well show the same text.

Pages are parsed where they are read, and only their lines are shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.url_filters import url_host, url_path
from tidemark.sources.tables import read_table

# Elements whose text is never main text.
FURNITURE = frozenset("head script style noscript template nav header footer aside form button select textarea "
                      "iframe object svg canvas dialog menu".split())
# The same, told by a word of the class, id or role.
FURNITURE_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsored promo banner cookie cookies "
                            "consent notice menu nav navbar navigation breadcrumb breadcrumbs sidebar header footer "
                            "comment comments disqus share social related newsletter subscribe popup modal".split())
ARTICLE = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements whose end tag may be left out: what ends them, and where the search for one that is open stops.
_ROWS = frozenset(("tr", "tbody", "thead", "tfoot"))
_OPTIONAL_END = (
    (frozenset("address article aside blockquote details dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
               "hr main menu nav ol p pre section table ul".split()), frozenset(("p",)), frozenset("button caption td th".split())),
    (frozenset(("li",)), frozenset(("li",)), frozenset("ul ol menu".split())),
    (frozenset(("dt", "dd")), frozenset(("dt", "dd")), frozenset(("dl",))),
    (frozenset(("td", "th")), frozenset(("td", "th")), frozenset(("table", "tr"))),
    (_ROWS, _ROWS | {"td", "th"}, frozenset(("table",))),
    (frozenset(("option", "optgroup")), frozenset(("option",)), frozenset(("select", "datalist"))),
)
_NAME = re.compile(r"[a-z0-9]+")
CONTENT, PLAIN, NEVER = 2, 1, 0


class _Reader(HTMLParser):
    """Collects the blocks of a page as (place, text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, int]] = []

    @property
    def place(self) -> int:
        return self.open[-1][1] if self.open else PLAIN

    def end_block(self) -> None:
        if self.text:
            line = " ".join("".join(self.text).split())
            if line:
                self.blocks.append((self.place, line))
            self.text = []

    def end_element(self, at: int) -> None:
        """Close the open element number ``at`` and all within it."""
        if self.place != (self.open[at - 1][1] if at else PLAIN):
            self.end_block()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            for starts, ended, stops in _OPTIONAL_END:
                if tag in starts:
                    inner = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] in stops), -1)
                    at = next((k for k in range(inner + 1, len(self.open)) if self.open[k][0] in ended), None)
                    if at is not None:
                        self.end_element(at)
        if tag in VOID:
            return
        place = self.place
        # Inside an article an id is an anchor, often named after the text it stands for.
        told = ("class", "role") if place == CONTENT else ("class", "id", "role")
        names = " ".join(v for k, v in attrs if k in told and v).lower()
        if tag in FURNITURE or (names and tag not in ("html", "body")
                                and not FURNITURE_NAMES.isdisjoint(_NAME.findall(names))):
            place = NEVER
        elif tag in ARTICLE and place != NEVER:
            place = CONTENT
        if place != self.place:
            self.end_block()
        self.open.append((tag, place))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        at = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), None)
        if at is not None:
            self.end_element(at)

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """The blocks of a page in order; a page without any article has no ``CONTENT`` blocks."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def shared_lines(a: Sequence[str], b: Sequence[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Each match extends the longest chain of matches that ends before it in both;
    going through equal lines of ``b`` backwards uses each line of ``a`` once.
    """
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(blocks: Sequence[tuple[int, str]], neighbour: Sequence[tuple[int, str]]) -> str:
    """A page's text without furniture and without the lines it shares with its neighbour.

    If the page has an article, only lines inside it count.
    """
    within = max((place for place, _ in blocks), default=NEVER)
    if within == NEVER:
        return ""
    lines = [line for place, line in blocks if place == within]
    if within == CONTENT:
        return " ".join(lines)
    shared = shared_lines(lines, [line for place, line in neighbour if place == PLAIN])
    return " ".join(line for k, line in enumerate(lines) if k not in shared)


def _key(host: str, path: str, page_id: object) -> tuple:
    return host, path, page_id is not None, page_id


def _ranges(pages: DataFrame) -> list[tuple[tuple, tuple]]:
    """The first and last (host, path, id) of as many even ranges as the shuffle has partitions, in order.

    Reads urls and ids alone; one pair per task comes to the driver.
    """
    order = F.struct("host", "path", "page_id")
    # The number is given, or Spark would merge ranges by the size of the urls, not of the pages.
    number = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (pages.select("host", "path", "page_id").repartitionByRange(number, "host", "path", "page_id")
              .groupBy(F.spark_partition_id()).agg(F.min(order).alias("first"), F.max(order).alias("last")))
    return sorted((_key(*r.first), _key(*r.last)) for r in ranges.select("first", "last").collect())


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html; others ignored).

    Pages are put in order of host, path and id over all tasks, so a host with
    most of the pages is spread. Each page is compared with the one before it on its
    host, the first of a host with the one after it. Where a range of the order ends, the
    pages on both sides are given to both tasks, so the texts do not depend on where
    that is. The only page of a host, an empty page and null html have nothing to
    compare; the latter two give an empty text. Repeated rows are pages of their own.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    placed = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ranges = _ranges(placed)
    lasts = [last for _, last in ranges]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, part, guest, places, lines = [], [], [], [], []
            ids, _, html, hosts, paths = (c.to_pylist() for c in batch.columns)
            for k, page in enumerate(html):
                key = _key(hosts[k], paths[k], ids[k])
                own = bisect_left(lasts, key)
                parts = [own]
                if own + 1 < len(ranges) and key == ranges[own][1] and ranges[own + 1][0][0] == key[0]:
                    parts.append(own + 1)
                if own and key == ranges[own][0] and ranges[own - 1][1][0] == key[0]:
                    parts.append(own - 1)
                blocks = page_blocks(page)
                for to in parts:
                    rows.append(k)
                    part.append(to)
                    guest.append(to != own)
                    places.append([place for place, _ in blocks])
                    lines.append([line for _, line in blocks])
            kept = [batch.column(c).take(pa.array(rows, pa.int64())) for c in (0, 1, 3, 4)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(part, pa.int32()), pa.array(guest, pa.bool_()), pa.array(places, pa.list_(pa.int32())),
                 pa.array(lines, pa.list_(pa.string()))],
                ["page_id", "url", "host", "path", "part", "guest", "places", "lines"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The page in hand is written when the one after it is known.
        before = page = kind = None

        def texts(pages: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pages, strict=True) if pages else ([], [], [])
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (kind, pa.string(), pa.string()), strict=True)], ["page_id", "url", "text"])

        def done(after: tuple | None) -> list[tuple]:
            if page is None or page[3]:
                return []
            near = next((p for p in (before, after) if p and p[2] == page[2]), None)
            return [(page[0], page[1], main_text(page[4], near[4] if near else []))]

        for batch in batches:
            kind, found = batch.schema.field("page_id").type, []
            for page_id, url, host, part, guest, places, lines in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                after = (page_id, url, (part, host), guest, list(zip(places, lines, strict=True)))
                found += done(after)
                before, page = page, after
            yield texts(found)
        if page:
            yield texts(done(None))

    blocks = placed.mapInArrow(read, f"page_id {id_type}, url string, host string, path string, part int, guest boolean, "
                                     "places array<int>, lines array<string>")
    return (blocks.repartition("part").sortWithinPartitions("part", "host", "path", "page_id")
            .select("page_id", "url", "host", "part", "guest", "places", "lines")
            .mapInArrow(compare, f"page_id {id_type}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
