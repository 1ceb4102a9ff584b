"""Main text of web pages, told apart by comparing pages with close URLs.

Pages are sorted by host and path, so a page stands next to the one with the
nearest URL. The longest common subsequence of their text lines is the site's
template. What a page does not share shows which parts hold its text, and
outside an article element every shared line is deleted.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("""button canvas datalist head iframe noscript object script select style svg
    template textarea title""".split())
# Elements, and whole names in class, id or role, that mark what surrounds an article.
HEAD_CONTENT = frozenset("base head link meta noscript script style template title".split())
# Names of comment threads: comments, comment-12, comments-area, post_comments.
COMMENTS = re.compile(r"comments?(?![a-z])|.*[-_]comments?$")
SURROUNDINGS = frozenset("nav footer aside form dialog menu".split())
SURROUNDING_NAMES = frozenset("""ad ads advert advertisement advertising adverts alert banner
    breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted
    related replies search share sharing sidebar social sponsor sponsored subscribe toolbar
    comment-list cookie-banner cookie-notice main-menu main-nav page-footer related-articles
    related-posts share-buttons site-footer site-header site-nav social-links
    social-share""".split())
VOID = frozenset("""area base br col embed hr img input link meta param source track
    wbr""".split())


class Line(NamedTuple):
    text: str
    article: int              # which article it stands in, 0 for none
    within: tuple[int, ...]   # the elements around it that are marked as surroundings
    # and hold neither an article nor its heading
    block: int                # a marked element can split a block into several lines


class PageLines(HTMLParser):
    """Collects the blocks of text outside hidden elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []     # elements that matter: hidden, marked
        self.within: tuple[int, ...] = ()
        self.threads: set[int] = set()                   # marked elements that hold comments
        self.wrappers: set[int] = set()                  # and those around an article or its heading
        self.hiding = self.marked = self.blocks = self.articles = self.article = self.depth = 0

    def end_line(self):
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.lines.append(Line(text, self.article, self.within, self.blocks))

    def end_block(self):
        self.end_line()
        self.blocks += 1

    def close_last(self):
        tag, hides, marks = self.open.pop()
        self.hiding -= hides
        if marks:
            self.end_line()
            self.within = self.within[:-1]
        if tag == "article":
            self.depth -= 1
            if not self.depth:
                self.article = 0

    def close_head(self):
        if self.open and self.open[-1][0] == "head":
            self.close_last()

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_CONTENT:                      # its end tag may be left out
            self.close_head()
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_block()
            if self.open and self.open[-1][0] == "p":    # a block closes an open paragraph
                self.close_last()
        if tag in VOID:
            return
        names = {name for key, value in attrs if value and key in ("class", "id", "role")
                 for name in value.lower().split()} if attrs else ()
        hides = tag in HIDDEN
        thread = tag not in ("html", "body", "main") and any(map(COMMENTS.match, names))
        marks = thread or tag in SURROUNDINGS or (tag == "header" and not self.depth) or \
            (bool(names) and tag not in ("html", "body", "article", "main")
             and not SURROUNDING_NAMES.isdisjoint(names))
        if (tag == "article" and not self.depth) or (tag == "h1" and self.depth):
            self.wrappers.update(self.within)
        if tag == "article":
            self.depth += 1
            if self.depth == 1:
                self.articles += 1
                self.article = self.articles
        if marks:
            self.end_line()
            self.marked += 1
            self.within += (self.marked,)
            if thread:
                self.threads.add(self.marked)
        if hides or marks or (tag in BLOCKS and tag != "p"):
            self.open.append((tag, hides, marks))
            self.hiding += hides

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                while len(self.open) > i:
                    self.close_last()
                break
            if self.open[i][0] == "article":             # a stray end tag closes nothing outside
                break

    def handle_data(self, data):
        if self.hiding and not data.isspace():
            self.close_head()
        if not self.hiding:
            self.parts.append(data)


def lines_of(html: str | None) -> list[Line]:
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_block()
    around = page.wrappers - page.threads
    return [x._replace(within=tuple(e for e in x.within if e not in around)) for x in page.lines] \
        if around else page.lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    One big integer per line of ``a`` holds a row of the usual table, a zero
    bit for every step up, so long pages stay cheap."""
    places: dict[str, int] = {}
    for i, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(b)) - 1
    row, rows = full, []
    for line in a:
        matches = row & places.get(line, 0)
        row = ((row + matches) | (row - matches)) & full
        rows.append(row)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if not i or rows[i - 1] >> (j - 1) & 1:
                found.add(i)
                j -= 1
    return found


def without_surroundings(lines: list[Line], shared: set[int]) -> set[int]:
    """Positions of the lines outside surroundings.

    Layout elements around an article are not marked (see ``Line``), so what is
    marked is hidden, however long. In a page whose articles leave nothing that
    way, or that has none, a mark hides nothing that holds most of the text the
    neighbour does not share."""
    if any(x.article and not x.within for x in lines):
        return {i for i, x in enumerate(lines) if not x.within}
    main = [i for i, x in enumerate(lines) if x.article] or range(len(lines))
    weighed = [i for i in main if i not in shared] or main
    held: dict[int, int] = {}
    for i in weighed:
        for element in lines[i].within:
            held[element] = held.get(element, 0) + len(lines[i].text)
    half = sum(len(lines[i].text) for i in weighed) / 2
    return {i for i, x in enumerate(lines) if all(held.get(e, 0) > half for e in x.within)}


def joined(lines: list[Line]) -> str:
    """The lines' text, blocks parted by an empty line."""
    return "\n\n".join(" ".join(x.text for x in block)
                       for _, block in groupby(lines, key=lambda x: x.block))


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """The parts of the page that the neighbour does not share.

    An article element stays whole if most of its text is not shared, so a story
    split over several is kept and repeated teasers are not. Of the text outside
    them, the lines that are not shared stay if they are longer than the articles
    together, or if there is no article element. Where nothing is left by this,
    all articles stay, or else the whole page."""
    shared = common_lines([x.text for x in lines], [x.text for x in neighbour])
    visible = without_surroundings(lines, shared)
    own: dict[int, int] = {}                         # text not shared, by article
    size: dict[int, int] = {}
    for i in visible:
        x = lines[i]
        own[x.article] = own.get(x.article, 0) + len(x.text) * (i not in shared)
        size[x.article] = size.get(x.article, 0) + len(x.text)
    articles = size.keys() - {0}
    stay = {a for a in articles if 2 * own[a] > size[a]}
    most = sum(own[a] for a in stay) or sum(size[a] for a in articles)
    # Without a neighbour nothing tells a template from text outside the articles.
    outside = not articles or (bool(neighbour) and own.get(0, 0) > most)
    stay = stay if stay or outside else articles
    return joined([x for i, x in enumerate(lines) if i in visible and
                   (x.article in stay or (outside and not x.article and i not in shared))]
                  or [lines[i] for i in sorted(visible)])


def shared_prefix(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def in_url_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows in ranges of ``order``, one to a partition and sorted, each with
    copies of the last row before it and the first after it.

    Adds _range and _copy (whether the row belongs to another range). Where the
    ranges begin and end is found from the sort columns alone; ``order`` holds no
    nulls."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    key = F.struct(*order)
    ends = (rows.select(*order).repartitionByRange(n, *order)
            .select(key.alias("key"), F.spark_partition_id().alias("part"))
            .groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")))
    # One row per range.
    ranges = ends.agg(F.array_sort(F.collect_list(F.struct("first", "last")))).scalar()
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(n.bit_length()))))
    at = F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get("_ranges", found + step)["first"] <= key, found + step).otherwise(found))
    own = F.col("_own")
    before = F.when((own > 0) & (F.get("_ranges", own)["first"] == key), own - 1)
    after = F.when((own < F.size("_ranges") - 1) & (F.get("_ranges", own)["last"] == key), own + 1)
    return (rows.withColumn("_ranges", ranges).withColumn("_own", at)
            .withColumn("_range", F.explode(F.array_compact(F.array(own, before, after))))
            .withColumn("_copy", F.col("_range") != own).drop("_ranges", "_own")
            .repartitionById(n, "_range").sortWithinPartitions("_range", *order))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page, blocks joined by an empty line.

    A null or empty html gives an empty text. A page without a readable URL or
    without neighbours on its host is judged alone. Each row, repeated or not,
    gives one row; other columns are ignored.

    Rows are dealt by ranges of host, path and id, so a host with most of the
    pages is spread over many tasks; a range also gets the pages next to it, so
    its borders do not change the result.
    """
    place = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", place, i), F.lit(""))
    page_id = F.col("page_id").cast("bigint")
    rows = in_url_order(
        pages.select(page_id.alias("page_id"), "url", "html", F.lower(part(1)).alias("_host"),
                     part(2).alias("_path"), F.coalesce(page_id, F.lit(-1)).alias("_id")),
        ["_host", "_path", "_id"])

    def run(batches):
        def parsed():
            for batch in batches:
                for at in range(0, batch.num_rows, 200):       # bounds the texts held at once
                    for row in batch.slice(at, 200).to_pylist():
                        yield row, lines_of(row["html"])

        def closest(page, others):
            near = [o for o in others if o and o[0]["_host"] and o[0]["_host"] == page[0]["_host"]]
            return max(near, key=lambda o: shared_prefix(o[0]["_path"], page[0]["_path"]),
                       default=(None, []))[1]

        def texts():
            before = page = None
            for after in parsed():
                if page and not page[0]["_copy"]:
                    yield page[0], main_text(page[1], closest(page, (before, after)))
                before, page = page, after
            if page and not page[0]["_copy"]:
                yield page[0], main_text(page[1], closest(page, (before,)))

        def batch_of(found):
            return pa.RecordBatch.from_pydict(
                {"page_id": pa.array([r["page_id"] for r, _ in found], pa.int64()),
                 "url": pa.array([r["url"] for r, _ in found], pa.string()),
                 "text": pa.array([t for _, t in found], pa.string())})

        found = []
        for item in texts():
            found.append(item)
            if len(found) == 500:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    return rows.mapInArrow(run, "page_id bigint, url string, text string")
