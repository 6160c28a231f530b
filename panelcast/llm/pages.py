"""Main text of web pages, judged by markup and by a style tree of each site.

Each page is read as a tree. Tags and names that say what a branch is (article, nav,
footer, class="comments", ...) decide on it, unless a branch with such a name turns out
to wrap the page's article or nearly all of its text. All other branches of a site's
pages are merged by their path of tags and classes into one style tree, whose nodes
are weighed as in site style trees: content that repeats over the pages has high
entropy and little importance, and so has a branch that always looks the same.
Branches of low importance are removed from each page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import stage

KEEP, JUDGE, DROP = 0, 1, 2

# Tags whose text is never the article's.
SIDE_TAGS = frozenset(
    "aside button canvas datalist dialog footer head iframe menu nav noscript object script select "
    "style svg template textarea title".split()
)
# Words in class, id or role that mark menus, notices, adverts, forms and comments.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus footer form gdpr login menu modal nav navbar navigation newsletter notice "
    "notices notification pager pagination popup promo promotion related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
# Of these, the words for parts that hold articles of others, never the page's own.
OTHERS_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising comment comments disqus promo promotion related replies reply "
    "respond sponsor sponsored".split()
)
# Beside them, a name tells how a branch is laid out (comments-open, no-ads), not what it is.
LAYOUT_NAMES = frozenset("closed free has no open with without".split())
MAIN_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# A new element of the key ends an open one of the values within the same container.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_WORDS = re.compile(r"[a-z]+")


class Area:
    """A part of the page that is named as a side part, or its article, or the whole."""

    def __init__(self, parent: Area | None = None, side: bool = False, others: bool = False) -> None:
        self.parent, self.side, self.size = parent, side, 0
        self.depth = parent.depth + side if parent else 0
        self.others = others or parent is not None and parent.others


class PageReader(HTMLParser):
    """Collects pieces of text with what is known of the branch they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.areas = [Area()]
        self.mains: list[Area] = []
        # tag, path, state, area, inside the main part, signature of the children
        self.open = [["", 0, JUDGE, self.areas[0], False, 0]]
        # Pieces without an area are the gaps between blocks.
        self.pieces: list[tuple[int, int, Area | None, str]] = []
        self.styles: dict[int, int] = {}

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self.pieces.append((KEEP, 0, None, " "))
            if tag not in VOID_TAGS:
                self._end_implied(tag)
        if tag in VOID_TAGS:
            return
        top = self.open[-1]
        _, path, state, area, main, _ = top
        names = [w for k, v in attrs if k in ("class", "id", "role") and v for w in _WORDS.findall(v.lower())]
        if state != DROP and tag not in ("html", "body"):
            if tag in MAIN_TAGS or "main" in names and ("role", "main") in attrs:
                if not main:
                    area = self._area(area)
                    self.mains.append(area)
                main, state = True, KEEP
            elif tag in SIDE_TAGS or tag == "header" and not main:
                state = DROP
            elif tag == "form" or not SIDE_NAMES.isdisjoint(names) or not main and "header" in names:
                others = not OTHERS_NAMES.isdisjoint(names) and LAYOUT_NAMES.isdisjoint(names)
                area, state = self._area(area, True, others), JUDGE
            elif main and names and tag not in INLINE_TAGS:
                state = JUDGE
        if tag not in INLINE_TAGS:
            top[5] = xxhash.xxh3_64_intdigest(f"{top[5]} {tag}") >> 1
            path = xxhash.xxh3_64_intdigest(f"{path} {tag} {' '.join(names)}") >> 1
        self.open.append([tag, path, state, area, main, 0])

    def _area(self, *about) -> Area:
        self.areas.append(Area(*about))
        return self.areas[-1]

    def _end_implied(self, tag):
        ends = ENDS.get(tag, ()) if tag in ENDS else ("p",)
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in ends:
                self._close(k)
                return
            if self.open[k][0] not in INLINE_TAGS and self.open[k][0] != "p":
                return

    def _close(self, k):
        for tag, path, state, _, _, children in self.open[k:]:
            if state == JUDGE and tag not in INLINE_TAGS:
                self.styles[path] = self.styles.get(path, 0) ^ children
        del self.open[k:]

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.pieces.append((KEEP, 0, None, " "))
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._close(k)
                return

    def handle_data(self, data):
        _, path, state, area, _, _ = self.open[-1]
        if state != DROP:
            self.pieces.append((state, path, area, data))
            area.size += len(data.strip())

    def main_areas(self) -> set[Area]:
        """The areas whose text is the page's: its articles, or all but the side parts.

        Articles count where the fewest side parts surround them, as a wrapper's name
        (``with-sidebar``) or a form around the page does not make them side parts. A
        side part beside which less than a twentieth of its text stands is a wrapper too.
        """
        whole = {a: a.size for a in self.areas}
        for a in reversed(self.areas[1:]):
            whole[a.parent] += whole[a]
        mains = [a for a in self.mains if whole[a] and not a.others]
        least = min((a.depth for a in mains), default=0)
        mains = {a for a in mains if a.depth == least}
        found = {self.areas[0]}
        # Small articles in a side part may be teasers, so the text beside them stays.
        if mains:
            beside = least and self.areas[0].size > sum(whole[a] for a in mains)
            found = found | mains if beside else mains
        while True:
            for a in self.areas[1:]:
                if not a.side and a.parent in found:
                    found.add(a)
            beside = sum(a.size for a in found)
            inside = [a for a in self.areas if a.side and a.parent in found and a not in found and not (a.others and beside)]
            largest = max(inside, key=whole.get, default=None)
            if largest is None or whole[largest] <= 20 * beside:
                return found
            found.add(largest)


def read_page(html: str | None) -> PageReader:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader._close(1)
    found = reader.main_areas()
    reader.pieces = [p for p in reader.pieces if p[2] is None or p[2] in found]
    return reader


def _print(parts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(" ".join(parts).split()).encode("utf-8", "surrogatepass")) >> 1


def _site_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Undecided branches: for each page, known by its whole text, and node, its content and look."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page, texts = read_page(html), {}
            whole = _print([text for *_, text in page.pieces])
            for state, path, _, text in page.pieces:
                if state == JUDGE and not text.isspace():
                    texts.setdefault(path, []).append(text)
            for path, parts in texts.items():
                rows.append((host, whole, path, _print(parts), page.styles.get(path, 0)))
        if rows:
            yield pd.DataFrame(rows, columns=["host", "page", "node", "content", "look"])


def unimportant_nodes(pages: DataFrame, least: float = 0.3, min_pages: int = 8) -> DataFrame:
    """Per host, the nodes of its style tree whose importance is below ``least``.

    Content weighs 1 less the mean entropy of its texts over the pages, the look weighs
    the entropy of its variants; a node is 0.9 content and 0.1 look. Nodes on fewer
    than ``min_pages`` pages say too little and stay. Pages of a host with the same text
    count once, so that copies of an article do not make it look like a menu.
    """
    features = F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), value.alias("feature"))
        for kind, value in enumerate((F.lit(0).cast("bigint"), F.col("content"), F.col("look")))
    ]))
    counts = (
        pages.where("host is not null").select("host", "html")
        .mapInPandas(_site_nodes, "host string, page long, node long, content long, look long")
        .groupBy("host", "page", "node").agg(F.min("content").alias("content"), F.min("look").alias("look"))
        .select("host", "node", features)
        .groupBy("host", "node", "kind", "feature").agg(F.count("*").alias("pages"))
    )
    n = F.max(F.when(F.col("kind") == 0, F.col("pages")))
    repeats = F.avg(F.when(F.col("kind") == 1, F.log("pages")))
    looks = F.sum(F.when(F.col("kind") == 2, F.col("pages") * F.log("pages")))
    return (
        counts.groupBy("host", "node").agg(n.alias("n"), repeats.alias("repeats"), looks.alias("looks"))
        .where(F.col("n") >= max(min_pages, 2))
        .where(0.9 * (1 - F.col("repeats") / F.log("n")) + 0.1 * (1 - F.col("looks") / (F.col("n") * F.log("n"))) < least)
        .groupBy("host").agg(F.collect_list("node").alias("nodes"))
    )


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for html, nodes in zip(batch["html"], batch["nodes"], strict=True):
            low = set() if nodes is None else set(nodes)
            kept = (t for state, path, _, t in read_page(html).pieces if state == KEEP or path not in low)
            out.append(" ".join("".join(kept).split()))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": out})


def main_text(pages: DataFrame, **options) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Blocks follow each other in page order, one space apart; a page without text, or
    null, gives an empty string. Pages without a host are judged by markup alone.
    """
    host = F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    low = stage(unimportant_nodes(pages, **options), "style-nodes")
    # The table is broadcast only after its nodes are counted to be few.
    few = low.agg(F.coalesce(F.sum(F.size("nodes")), F.lit(0))).first()[0] <= 500_000
    return pages.join(F.broadcast(low) if few else low, "host", "left").select("page_id", "url", "html", "nodes").mapInPandas(
        _texts, "page_id long, url string, text string"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    texts = main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
