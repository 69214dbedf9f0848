"""Main text of web pages, with the help of a style tree merged from the pages of each host."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.llm.url_filter import host_of
from giftwright.session import stored

# Elements whose content is not markup; it ends at their own end tag or with the page.
RAW = r"script|style|template|noscript|textarea|title|iframe|svg|select"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# An opening tag of these ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
CLOSES |= {"th": CLOSES["td"], "option": {"option"}}
# Blocks do not make nodes of their own: all paragraphs and headings of a part belong to it. Only a
# paragraph with a class does, which may be a notice between those of the article.
LEAVES = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote hr".split())
MAIN = frozenset(("article", "main"))
# Parts that are never the article, by element and by word in class, id or role.
ASIDE_TAGS = frozenset("nav aside footer form button dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer cookie cookies consent notice notices notification newsletter "
    "subscribe popup modal comment comments disqus replies respond share sharing social related complementary "
    "contentinfo search".split()
)
HEADER = frozenset(("header", "masthead"))  # aside too, unless within the article

LEAST_PAGES = 5
LOW_IMPORTANCE = 0.5
CONTENT_WEIGHT = 0.9  # to the power of the number of layouts; the rest is the weight of presentation
MANY_LAYOUTS = 100  # so many equally frequent layouts are as important as can be


@dataclass(slots=True)
class Element:
    tag: str
    node: str
    aside: bool
    main: bool


def blocks(page: str, layouts: dict[str, list[str]] | None = None) -> Iterator[tuple[str, bool, str]]:
    """(node, whether within the article, text) of each block of text outside of aside parts.

    A node is the path of the containing elements with the words of their classes. `layouts`
    receives the elements that each node contains, in their order.
    """
    open_elements = [Element("", "", False, False)]
    text: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, bool, str]]:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words and not open_elements[-1].aside:
            yield open_elements[-1].node, open_elements[-1].main, words

    for found in MARKUP.finditer(page):
        text.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in ("br", "img", "wbr"):
            text.append(" " if tag == "br" else "")
            continue
        if tag not in INLINE:
            yield from block()
        if found["end"]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag), None)
            if depth:
                if tag in INLINE and open_elements[-1].aside != open_elements[depth - 1].aside:
                    yield from block()
                del open_elements[depth:]
            continue
        if tag in CLOSES:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].tag in CLOSES[tag]:
                    del open_elements[depth:]
                    break
                if open_elements[depth].tag not in INLINE:
                    break
        if tag in VOID:
            continue
        element = _opened(tag, found["attributes"], open_elements[-1])
        if element.aside and not open_elements[-1].aside:
            yield from block()
        if layouts is not None and tag not in INLINE and not element.aside:
            parent = open_elements[-1].node
            layouts.setdefault(parent, []).append(tag if element.node == parent else element.node)
        open_elements.append(element)
    text.append(page[at:])
    yield from block()


def _opened(tag: str, attributes: str, parent: Element) -> Element:
    names = {w for value in NAMES.findall(attributes) for w in re.findall("[a-z]+", value.lower())} if attributes else set()
    main = parent.main or tag in MAIN or "main" in names
    aside = (
        parent.aside
        or tag in ASIDE_TAGS
        or not names.isdisjoint(ASIDE_WORDS)
        or (not main and (tag in HEADER or not names.isdisjoint(HEADER)))
        or bool(attributes and HIDDEN.search(attributes))
    )
    of_parent = tag in LEAVES and not (tag == "p" and names)
    node = parent.node if of_parent else f"{parent.node}/{'.'.join([tag, *sorted(names)])}"
    return Element(tag, node, aside, main and not aside)


def main_text(page: str, dropped: frozenset[str] = frozenset()) -> str:
    """The article's blocks outside of dropped nodes, one per line; without a marked article all that is not aside."""
    found = list(blocks(page))
    marked = any(main for _, main, _ in found)
    return "\n".join(text for node, main, text in found if main >= marked and node not in dropped)


def site_nodes(pages: DataFrame) -> DataFrame:
    """(host, node, kind, value, n_chars): the text and the layout of each style-tree node on each page, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(*(column.to_pylist() for column in batch.columns)):
                parts: dict[str, list[str]] = {}
                layouts: dict[str, list[str]] = {}
                for node, _, text in blocks(page, layouts):
                    parts.setdefault(node, []).append(text)
                for node, texts in parts.items():
                    joined, layout = "\n".join(texts), " ".join(layouts.get(node, ()))
                    rows.append((host, node, "text", xxhash.xxh64_intdigest(joined) >> 1, len(joined)))
                    rows.append((host, node, "layout", xxhash.xxh64_intdigest(layout) >> 1, 0))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["host", "node", "kind", "value", "n_chars"]
            )

    return pages.select("host", "html").mapInArrow(
        run, "host string, node string, kind string, value long, n_chars long"
    )


def node_importance(pages: DataFrame) -> DataFrame:
    """(host, node, n_pages, n_chars, importance) of each node of the hosts' style trees.

    Both content and presentation count by their entropy over the pages that have the node, as a
    share of the largest possible. The more layouts a node has, the more its presentation weighs;
    rare layouts hardly add to their number, which is two to the power of the entropy. Many layouts
    are enough for full importance, however many pages the host has. So a node whose text differs on
    every page has an importance of at least 0.6, whatever its layouts.
    """
    values = site_nodes(pages).groupBy("host", "node", "kind", "value").agg(
        F.count("*").alias("n"), F.sum("n_chars").alias("n_chars")
    )
    # Entropy of shares n / N is log N - sum(n log n) / N; the largest possible is log N.
    bits = F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")
    kinds = values.groupBy("host", "node", "kind").agg(
        F.sum("n").alias("n_pages"), F.sum("n_chars").alias("n_chars"), F.greatest(bits, F.lit(0.0)).alias("bits")
    )
    nodes = kinds.groupBy("host", "node").agg(
        F.max("n_pages").alias("n_pages"),
        F.sum("n_chars").alias("n_chars"),
        F.max(F.when(F.col("kind") == "text", F.col("bits"))).alias("text"),
        F.max(F.when(F.col("kind") == "layout", F.col("bits"))).alias("layout"),
    )
    content = F.col("text") / F.log2("n_pages")
    presentation = F.least(F.lit(1.0), F.col("layout") / F.log2(F.least("n_pages", F.lit(MANY_LAYOUTS))))
    weight = F.pow(F.lit(CONTENT_WEIGHT), F.pow(F.lit(2.0), F.col("layout")))
    importance = F.when(F.col("n_pages") > 1, weight * content + (1 - weight) * presentation).otherwise(1.0)
    return nodes.select("host", "node", "n_pages", "n_chars", importance.alias("importance"))


def low_importance_nodes(pages: DataFrame) -> DataFrame:
    """(host, dropped): the nodes of a host's style tree that hardly differ between pages.

    A node's importance is low when it is under half that of the host's node with most text, so that
    a host of equal pages keeps its text. Nodes on few pages are left alone.
    """
    nodes = stored(node_importance(pages), "style-tree")
    largest = nodes.groupBy("host").agg(F.max_by("importance", F.struct("n_chars", "node")).alias("of_largest"))
    low = (F.col("n_pages") >= LEAST_PAGES) & (F.col("importance") < LOW_IMPORTANCE * F.col("of_largest"))
    return nodes.join(largest, "host").where(low).groupBy("host").agg(F.collect_list("node").alias("dropped"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for each row of `pages` (page_id, url, html).

    Menus, headers, footers, side bars, notices, adverts, forms, comments and invisible parts go by
    element and by class, id or role. If the page marks its article, all outside of it goes. The
    merged pages of the host tell which of the remaining parts repeat from page to page, within the
    article too, and those go as well. Each block of the rest is one line with single spaces. NULL and empty pages give an
    empty text. Pages with a NULL url share the style tree of the empty host.
    """
    pages = pages.select(
        "page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page, frozenset(dropped or ()))
                for page, dropped in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    dropped_nodes = stored(low_importance_nodes(pages), "dropped-nodes")
    return (
        pages.join(dropped_nodes, "host", "left")
        .select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", "dropped")
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
