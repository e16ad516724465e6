"""Main text of web pages, from containers that the pages of a host agree on.

Each page looks for the innermost container that holds most of its text outside links
and marked boilerplate. It votes for the outermost main or article element around it, or
else for that container itself. Votes are generalised paths of tags and classes, which
Spark counts per host. Every page is then read again, keeping the blocks below its host's
winning path; a page without that path keeps its own choice. Headings and leads often
stand beside the running text: what lies directly in an element around the container
stays too, while menus and side columns have containers of their own.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.keys import BROADCAST_ROWS
from lodestar.sources.tables import read_table

#: A container must hold this share of a page's text to show where its article is.
MAIN_SHARE = 0.7
#: Containers nested deeper, as on broken pages, count as this one.
DEEPEST = 64

CONTAINERS = frozenset("body main article section div td".split())
BLOCKS = CONTAINERS | frozenset(
    "html p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th tbody thead blockquote pre hr figure figcaption "
    "nav header footer aside form fieldset address details summary center".split())
DROPPED = frozenset("head nav footer aside form button select textarea dialog menu svg iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open element of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BOILERPLATE = re.compile(
    r"(?:^|[-_])(?<!with[-_])(?<!has[-_])(?<!no[-_])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?"
    r"|sidebar|side-bar|footer|masthead|site-header|page-header|cookies?|consent|notices?|alert|popup|modal|subscribe|newsletter"
    r"|comments?|disqus|replies|share|sharing|social|related|recommended|login|signup|search|complementary|contentinfo)(?:$|[-_])", re.I)


def text_blocks_of(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """(container path, text, characters in links) of every block outside boilerplate."""
    stack: list[tuple[str, tuple[str, ...], bool]] = [("", (), False)]  # tag, path, dropped
    places: dict[str, list[int]] = defaultdict(list)  # where each tag is open in the stack
    open_blocks: list[int] = []
    parts: list[str] = []
    linked = links = at = 0

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return text

    def close(depth: int) -> None:
        nonlocal links
        for gone, _, _ in reversed(stack[depth:]):
            places[gone].pop()
            links -= gone == "a"
            if gone in BLOCKS:
                open_blocks.pop()
        del stack[depth:]

    for m in _TOKEN.finditer(page):
        tag = (m[3] or "").lower()
        if m.start() > at and not stack[-1][2]:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        if tag in BLOCKS and parts:
            if text := block():
                yield stack[-1][1], text, linked
            linked = 0
        elif tag == "br":
            parts.append(" ")
        if not tag:
            continue
        if m[2]:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag in VOID:
            continue
        if tag in SELF_CLOSING or tag in BLOCKS:
            ends = tag if tag in SELF_CLOSING else "p"
            if open_blocks and stack[open_blocks[-1]][0] == ends:
                close(open_blocks[-1])
        _, path, dropped = stack[-1]
        names = [n for _, a, b, c in _NAMES.findall(m[4]) for n in (a or b or c).split()] if m[4] else []
        if tag not in ("html", "body", "main", "article"):
            dropped = dropped or tag in DROPPED or (tag == "header" and "article" not in " ".join(path)) \
                or any(_BOILERPLATE.search(n) for n in names)
        if tag in CONTAINERS and len(path) < DEEPEST:
            kind = re.sub(r"[\d_-]+", "", names[0].lower()) if names else ""
            path = (*path, f"{tag}.{kind}" if kind else tag)
        links += tag == "a"
        places[tag].append(len(stack))
        if tag in BLOCKS:
            open_blocks.append(len(stack))
        stack.append((tag, path, dropped))
    if at < len(page) and not stack[-1][2]:
        parts.append(page[at:])
    if text := block():
        yield stack[-1][1], text, linked


def main_path(blocks: list[tuple[tuple[str, ...], str, int]]) -> str | None:
    """Path of the innermost container with most of the text outside links, or of the
    outermost main or article element around it; None for a page without such text."""
    held: Counter = Counter()
    for path, text, linked in blocks:
        for depth in range(len(path) + 1):
            held[path[:depth]] += max(len(text) - linked, 0)
    if not held[()]:
        return None
    inner = max((p for p, n in held.items() if n >= MAIN_SHARE * held[()]), key=lambda p: (len(p), held[p], p))
    return ">".join(inner[:_article_depth(inner) or len(inner)])


def _article_depth(path: tuple[str, ...]) -> int:
    return next((depth for depth, name in enumerate(path, 1) if name.split(".")[0] in ("main", "article")), 0)


def extract(page: str | None, path: str | None) -> str:
    """Blocks below ``path``, or below the page's own main path if it lacks that one."""
    blocks = list(text_blocks_of(page or ""))
    for wanted in (path, main_path(blocks)):
        if wanted is not None:
            prefix = tuple(wanted.split(">")) if wanted else ()
            around = () if _article_depth(prefix) else tuple(prefix[:depth] for depth in range(len(prefix)))
            if any(own[:len(prefix)] == prefix for own, _, _ in blocks):
                return "\n\n".join(text for own, text, _ in blocks if own[:len(prefix)] == prefix or own in around)
    return ""


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path with most votes among the pages of each host."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [main_path(list(text_blocks_of(p or ""))) for p in batch.column("html").to_pylist()]
            yield pa.record_batch({"host": batch.column("host"), "path": pa.array(votes, pa.string())})

    return pages.select("host", "html").mapInArrow(vote, "host string, path string").filter("path IS NOT NULL") \
        .groupBy("host", "path").agg(F.count("*").alias("votes")) \
        .groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Blocks have their character references decoded and white space collapsed, and are
    joined by an empty line. A null page, or one without text, gives an empty text. Pages
    without a URL form one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    paths = host_paths(pages)
    if paths.count() <= BROADCAST_ROWS:
        paths = F.broadcast(paths)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(extract, batch.column("html").to_pylist(), batch.column("path").to_pylist())
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    return pages.join(paths, "host", "left").select(F.col("page_id").cast("long"), "url", "html", "path") \
        .mapInArrow(read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
