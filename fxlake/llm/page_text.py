"""Main text of web pages: what sets a page apart from the pages nearest by URL, with its article kept whole.

Every page is compared with the nearest ones before and after it in the URL order of its host that aren't copies of it: lines on
a longest common subsequence with either belong to the site, the others are the page's own. Menus, forms, adverts, comments and
other elements that say what they are never count, since many differ from page to page. If most of the page's own text stands in
article elements, these are the main text, including lines that other pages have, too, such as quotes. Otherwise they are
teasers or missing, and the page's own lines are the main text.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.storage import map_by_id, stored, with_position

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ASIDE = frozenset("aside button dialog footer form header menu nav".split())
_ASIDE_NAMES = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|masthead|menu|"
                r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|share|sharing|sidebar|social|"
                r"sponsor\w*|subscribe)")
_ASIDE_NAME = re.compile(  # whole names only: has-sidebar says that a sidebar is near, not that this is one
    rf"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?{_ASIDE_NAMES}(?:\s[^"]*)?"|'(?:[^']*\s)?{_ASIDE_NAMES}(?:\s[^']*)?'"""
    rf"""|{_ASIDE_NAMES}(?=[\s/]|\Z))""", re.I)
_ARTICLE = re.compile(r"""\b(?:role\s*=\s*["']?main|itemprop\s*=\s*["']?articleBody)\b""", re.I)


def _starts_article(name: str, attributes: str) -> bool:
    return name in ("article", "main") or bool(attributes and _ARTICLE.search(attributes))


def _around_articles(html: str) -> set[int]:
    """Where the elements start that have an article in them; menus, sidebars and the like only if they are never closed."""
    opened, found, article = defaultdict(list), set(), -1
    for token in _TOKEN.finditer(html):
        name = (token[3] or "").lower()
        if not name or name in _VOID:
            continue
        if token[2] != "/":
            opened[name].append(token.start())
            if _starts_article(name, token[4]):
                article = token.start()
        elif opened[name] and (start := opened[name].pop()) < article and (name == "form" or name not in _ASIDE):
            found.add(start)
    return found.union(start for starts in opened.values() for start in starts if start < article)


def page_blocks(html: str | None) -> tuple[list[str], list[bool]]:
    """The text blocks of a page in order, and for each whether it stands in an article.

    Character references are decoded and white space inside a block becomes one space. Elements that are never part of
    the text are left out. No article is left out for its name, nor what stands around one, nor a form around one; only
    inside an article element, where further ones are comments or teasers, names always count.
    """
    lines, inside, block = [], [], []
    html, at = html or "", 0
    skipped, depth = "", 0  # the element being left out, and how many of its name are open
    articles: list[str] = []
    around: set[int] | None = None

    def aside(name: str, attributes: str, start: int) -> bool:
        nonlocal around
        if name not in _ASIDE and (name in _VOID or name in ("body", "html") or not attributes or not _ASIDE_NAME.search(attributes)):
            return False
        if "article" in articles:
            return True
        if name not in _ASIDE and _starts_article(name, attributes):
            return False
        around = _around_articles(html) if around is None else around
        return start not in around

    def close() -> None:
        if line := " ".join(unescape("".join(block)).split()):
            lines.append(line)
            inside.append(bool(articles))
        block.clear()

    for token in _TOKEN.finditer(html):
        if not skipped:
            block.append(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        closing, attributes = token[2] == "/", token[4] or ""
        if skipped:
            depth += (-1 if closing else 1) * (name == skipped)
            if skipped != "p" or not depth or name in _INLINE or name in _VOID:
                skipped = skipped if depth else ""
                continue
            skipped = ""  # a paragraph ends where the next block begins
        if name not in _INLINE and name != "br":
            close()
        elif name == "br":
            block.append(" ")
        if closing:
            if articles and name == articles[-1]:
                articles.pop()
        elif aside(name, attributes, token.start()):
            skipped, depth = name, 1
        elif _starts_article(name, attributes) or articles and name == articles[-1]:
            articles.append(name)
    if not skipped:
        block.append(html[at:])
    close()
    return lines, inside


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """What the page alone tells of its text: the blocks in its articles and True, or all blocks and False if none is in one."""
    lines, inside = page_blocks(html)
    return ([x for x, known in zip(lines, inside) if known], True) if any(inside) else (lines, False)


def common_lines(lines: list, others: list) -> list[int]:
    """Numbers of the `lines` on a longest common subsequence with `others`.

    Each bit of a row tells whether the subsequence grows at that place of `others`; a line takes a few operations on
    one whole row. Lines that the other side lacks are left out first.
    """
    shared = set(lines) & set(others)
    own, others = [i for i, x in enumerate(lines) if x in shared], [x for x in others if x in shared]
    places: dict = {}
    for i, x in enumerate(others):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(others)) - 1
    rows = [full]
    for i in own:
        row = rows[-1]
        hit = row & places[lines[i]]
        rows.append((row + hit | row - hit) & full)
    found, width = [], len(others)
    for step in range(len(own), 0, -1):
        low = (1 << width) - 1
        if (~rows[step] & low).bit_count() > (~rows[step - 1] & low).bit_count():
            found.append(own[step - 1])
            width = (~rows[step] & low).bit_length() - 1
    return found[::-1]


def _hashed_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for html in batch["html"]:
            lines, inside = page_blocks(html)
            digests = b"".join(hashlib.blake2b(x.encode("utf-8", "surrogatepass"), digest_size=8).digest() for x in lines)
            rows.append((np.frombuffer(digests, np.int64), np.array([len(x) for x in lines], np.int32), np.array(inside, bool)))
        yield batch.drop(columns="html").assign(lines=[x for x, _, _ in rows], sizes=[n for _, n, _ in rows], inside=[k for _, _, k in rows])


def shared_lines(lines: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> tuple[list[int], bool]:
    """Numbers of the `lines` that another page has in the same order, and whether one page is a copy of the other.

    It is if they share more than half of the text of either. Lines count by the square of their length, so running text
    outweighs long menus.
    """
    found = common_lines(lines.tolist(), others.tolist())
    own, other = np.square(sizes, dtype=np.float64), np.square(other_sizes, dtype=np.float64)
    return found, bool(2 * own[found].sum() > min(own.sum(), other.sum()))


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [shared_lines(*x) for x in zip(batch["lines"], batch["sizes"], batch["near_lines"], batch["near_sizes"])]
        yield pd.DataFrame({"position": batch["position"], "step": batch["step"], "site_lines": [x for x, _ in rows], "copy": [c for _, c in rows]})


def _site_lines(ordered: DataFrame) -> DataFrame:
    """position and site_lines (numbers) of the pages that have another one to compare with.

    Each page first looks at its neighbours. From a copy it goes on to the page that the copy looks at, so the way past a
    row of copies doubles each time.
    """
    page = ordered.select("position", "host", "lines", "sizes")
    near = ordered.select(F.col("position").alias("near"), "host", F.col("lines").alias("near_lines"), F.col("sizes").alias("near_sizes"))
    looks = (ordered.select("position", F.explode(F.array(F.lit(-1), F.lit(1))).alias("step"))
             .select("position", "step", (F.col("position") + F.col("step")).alias("near"), F.lit(True).alias("open")))
    settled = None
    while True:
        compared = stored(looks.filter("open").join(page, "position").join(near, ["near", "host"])
                          .select("position", "step", "lines", "sizes", "near_lines", "near_sizes")
                          .mapInPandas(_compared, "position long, step int, site_lines array<int>, copy boolean"), "compared-pages")
        differing = compared.filter("not copy").select("position", "site_lines")
        settled = differing if settled is None else settled.unionByName(differing)
        if compared.filter("copy").isEmpty():
            break
        # A look that found no page has passed the host's first or last one and ends there.
        seen = (looks.join(compared.select("position", "step", "copy"), ["position", "step"], "left")
                .select("position", "step", F.expr("if(open and copy is null, null, near)").alias("near"), F.expr("open and copy is true").alias("open")))
        beyond = seen.select(F.col("position").alias("near"), "step", F.col("near").alias("beyond"))
        looks = stored(seen.join(beyond, ["near", "step"], "left")
                       .select("position", "step", F.expr("if(open, beyond, near)").alias("near"), F.expr("open and beyond is not null").alias("open")),
                       "page-looks")
    return settled.groupBy("position").agg(F.array_distinct(F.flatten(F.collect_list("site_lines"))).alias("site_lines"))


def own_lines(sizes: np.ndarray, inside: np.ndarray, site: np.ndarray) -> np.ndarray | None:
    """Numbers of the lines that are the page's main text, or None if its articles are, or all of a page without article.

    As in :func:`shared_lines`, lines count by the square of their length.
    """
    own = np.ones(len(sizes), bool)
    own[site] = False
    weights = np.square(sizes, dtype=np.float64) * own
    if inside.any() and weights[inside].sum() >= weights[~inside].sum() or own.all() and not inside.any():
        return None
    return np.flatnonzero(own)


def _chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        chosen = [own_lines(*x) for x in zip(batch["sizes"], batch["inside"], batch["site_lines"])]
        found = batch[["page_id", "digest"]].assign(own_lines=chosen)
        yield found[[x is not None for x in chosen]]


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for html, own in zip(batch["html"], batch["own_lines"]):
            if own is None:
                lines, _ = page_lines(html)
            else:
                blocks, _ = page_blocks(html)
                lines = [blocks[i] for i in own]
            texts.append(" ".join(lines))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id (whole numbers), url and main text of every row of (page_id, url, html).

    Other columns are ignored. A null page or one without text gives an empty text. A page without URL is compared with
    others that have none. If a page's host has no other page, or only copies of it, the page's articles are its text, or all
    its lines if it has none.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.xxhash64("url", "html").alias("digest"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*)?(.*)$", 1)
    lines = map_by_id(pages.select("page_id", "digest", "html", host.alias("host"), path.alias("path")), _hashed_lines,
                      "page_id long, digest long, host string, path string, lines array<long>, sizes array<int>, inside array<boolean>", "page_id")
    ordered = with_position(lines.filter("size(lines) > 0"), "host", "path", "page_id", purpose="page-order")
    compared = ordered.select("position", "page_id", "digest", "sizes", "inside").join(_site_lines(ordered), "position")
    chosen = map_by_id(compared, _chosen, "page_id long, digest long, own_lines array<int>", "page_id")
    # Rows that repeat a page get its lines once each. Written first, so that pages needn't move if few have such lines.
    chosen = stored(chosen.groupBy("page_id", "digest").agg(F.any_value("own_lines").alias("own_lines")), "page-lines")
    chosen = chosen.select(F.col("page_id").alias("of_page"), F.col("digest").alias("of_digest"), "own_lines")
    found = pages.join(chosen, F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("digest") == F.col("of_digest")), "left")
    return map_by_id(found.select("page_id", "url", "html", "own_lines"), _texts, "page_id long, url string, text string", "page_id")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return page_texts(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
