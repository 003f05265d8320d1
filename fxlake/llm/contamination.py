"""Documents that repeat benchmark questions or answers, found with one Aho-Corasick automaton.

Texts are normalised to lower-case words. Every run of ten consecutive words of a benchmark item becomes a pattern,
and one scan of a document finds all patterns at once. Hits are mapped back to the original words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Bytes of benchmark text for one automaton; a larger benchmark is searched in blocks of this size.
BLOCK_BYTES = 8_000_000
_WORDS = bytes(x + 32 if 65 <= x <= 90 else x if x >= 128 or 48 <= x <= 57 or 97 <= x <= 122 else 32 for x in range(256))


def normalised(text: str | None) -> list[bytes]:
    """The words of a text: digits, letters and all beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


def word_spans(text: str) -> np.ndarray:
    """Start and end, in code points, of each word that `normalised` gives, one row a word."""
    data = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass") + b" ", np.uint8)
    word = np.frombuffer(_WORDS, np.uint8)[data] != 32
    points = np.cumsum((data & 0xC0) != 0x80) - 1  # of characters that began before or at this byte
    edges = np.flatnonzero(word[1:] != word[:-1])
    return np.stack([points[edges[::2] + 1] - 1, points[edges[1::2]]], axis=1) if len(edges) else np.empty((0, 2), int)


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, str], ...], window: int):
    """Patterns are words with a space on either side, one byte a character, so that only whole words match."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normalised(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            run = words[at : at + window]
            owners.setdefault(f" {b' '.join(run).decode('latin-1')} ", (len(run), set()))[1].add(item_id)
    found = ahocorasick.Automaton()
    for pattern, (n, ids) in owners.items():
        found.add_word(pattern, (len(pattern), n, ids))
    found.make_automaton()
    return found if owners else None


def hits(text: str | None, automaton) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, the numbers of words inside any occurrence of a pattern, and the items concerned."""
    words = normalised(text)
    if automaton is None or not words:
        return len(words), np.empty(0, int), set()
    line = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(line))
    if not found:
        return len(words), np.empty(0, int), set()
    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    first = np.searchsorted(gaps, np.array([end - length + 1 for end, (length, _, _) in found]))
    cover = np.zeros(len(words) + 1, int)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + np.array([n for _, (_, n, _) in found]), -1)
    return len(words), np.flatnonzero(np.cumsum(cover)[:-1]), set().union(*(ids for _, (_, _, ids) in found))


def _scan(items: tuple[tuple[str, str], ...], window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(items, window)
        for batch in batches:
            rows = []
            for doc_id, digest, text in zip(batch["doc_id"], batch["digest"], batch["text"]):
                n, at, ids = hits(text, automaton)
                where = word_spans(text)[at] if len(at) else ()
                rows.append((doc_id, digest, n, sorted(ids), [(int(w), int(a), int(b)) for w, (a, b) in zip(at, where)]))
            yield pd.DataFrame(rows, columns=["doc_id", "digest", "n_words", "items", "hits"])

    return run


# Ids travel as text: pandas would turn whole numbers beside a null into doubles.
_RESULT = "doc_id string, digest string, n_words long, items array<string>, hits array<struct<word: long, start: long, end: long>>"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find passages of `benchmark` (item_id, text) in `docs` (doc_id, text); other columns are ignored.

    Returns a row a document: doc_id, n_words, items (ids of the items that occur, sorted as strings) and hits (each
    word inside an occurrence: its number and its start and end in the original text). An item shorter
    than the window counts if all of it occurs. Null texts and items without id have no words. Rows that repeat a
    doc_id, or have none, each get their own result. A benchmark of several blocks takes one scan for each block.
    """
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    # With several blocks, the results of a row meet by its id and the digest of its text.
    digest = F.sha2(F.coalesce("text", F.lit("")), 256) if blocks > 1 else F.lit("")
    docs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), digest.alias("digest"), "text")
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()  # about BLOCK_BYTES
        part = docs.mapInPandas(_scan(tuple(sorted((r[0], r[1]) for r in own)), window), _RESULT)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        united = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_set(column)))).alias(column)
        found = (found.groupBy("doc_id", "digest").agg(F.max("n_words").alias("n_words"), united("items"), united("hits"), F.count(F.lit(1)).alias("n_rows"))
                 .withColumn("n_rows", (F.col("n_rows") / blocks).cast("long")).select("*", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")).alias("copy")))
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", "items", "hits")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat benchmark passages of ten words, and of which items."""
    found = benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
