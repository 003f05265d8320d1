"""Near-duplicate documents by SetSketch registers.

Each document's set of word shingles is summed up in registers: truncated, exponentially spaced minima of
hashed shingles (Ertl, SetSketch, 2021). Registers of two sets agree about as often as the sets overlap, and the
registers of a union are the larger of each pair, so sketches can be merged. Documents that agree in a whole band
of registers become candidates; a joint likelihood estimate drops the unlike ones; full shingle sets
confirm each link. Documents linked directly or through others form one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.storage import map_by_id, stored
from fxlake.llm.words import mix, shingle_set

REGISTERS, BAND = 128, 4
BASE, RATE = 1.001, 20.0
BLOCK_SHINGLES = 1_000_000
_CHUNK = 2048
_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
_FACTORS, _SHIFTS = (_SEEDS[:REGISTERS] | np.uint32(1))[:, None], _SEEDS[REGISTERS:][:, None]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes: 128 registers of 16 bits. The empty set has all zeros."""
    if not len(shingles):
        return np.zeros(REGISTERS, np.uint16)
    least, keys = np.full(REGISTERS, 2**32 - 1, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), _CHUNK):
        hashed = _FACTORS * keys[None, at : at + _CHUNK]
        hashed += _SHIFTS
        np.minimum(least, hashed.min(axis=1), out=least)
    spaced = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, 65535).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


_GRID = np.linspace(0, 1, 41)


def estimated_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one sketched set with each of several others, their sizes known."""
    higher, lower = (one > others).sum(axis=1)[:, None], (one < others).sum(axis=1)[:, None]
    u = (size / (size + sizes))[:, None]
    v = 1 - u
    share = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    possible = _GRID <= np.minimum(u / v, v / u) + 1e-9
    up, down = share(u - v * _GRID), share(v - u * _GRID)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    likely = higher * log(up) + lower * log(down) + (REGISTERS - higher - lower) * log(1 - up - down)
    return _GRID[np.where(possible, likely, -np.inf).argmax(axis=1)]


def _sketches(shingle_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, shingle_words)
                digest = np.frombuffer(hashlib.blake2b(found.tobytes(), digest_size=16).digest(), np.int64)
                keys = registers(found).view(np.uint64) if len(found) else []
                bands = [] if not len(found) else mix(mix(keys) + np.arange(len(keys), dtype=np.uint64)).view(np.int64)
                rows.append((doc_id, len(found), int(digest[0]), int(digest[1]), bands))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _linked_in_block(ids: list, texts: list, parts: list, shingle_words: int, percent: int) -> list:
    """Links that join the documents of one block of candidates into components.

    If the documents come from two parts, only pairs across them count. A pair is compared unless its
    documents are joined already.
    """
    sets = [shingle_set(x, shingle_words) for x in texts]
    sketches, sizes, part = np.stack([registers(x) for x in sets]), np.array([len(x) for x in sets]), np.array(parts)
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    starts, seen = np.r_[0, np.cumsum(sizes)], np.zeros(terms.max() + 1, bool)
    across, component, later, links = part.min() != part.max(), np.arange(len(ids)), np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        near = (later > i) & (component != component[i])
        near &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        near = np.flatnonzero(near & (part != part[i]) if across else near)
        if len(near):
            # With 128 registers an estimate is 0.2 too low for less than one pair in a million.
            near = near[estimated_similarity(sketches[i], sizes[i], sketches[near], sizes[near]) >= percent / 100 - 0.2]
        seen[terms[starts[i] : starts[i + 1]]] = True
        for j in near:
            common = np.count_nonzero(seen[terms[starts[j] : starts[j + 1]]])
            if component[i] != component[j] and 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
        seen[terms[starts[i] : starts[i + 1]]] = False
    return links


def _links(shingle_words: int, percent: int):
    def rows(batches):
        for batch in batches:
            yield from zip(batch["lead"], batch["pair"], batch["part"], batch["doc_id"], batch["text"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for _, block in groupby(rows(batches), key=lambda r: r[:2]):
            _, _, parts, ids, texts = zip(*block)
            found += _linked_in_block(ids, texts, parts, shingle_words, percent)
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])

    return run


def _candidate_blocks(members: DataFrame) -> DataFrame:
    """(lead, doc_id, part, pair): which documents to compare, from (doc_id, n_shingles, bucket).

    All buckets with the same smallest document form one group, so two documents that share a bucket share a
    group. A group of more than BLOCK_SHINGLES is split into parts, and each pair of parts makes a block.
    """
    leads = members.groupBy("bucket").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).filter("lead != last")
    grouped = stored(members.join(leads.drop("last"), "bucket").select("lead", "doc_id", "n_shingles").distinct(), "candidates")
    parts = grouped.groupBy("lead").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda x: F.least("part", x) * F.col("parts") + F.greatest("part", x))
    return grouped.join(parts, "lead").withColumn("part", part).select("lead", "doc_id", "part", F.explode(pairs).alias("pair"))


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every document in `links` (a, b); component_id is the smallest one reachable.

    Labels spread to neighbours and then jump to their own label's label, so the rounds grow with the
    logarithm of a chain's length.
    """
    edges = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("doc_id")).agg(F.least("doc_id", F.min("b")).alias("label")), "labels")
    while True:
        near = (edges.join(labels, edges["b"] == labels["doc_id"]).groupBy("a").agg(F.min("label").alias("near")))
        nearer = labels.join(near, labels["doc_id"] == near["a"]).select(
            "doc_id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("doc_id").alias("label"), F.col("label").alias("further"))
        nearer = stored(nearer.join(jump, "label", "left").select(
            "doc_id", "old", F.least("label", "further").alias("label")), "labels")
        labels = nearer.select("doc_id", "label")
        if nearer.filter("old != label").isEmpty():
            return labels.withColumnRenamed("label", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by `percent` of their union, directly or through others.

    Takes doc_id (whole numbers) and text; other columns are ignored. Returns doc_id, n_shingles, component_id
    (the smallest doc_id of the group) for every row. Texts without words, or null, link with nothing. Rows that
    repeat a doc_id with the same text get the same result; a row without doc_id stands alone, with a null component.

    Documents with equal sets are taken together first. Groups of candidates are compared in blocks of about a
    million shingles, so that a large group spreads over tasks, and only links that join components leave a block.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    sketched = stored(map_by_id(docs, _sketches(shingle_words), schema), "sketches")
    full = sketched.filter("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    leaders = full.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    blocks = _candidate_blocks(leaders.select("doc_id", "n_shingles", F.explode("bands").alias("bucket")))
    # A merge join at every size: small collections need no other plan than large ones, whose candidates can't be broadcast.
    links = (blocks.hint("merge").join(docs, "doc_id").repartition("lead", "pair").sortWithinPartitions("lead", "pair", "doc_id")
             .mapInPandas(_links(shingle_words, percent), "a long, b long"))
    components = connected_components(links)
    grouped = (classes.join(components, classes["class_id"] == components["doc_id"], "left")
               .select("set_a", "set_b", F.coalesce("component_id", "class_id").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", "set_a", "set_b").join(grouped, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group by four-word shingles, and whether it is the one that stays."""
    groups = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
