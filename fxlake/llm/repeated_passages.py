"""Removal of passages that occur elsewhere, byte by byte, with suffix arrays.

A string of WIDTH bytes counts as repeated if it also starts anywhere else. Sorting all suffixes of a corpus together is
impossible, and comparing each shard's suffix array with every other's grows with their square. So equal strings are first
sent to the same shard: each string has an anchor, the GRAM bytes of least hash in it, which depends on nothing but the string. Only
anchors that occur twice matter. If all that surrounds two of them is equal, too, their hashes settle it.
The rest, mostly the edges of shared passages, goes into suffix arrays, one for each shard, refined in the manner of Larsson
and Sadakane: only suffixes that still tie are sorted again, by the ranks of what follows them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.storage import map_by_id, stored
from fxlake.llm.words import mix, powers

WIDTH, GRAM = 200, 64
_REACH = WIDTH - GRAM  # how far a string can begin before its anchor
_PIECE = 1 << 20
SHARD_BYTES = 4_000_000  # most that a part of a large group of equal anchors brings
_SMALL_SHARD = 200_000  # small groups are sorted together up to this size, which stays in a core's cache


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """The least or greatest of each `width` neighbours, by doubling."""
    found, size = values, 1
    while 2 * size <= width:
        found, size = pick(found[:-size], found[size:]), 2 * size
    last = len(values) - width + 1
    return pick(found[:last], found[width - size : width - size + last])


def anchors(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of all anchors, hashes of their bytes, and hashes of all that a string around them can reach.

    Long texts go piece by piece, with margins, so memory stays bounded.
    """
    margin = 2 * WIDTH
    for start in range(0, len(data), _PIECE):
        first, end = max(0, start - margin), min(len(data), start + _PIECE + margin)
        codes = np.frombuffer(data, np.uint8)[first:end]
        n = len(codes)
        if n < WIDTH:
            return
        up, down = powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * up[:n], out=sums[1:])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: n - GRAM + 1])
        least = _sliding(grams, _REACH + 1, np.minimum)
        padding = np.zeros(_REACH, np.uint64)
        at = np.flatnonzero(_sliding(np.concatenate([padding, least, padding]), _REACH + 1, np.maximum) == grams)
        at = at[(at + first >= start) & (at + first < start + _PIECE)]
        low, high = np.maximum(at - _REACH, 0), np.minimum(at + WIDTH, n)
        around = mix((sums[high] - sums[low]) * down[low]) + (at - low).astype(np.uint64)
        yield at + first, grams[at].view(np.int64), mix(around).view(np.int64)


def sorted_places(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys (whole numbers from 0) in order, and where each was.

    Where a key and its place fit one word together, a plain sort of these words does, in a fraction of an argsort's time.
    """
    bits = len(key).bit_length()
    if not len(key) or int(key.max()).bit_length() + bits > 63:
        order = np.argsort(key)
        return key[order], order
    both = np.sort(key << bits | np.arange(len(key)))
    return both >> bits, both & (1 << bits) - 1


def window_ranks(data: np.ndarray, n: int) -> np.ndarray:
    """A number for each of the first n positions: equal where the next WIDTH bytes are, ordered as they are.

    `data` must go on for WIDTH bytes beyond them.
    """
    n_all, depth, reach = len(data) - 8, 5, 160
    key = np.zeros(n_all, np.int64)
    for i in range(depth):
        key = key << 8 | data[i : i + n_all]
    bits = n_all.bit_length()
    rank, slots = np.zeros(n_all + reach, np.int64), np.arange(n_all)
    key, places = sorted_places(key)
    while True:
        # Slots of the suffix array whose suffixes are in question, sorted by key; a rank is its group's first slot.
        begins = np.r_[True, key[1:] != key[:-1]]
        group = slots[np.maximum.accumulate(np.where(begins, np.arange(len(slots)), 0))]
        rank[places] = group
        ties = ~(begins & np.r_[begins[1:], True])
        if depth == reach or not ties.any():
            break
        slots, places = slots[ties], places[ties]
        key, again = sorted_places(group[ties] << bits | rank[places + depth])
        places, depth = places[again], 2 * depth
    return rank[:n] << bits | rank[WIDTH - reach : WIDTH - reach + n]


def repeated_spans(texts: list[bytes], places: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """For each text the spans covered by strings of WIDTH bytes that also start at another place.

    `places` has the document and offset of each text; the same place in two overlapping texts counts once.
    """
    sizes = np.array([len(x) for x in texts])
    begins = np.r_[0, np.cumsum(sizes)]
    data = np.frombuffer(b"".join(texts) + bytes(WIDTH + 8), np.uint8)
    ids = window_ranks(data, begins[-1])
    inside = np.arange(begins[-1]) <= np.repeat(begins[1:] - WIDTH, sizes)
    starts = np.flatnonzero(inside)
    _, doc = np.unique([d for d, _ in places], return_inverse=True)
    origin = np.repeat((doc.astype(np.int64) << 40) + [at for _, at in places] - begins[:-1], sizes)[starts] + starts
    key, order = sorted_places(ids[starts])
    origin = origin[order]
    groups = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    repeated = np.minimum.reduceat(origin, groups) != np.maximum.reduceat(origin, groups)
    hit = np.sort(starts[order][np.repeat(repeated, np.diff(np.r_[groups, len(key)]))])
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    owner = np.searchsorted(begins, hit, side="right") - 1
    first = np.flatnonzero(np.r_[True, (np.diff(hit) > 1) | (np.diff(owner) > 0)]) if len(hit) else hit
    for a, b in zip(first, np.r_[first[1:], len(hit)]):
        text = owner[a]
        found[text].append((int(hit[a] - begins[text]), int(hit[b - 1] - begins[text]) + WIDTH))
    return found


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(np.full(len(at), doc_id), at, gram, around) for doc_id, text in zip(batch["doc_id"], batch["text"])
                 for at, gram, around in anchors(_bytes(text))]
        if found:
            yield pd.DataFrame(dict(zip(["doc_id", "at", "gram", "around"], map(np.concatenate, zip(*found)))))


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["gram", "around", "parts", "doc_id", "start", "bytes"]
    for batch in batches:
        rows = []
        for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"]):
            data = b"" if wanted is None else _bytes(text)
            for anchor in () if wanted is None else wanted:
                start = max(0, anchor["at"] - _REACH)
                rows.append((anchor["gram"], anchor["around"], anchor["parts"], doc_id, start, data[start : anchor["at"] + WIDTH]))
            if len(rows) > 20_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put whole groups of equal anchors together until a suffix array is large enough."""
    def rows():
        for batch in batches:
            yield from zip(batch["gram"], batch["pair"], batch["around"], batch["doc_id"], batch["start"], batch["bytes"])

    def spans(held):
        found = repeated_spans([r[5] for r in held], [(r[3], r[4]) for r in held])
        return pd.DataFrame([(r[0], r[2], [{"first": a, "last": b} for a, b in own]) for r, own in zip(held, found) if own],
                            columns=["gram", "around", "spans"])

    held, size = [], 0
    for _, group in groupby(rows(), key=lambda r: r[:2]):
        group = list(group)
        held += group
        size += sum(len(r[5]) for r in group)
        if size > _SMALL_SHARD:
            yield spans(held)
            held, size = [], 0
    if held:
        yield spans(held)


def _without_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data, kept, at, removed = _bytes(text), [], 0, []
            for start, end in sorted((s["start"], min(s["end"], len(data))) for s in (() if spans is None else spans)):
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], end)
                else:
                    removed.append([start, end])
            for start, end in removed:
                kept.append(data[at:start])
                at = end
            kept.append(data[at:])
            rows.append((doc_id, b"".join(kept), len(data), [{"start": a, "end": b} for a, b in removed]))
        yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "removed"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a string of WIDTH bytes that also starts elsewhere, in any document or the same.

    Takes doc_id (whole numbers) and text; other columns are ignored. A repeated row is a copy like any other; a row without
    doc_id is compared with nothing and stays whole. Returns doc_id, kept (the remaining
    bytes), n_bytes (before) and removed (spans, in bytes). Every copy of a passage goes, the first included. Null texts count as
    empty. Texts shorter than WIDTH lose nothing.

    Anchors with many different surroundings are split into parts, and each pair of parts makes a shard.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = stored(docs.filter(f"doc_id is not null and octet_length(text) >= {WIDTH}")
                   .mapInPandas(_anchor_rows, "doc_id long, at long, gram long, around long"), "anchors")
    twice = every.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram")
    shared = stored(every.join(twice, "gram", "left_semi"), "shared-anchors")
    kinds = stored(shared.groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("first")), "surroundings")
    parts = (kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
             .select("gram", F.ceil(F.col("kinds") * (WIDTH + _REACH) / SHARD_BYTES).cast("int").alias("parts")))
    wanted = (kinds.join(parts, "gram").select("first.*", "gram", "around", "parts").groupBy("doc_id")
              .agg(F.collect_list(F.struct("at", "gram", "around", "parts")).alias("wanted")))
    part = F.pmod(F.col("around"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda x: F.least(part, x) * F.col("parts") + F.greatest(part, x))
    # A left join like the last one, so that both read the same exchange of texts.
    found = (map_by_id(docs.join(wanted.hint("merge"), "doc_id", "left"), _surroundings,
                       "gram long, around long, parts int, doc_id long, start long, bytes binary")
             .withColumn("pair", F.explode(pairs)).repartition("gram", "pair").sortWithinPartitions("gram", "pair", "around")
             .mapInPandas(_shards, "gram long, around long, spans array<struct<first: int, last: int>>"))
    low = F.greatest(F.col("at") - _REACH, F.lit(0))
    whole = (shared.join(kinds.filter("n > 1").select("gram", "around"), ["gram", "around"], "left_semi")
             .select("doc_id", low.alias("start"), (F.col("at") + WIDTH).alias("end")))
    partly = (shared.join(kinds.filter("n = 1").select("gram", "around"), ["gram", "around"], "left_semi")
              .join(found.select("gram", "around", F.explode("spans").alias("s")), ["gram", "around"])
              .select("doc_id", (low + F.col("s.first")).alias("start"), (low + F.col("s.last")).alias("end")))
    spans = whole.unionByName(partly).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return map_by_id(docs.join(spans.hint("merge"), "doc_id", "left"), _without_spans, "doc_id long, kept binary, n_bytes long, removed array<struct<start: long, end: long>>")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere, and a digest of what is left without it."""
    found = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
