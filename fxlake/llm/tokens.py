"""Byte-level BPE encoding and decoding with published rank files."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is cut before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words with the space before them, or white space: the split pattern never matches across their borders.
_WORDS = re.compile(r" ?[^{0}]+|[{0}]+(?![^{0}])|[{0}]+".format("\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
_NONE = 1 << 62
_CACHED_WORDS, _SLICE_CHARS, _SIDE_BY_SIDE, _SHALLOW = 200_000, 500_000, 1 << 15, 32


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: one token a line, in base64, and its rank."""
    lines = spark.read.text(path).filter("value != ''").collect()  # a vocabulary has a fixed size
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in lines)}


class Encoder:
    """Merges pieces with the ranks of one vocabulary; a token's rank is its id.

    A segment tree over the byte positions of a piece holds each pair's rank and position, so that its root is the next
    merge: the lowest rank, leftmost first. A merge updates the leaves of the pairs it changes, on
    live neighbours, and the nodes above them. Many pieces are merged side by side, one column each.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([x])] for x in range(256)])
        self.factor = max(ranks.values()) + 2
        pairs = {(ranks[left], ranks[right]): rank for token, rank in ranks.items() for cut in range(1, len(token))
                 if (left := token[:cut]) in ranks and (right := token[cut:]) in ranks}
        keys = np.array([left * self.factor + right + 1 for left, right in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.merged = np.r_[keys[order], _NONE], np.r_[np.array(list(pairs.values()), np.int64)[order], 0]
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT_PATTERN)

    def _leaves(self, left: np.ndarray, right: np.ndarray, at, width: int) -> np.ndarray:
        """Rank and position of pairs of tokens; -1 stands for no token."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.factor + right + 1)
        found = np.searchsorted(self.keys, keys)
        return np.where(self.keys[found] == keys, self.merged[found] * width + at, _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, as bytes; memory is the number of pieces times the longest one's length."""
        width, n = 1 << (max(map(len, pieces)) - 1).bit_length(), len(pieces)
        sizes = np.array([len(x) for x in pieces])
        tokens = np.full((width + 1, n), -1)  # the last row stands for what is before the first and after the last token
        own = np.repeat(np.arange(n), sizes)
        tokens[np.arange(len(own)) - (np.cumsum(sizes) - sizes)[own], own] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        at = np.arange(width + 1)[:, None]
        after, before = np.where(at + 1 < sizes, at + 1, width), np.repeat(at - 1, n, axis=1)
        tree = np.full((2 * width, n), _NONE)
        tree[width:] = self._leaves(tokens[:-1], tokens[1:], at[:-1], width)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])
        own = np.flatnonzero(tree[1] < _NONE) if width > 1 else ()
        while len(own):
            rank, at = np.divmod(tree[1, own], width)
            gone, last = after[at, own], before[at, own]
            following = after[gone, own]
            tokens[at, own], tokens[gone, own] = rank, -1
            after[at, own], before[following, own] = following, at
            tree[width + gone, own] = _NONE
            tree[width + at, own] = self._leaves(rank, tokens[following, own], at, width)
            some = last >= 0
            tree[width + last[some], own[some]] = self._leaves(tokens[last, own], rank, last, width)[some]
            if width <= _SHALLOW:  # looking at all leaves is faster than climbing
                tree[width:].min(axis=0, out=tree[1])
            else:
                nodes = [width + gone, width + at, width + np.where(some, last, at)]
                for _ in range(width.bit_length() - 1):
                    nodes = [node >> 1 for node in nodes]
                    for node in nodes:
                        tree[node, own] = np.minimum(tree[2 * node, own], tree[2 * node + 1, own])
            own = own[tree[1, own] < _NONE]
        live = tokens.T >= 0
        ids, ends = tokens.T[live].astype(np.int32).tobytes(), [0, *(4 * np.cumsum(live.sum(axis=1))).tolist()]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit numbers. Words already met are looked up."""
        words = [_WORDS.findall(text) for text in texts]
        if len(self.words) > _CACHED_WORDS:  # a worker's memory stays bounded on any corpus
            self.words = {}
        new = {word: [word.encode("utf-8")] if word.isascii() and word.lstrip(" ").isalpha() else  # letters are one piece
               [piece.encode("utf-8") for piece in self.split.findall(word)] for word in set().union(*words) - self.words.keys()}
        ids, groups = {}, {}
        for piece in {piece for pieces in new.values() for piece in pieces}:
            groups.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for size, pieces in groups.items():
            step = max(1, _SIDE_BY_SIDE >> size)
            for at in range(0, len(pieces), step):
                ids.update(zip(pieces[at : at + step], self.merge(pieces[at : at + step])))
        self.words.update((word, b"".join(map(ids.__getitem__, pieces))) for word, pieces in new.items())
        return [b"".join(map(self.words.__getitem__, own)) for own in words]


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about half a million characters in all, and where they start."""
    start, own, size = 0, [], 0
    for at, text in enumerate(texts):
        own.append(text.as_py() or "")
        size += len(own[-1])
        if size > _SLICE_CHARS:
            yield start, own
            start, own, size = at + 1, [], 0
    if own:
        yield start, own


def _encode(ranks, text: str, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            kept = [name for name in batch.schema.names if name != text]
            for start, own in _slices(batch[text]):  # a worker never holds the ids of a whole batch
                found = encoder.encode(own)
                ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch[name].slice(start, len(own)) for name in kept), ids], [*kept, column])

    return run


_encoders: dict[int, Encoder] = {}


def _encoder(ranks) -> Encoder:
    """One encoder for each broadcast vocabulary, kept with its words while the worker lives."""
    if ranks._path not in _encoders:
        _encoders.clear()
        _encoders[ranks._path] = Encoder(ranks.value)
    return _encoders[ranks._path]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of `text` as an array of int; a null or empty text has none.

    Each match of SPLIT_PATTERN is encoded by itself, without special tokens. A column already named like
    the result is replaced; all others stay, whatever their names.
    """
    kept = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary has a fixed size
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema)
    source = "_" * (1 + max(map(len, docs.columns)))  # a name that no column has
    return kept.withColumn(source, F.col(text)).mapInArrow(_encode(shared, source, into), f"{fields}, `{into}` array<int>")


def _joined(pieces: pa.Array, counts: np.ndarray) -> pa.Array:
    """Consecutive byte strings joined into one for each count; their bytes already stand together."""
    if not len(pieces):
        return pa.array([b""] * len(counts), pa.binary())
    _, starts, data = pieces.buffers()
    ends = np.frombuffer(starts, np.int32)[pieces.offset + np.cumsum(np.r_[0, counts])]
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), data])


def decode_ids(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = dict(zip(shared.value.values(), shared.value))
        table = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())
        for batch in batches:
            yield _joined(table.take(batch.flatten()), batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))

    return decoded(ids)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    import os

    ranks = read_ranks(spark, f"file://{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2(decode_ids(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))
