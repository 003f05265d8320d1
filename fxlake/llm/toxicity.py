"""Toxic documents, found by how well their text compresses with a toxic dictionary.

Two zstandard dictionaries are trained from labelled documents: one on ordinary text, and one on what sets toxic text apart,
with the ordinary one behind it. Both therefore compress ordinary prose alike, and a window that holds toxic passages gets shorter with the
second. The windows' largest gain in bytes is turned into a probability by thresholds calibrated on the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.llm.storage import stored

#: At most so many documents of each label, and so many pieces of ordinary text, are used to train the dictionaries.
FIT_DOCUMENTS, FIT_PIECES = 4000, 10_000
_ORDINARY_BYTES, _TOXIC_BYTES, _PIECE = 200_000, 8192, 512
_WIDTH, _STEP, _LEVEL, _MOST = 128, 112, 6, 15
_CHUNK = _STEP * 8192


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, and the probability of the toxic label for each gain from 0 to 15 bytes."""

    ordinary: bytes
    toxic: bytes
    scores: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def _lengths(content: bytes, data: bytes, windows: np.ndarray) -> np.ndarray:
    found = _compressor(content).multi_compress_to_buffer(zstandard.BufferWithSegments(data, windows.tobytes()))
    return np.fromiter(map(len, found), np.int64, len(found))


def toxic_gain(text: str | None, model: ToxicityModel) -> int:
    """The most bytes that any window of the text saves with the toxic dictionary; 0 without text."""
    data, most = (text or "").encode("utf-8", "surrogatepass").lower(), 0
    for at in range(0, len(data), _CHUNK):
        part = data[at : at + _CHUNK + _WIDTH - _STEP]
        starts = np.arange(0, max(1, len(part) - _WIDTH + _STEP), _STEP)
        windows = np.stack([starts, np.minimum(_WIDTH, len(part) - starts)], axis=1).astype(np.uint64)
        most = max(most, int((_lengths(model.ordinary, part, windows) - _lengths(model.toxic, part, windows)).max()))
    return min(most, _MOST)


def _gains(model: ToxicityModel):
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([toxic_gain(text, model) for text in batch], dtype="int32")

    return F.pandas_udf(run, "int")


def _telling_words(texts: DataFrame) -> list[str]:
    """Words that stand in toxic documents far more often than chance allows, the most telling first.

    A word counts once for each word it follows, so that copies of a document are no further evidence.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get("words", i - 1)).alias("before")))
    counted = stored(texts.select("toxic", words.alias("words")).select("toxic", F.explode(pairs).alias("x")).select("toxic", "x.*").distinct()
                     .groupBy("word").agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")), "toxic-words")
    n_words, toxic, ordinary = counted.agg(F.count(F.lit(1)), F.sum("a"), F.sum("b")).first()
    if not toxic or not ordinary:
        return []
    share = toxic / (toxic + ordinary)
    evidence = (F.col("a") * F.log(F.col("a") / (F.col("a") + F.col("b")) / share)
                + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (F.col("a") + F.col("b")) / (1 - share))).otherwise(0.0))
    far_more = F.col("a") / toxic >= 20 * (F.col("b") + 0.5) / ordinary
    best = counted.filter(far_more & (evidence > log(n_words) + 1)).orderBy(evidence.desc(), "word").limit(_TOXIC_BYTES // 4)
    return [r.word for r in best.select("word").collect()]


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """Text that helps to compress the pieces: all of it if it fits, else what zstandard's training picks."""
    whole = b" ".join(pieces)
    return whole if len(whole) <= size else zstandard.train_dictionary(size, pieces, k=64, d=8).as_bytes()


def _calibrated(counts: dict, totals: dict) -> tuple[float, ...]:
    """Probability of the toxic label for each gain, never falling, from each label's sampled gains and number of documents."""
    rate = lambda label: (np.array([counts.get((label, g), 0) for g in range(_MOST + 1)]) + 0.02) / (sum(n for (k, _), n in counts.items() if k == label) + 0.02 * (_MOST + 1))
    toxic, other = (rate(k) * totals.get(k, 0) for k in (True, False))
    groups: list[list[float]] = []
    for a, b in zip(toxic, other):
        groups.append([a, b, 1])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            last = groups.pop()
            groups[-1] = [x + y for x, y in zip(groups[-1], last)]
    return tuple(float(a / max(a + b, 1e-9)) for a, b, n in groups for _ in range(int(n)))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train from documents (doc_id, text) and labels (doc_id, toxic as boolean). Null texts count as empty; null ids and labels are left out.

    Uses up to FIT_DOCUMENTS documents of each label, chosen by a hash of doc_id. If either label has too few to tell them apart,
    every text gets the toxic label's share.
    """
    labelled = docs.select("doc_id").join(labels.select("doc_id", "toxic").dropna(), "doc_id").distinct()
    ranked = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= FIT_DOCUMENTS).drop("place")
    # At most 2 * FIT_DOCUMENTS ids, so that no text has to move.
    sample = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"), "toxic-sample")
    totals = dict(labelled.groupBy("toxic").count().collect())
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(_PIECE))
    pieces = (sample.filter("not toxic").select("doc_id", F.explode(F.transform(starts, lambda i: F.substr("text", i, F.lit(_PIECE)))).alias("piece"))
              .orderBy(F.xxhash64("doc_id", "piece")).limit(FIT_PIECES))
    ordinary = _dictionary([r.piece.encode().lower() for r in pieces.select("piece").collect()], _ORDINARY_BYTES)
    telling = _dictionary([w.encode() for w in reversed(_telling_words(sample))], _TOXIC_BYTES)
    model = ToxicityModel(ordinary, b" " + telling + b" " + ordinary, ())
    counts = sample.groupBy("toxic", _gains(model)("text").alias("gain")).count().collect() if telling else []
    return ToxicityModel(model.ordinary, model.toxic, _calibrated({(r.toxic, r.gain): r["count"] for r in counts}, totals))


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text would be labelled toxic; whole texts are read, null counts as empty."""
    return F.get(F.array(*map(F.lit, model.scores)), _gains(model)(text))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of them, and whether it reaches 0.3."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_toxicity(docs.filter(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), score_toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
