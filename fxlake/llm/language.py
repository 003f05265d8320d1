"""Language identification by letter n-grams in bit-sliced Bloom filters.

Each language's filter holds the n-grams that are typical of it. The filters share their positions: every position
stores one bit for each language, so a few look-ups return all languages that contain an n-gram. A text's
n-grams are counted for each language, corrected for the filters' false positives, and the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.storage import map_by_id
from fxlake.llm.words import mix

UNKNOWN = "und"
_NGRAM, _ID_BITS, _SLOT_BITS = 3, 24, 18
_PROBES = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_PIECE = 1 << 20
_is_letter = np.empty(0, bool)


def _letters() -> np.ndarray:
    """Which code points are letters; made once in each worker."""
    global _is_letter
    if not len(_is_letter):
        _is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _is_letter


def ngram_ids(text: str) -> np.ndarray:
    """24-bit ids of the runs of three characters around each letter; all that is no letter counts as a gap."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    joined = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    return mix(joined[letter[1:-1]]) >> np.uint64(64 - _ID_BITS)


def _slots(ids: np.ndarray) -> list[np.ndarray]:
    return [(ids * probe) >> np.uint64(64 - _SLOT_BITS) for probe in _PROBES]


@dataclass(frozen=True)
class LanguageFilters:
    """Languages in alphabetical order and the shared positions, a row for every 64 languages.

    Bit i % 64 of each position in row i // 64 belongs to language i.
    """

    languages: list[str]
    slots: np.ndarray

    @staticmethod
    def of(ngrams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(ngrams)
        kind = np.min_scalar_type((1 << min(len(languages), 64)) - 1)
        slots = np.zeros((-(-len(languages) // 64), 1 << _SLOT_BITS), kind)
        for i, language in enumerate(languages):
            for at in _slots(ngrams[language].astype(np.uint64)):
                slots[i // 64, at] |= kind.type(1 << i % 64)
        return LanguageFilters(languages, slots)

    def languages_with(self, ids: np.ndarray) -> list[np.ndarray]:
        """For each n-gram a mask of the languages whose filter has it; one array for every 64 languages."""
        a, b, c = _slots(ids)
        return [row[a] & row[b] & row[c] for row in self.slots]

    def _counts(self, masks: list[np.ndarray] | np.ndarray) -> np.ndarray:
        """How many masks have each language's bit."""
        return np.array([np.count_nonzero(masks[i // 64] & self.slots.dtype.type(1 << i % 64)) for i in range(len(self.languages))])

    def shares(self, text: str) -> np.ndarray | None:
        """The share of a text's n-grams that each language has, less false positives; None without letters."""
        total, counts = 0, np.zeros(len(self.languages))
        for at in range(0, len(text), _PIECE):
            ids = ngram_ids(text[at : at + _PIECE])
            total += len(ids)
            counts += self._counts(self.languages_with(ids))
        if not total:
            return None
        by_chance = self._false_positives()
        return np.clip((counts / total - by_chance) / (1 - by_chance), 0, 1)

    def _false_positives(self) -> np.ndarray:
        if "_chance" not in self.__dict__:
            fill = self._counts(self.slots) / self.slots.shape[1]
            self.__dict__["_chance"] = np.minimum(fill ** len(_PROBES), 0.99)
        return self.__dict__["_chance"]


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            counts = np.zeros(1 << _ID_BITS, np.int32)
            for text in texts:
                for at in range(0, len(text), _PIECE):
                    ids, n = np.unique(ngram_ids(text[at : at + _PIECE]), return_counts=True)
                    counts[ids] += n.astype(np.int32)
            ids = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": language, "ngram": ids, "n": counts[ids].astype(np.int64)})


def learn_languages(labelled: DataFrame, min_share: float = 2e-5, min_ratio: float = 0.2) -> LanguageFilters:
    """Fill the filters from all rows of (text, lang) that have both.

    A language gets an n-gram that makes up at least `min_share` of its n-grams, which bounds a filter to
    1 / min_share entries, and at least `min_ratio` of the share it has in any language, which keeps out
    passages in other languages. Both are shares, so the filters don't fill up as the corpus grows.
    """
    counts = (labelled.filter("text is not null and lang is not null").select("lang", "text")
              .mapInPandas(_count_ngrams, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = (counts.join(F.broadcast(totals), "lang")  # one row for each language
              .withColumn("share", F.col("n") / F.col("total")).filter(F.col("share") >= min_share))
    highest = common.groupBy("ngram").agg(F.max("share").alias("highest"))
    chosen = common.join(highest, "ngram").filter(F.col("share") >= min_ratio * F.col("highest")).select("lang", "ngram")
    return LanguageFilters.of({lang: own["ngram"].to_numpy() for lang, own in chosen.toPandas().groupby("lang")})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of (doc_id, text); other columns are ignored.

    The score is the share of the text's n-grams that its language's filter has. Texts that are null or have no letter
    are `und` with score 0, as is every text if nothing was learned. Ties go to the first language by name.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [filters.shares(text or "") if filters.languages else None for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "lang_pred": [UNKNOWN if x is None else filters.languages[x.argmax()] for x in found],
                                "score": [0.0 if x is None else float(x.max()) for x in found]})

    return map_by_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, as learned from the labels of the documents that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
