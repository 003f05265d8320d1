"""From raw documents to training tokens: five stages, each working on all that the one before it kept.

Stages tell documents apart by doc_id, which must be unique. Documents without one can't be followed and leave in the first stage;
`run` logs their number.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.contamination import benchmark_hits
from fxlake.llm.language import UNKNOWN, held_out, identify_languages, learn_languages
from fxlake.llm.near_duplicates import near_duplicates
from fxlake.llm.repeated_lines import drop_repeated_lines
from fxlake.llm.tokens import encode_texts, read_ranks
from fxlake.llm.storage import stored

log = logging.getLogger("fxlake")

#: A text counts as being in a language if this share of its letter n-grams is typical of it.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains."""
    found = identify_languages(docs, learn_languages(docs.filter(~held_out())))
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing is left."""
    kept = drop_repeated_lines(docs).filter("n_dropped = 0 or trim(kept_text) != ''").select("doc_id", "kept_text")
    return (docs.drop("text", "n_chars").join(kept, "doc_id")
            .withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near duplicates."""
    kept = near_duplicates(docs).filter("doc_id = component_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row, or all of a shorter item, of the benchmark."""
    found = benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("size(hits) = 0")
    return docs.join(found.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with their number."""
    ranks = read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return encode_texts(docs.select("doc_id", "text"), ranks).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", keep_first_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`, each written to the shared folder before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    nameless = docs.filter("doc_id is null").count()
    if nameless:
        log.warning("%s documents have no doc_id and are left out", nameless)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
