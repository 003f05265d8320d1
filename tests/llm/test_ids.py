"""Large, missing and repeated ids, columns with clashing names, and empty tables in the operators on texts."""

import os

import pytest
from pyspark.sql import functions as F

from fxlake.llm import chat_windows, contamination, language, near_duplicates, repeated_lines, repeated_passages, tokens

BIG = (1 << 60) + 1  # no double has this value
TEXT = "\n".join(f"line number {i} of a text that is long enough to be compared" for i in range(9))
ROWS = [(BIG, TEXT), (BIG, TEXT), (None, TEXT), (BIG + 1, "one short line that stands alone here"), (None, None), (BIG + 2, None)]


def tokens_of(docs):
    ranks = tokens.read_ranks(docs.sparkSession, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return tokens.encode_texts(docs, ranks)


def languages_of(docs):
    labelled = docs.sparkSession.createDataFrame([(TEXT, "en"), ("zwölf Boxkämpfer jagen Viktor quer über den Sylter Deich", "de")], "text string, lang string")
    return language.identify_languages(docs, language.learn_languages(labelled))


def hits_in(docs):
    return contamination.benchmark_hits(docs, docs.sparkSession.createDataFrame([(1, "stands alone here")], "item_id long, text string"))


OPERATORS = [languages_of, repeated_lines.drop_repeated_lines, near_duplicates.near_duplicates, repeated_passages.drop_repeated_passages, tokens_of, hits_in]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_every_row_keeps_its_id(spark, operator):
    extra = [F.lit(1).alias(name) for name in ("_text", "lead", "hash_a", "gram", "digest", "batch", "dropped", "spans")]
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1).select("doc_id", "text", *extra)
    assert sorted(r.doc_id or 0 for r in operator(docs).collect()) == [0, 0, BIG, BIG, BIG + 1, BIG + 2]
    assert operator(docs.limit(0)).count() == 0


def test_results_of_repeated_and_nameless_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1)
    lines = {(r.doc_id, r.n_lines, r.n_dropped) for r in repeated_lines.drop_repeated_lines(docs.union(docs.filter("doc_id is not null").selectExpr("doc_id + 10", "text"))).collect()}
    assert lines == {(BIG, 9, 0), (None, 9, 0), (None, 1, 0), (BIG + 1, 1, 0), (BIG + 2, 1, 0), (BIG + 10, 9, 9), (BIG + 11, 1, 1), (BIG + 12, 1, 0)}
    groups = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {(BIG, BIG), (None, None), (BIG + 1, BIG + 1), (BIG + 2, BIG + 2)}
    passages = {(r.doc_id, r.n_bytes, len(r.kept)) for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert passages == {(BIG, len(TEXT), 0), (None, len(TEXT), len(TEXT)), (None, 0, 0), (BIG + 1, 37, 37), (BIG + 2, 0, 0)}


def test_conversations_keep_their_ids(spark):
    rows = [(i, n, "user", f"turn {n}") for i in (BIG, BIG - 1, None) for n in range(2)]  # made up
    found = chat_windows.window_digests(chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)))
    assert {(r.conv_id, r.n_turns) for r in found.collect()} == {(BIG, 2), (BIG - 1, 2), (None, 2)}
