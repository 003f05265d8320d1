"""Answers from stored SQL, word-vector embeddings, and the newer series and poll marts, on rows with known results."""

import datetime as dt
import math

import pytest

from fxlake.operators import answers, retrieval, series, snapshots
from fxlake.plans import knowledge_jobs

D = dt.date


def test_sql_answers_use_the_first_reply_that_runs(spark):
    spark.createDataFrame([("BRL", D(2024, 1, 2), 5.0), ("BRL", D(2024, 1, 3), 4.0), ("EUR", D(2024, 1, 2), 0.9)],
                          "currency string, date date, rate double").createOrReplaceTempView("facts")
    good = "```sql\nSELECT currency AS item, date AS day, rate AS value FROM facts WHERE currency = :currency ORDER BY rate LIMIT 1;\n```"
    # Forms, replies and questions are made up for the test.
    forms = spark.createDataFrame([
        ("lowest {currency} quote?", ["I can't tell.", "DROP TABLE facts", good]),
        ("late {currency} reply", ["SELECT 1; SELECT 2", "SELECT x FROM nowhere", "SELECT rate FROM facts", good]),
        ("no reply", None)], "form string, replies array<string>")
    questions = spark.createDataFrame([(1, " Lowest  BRL quote? "), (2, "lowest brl quote?"), (3, "lowest jpy quote?"),
                                       (4, "late eur reply"), (5, "anything else"), (6, None), (7, "no reply")], "question_id long, text string")
    found = {r.question_id: (r.attempt, r.item, r.day, r.value) for r in answers.answer_with_sql(questions, forms).collect()}
    low, none = (3, "BRL", D(2024, 1, 3), 4.0), (None,) * 4
    assert found == {1: low, 2: low, 3: (3, None, None, None), 4: none, 5: none, 6: none, 7: none}


def test_replies_that_join_tables_keep_only_what_was_asked(spark, capsys):
    rates = {"AAA": [6.0, 8.0, 9.0], "BBB": [2.0, 4.0], "CCC": [1.0, 5.0, 3.0]}
    spark.createDataFrame([(c, D(2024, 1, i + 1), r) for c, rs in rates.items() for i, r in enumerate(rs)],
                          "currency string, date date, rate double").createOrReplaceTempView("facts")
    pairs = "FROM facts AS a JOIN facts AS b ON a.date = b.date WHERE a.currency = :currency AND b.currency = :other"
    # Forms, replies and questions are made up for the test.
    forms = spark.createDataFrame([
        ("{currency} against {other}", [f"SELECT a.currency AS item, a.date AS day, a.rate / b.rate AS value {pairs} ORDER BY a.date DESC LIMIT 1"]),
        ("{currency} vs {other} on {day}", [f"SELECT a.currency AS item, a.date AS day, a.rate / b.rate AS value {pairs} AND a.date = CAST(:day AS date)"]),
        ("days of {currency} and {other}", [f"SELECT 'days' AS item, CAST(NULL AS date) AS day, count(*) AS value {pairs}"])],
        "form string, replies array<string>")
    questions = spark.createDataFrame([
        (1, "aaa against bbb"), (2, "AAA against CCC"), (3, "aaa against zzz"), (4, "aaa vs bbb on 2024-01-01"), (5, "bbb vs ccc on 2024-01-03"),
        (6, "days of aaa and bbb"), (7, "days of aaa and zzz"), (8, "aaa against bbb")], "question_id long, text string")
    found = answers.answer_with_sql(questions, forms)
    assert {r.question_id: (r.item, r.day, r.value) for r in found.collect()} == {
        1: ("AAA", D(2024, 1, 2), 2.0), 2: ("AAA", D(2024, 1, 3), 3.0), 3: (None,) * 3, 4: ("AAA", D(2024, 1, 1), 3.0), 5: (None,) * 3,
        6: ("days", None, 2.0), 7: ("days", None, 0.0), 8: ("AAA", D(2024, 1, 2), 2.0)}
    capsys.readouterr()
    answers.answer_with_sql(questions, forms.limit(1)).explain()
    _, numbered = capsys.readouterr().out.split("row_number()")
    assert "Join [asked_currency" in numbered, "all pairs are numbered, not only those asked for"


def test_answers_hold_numbers_context_or_both(spark):
    rows = spark.createDataFrame([(1, "BRL", D(2024, 1, 2), 5.0), (3, "BRL", D(2024, 1, 2), 5.0), (3, "BRL", D(2024, 1, 3), 4.0)],
                                 "question_id long, item string, day date, value double")
    contexts = spark.createDataFrame([(i, "[a.md] text", ["a.md"]) for i in (1, 2, 3)],
                                     "question_id long, context string, distinct_origins array<string>")
    routed = spark.createDataFrame([(1, "numeric"), (2, "conceptual"), (3, "hybrid"), (4, "numeric")], "question_id long, route string")
    found = {r.question_id: r.answer for r in answers.word_answers(routed, answers.word_numbers(rows), contexts).collect()}
    assert found == {1: "BRL on 2024-01-02: 5.0000.", 2: "[a.md] text", 4: answers.NOTHING_FOUND,
                     3: "2 values since 2024-01-02, from 4.0000 to 5.0000; BRL on 2024-01-03: 4.0000.\n\n[a.md] text"}


def test_numbers_of_equal_questions_are_summed_up_once(spark, tmp_path, monkeypatch):
    asked = []

    def two_rows(spark, data_dir, questions):
        asked.extend(questions.collect())
        return questions.selectExpr("question_id", "'BRL' AS item", "explode(array(date'2024-01-02', date'2024-01-03')) AS day", "double(day(day)) AS value")

    monkeypatch.setattr(knowledge_jobs, "_sql_answers", two_rows)
    # Questions made up for the test.
    questions = spark.createDataFrame([(i, ["Lowest BRL  quote?", "lowest brl quote?"][i % 2]) for i in range(40)], "question_id long, text string")
    found = {r.question_id: r.numbers for r in knowledge_jobs._worded_numbers(spark, "", questions, str(tmp_path)).collect()}
    assert found == dict.fromkeys(range(40), "2 values since 2024-01-02, from 2.0000 to 3.0000; BRL on 2024-01-03: 3.0000.")
    assert [row.text for row in asked] == ["lowest brl quote?"]


def test_word_embeddings_have_unit_length_or_are_zero(spark):
    chunks = spark.createDataFrame([("a", 0, "Peg peg rate"), ("a", 1, "unknown"), ("b", 0, "")], "path string, chunk_no int, text string")
    vectors = spark.createDataFrame([("peg", [3, 0]), ("rate", [0, 4])], "token string, vector array<int>")
    words = retrieval.weighted_words(vectors, chunks)
    found = {(r.path, r.chunk_no): r.embedding for r in retrieval.embed_words(chunks, words, ["path", "chunk_no"], dims=2).collect()}
    # Of three chunks' words, "peg" occurs twice and "rate" once.
    peg, rate = 2 * 3 * math.log(1 + 3 / 2), 4 * math.log(1 + 3 / 1)
    assert found["a", 0] == pytest.approx([peg / math.hypot(peg, rate), rate / math.hypot(peg, rate)])
    assert found["a", 1] == found["b", 0] == [0.0, 0.0]


def test_depreciation_episodes(spark):
    rates = {"AAA": [5, 6, 7, 7, 5, 4, 8], "BBB": [3, 3, 3], "CCC": [3, 2, 1]}
    facts = spark.createDataFrame([(c, D(2024, 1, i + 1), float(r)) for c, rs in rates.items() for i, r in enumerate(rs)],
                                  "currency string, date date, rate double")
    found = sorted(tuple(r) for r in series.depreciation_episodes(facts).collect())
    assert found == [("AAA", D(2024, 1, 1), 5.0, D(2024, 1, 3), 7.0, 40.0, 3, D(2024, 1, 5)),
                     ("AAA", D(2024, 1, 6), 4.0, D(2024, 1, 7), 8.0, 100.0, 1, None)]


def test_cross_base_check_finds_an_inverted_quote(spark):
    at = dt.datetime(2024, 1, 2, 12)
    entries = spark.createDataFrame([
        (1, "USD", "EUR", 0.5, at), (1, "USD", "BRL", 5.0, at), (2, "EUR", "BRL", 10.0, at), (3, "EUR", "BRL", 0.1, at),
        (3, "EUR", "JPY", 1.0, at), (4, "GBP", "BRL", 1.0, at)], "payload_id long, base string, currency string, rate double, fetched_at timestamp")
    (row,) = snapshots.cross_base_check(entries).collect()
    assert (row.base, row.n_quotes, row.n_off, row.worst_currency) == ("EUR", 2, 1, "BRL")
    assert row.worst_gap_pct == pytest.approx(-99.0)


def test_cross_base_check_sends_no_quotes_through_the_driver(spark, capsys):
    entries = spark.createDataFrame([(1, "USD", "EUR", 0.5, dt.datetime(2024, 1, 2))],
                                    "payload_id long, base string, currency string, rate double, fetched_at timestamp")
    snapshots.cross_base_check(entries).explain()
    assert "Broadcast" not in capsys.readouterr().out
