"""Answers to users' questions: stored SQL replies run over the served tables, and wording of what was found.

Questions follow a small number of forms. A form's query is planned once and joined laterally to everything that was asked
in that form, so the number of Spark plans depends on the forms and not on the questions.
"""

from __future__ import annotations

import logging
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.operators.routing import normalized_text
from fxlake.sources import sinks

log = logging.getLogger("fxlake")

ATTEMPTS = 3
# What each blank of a form can hold, in lower-cased question text.
BLANKS = {"currency": "[a-z]{3}", "other": "[a-z]{3}", "day": "[0-9]{4}-[0-9]{2}-[0-9]{2}", "year": "[0-9]{4}", "n": "[0-9]{1,9}"}
ANSWER_ROWS = "question_id long, form string, attempt int, item string, day date, value double"
NOTHING_FOUND = "Nothing was found on this."
# Replies that match rows of served tables with each other. It decides how they are planned, never what they return.
MATCHES_TABLES = re.compile(r"\bjoin\b", re.I)


def form_pattern(form: str) -> tuple[str, list[str]]:
    """A regular expression for the questions of a form, and its blanks in order."""
    parts = re.split(r"\{(\w+)\}", form)
    texts = [re.escape(part) if i % 2 == 0 else f"({BLANKS[part]})" for i, part in enumerate(parts)]
    return "^" + "".join(texts) + "$", parts[1::2]


def query_text(reply: str) -> str:
    """The bare statement of a model's reply: no code fence, no closing semicolon."""
    fenced = re.search(r"```(?:sql)?\s*(.*?)```", reply, re.S)
    return (fenced.group(1) if fenced else reply).strip().rstrip(";").strip()


def _answered(asked: DataFrame, reply: str, blanks: list[str]) -> DataFrame:
    """The rows of one reply for every row of ``asked``; raises AnalysisException if it is no query that runs."""
    body = re.sub(r":(\w+)\b", lambda m: f"asked.asked_{m[1]}" if m[1] in blanks else m[0], query_text(reply))
    if MATCHES_TABLES.search(body):
        # Spark compares a lateral query's rows with the questions last, after it has moved and sorted every match between the
        # tables. In a branch of a union it compares them where the reply does.
        body = f"SELECT item, day, value FROM ({body}\n) UNION ALL SELECT NULL, NULL, NULL WHERE false"
    # As a subquery, only a single SELECT or WITH query can be parsed.
    return asked.sparkSession.sql(
        f"""SELECT asked.*, CAST(answer.item AS string) AS item, CAST(answer.day AS date) AS day,
            CAST(answer.value AS double) AS value
            FROM {{asked}} AS asked LEFT JOIN LATERAL ({body.replace("{", "{{").replace("}", "}}")}
            ) AS answer""", asked=asked)


def answer_with_sql(questions: DataFrame, forms: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """Run the stored SQL reply of each question's form over the served tables, which must exist as views.

    ``questions`` has question_id and text; ``forms`` has form and replies and is a small reference table. The first of a
    form's ``attempts`` first replies that is a valid query answers all its questions. Returns a row for each result row:
    question_id, form, attempt, item, day, value. Questions without a form, without a valid reply or without result rows
    have one row; what they lack is NULL.
    """
    known = [(row["form"], *form_pattern(row["form"]), row["replies"] or []) for row in forms.dropna(subset="form").collect()]
    norm = normalized_text(F.col("text"))
    which = F.coalesce(*[F.when(norm.rlike(pattern), F.lit(form)) for form, pattern, _, _ in known], F.lit(None).cast("string"))
    matched = questions.select("question_id", norm.alias("norm"), which.alias("form"))
    parts = [matched.filter("form is null")]
    for form, pattern, blanks, replies in known:
        values = [F.regexp_extract("norm", pattern, i + 1) for i in range(len(blanks))]
        own = matched.filter(F.col("form") == form).select("question_id", "form", *[
            (F.upper(value) if name in ("currency", "other") else value).alias(f"asked_{name}")
            for name, value in zip(blanks, values)])
        keys = [f"asked_{name}" for name in blanks]
        # Equal questions are answered once.
        asked = own.select("form", *keys).distinct()
        if any(MATCHES_TABLES.search(reply) for reply in replies[:attempts]):
            # Stored, their size is known, so that few questions are sent to the matches and not all matches to the questions.
            # The filter lets Spark skip partitions of the served tables that nobody asked for.
            asked = sinks.replace_table(asked, "asked").filter(F.col("form") == form)
        for attempt, reply in enumerate(replies[:attempts], 1):
            try:
                found = _answered(asked, reply, blanks)
            except AnalysisException as error:  # includes statements that can't be parsed
                log.info("reply %s to %r is not usable: %s", attempt, form, error.getCondition())
                continue
            parts.append(own.join(found, ["form", *keys]).withColumn("attempt", F.lit(attempt)))
            break
        else:
            parts.append(own)
    columns = [field.strip().split(" ") for field in ANSWER_ROWS.split(",")]
    rows = [part.select(*[(F.col(name) if name in part.columns else F.lit(None)).cast(kind).alias(name)
                          for name, kind in columns]) for part in parts]
    found = rows[0]
    for part in rows[1:]:
        found = found.unionByName(part)
    return found


def _number(value: Column) -> Column:
    return F.format_number(value, 4)


def sum_up(rows: DataFrame, key: str = "question_id") -> DataFrame:
    """One row for each ``key`` with its result rows' number, range, newest one and first day; rows without a value don't count."""
    row = F.struct("day", "item", "value")
    return rows.filter("value is not null").groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("least"), F.max("value").alias("most"),
        F.max(row).alias("last"), F.min("day").alias("since"))


def word_sums(found: DataFrame) -> DataFrame:
    """One sentence for each question from the rows of :func:`sum_up`; a question that has several of them is told of all together."""
    found = found.groupBy("question_id").agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"), F.max("last").alias("last"), F.min("since").alias("since"))
    last = F.concat_ws(" ", F.col("last.item"), F.concat(F.lit("on "), F.col("last.day").cast("string")))
    one = F.concat(last, F.lit(": "), _number(F.col("last.value")), F.lit("."))
    many = F.concat(F.col("n").cast("string"), F.lit(" values"), F.coalesce(F.concat(F.lit(" since "), F.col("since").cast("string")), F.lit("")),
                    F.lit(", from "), _number(F.col("least")), F.lit(" to "), _number(F.col("most")), F.lit("; "), one)
    return found.select("question_id", F.when(F.col("n") == 1, one).otherwise(many).alias("numbers"))


def word_numbers(rows: DataFrame) -> DataFrame:
    """One sentence for each question from its result rows; several rows are summed up by range and newest value."""
    return word_sums(sum_up(rows))


def word_answers(routed: DataFrame, numbers: DataFrame, contexts: DataFrame) -> DataFrame:
    """One answer for each routed question: its numbers, its context, or both for hybrid ones.

    ``contexts`` has question_id, context and distinct_origins. A question for which neither holds anything is told so.
    """
    wants_numbers, wants_context = F.col("route") != "conceptual", F.col("route") != "numeric"
    answer = F.concat_ws("\n\n", F.when(wants_numbers, F.col("numbers")), F.when(wants_context, F.col("context")))
    return (routed.join(numbers, "question_id", "left").join(contexts, "question_id", "left")
            .select("question_id", "route", F.when(answer == "", F.lit(NOTHING_FOUND)).otherwise(answer).alias("answer"),
                    F.when(wants_context, F.col("distinct_origins")).alias("origins")))
