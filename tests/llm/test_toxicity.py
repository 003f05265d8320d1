"""Toxicity learned from made-up texts, with invented marker words in place of real insults."""

import random

from pyspark.sql import functions as F

from fxlake.llm import toxicity

MARKS = ["zarquon", "blorfex", "quizzle"]
SCHEMA = "doc_id long, text string, toxic boolean, score int, label int"  # with clashing extra columns


def rows(n, seed):
    rng, found = random.Random(seed), []
    for i in range(n):
        words = [rng.choice(["ka", "lo", "mi", "re", "tu"]) + rng.choice(["ban", "der", "nis"]) + rng.choice(["o", "", "en"]) for _ in range(rng.randrange(30, 200))]
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(MARKS))
        found.append((2**60 + i, " ".join(words), toxic, 1, 1))
    return found


def test_finds_held_out_documents(spark):
    copies = [(i, "unusual sentence that many copies share " * 3, True, 1, 1) for i in range(40)]  # no evidence but for themselves
    unlabelled = [(-1, None, True, 1, 1), (-2, "x", None, 1, 1), (None, "x", False, 1, 1)]
    table = spark.createDataFrame(rows(300, 1) + copies + unlabelled, SCHEMA)
    model = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic", "text"))
    assert all(a <= b for a, b in zip(model.scores, model.scores[1:])) and b"unusual" not in model.toxic[: toxicity._TOXIC_BYTES // 64]
    new = rows(80, 2)
    long = "kaban loder " * 200_000
    odd = [(1, None, None, 1, 1), (2, "", None, 1, 1), (3, long, None, 1, 1), (4, long + " Zarquon blorfex " + long, None, 1, 1)]
    scored = spark.createDataFrame(new + new[:1] + odd, SCHEMA).withColumn("score", toxicity.score_toxicity(F.col("text"), model)).collect()
    assert len(scored) == 85 and all((r.score >= 0.3) == r.toxic for r in scored if r.toxic is not None)
    assert [r.score >= 0.3 for r in scored[-4:]] == [False, False, False, True] and all(0 <= r.score <= 1 for r in scored)


def test_without_labels_of_both_kinds(spark):
    table = spark.createDataFrame(rows(8, 3), SCHEMA)
    for labelled in (table.limit(0), table.filter("toxic"), table.filter("not toxic")):
        model = toxicity.learn_toxicity(labelled, labelled)
        scores = {r.score for r in table.select(toxicity.score_toxicity(F.col("text"), model).alias("score")).collect()}
        assert len(scores) == 1 and 0 <= scores.pop() <= 1
