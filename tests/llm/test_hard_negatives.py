"""Hard negatives against a search over all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxlake.llm import hard_negatives as hard

SCHEMA = "vec_id long, label string, vector array<double>, score int, a int"  # with clashing extra columns


def expected(rows, positives=5, negatives=10):
    unique = {}
    for i, label, vector in sorted((r for r in rows if None not in r and None not in r[2]), reverse=True):
        unique[i] = (label, [int(np.floor(x * 256)) for x in vector])
    score = lambda i, j: sum(x * y for x, y in zip(unique[i][1], unique[j][1]))
    found = []
    for anchor in (i for i in unique if i % 5 == 0):
        order = sorted((-score(anchor, j), j) for j in unique if j != anchor)
        own = [(-s, j) for s, j in order if unique[j][0] == unique[anchor][0]][:positives]
        for top, positive in own:
            near = [(-s, j) for s, j in order if unique[j][0] != unique[anchor][0] and 30 * top <= -100 * s <= 90 * top][:negatives]
            found += [(anchor, positive, k + 1, j, top, s) for k, (s, j) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("anchors, rows_each", [(8192, 1 << 17), (7, 40)])
def test_against_all_pairs(spark, monkeypatch, anchors, rows_each):
    monkeypatch.setattr(hard, "ANCHORS", anchors)
    monkeypatch.setattr(hard, "ROWS", rows_each)
    rng = random.Random(1)
    vector = lambda: [rng.gauss(0, 0.3) for _ in range(50 if rng.random() < 0.9 else 20)]
    rows = [(i, rng.choice("aab"), vector()) for i in range(160)]
    rows += [(1000 + i, "b", rows[0][2]) for i in range(30)] + [(2**60 + 1 + i, "a", rows[5][2]) for i in range(9)]  # ties, large ids
    rows += [rows[5], (10, "a", vector()), (15, None, vector()), (20, "b", None), (25, "a", [0.1, None]), (None, "a", vector()), (3, "b", [])]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA).withColumn("vector", hard.whole_vector(F.col("vector")))
    got = hard.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(tuple(r) for r in got) == expected(rows) and len(got) > 500


def test_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, "a", [1.0, float("nan")], 1, 1), (2, "a", [1.0], 1, 1)], SCHEMA)
    vectors = table.withColumn("vector", hard.whole_vector(F.col("vector")))
    assert [r.vector for r in vectors.orderBy("vec_id").collect()] == [None, [256]]
    assert hard.hard_negatives(vectors, F.lit(False)).isEmpty() and hard.hard_negatives(vectors, F.lit(True)).isEmpty()
    assert hard.hard_negatives(vectors.limit(0), F.lit(True)).isEmpty()


def test_most_candidates_are_dropped_early():
    rng = np.random.default_rng(2)
    columns = np.floor(rng.normal(size=(64, 4000)) * 32)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            part = super().__getitem__(key)
            read.append(part.size)
            return part

    anchor, best = columns[:, 0] * np.linspace(3, 0, 64), hard.Best(-np.inf, np.inf, 5)
    hard.scan(anchor, columns.view(Counted), columns.min(axis=1), columns.max(axis=1), np.arange(4000), np.arange(4000), [best])
    hard.scan(anchor, columns.view(Counted), columns.min(axis=1), columns.max(axis=1), np.arange(4000), np.arange(4000) + 4000, [best])
    scores = np.tile(anchor @ columns, 2)
    assert best.ids.tolist() == np.lexsort((np.arange(8000), -scores))[:5].tolist()
    assert sum(read[len(read) // 2 :]) < 0.8 * columns.size
