"""Proofs of single rows against trees built plainly in memory."""

import hashlib

from pyspark.sql import functions as F

from fxlake.llm import manifest

SCHEMA = "doc_id long, source string, text string, parent int"  # with a clashing extra column


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, i):
    found = ""
    for level in levels[:-1]:
        found += "".join(x for j, x in enumerate(level) if j != i and j // 3 == i // 3)
        i //= 3
    return found


def test_proofs_against_plain_trees(spark):
    rows = [(i, "large", f"é{i}", 1) for i in range(300)] + [(i, "of 81", "", 1) for i in range(81)] + [(2**60 + 1, "lone", "\n", None)]
    rows += [(None, None, None, None), (5, None, "twice", 0), (5, None, "twice", 0), (5, None, "other", 0)]
    encoded = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, h(*map(encoded, row[:3]))))
    names = sorted(groups, key=lambda s: (s is not None, s))
    trees = {name: tree([x[2] for x in sorted(groups[name])]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    want = sorted((leaf, trees[name][-1][0], top[-1][0], h(siblings(trees[name], i) + siblings(top, k)))
                  for k, name in enumerate(names) for i, leaf in enumerate(trees[name][0]))

    table = spark.createDataFrame(rows, SCHEMA)
    table = table.withColumn("digest", manifest.row_digest("doc_id", "source", "text")).withColumns({"path": F.lit(1), "at": F.lit(2), "row": F.lit(3)})
    found = manifest.proofs(manifest.build_manifest(table, "source", "doc_id"))
    path = F.col("path")
    got = found.select("digest", "subroot", "root", manifest.path_digest(path), manifest.folded(F.col("digest"), path), manifest.folded(F.lit("x"), path)).collect()
    assert sorted(tuple(r)[:4] for r in got) == want
    assert all(r[4] == r.root and r[5] != r.root for r in got)


def test_small_tables(spark):
    table = spark.createDataFrame([(1, "a", "only", 1)], SCHEMA).drop("parent").withColumn("digest", manifest.row_digest("text"))
    row = manifest.proofs(manifest.build_manifest(table, "source", "doc_id")).first()
    assert row.digest == row.subroot == row.root == h("4:only") and row.path == [] and row.row.text == "only"
    assert manifest.proofs(manifest.build_manifest(table.limit(0), "source", "doc_id")).isEmpty()
    pair = table.unionByName(table.withColumn("source", F.lit("b")))
    assert {r.root for r in manifest.proofs(manifest.build_manifest(pair, "source", "doc_id")).collect()} == {h(h("4:only"), h("4:only"))}
