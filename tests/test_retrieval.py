"""Chunking, hashed vectors, exact top-k and context assembly, checked against brute force."""

import hashlib

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxlake.operators import retrieval
from fxlake.plans import knowledge_jobs


def chunk_texts(spark, texts, target=10):
    files = spark.createDataFrame([(f"k/{i}.md", f"{i}.md", t) for i, t in enumerate(texts)],
                                  "path string, origin string, text string")
    out = retrieval.chunk_documents(files, target).orderBy("path", "chunk_no").collect()
    return [[r.text for r in out if r.path == f"k/{i}.md"] for i in range(len(texts))]


def test_chunk_cases(spark):
    got = chunk_texts(spark, ["aaaa\n\nbbbb", "aaa\n \nbbbb", "xxxxxxxxxxxx\n\naaaa\n\nbbbb",
                              "", "  \n\n \t ", "a\r\n\r\nb"])
    assert got == [["aaaa", "bbbb"], ["aaa\n\nbbbb"], ["xxxxxxxxxxxx", "aaaa\n\nbbbb"], [], [],
                   ["a\n\nb"]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab \né", max_size=40), min_size=1, max_size=4))
def test_chunks_hold_whole_paragraphs_and_are_full(spark, texts):
    """Every paragraph appears once and in order, and no chunk had room for the next paragraph."""
    for text, chunks in zip(texts, chunk_texts(spark, texts, 12)):
        packed = [regex.split(r"\n\s*\n", chunk) for chunk in chunks]
        assert [p for own in packed for p in own] == [p.strip() for p in regex.split(r"\n\s*\n", text) if p.strip()]
        for chunk, following in zip(chunks, packed[1:]):
            assert len(chunk) + len(following[0]) >= 12 - 2  # two for the blank line between them


def reference_vector(text, dims=256):
    v = np.zeros(dims)
    for t in regex.findall(r"[\p{L}\p{Nd}]+", text.lower()):
        v[int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % dims] += 1
    return v


def test_hashed_vectors(spark):
    texts = ["Rates ROSE 3% in São Paulo, rates fell.", "", "!!!", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [np.array(r.embedding) for r in retrieval.embed_hashed(df).collect()]
    for t, g in zip(texts, got):
        assert g.shape == (256,)
        assert np.array_equal(g, reference_vector(t or ""))


def test_top_k_ties_and_zero_vectors(spark):
    index = spark.createDataFrame(
        [("p", "p", i, "t", [float(x) for x in v])
         for i, v in enumerate([(1, 0), (1, 1), (0, 1), (0, 0), (-1, 0)])],
        "path string, origin string, chunk_no int, text string, embedding array<float>")
    q = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0])],
                              "question_id bigint, embedding array<float>")
    hits = retrieval.cosine_top_k(q, index, 3).orderBy("question_id", "rank").collect()
    assert [(h.chunk_no, round(h.score, 6)) for h in hits if h.question_id == 1] == [
        (0, 1.0), (1, 0.707107), (2, 0.0)]
    assert [h.chunk_no for h in hits if h.question_id == 2] == [0, 1, 2]


def test_top_k_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(7)
    chunks = [(f"d{i % 5}", f"o{i % 5}", i, "t", [float(x) for x in rng.integers(0, 3, 8)])
              for i in range(60)]
    qs = [(i, [float(x) for x in rng.integers(0, 3, 8)]) for i in range(25)]
    index = spark.createDataFrame(chunks, "path string, origin string, chunk_no int, text string, "
                                          "embedding array<float>")
    q = spark.createDataFrame(qs, "question_id bigint, embedding array<float>")
    got = retrieval.cosine_top_k(q, index, 3, block_rows=7).collect()
    got = sorted((h.question_id, h.rank, h.path, h.chunk_no) for h in got)
    want = []
    for qid, qv in qs:
        qv = np.array(qv)
        scored = []
        for path, _, no, _, cv in chunks:
            cv = np.array(cv)
            s = qv @ cv / (np.linalg.norm(qv) * np.linalg.norm(cv) + 1e-9)
            scored.append((-s, path, no))
        for rank, (_, path, no) in enumerate(sorted(scored)[:3], 1):
            want.append((qid, rank, path, no))
    assert got == sorted(want)


def test_equal_questions_are_scored_once_and_all_answered(spark, monkeypatch):
    compared = []
    replace_table = retrieval.sinks.replace_table
    monkeypatch.setattr(retrieval.sinks, "replace_table", lambda df, name: compared.append((name, replace_table(df, name))) or compared[-1][1])
    index = spark.createDataFrame([("p", "p", i, [1.0, float(i // 50)]) for i in range(100)],
                                  "path string, origin string, chunk_no int, embedding array<float>")
    q = spark.createDataFrame([(i, [1.0, float(i % 2)]) for i in range(40)], "question_id bigint, embedding array<float>")
    found = {}
    for hit in retrieval.cosine_top_k(q, index, 2).orderBy("question_id", "rank").collect():
        found.setdefault(hit.question_id, []).append(hit.chunk_no)
    assert found == {i: [50, 51] if i % 2 else [0, 1] for i in range(40)}
    assert {name: table.count() for name, table in compared} == {"questions": 40, "asked": 2, "chunks": 4}


def test_scores_of_fractions_and_large_counts_keep_double_precision(spark):
    index = spark.createDataFrame([("p", "p", 0, [16777216.0, 1.0]), ("p", "p", 1, [0.1, 0.7])],
                                  "path string, origin string, chunk_no int, embedding array<float>")
    q = spark.createDataFrame([(1, [1.0, 1.0]), (2, [0.3, 0.2])], "question_id bigint, embedding array<float>")
    vectors = {0: np.array([16777216.0, 1.0]), 1: np.float32([0.1, 0.7]).astype(float)}
    asked = {1: np.array([1.0, 1.0]), 2: np.float32([0.3, 0.2]).astype(float)}
    for hit in retrieval.cosine_top_k(q, index, 2).collect():
        a, b = asked[hit.question_id], vectors[hit.chunk_no]
        assert abs(hit.score - a @ b / (np.linalg.norm(a) * np.linalg.norm(b) + 1e-9)) < 1e-15


def test_chunks_are_spread_over_tasks(spark, monkeypatch):
    def group_size(k):
        return lambda rows: rows[rows["asked"].notna()][["asked"]].assign(path="p", origin="o", chunk_no=0, score=float(len(rows)))

    monkeypatch.setattr(retrieval, "_score_block", group_size)
    index = spark.range(20000).selectExpr("'p' AS path", "'p' AS origin", "int(id) AS chunk_no", "array(float(id), float(1)) AS embedding")
    q = spark.createDataFrame([(1, [1.0, 0.0])], "question_id bigint, embedding array<float>")
    sizes = [hit.score for hit in retrieval.cosine_top_k(q, index, 20).collect()]
    assert len(sizes) == 2 and sum(sizes) == 20002 and max(sizes) < 12000


def test_best_chunks_by_groups_equal_a_full_sort():
    rng = np.random.default_rng(3)
    for scale in (1.0, 1e-6):  # the added 1e-9 matters to very short vectors
        q, c = (scale * rng.integers(0, 3, (n, 4)).astype(float) for n in (30, 1000))
        q_norm, c_norm = (np.linalg.norm(x, axis=1) for x in (q, c))
        cols, scores = retrieval._best(q @ c.T, q_norm, c_norm, 3)
        full = (q @ c.T) / (np.outer(q_norm, c_norm) + 1e-9)
        want = np.argsort(-full, axis=1, kind="stable")[:, :3]
        assert np.array_equal(cols, want) and np.array_equal(scores, np.take_along_axis(full, want, 1))


def test_assemble_context(spark):
    hits = spark.createDataFrame([(1, 1, "a", "x.md", 0), (1, 2, "b", "y.md", 0),
                                  (1, 3, "a", "x.md", 1)],
                                 "question_id bigint, rank int, path string, origin string, "
                                 "chunk_no int")
    chunks = spark.createDataFrame([("a", 0, "one"), ("b", 0, "two"), ("a", 1, "three")],
                                   "path string, chunk_no int, text string")
    row = retrieval.assemble_context(hits, chunks).first()
    assert row.context == "[x.md] one\n\n---\n[y.md] two\n\n---\n[x.md] three"
    assert row.origins == ["x.md", "y.md", "x.md"] and row.distinct_origins == ["x.md", "y.md"]


def test_scan_picks_newest_markdown(spark, tmp_path):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    docs = spark.createDataFrame([
        (1, "kb/a.md", t, "old"), (2, "kb/a.md", t.replace(day=2), "new"),
        (3, "kb/b.MD", t, "skip"), (4, "kb/c.md.bak", t, "skip"), (5, "kb/d.md", t, None)],
        "doc_id bigint, path string, modified_at timestamp, text string")
    docs.write.parquet(str(tmp_path / "kb_docs.parquet"))
    got = sorted(tuple(r) for r in knowledge_jobs.scan_knowledge_files(spark, str(tmp_path))
                 .collect())
    assert got == [("kb/a.md", "a.md", 2, "new"), ("kb/d.md", "d.md", 5, "")]


def repeated_questions(spark, folder, monkeypatch):
    """A small knowledge base asked two questions 30 times each; returns the folder and the tables of compared vectors."""
    import datetime as dt
    spark.createDataFrame([(1, "kb/a.md", dt.datetime(2024, 1, 1), "peg rate"), (2, "kb/b.md", dt.datetime(2024, 1, 1), "float band")],
                          "doc_id bigint, path string, modified_at timestamp, text string").write.parquet(f"{folder}/kb_docs.parquet")
    # Questions made up for the test.
    spark.createDataFrame([(i, ["what is a peg?", "a float?"][i % 2]) for i in range(60)],
                          "question_id bigint, text string").write.parquet(f"{folder}/kb_questions.parquet")
    compared, replace_table = {}, retrieval.sinks.replace_table
    monkeypatch.setattr(retrieval.sinks, "replace_table", lambda df, name: compared.setdefault(name, replace_table(df, name)))
    return str(folder), compared


def test_contexts_of_repeated_questions_are_searched_once(spark, tmp_path, monkeypatch):
    folder, compared = repeated_questions(spark, tmp_path, monkeypatch)
    found = {r.question_id: r.context for r in knowledge_jobs.assemble_context(spark, folder).collect()}
    texts = "[a.md] peg rate", "[b.md] float band"
    assert found == {i: retrieval.CONTEXT_SEPARATOR.join(texts[::-1] if i % 2 else texts) for i in range(60)}
    assert compared["asked"].count() == 2


def test_chunk_reference_counts_repeated_questions_searched_once(spark, tmp_path, monkeypatch):
    folder, compared = repeated_questions(spark, tmp_path, monkeypatch)
    found = {r.path: (r.n_hits, r.n_first) for r in knowledge_jobs.knowledge_chunk_reference(spark, folder).collect()}
    assert found == {"kb/a.md": (60, 30), "kb/b.md": (60, 30)}
    assert compared["asked"].count() == 2


def test_route_quality_on_held_out_questions(spark, sf001):
    routes = knowledge_jobs.route_questions(spark, sf001)
    q = spark.read.parquet(f"{sf001}/kb_questions.parquet")
    held = q.filter(F.col("route").isNotNull() & (F.pmod("question_id", F.lit(5)) == 0))
    acc = (routes.join(held.select("question_id", F.col("route").alias("label")), "question_id")
           .agg(F.avg((F.col("route") == F.col("label")).cast("double"))).first()[0])
    assert acc >= 0.9
    assert routes.count() == q.count()
    assert routes.filter(~F.col("route").isin("numeric", "conceptual", "hybrid")).isEmpty()


def test_same_normalized_text_same_route(spark, sf001):
    routes = knowledge_jobs.route_questions(spark, sf001)
    from fxlake.operators.routing import normalized_text
    q = spark.read.parquet(f"{sf001}/kb_questions.parquet")
    per_text = (routes.join(q.select("question_id", normalized_text(F.col("text")).alias("n")),
                            "question_id")
                .groupBy("n").agg(F.count_distinct("route").alias("k")))
    assert per_text.filter("k > 1").isEmpty()


