"""Indexing a folder of Markdown files, and keeping the index up to date with as few embeddings as possible."""

import os

import pytest
from pyspark.sql import functions as F

from fxlake.operators import retrieval
from fxlake.operators.quality import EmptyTableError
from fxlake.plans import knowledge_jobs
from fxlake.schemas import VECTOR_INDEX
from fxlake.sources import sinks


def index_rows(spark, root):
    return sorted(map(tuple, spark.read.schema(VECTOR_INDEX).parquet(os.path.join(root, "index")).collect()))


def test_folder_gives_all_markdown_files(spark, tmp_path):
    files = {"a b.md": "one\r\n\r\ntwo", "_draft.md": "under", "sub/_notes/é.md": "accent é", ".hidden.md": "dot", "empty.md": "",
             "no.MD": "x", "no.txt": "x", "no.md.bak": "x"}
    folder, root = tmp_path / "in", str(tmp_path / "lake")
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    index = knowledge_jobs.index_knowledge_folder(spark, str(folder), root)
    assert {(r.path, r.origin, r.chunk_no, r.text) for r in index.collect()} == {
        ("a b.md", "a b.md", 0, "one\n\ntwo"), ("_draft.md", "_draft.md", 0, "under"), ("sub/_notes/é.md", "é.md", 0, "accent é"),
        (".hidden.md", ".hidden.md", 0, "dot")}
    before = index_rows(spark, root)
    (tmp_path / "none").mkdir()
    with pytest.raises(EmptyTableError):
        knowledge_jobs.index_knowledge_folder(spark, str(tmp_path / "none"), root)
    assert index_rows(spark, root) == before


def test_sync_embeds_only_new_texts(spark, tmp_path):
    root, asked = str(tmp_path), spark.sparkContext.accumulator(0)
    chunks = lambda *rows: spark.createDataFrame([(p, p, n, t) for p, n, t in rows], "path string, origin string, chunk_no int, text string")

    def embed(texts):
        def count(batches):
            for batch in batches:
                asked.add(len(batch))
                yield batch
        return retrieval.embed_hashed(texts.mapInPandas(count, texts.schema))

    def sync(*rows):
        before = asked.value
        done = {(r.path, r.chunk_no): r.action for r in knowledge_jobs.sync_knowledge_index(spark, chunks(*rows), root, embed).collect()}
        assert index_rows(spark, root) == sorted(map(tuple, retrieval.embed_hashed(chunks(*rows)).collect()))
        return done, asked.value - before

    assert sync(("a", 0, "x"), ("a", 1, "y"), ("b", 0, "x")) == ({("a", 0): "embedded", ("a", 1): "embedded", ("b", 0): "embedded"}, 2)
    edited = (("a", 0, "x"), ("a", 1, "x"), ("c", 0, "X"), ("c", 1, "X"), ("d", 0, "y"))
    assert sync(*edited) == ({("a", 0): "unchanged", ("a", 1): "reused", ("b", 0): "removed", ("c", 0): "embedded",
                              ("c", 1): "embedded", ("d", 0): "reused"}, 1)
    assert sync(*edited) == ({(path, n): "unchanged" for path, n, _ in edited}, 0)


def test_index_with_unequal_vectors_keeps_the_old_one(spark, tmp_path):
    index = retrieval.embed_hashed(spark.createDataFrame([("a", "a", 0, "x"), ("b", "b", 0, "y")], "path string, origin string, chunk_no int, text string"))
    sinks.write_vector_index(index, str(tmp_path / "index"))
    before = index_rows(spark, str(tmp_path))
    with pytest.raises(ValueError, match="255 to 256"):
        sinks.write_vector_index(index.withColumn("embedding", F.expr("if(path = 'a', slice(embedding, 1, 255), embedding)")), str(tmp_path / "index"))
    assert index_rows(spark, str(tmp_path)) == before
