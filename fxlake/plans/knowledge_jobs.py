"""Jobs over the knowledge base and the users' questions: files, chunks, index, retrieval.

Every job takes ``(spark, data_dir)`` and reads ``kb_docs`` and, for retrieval and
routing, ``kb_questions`` of ``data_dir``. Answers also need the landed daily rates.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.config import CHUNK_TARGET_CHARS, RETRIEVAL_K
from fxlake.operators import answers, retrieval, routing
from fxlake.operators.quality import require_rows
from fxlake.plans import refresh
from fxlake.session import new_work_dir
from fxlake.sources import folders, sinks, tables, text_files

# Chunks put beside the numbers of a hybrid answer, or that make up a conceptual one.
ANSWER_CHUNKS = 2


def scan_knowledge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every Markdown file, with its file name as origin."""
    files = retrieval.current_markdown_files(tables.kb_docs(spark, data_dir))
    return require_rows(files, "knowledge base (no Markdown file found)")


def chunk_documents(spark: SparkSession, data_dir: str,
                    target: int = CHUNK_TARGET_CHARS) -> DataFrame:
    """Paragraph-packed chunks of every current Markdown file."""
    return retrieval.chunk_documents(
        retrieval.current_markdown_files(tables.kb_docs(spark, data_dir)), target)


def build_hashed_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the index of every chunk with its hashed token-count vector, so that searches needn't embed again."""
    return sinks.write_vector_index(retrieval.embed_hashed(chunk_documents(spark, data_dir)),
                                    os.path.join(root or new_work_dir(spark, "hashed-index"), "index"))


def _markdown_chunks(spark: SparkSession, folder: str) -> DataFrame:
    files = text_files.text_files(spark, folder, ".md").withColumn("origin", F.substring_index("path", "/", -1))
    return retrieval.chunk_documents(files)


def index_knowledge_folder(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the index of all Markdown files of a folder and its subfolders, as :func:`build_hashed_index` does from the landed table.

    If no file gives a chunk, the run stops and the stored index stays.
    """
    root = root or new_work_dir(spark, "hashed-index")
    chunks = sinks.write_table(_markdown_chunks(spark, folder), os.path.join(new_work_dir(spark, "chunks"), "chunks"))
    require_rows(chunks, f"knowledge folder {folder} (no Markdown file gives a chunk)")
    return sinks.write_vector_index(retrieval.embed_hashed(chunks), os.path.join(root, "index"))


def sync_knowledge_index(spark: SparkSession, chunks: DataFrame, root: str,
                         embed: Callable[[DataFrame], DataFrame] = retrieval.embed_hashed) -> DataFrame:
    """Bring the index stored under ``root`` up to date with ``chunks`` and return what was done for each place.

    ``embed`` adds ``embedding`` to rows with ``text``. It sees every text that the index lacks once, and no other; its vectors are
    stored before they are used, so that nothing asks for them again. Without a stored index, all texts are embedded. Without
    chunks the run stops and the stored index stays. For the actions see :func:`fxlake.operators.retrieval.index_changes`.
    """
    work, path = new_work_dir(spark, "index-sync"), os.path.join(root, "index")
    folders.restore(spark, path)
    exists = sinks.table_exists(spark, path)
    stored = sinks.stored_table(spark, path, schemas.VECTOR_INDEX) if exists else spark.createDataFrame([], schemas.VECTOR_INDEX)
    chunks = require_rows(sinks.write_table(chunks, os.path.join(work, "chunks")), "list of knowledge chunks")
    changes = sinks.write_table(retrieval.index_changes(stored, chunks), os.path.join(work, "changes"))
    digest = F.sha2("text", 256).alias("digest")
    lacking = (chunks.select(digest, "text").join(changes.filter("action = 'embedded'").select("digest").distinct(), "digest", "left_semi")
               .groupBy("digest").agg(F.any_value("text").alias("text")))
    new = sinks.write_table(embed(lacking).select("digest", "embedding"), os.path.join(work, "vectors"))
    vectors = retrieval.known_vectors(stored).unionByName(new)
    index = chunks.withColumn("digest", digest).join(vectors, "digest").select(*schemas.VECTOR_INDEX.names)
    sinks.write_vector_index(index, path)
    return changes.select("path", "chunk_no", "action")


def embedded_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = retrieval.non_blank_questions(tables.kb_questions(spark, data_dir))
    return retrieval.embed_hashed(questions.select("question_id", "text"))


def retrieve_chunks(spark: SparkSession, data_dir: str, k: int = RETRIEVAL_K) -> DataFrame:
    """The k most similar chunks of every non-blank question."""
    return retrieval.cosine_top_k(embedded_questions(spark, data_dir),
                                  build_hashed_index(spark, data_dir), k)


def assemble_context(spark: SparkSession, data_dir: str,
                     separator: str = retrieval.CONTEXT_SEPARATOR) -> DataFrame:
    """Context text and source lists handed to the answer writer, per question."""
    index = build_hashed_index(spark, data_dir)
    hits = retrieval.cosine_top_k(embedded_questions(spark, data_dir), index)
    return retrieval.assemble_context(hits, index, separator)


def route_questions(spark: SparkSession, data_dir: str, holdout_mod: int = 5) -> DataFrame:
    """A route for every question, from a classifier fitted on the labelled questions.

    Labelled questions whose id is a multiple of ``holdout_mod`` are held out of
    training so the route quality can be measured on them.
    """
    questions = tables.kb_questions(spark, data_dir)
    train = questions.filter(F.col("route").isin(*routing.ROUTES)
                             & (F.pmod(F.col("question_id"), F.lit(holdout_mod)) != 0))
    model = routing.fit_router(train)
    return routing.route(model, questions)


def knowledge_chunk_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chunk with its digest, index entries and hits, to compare two builds of the knowledge base row by row."""
    index = build_hashed_index(spark, data_dir)
    return retrieval.chunk_reference(index, retrieval.cosine_top_k(embedded_questions(spark, data_dir), index))


def _word_index(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored index of word-vector embeddings and the model that made it."""
    chunks = sinks.write_table(chunk_documents(spark, data_dir), os.path.join(root, "chunks"))
    vectors = tables.read_table(spark, data_dir, "kb_word_vectors")
    words = sinks.write_table(retrieval.weighted_words(vectors, chunks), os.path.join(root, "words"))
    index = retrieval.embed_words(chunks, words, ["path", "chunk_no"])
    return sinks.write_vector_index(index.select("path", "origin", "chunk_no", "text", "embedding"),
                                    os.path.join(root, "index")), words


def build_knowledge_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Embed every chunk by the meaning of its words and store the vector index under ``root``."""
    return _word_index(spark, data_dir, root or new_work_dir(spark, "knowledge-index"))[0]


def _sql_answers(spark: SparkSession, data_dir: str, questions: DataFrame) -> DataFrame:
    served = refresh.write_facts_and_marts(spark, data_dir, new_work_dir(spark, "served"))
    for name, table in served.items():
        table.createOrReplaceTempView(name)
    return answers.answer_with_sql(questions, tables.read_table(spark, data_dir, "kb_sql_forms"))


def text_to_sql_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result rows of every numeric question's SQL over the served tables."""
    numeric = route_questions(spark, data_dir).filter("route = 'numeric'").select("question_id").distinct()
    return _sql_answers(spark, data_dir, tables.kb_questions(spark, data_dir).join(numeric, "question_id", "left_semi"))


def _worded_numbers(spark: SparkSession, data_dir: str, questions: DataFrame, root: str) -> DataFrame:
    """The sentence on the numbers of each question. Result rows are made and summed up once for all questions of equal text."""
    asked = questions.select("question_id", routing.normalized_text(F.col("text")).alias("text"))
    texts = sinks.write_table(asked.select("text").distinct().withColumn("text_id", F.monotonically_increasing_id()), os.path.join(root, "texts"))
    sums = answers.sum_up(_sql_answers(spark, data_dir, texts.select(F.col("text_id").alias("question_id"), "text")))
    return answers.word_sums(asked.join(texts, "text").join(sums.withColumnRenamed("question_id", "text_id"), "text_id"))


def answer_questions(spark: SparkSession, data_dir: str, k: int = ANSWER_CHUNKS) -> DataFrame:
    """A worded answer to every question: from the served tables, the knowledge base or both, as it was routed."""
    root = new_work_dir(spark, "answers")
    routed = sinks.write_table(route_questions(spark, data_dir), os.path.join(root, "routes"))
    questions = tables.kb_questions(spark, data_dir)
    of_route = lambda *routes: questions.join(routed.filter(F.col("route").isin(*routes)), "question_id", "left_semi")
    numbers = _worded_numbers(spark, data_dir, of_route("numeric", "hybrid"), root)
    index, words = _word_index(spark, data_dir, root)
    asked = retrieval.non_blank_questions(of_route("conceptual", "hybrid")).select("question_id", "text")
    hits = retrieval.cosine_top_k(retrieval.embed_words(asked, words, ["question_id"]), index, k)
    return answers.word_answers(routed, numbers, retrieval.assemble_context(hits, index))
