"""Knowledge-base retrieval: current files, paragraph chunks, hashed vectors, exact top-k.

Chunking and embedding are native expressions evaluated per row, so they scale with
the number of files and need no shuffle. Exact cosine top-k is inherently a
questions x chunks computation; it runs as a blocked matrix product: both sides are
cut into blocks of bounded size, every (question block, chunk block) pair is scored
with numpy matrix products in a grouped pandas function, and only the k best
chunks per question and block leave the task before the final per-question top-k.
Equal questions are scored once, and of equal chunks only the first k can be found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
)

from fxlake.config import CHUNK_TARGET_CHARS, HASHED_DIMENSIONS, RETRIEVAL_K
from fxlake.sources import sinks

# Paragraph break: a line feed, any run of Unicode white space, a line feed.
PARAGRAPH_BREAK = r"(?U)\n\s*\n"
# Leading or trailing Unicode white space.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# A token: a maximal run of Unicode letters and decimal digits.
TOKEN = r"[\p{L}\p{Nd}]+"
CONTEXT_SEPARATOR = "\n\n---\n"
CONTEXT_SEPARATOR_WITH_NUMBERS = "\n"
_CACHED_TOKENS = 100_000
# Scores held at once while two blocks are compared, and how many of them are judged by the highest one.
_SCORES, _JUDGED_TOGETHER = 1 << 21, 64


def current_markdown_files(docs: DataFrame) -> DataFrame:
    """The newest version of every path ending exactly in ``.md``, with its base name as origin.

    Newest means the latest ``modified_at``, then the highest ``doc_id``. NULL text
    becomes the empty string.
    """
    md = docs.filter(F.col("path").endswith(".md"))
    newest = md.groupBy("path").agg(
        F.max_by(F.struct("doc_id", "text"), F.struct("modified_at", "doc_id")).alias("v"))
    return newest.select("path", F.substring_index("path", "/", -1).alias("origin"),
                         F.col("v.doc_id").alias("doc_id"),
                         F.coalesce(F.col("v.text"), F.lit("")).alias("text"))


def strip_unicode(col: Column) -> Column:
    return F.regexp_replace(col, EDGE_SPACE, "")


def paragraphs(text: Column) -> Column:
    """Stripped, non-empty paragraphs of ``text`` in order."""
    pieces = F.split(text, PARAGRAPH_BREAK)
    return F.filter(F.transform(pieces, strip_unicode), lambda p: F.length(p) > 0)


def pack_paragraphs(paras: Column, target: int = CHUNK_TARGET_CHARS) -> Column:
    """Greedy in-order packing of paragraphs into chunks of about ``target`` characters.

    A paragraph joins the buffer while ``len(buffer) + len(paragraph) < target``
    (joining adds two line feeds, counted from then on); otherwise the buffer is
    emitted and the paragraph starts a new one. A paragraph is never cut. The first
    buffer starts empty, so its leading separator counts and is stripped on output.
    """
    empty = F.array().cast("array<string>")
    start = F.struct(empty.alias("done"), F.lit("").alias("buf"))

    def step(acc, p):
        fits = F.length(acc["buf"]) + F.length(p) < target
        joined = F.struct(acc["done"].alias("done"),
                          F.concat(acc["buf"], F.lit("\n\n"), p).alias("buf"))
        flushed = F.struct(
            F.when(acc["buf"] != "", F.array_append(acc["done"], acc["buf"]))
            .otherwise(acc["done"]).alias("done"),
            p.alias("buf"))
        return F.when(fits, joined).otherwise(flushed)

    def finish(acc):
        done = F.when(acc["buf"] != "", F.array_append(acc["done"], acc["buf"])) \
            .otherwise(acc["done"])
        return F.transform(done, strip_unicode)

    return F.aggregate(paras, start, step, finish)


def chunk_documents(files: DataFrame, target: int = CHUNK_TARGET_CHARS) -> DataFrame:
    """One row per chunk: path, origin, chunk_no (0, 1, ... in order) and text."""
    chunks = pack_paragraphs(paragraphs(F.col("text")), target)
    return files.select("path", "origin", F.posexplode(chunks).alias("chunk_no", "text")) \
        .withColumn("chunk_no", F.col("chunk_no").cast("int"))


def _hashed_counts(texts: pa.Array, dims: int, bucket_of: dict[str, int]) -> np.ndarray:
    """One row of token counts for each text; ``bucket_of`` remembers the buckets of tokens already met."""
    import hashlib

    import regex

    token = regex.compile(TOKEN)
    counts = np.zeros((len(texts), dims), dtype=np.float32)
    for row, text in zip(counts, texts):
        for found in token.finditer((text.as_py() or "").lower()):
            t = found[0]
            b = bucket_of.get(t)
            if b is None:
                b = bucket_of[t] = int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % dims
            row[b] += 1
    return counts


def hashed_vector(text: Column, dims: int = HASHED_DIMENSIONS) -> Column:
    """Token counts hashed into ``dims`` buckets, as ``array<float>``.

    Tokens are maximal runs of letters and digits in the lower-cased text. A token's
    bucket is the number written by the first 8 hex digits of its MD5 digest, modulo
    ``dims``. Text without tokens gives a zero vector. Runs as an Arrow-batched
    function with a bounded digest cache: a native expression would need one
    interpreted lambda per (bucket, token) pair.
    """
    @F.arrow_udf(ArrayType(FloatType()))
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bucket_of: dict[str, int] = {}
        for texts in batches:
            if len(bucket_of) > _CACHED_TOKENS:
                bucket_of.clear()
            found = _hashed_counts(texts, dims, bucket_of)
            ends = np.arange(0, found.size + 1, dims, dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1)))

    return counts(text)


def embed_hashed(df: DataFrame, text_col: str = "text", dims: int = HASHED_DIMENSIONS) -> DataFrame:
    return df.withColumn("embedding", hashed_vector(F.col(text_col), dims))


def embed_with(df: DataFrame, embed_batch: Callable[[list[str]], np.ndarray],
               text_col: str = "text") -> DataFrame:
    """Embed ``text_col`` with a caller's batch model, one Arrow batch at a time.

    ``embed_batch`` maps a list of texts to a 2-D float array; it runs inside the Python
    workers, so a model is loaded once per worker and called per batch.
    """
    out_schema = StructType(df.schema.fields + [StructField("embedding", ArrayType(FloatType()))])

    def run(batches):
        for pdf in batches:
            vectors = np.asarray(embed_batch(pdf[text_col].fillna("").tolist()), dtype=np.float32)
            yield pdf.assign(embedding=list(vectors))

    return df.mapInPandas(run, out_schema)


def _tokens(texts: DataFrame, keys: list[str]) -> DataFrame:
    return texts.select(*keys, F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TOKEN), F.lit(0))).alias("token"))


def weighted_words(vectors: DataFrame, chunks: DataFrame) -> DataFrame:
    """Word vectors as an embedding model for ``chunks``: token, vector and a weight that is higher for rarer words."""
    used = _tokens(chunks, ["path", "chunk_no"]).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    total = F.lit(chunks.count())
    return (vectors.join(used, "token", "left")
            .select("token", "vector", F.log(1 + total / F.coalesce("n", F.lit(1))).alias("weight")))


def embed_words(texts: DataFrame, words: DataFrame, keys: list[str], dims: int = 64) -> DataFrame:
    """Embed ``text`` as the weighted mean of its words' vectors, scaled to unit length.

    ``keys`` identify a text. Words that the model lacks don't count; a text without known words gets a zero vector.
    Sums are partly formed before the shuffle, so a long text costs no more there than a short one.
    """
    sums = F.array(*[F.sum(F.col("weight") * F.col("vector")[i]) for i in range(dims)])
    known = _tokens(texts, keys).join(words, "token").groupBy(*keys).agg(sums.alias("sums"))
    length = F.sqrt(F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.transform("sums", lambda x: F.coalesce(F.try_divide(x, F.col("length")), F.lit(0.0)).cast("float"))
    return (texts.join(known.withColumn("length", length).select(*keys, unit.alias("embedding")), keys, "left")
            .withColumn("embedding", F.coalesce("embedding", F.array_repeat(F.lit(0.0).cast("float"), dims))))


def known_vectors(index: DataFrame) -> DataFrame:
    """One vector for each distinct text of an index, by the text's digest."""
    return index.groupBy(F.sha2("text", 256).alias("digest")).agg(F.any_value("embedding").alias("embedding"))


def index_changes(stored: DataFrame, chunks: DataFrame) -> DataFrame:
    """What turns the stored index into that of ``chunks``: path, chunk_no, digest of the new text, and the action for each place.

    'unchanged': the place has the same text. 'removed': only the stored index has the place. 'reused': the text is new here, but
    stored somewhere. 'embedded': the text isn't stored at all. Texts are the same only to the character.
    """
    digest, place = F.sha2("text", 256), ["path", "chunk_no"]
    before = stored.select(*place, digest.alias("old"))
    known = stored.select(digest.alias("digest")).distinct().withColumn("known", F.lit(True))
    action = (F.when(F.col("digest").isNull(), "removed").when(F.col("digest") == F.col("old"), "unchanged")
              .when(F.col("known"), "reused").otherwise("embedded"))
    return (chunks.select(*place, digest.alias("digest")).join(before, place, "full").join(known, "digest", "left")
            .select(*place, "digest", action.alias("action")))


def chunk_reference(index: DataFrame, hits: DataFrame) -> DataFrame:
    """Every chunk's size, digest and non-zero index entries, and how often and how well questions find it."""
    found = hits.groupBy("path", "chunk_no").agg(
        F.count(F.lit(1)).alias("n_hits"), F.count_if(F.col("rank") == 1).alias("n_first"), F.max("score").alias("best_score"))
    places = F.transform("embedding", lambda x, i: F.when(x != 0, i))
    return (index.join(found, ["path", "chunk_no"], "left")
            .select("path", "chunk_no", F.length("text").cast("long").alias("n_chars"), F.md5("text").alias("text_md5"),
                    F.array_compact(places).alias("buckets"),
                    F.filter("embedding", lambda x: x != 0).cast("array<int>").alias("counts"),
                    F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits"),
                    F.coalesce("n_first", F.lit(0)).cast("long").alias("n_first"), "best_score"))


def non_blank_questions(questions: DataFrame) -> DataFrame:
    return questions.filter(F.col("text").isNotNull() & ~F.col("text").rlike(r"(?U)^\s*$"))


_HIT_SCHEMA = StructType([
    StructField("asked", LongType()), StructField("path", StringType()),
    StructField("origin", StringType()), StructField("chunk_no", IntegerType()),
    StructField("score", DoubleType()),
])


def _matrix(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows, and their lengths."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows, np.sqrt((rows * rows).sum(1))


def _exact_in_single(q: np.ndarray, q_norm: np.ndarray, c: np.ndarray, c_norm: np.ndarray) -> bool:
    """Whether products in single precision are exact: whole numbers whose sums stay below 2^24."""
    return q_norm.max() * c_norm.max() < 1 << 24 and all(np.array_equal(x, np.rint(x)) for x in (q, c))


def _best(products: np.ndarray, q_norm: np.ndarray, c_norm: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and scores of the ``k`` best chunks of each question, best first; of equal scores the first column's comes first.

    Products over the chunk's length order a question's chunks almost as the scores do, unless vectors are very short. Their columns
    are judged in groups by the highest value, and only what comes near the k-th highest group is scored and sorted.
    """
    rows, n = products.shape
    if min(x[x > 0].min(initial=1) for x in (q_norm, c_norm)) < 0.01:
        near = products / (np.outer(q_norm, c_norm) + 1e-9)
    else:
        near = products * np.divide(1, c_norm, out=np.zeros(n), where=c_norm > 0).astype(products.dtype)
    width = n // _JUDGED_TOGETHER
    least = np.full(rows, -np.inf, near.dtype)
    if width >= k:
        highest = near[:, : width * _JUDGED_TOGETHER].reshape(rows, _JUDGED_TOGETHER, width).max(axis=1)
        least = np.partition(highest, width - k, axis=1)[:, width - k]
        least -= np.abs(least) * 1e-5
    row, col = np.divmod(np.flatnonzero(near >= least[:, None]), n)
    score = products[row, col] / (q_norm[row] * c_norm[col] + 1e-9)
    order = np.lexsort((col, -score, row))
    counts = np.bincount(row, minlength=rows)
    chosen = order[(np.cumsum(counts) - counts)[:, None] + np.arange(k)]
    return col[chosen], score[chosen]


def _score_block(k: int):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        is_q = pdf["asked"].notna().to_numpy()
        qs, cs = pdf[is_q], pdf[~is_q].sort_values(["path", "chunk_no"], kind="stable")
        if qs.empty or cs.empty:
            return pd.DataFrame()
        (q, q_norm), (c, c_norm) = _matrix(qs["vec"]), _matrix(cs["vec"])
        if _exact_in_single(q, q_norm, c, c_norm):  # half the time, same scores
            q, c = q.astype(np.float32), c.astype(np.float32)
        c = np.ascontiguousarray(c.T)
        kk, step = min(k, len(cs)), max(1, _SCORES // len(cs))
        best, cols = np.empty((len(q), kk)), np.empty((len(q), kk), np.int64)
        # Questions with the same words stand together, so that few entries of the vectors matter to each part.
        alike = np.lexsort((q != 0).T)
        for at in range(0, len(q), step):
            part = alike[at : at + step]
            used = np.flatnonzero(q[part].any(axis=0))
            cols[part], best[part] = _best(q[np.ix_(part, used)] @ c[used], q_norm[part], c_norm, kk)
        cols = cols.reshape(-1)
        return pd.DataFrame({
            "asked": np.repeat(qs["asked"].to_numpy().astype(np.int64), kk),
            "path": cs["path"].to_numpy()[cols], "origin": cs["origin"].to_numpy()[cols],
            "chunk_no": cs["chunk_no"].to_numpy().astype(np.int32)[cols],
            "score": best.reshape(-1),
        })
    return score


def _ranked(hits: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), "path", "chunk_no")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def cosine_top_k(questions: DataFrame, index: DataFrame, k: int = RETRIEVAL_K,
                 block_rows: int = 1 << 14) -> DataFrame:
    """Exact top-k chunks per question by ``dot / (norm_q * norm_c + 1e-9)``.

    ``questions`` has ``question_id`` and ``embedding``; ``index`` has ``path``,
    ``origin``, ``chunk_no`` and ``embedding``. Ties go to the lower (path, chunk_no);
    there is no minimum score. Questions with equal vectors are scored once, and of chunks with
    equal vectors only the first ``k`` take part, as no others can be among the hits. What is left of
    each side is hashed into blocks of about ``block_rows`` rows and replicated once per block
    of the other side, so every grouped task holds at most about two blocks.
    """
    questions = sinks.replace_table(questions.select(F.col("question_id").cast("long").alias("question_id"), "embedding"), "questions")
    asked = sinks.replace_table(questions.select("embedding").distinct().withColumn("asked", F.monotonically_increasing_id()), "asked")
    copies = Window.partitionBy("embedding").orderBy("path", "chunk_no")
    chunks = sinks.replace_table(index.select("path", "origin", F.col("chunk_no").cast("int").alias("chunk_no"), "embedding")
                                 .withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k).drop("copy"), "chunks")
    nqb, ncb = (max(1, -(-side.count() // block_rows)) for side in (asked, chunks))
    q_side = asked.select(
        "asked", F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("origin"),
        F.lit(None).cast("int").alias("chunk_no"), F.col("embedding").alias("vec"),
        F.pmod(F.xxhash64("asked"), F.lit(nqb)).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(ncb - 1).cast("long"))).alias("cb"))
    c_side = chunks.select(
        F.lit(None).cast("long").alias("asked"), "path", "origin", "chunk_no", F.col("embedding").alias("vec"),
        F.explode(F.sequence(F.lit(0), F.lit(nqb - 1).cast("long"))).alias("qb"),
        F.pmod(F.xxhash64("path", "chunk_no"), F.lit(ncb)).alias("cb"))
    hits = (q_side.unionByName(c_side).groupBy("qb", "cb")
            .applyInPandas(_score_block(k), _HIT_SCHEMA))
    found = _ranked(hits, "asked", k).drop("rank")
    return (_ranked(questions.join(asked, "embedding").select("question_id", "asked").join(found, "asked"), "question_id", k)
            .select("question_id", "rank", "path", "origin", "chunk_no", "score"))


def assemble_context(hits: DataFrame, chunks: DataFrame,
                     separator: str = CONTEXT_SEPARATOR) -> DataFrame:
    """Per question: ``[origin] text`` of its hits in rank order joined by ``separator``,
    the origins in rank order, and the same without repeats (first occurrence kept)."""
    with_text = hits.join(chunks.select("path", "chunk_no", "text"), ["path", "chunk_no"])
    per_q = with_text.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "origin", "text"))).alias("h"))
    origins = F.transform("h", lambda x: x["origin"])
    context = F.array_join(F.transform("h", lambda x: F.concat(
        F.lit("["), x["origin"], F.lit("] "), x["text"])), separator)
    return per_q.select("question_id", context.alias("context"), origins.alias("origins"),
                        F.array_distinct(origins).alias("distinct_origins"))
