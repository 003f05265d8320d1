"""Reference SQL (DuckDB dialect) for the knowledge-base jobs, used as an independent check.

Chunk packing is a recursive walk over each file's paragraphs instead of an array fold,
and the hashed vectors are computed with DuckDB's own regex, lower-casing and MD5.
"""

SCAN_KNOWLEDGE_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS origin, doc_id, coalesce(text, '') AS text
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY path ORDER BY modified_at DESC, doc_id DESC) AS rn
      FROM kb_docs WHERE ends_with(path, '.md'))
WHERE rn = 1"""

# Unicode white space: ASCII controls, NEL and every separator (NBSP, thin spaces, ...).
_WS = r"[\s\x{0B}\x{85}\p{Z}]"

CHUNKS_CTE = "files AS (" + SCAN_KNOWLEDGE_FILES_SQL + r"""),
split AS (SELECT path, origin, regexp_split_to_array(text, '\n""" + _WS + r"""*\n') AS arr FROM files),
pieces AS (
  SELECT path, i, regexp_replace(arr[i], '^""" + _WS + "+|" + _WS + r"""+$', '', 'g') AS p
  FROM split, range(1, len(arr) + 1) t(i)
),
paras AS (
  SELECT path, p, ROW_NUMBER() OVER (PARTITION BY path ORDER BY i) AS n
  FROM pieces WHERE length(p) > 0
),
walk AS (
  WITH RECURSIVE w(path, n, buf, emitted) AS (
    SELECT path, n, CASE WHEN length(p) < 600 THEN chr(10) || chr(10) || p ELSE p END,
      CAST(NULL AS VARCHAR)
    FROM paras WHERE n = 1
    UNION ALL
    SELECT q.path, q.n,
      CASE WHEN length(w.buf) + length(q.p) < 600 THEN w.buf || chr(10) || chr(10) || q.p
           ELSE q.p END,
      CASE WHEN length(w.buf) + length(q.p) < 600 THEN NULL ELSE w.buf END
    FROM w JOIN paras q ON q.path = w.path AND q.n = w.n + 1
  )
  SELECT * FROM w
),
last_n AS (SELECT path, max(n) AS n FROM paras GROUP BY path),
outs AS (
  SELECT path, n, 0 AS k, emitted AS c FROM walk WHERE emitted IS NOT NULL
  UNION ALL
  SELECT w.path, w.n, 1, w.buf FROM walk w JOIN last_n l ON l.path = w.path AND l.n = w.n
),
chunks AS (
  SELECT o.path, f.origin,
    CAST(ROW_NUMBER() OVER (PARTITION BY o.path ORDER BY o.n, o.k) - 1 AS INTEGER) AS chunk_no,
    regexp_replace(o.c, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g') AS text
  FROM outs o JOIN files f ON f.path = o.path
)
"""

CHUNK_DOCUMENTS_SQL = "WITH " + CHUNKS_CTE + """
SELECT path, origin, chunk_no, text FROM chunks"""

_VECTOR = r"""CAST(list_transform(range(256), lambda i: len(list_filter(
    list_transform(regexp_extract_all(lower({t}), '[\p{{L}}\p{{Nd}}]+'),
                   lambda x: CAST(('0x' || substr(md5(x), 1, 8)) AS BIGINT) % 256),
    lambda b: b = i))) AS FLOAT[])"""

BUILD_HASHED_INDEX_SQL = "WITH " + CHUNKS_CTE + f"""
SELECT path, origin, chunk_no, text, {_VECTOR.format(t="text")} AS embedding FROM chunks"""

HITS_CTE = CHUNKS_CTE + f""",
idx AS (SELECT path, origin, chunk_no, CAST({_VECTOR.format(t="text")} AS DOUBLE[]) AS v
        FROM chunks),
q AS (SELECT question_id, CAST({_VECTOR.format(t="text")} AS DOUBLE[]) AS v
      FROM kb_questions
      WHERE text IS NOT NULL AND NOT regexp_full_match(text, '""" + _WS + """*')),
scored AS (
  SELECT q.question_id, idx.path, idx.origin, idx.chunk_no,
    list_dot_product(q.v, idx.v)
      / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(idx.v, idx.v)) + 1e-9) AS score
  FROM q CROSS JOIN idx
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY score DESC, path, chunk_no) AS rk
  FROM scored
)
"""

RETRIEVE_CHUNKS_SQL = "WITH " + HITS_CTE + """
SELECT question_id, CAST(rk AS INTEGER) AS rank, path, origin, chunk_no, score
FROM ranked WHERE rk <= 3"""

KNOWLEDGE_CHUNK_REFERENCE_SQL = "WITH " + HITS_CTE + """,
hits AS (
  SELECT path, chunk_no, count(*) AS n_hits, count(*) FILTER (rk = 1) AS n_first, max(score) AS best_score
  FROM ranked WHERE rk <= 3 GROUP BY path, chunk_no
)
SELECT c.path, c.chunk_no, length(c.text) AS n_chars, md5(c.text) AS text_md5,
  CAST(list_filter(range(256), lambda b: i.v[b + 1] > 0) AS INTEGER[]) AS buckets,
  CAST(list_filter(i.v, lambda n: n > 0) AS INTEGER[]) AS counts,
  coalesce(n_hits, 0) AS n_hits, coalesce(n_first, 0) AS n_first, best_score
FROM chunks c JOIN idx i USING (path, chunk_no) LEFT JOIN hits USING (path, chunk_no)"""
