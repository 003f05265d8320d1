"""Reference SQL (DuckDB dialect) for the poll and dimension jobs, used as an independent check.

Poll bodies are read with DuckDB's JSON functions instead of a declared schema, and
the dimension replay is a recursive walk over each currency's daily quotes instead of
an array fold.
"""

from fxlake.plans.history_reference_sql import FACTS_CTE

ENTRIES_CTE = r"""
ok AS (
  SELECT * FROM fx_payloads
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.rates') = 'OBJECT'
),
keyed AS (
  SELECT payload_id, base, fetched_at, body, k FROM ok, unnest(json_keys(body, '$.rates')) t(k)
),
entries AS (
  SELECT payload_id, base, k AS currency,
    TRY_CAST(json_extract(body, '$.rates."' || k || '"') AS DOUBLE) AS rate, fetched_at,
    strftime(CAST(timezone('UTC', fetched_at) AS DATE), '%Y-%m-%d') AS date
  FROM keyed
  WHERE k <> base AND k IN (SELECT currency FROM fx_labels)
    AND json_type(body, '$.rates."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
"""

SNAPSHOT_COUNT_BY_BASE_SQL = "WITH " + ENTRIES_CTE + """
SELECT base, count(*) AS n_rows FROM entries GROUP BY base"""

QUARANTINE_BAD_PAYLOADS_SQL = "WITH " + ENTRIES_CTE + r"""
SELECT payload_id, base, fetched_at, http_status,
  CASE WHEN http_status <> 200 THEN 'http_error'
       WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty_body'
       WHEN NOT json_valid(body) THEN 'invalid_json'
       WHEN json_type(body, '$.rates') IS DISTINCT FROM 'OBJECT' THEN 'no_rates'
       ELSE 'no_target_rates' END AS reason
FROM fx_payloads
WHERE payload_id NOT IN (SELECT payload_id FROM entries)"""

DUPLICATE_PAYLOAD_LANDINGS_SQL = """
SELECT run_id, base, fetched_at, count(*) AS n_copies, min(payload_id) AS first_payload_id,
  max(landed_at) AS last_landed_at
FROM fx_payloads GROUP BY run_id, base, fetched_at, body HAVING count(*) >= 2"""

LATEST_USD_CTE = ENTRIES_CTE + """,
usd AS (SELECT * FROM entries WHERE base = 'USD' AND rate > 0 AND NOT isinf(rate)),
latest_usd AS (
  SELECT currency, rate, 'USD' AS base, CAST(timezone('UTC', fetched_at) AS DATE) AS date
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY currency
                                     ORDER BY fetched_at DESC, rate DESC, payload_id) AS rn
        FROM usd)
  WHERE rn = 1
)
"""

LATEST_USD_SNAPSHOT_SQL = "WITH " + LATEST_USD_CTE + """
SELECT currency, rate, base, date FROM latest_usd"""

DIMENSION_CTE = LATEST_USD_CTE + """,
daily AS (
  SELECT currency, day, rate, date FROM (
    SELECT currency, CAST(timezone('UTC', fetched_at) AS DATE) AS day, rate,
      CAST(timezone('UTC', fetched_at) AS DATE) AS date,
      ROW_NUMBER() OVER (PARTITION BY currency, CAST(timezone('UTC', fetched_at) AS DATE)
                         ORDER BY fetched_at DESC, rate DESC, payload_id) AS rn
    FROM usd)
  WHERE rn = 1
),
seq AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY currency ORDER BY day) AS n FROM daily
  WHERE currency IN (SELECT currency FROM daily WHERE day = (SELECT min(day) FROM daily))
),
walk AS (
  WITH RECURSIVE w(currency, n, cur, is_new, rate, date, day) AS (
    SELECT currency, n, rate, true, rate, date, day FROM seq WHERE n = 1
    UNION ALL
    SELECT s.currency, s.n,
      CASE WHEN abs((s.rate - w.cur) / w.cur * 100) > 2.0 THEN s.rate ELSE w.cur END,
      abs((s.rate - w.cur) / w.cur * 100) > 2.0, s.rate, s.date, s.day
    FROM w JOIN seq s ON s.currency = w.currency AND s.n = w.n + 1
  )
  SELECT * FROM w
),
versions AS (
  SELECT currency, rate, 'USD' AS base, date, day AS valid_from,
    coalesce(LEAD(day) OVER (PARTITION BY currency ORDER BY day), DATE '9999-12-31') AS valid_to,
    LEAD(day) OVER (PARTITION BY currency ORDER BY day) IS NULL AS is_current
  FROM walk WHERE is_new
)
"""

REPLAY_RATE_DIMENSION_SQL = "WITH " + DIMENSION_CTE + """
SELECT currency, rate, base, date, valid_from, valid_to, is_current FROM versions"""

DIMENSION_LISTING_SQL = "WITH " + DIMENSION_CTE + """
SELECT currency, round(rate, 4) AS rate, date, valid_from, valid_to, is_current
FROM versions ORDER BY currency, valid_from"""

DIMENSION_AS_OF_SQL = "WITH " + DIMENSION_CTE + """
SELECT v.currency, CAST(d.day AS DATE) AS day, v.rate, v.valid_from
FROM versions v
JOIN range(DATE '2024-01-02', DATE '2024-06-29', INTERVAL 1 DAY) d(day)
  ON CAST(d.day AS DATE) >= v.valid_from AND CAST(d.day AS DATE) < v.valid_to"""

SNAPSHOT_VS_HISTORY_GAP_SQL = "WITH " + FACTS_CTE + "," + LATEST_USD_CTE + """,
last_fact AS (
  SELECT currency, rate, date FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY currency ORDER BY date DESC) AS rn FROM facts)
  WHERE rn = 1
)
SELECT s.currency, s.rate AS snapshot_rate, s.date AS snapshot_date, f.rate AS fact_rate,
  f.date AS fact_date, round((s.rate - f.rate) / f.rate * 100, 4) AS gap_pct
FROM latest_usd s JOIN last_fact f ON f.currency = s.currency"""

CROSS_BASE_CHECK_SQL = "WITH " + DIMENSION_CTE + """,
compared AS (
  SELECT e.base, c.day, e.currency, (e.rate - c.rate / b.rate) / (c.rate / b.rate) * 100 AS gap
  FROM entries e
  JOIN daily c ON c.currency = e.currency AND c.day = CAST(timezone('UTC', e.fetched_at) AS DATE)
  JOIN daily b ON b.currency = e.base AND b.day = c.day
  WHERE e.base <> 'USD'
),
ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY base, day ORDER BY abs(gap) DESC, currency) AS rn FROM compared
)
SELECT base, day, count(*) AS n_quotes, count(*) FILTER (abs(gap) > 1) AS n_off,
  max(currency) FILTER (rn = 1) AS worst_currency, max(gap) FILTER (rn = 1) AS worst_gap_pct
FROM ordered GROUP BY base, day"""

DAILY_QUOTE_BARS_SQL = "WITH " + ENTRIES_CTE + """,
quotes AS (
  SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS day FROM entries
  WHERE rate > 0 AND isfinite(rate)
    AND payload_id IN (SELECT min(payload_id) FROM fx_payloads GROUP BY run_id, base, fetched_at, body)
)
SELECT base, currency, day, count(*) AS n_quotes, list(rate ORDER BY fetched_at, payload_id)[1] AS open_rate, max(rate) AS high_rate,
  min(rate) AS low_rate, list(rate ORDER BY fetched_at, payload_id)[-1] AS close_rate
FROM quotes GROUP BY base, currency, day"""
