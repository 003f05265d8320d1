"""Reference SQL (DuckDB dialect) for the history jobs, used as an independent check.

Each constant computes, over the landed tables registered as views under their own
names (``fx_history_rows``, ``fx_labels``), what the job of the same name returns.
They are written straight from the rules the jobs implement, without sharing code
with them: plain CASE parsing, ROW_NUMBER de-duplication, LAG, built-in CORR and
window STDDEV_SAMP. Means of rounded values are computed exactly on integers.
"""

# Lines classified by the load rules: label match, plain positive rate, ISO date, start.
CLASSIFIED_LINES_CTE = r"""
parsed AS (
  SELECT h.*, l.currency, l.inverted,
    CASE WHEN regexp_full_match(h.rate_text, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(regexp_extract(h.rate_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS DOUBLE)
    END AS num,
    CASE WHEN regexp_full_match(h.obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(h.obs_date AS DATE) END AS obs_day
  FROM fx_history_rows h LEFT JOIN fx_labels l ON h.country = l.label
),
classified AS (
  SELECT *, round(CASE WHEN inverted THEN 1.0 / num ELSE num END, 6) AS rate,
    CASE WHEN currency IS NULL THEN 'unmapped_label'
         WHEN num IS NULL OR isinf(num) OR num <= 0
              OR round(CASE WHEN inverted THEN 1.0 / num ELSE num END, 6) = 0 THEN 'bad_rate'
         WHEN obs_day IS NULL THEN 'bad_date'
         WHEN obs_day < DATE '2015-01-01' THEN 'before_start'
    END AS reason
  FROM parsed
),
valid AS (SELECT * FROM classified WHERE reason IS NULL)
"""

REGIME_CASE = """CASE
      WHEN {d} BETWEEN DATE '2015-01-01' AND DATE '2020-02-29' THEN 'pre_pandemic'
      WHEN {d} BETWEEN DATE '2020-03-01' AND DATE '2021-12-31' THEN 'pandemic'
      WHEN {d} BETWEEN DATE '2022-01-01' AND DATE '9999-12-31' THEN 'post_pandemic'
      ELSE 'undefined' END"""

# Facts (latest landing wins, then the highest rate) and daily changes.
FACTS_CTE = CLASSIFIED_LINES_CTE + """,
ranked AS (
  SELECT currency, obs_day AS date, rate, landed_at,
    ROW_NUMBER() OVER (PARTITION BY currency, obs_day ORDER BY landed_at DESC, rate DESC) AS rn
  FROM valid
),
facts AS (
  SELECT currency, 'USD' AS base, date, rate, """ + REGIME_CASE.format(d="date") + """ AS regime
  FROM ranked WHERE rn = 1
),
lagged AS (
  SELECT currency, date, rate, regime,
    LAG(rate) OVER (PARTITION BY currency ORDER BY date) AS prev_rate
  FROM facts
),
changes AS (
  SELECT currency, date, rate, regime, prev_rate,
    round((rate - prev_rate) / prev_rate * 100, 4) AS change_pct
  FROM lagged WHERE prev_rate IS NOT NULL
),
recent AS (
  SELECT * FROM changes WHERE date >= (SELECT max(date) FROM facts) - 30
)
"""


def _exact_mean(units: str, count: str, out_scale: int) -> str:
    # round-half-away-from-zero of sum/count on integers, then scaled back
    return (f"(sign({units}) * ((2 * abs({units}) + {count}) // (2 * {count})))"
            f"::DOUBLE / {10 ** out_scale}")


_MEAN_CHANGE = _exact_mean("sum(CAST(round(change_pct * 10000) AS HUGEINT))", "count(*)", 4)

DAILY_CHANGE_SQL = "WITH " + FACTS_CTE + """
SELECT currency, date, rate, regime, prev_rate, change_pct FROM changes"""

RECENT_SUMMARY_SQL = "WITH " + FACTS_CTE + f""",
latest AS (
  SELECT currency, rate AS latest_rate,
    ROW_NUMBER() OVER (PARTITION BY currency ORDER BY date DESC) AS rn FROM recent
)
SELECT r.currency, l.latest_rate, {_MEAN_CHANGE} AS mean_change,
  max(change_pct) AS max_change, min(change_pct) AS min_change,
  round(stddev_samp(change_pct), 4) AS volatility, count(*) AS n_days
FROM recent r JOIN latest l ON l.currency = r.currency AND l.rn = 1
GROUP BY r.currency, l.latest_rate"""

CHANGE_RANKING_SQL = f"""
WITH s AS ({RECENT_SUMMARY_SQL})
SELECT currency, latest_rate, mean_change, volatility,
  CAST(RANK() OVER (ORDER BY mean_change) AS INTEGER) AS rank
FROM s"""

THRESHOLD_ALERTS_SQL = "WITH " + FACTS_CTE + """
SELECT date, currency, rate, change_pct, 'FX_ALERT' AS flag
FROM recent WHERE currency = 'BRL' AND change_pct < -3.0"""

_CORR = """CASE WHEN count(*) >= 2 AND max(a.change_pct) > min(a.change_pct)
                 AND max(b.change_pct) > min(b.change_pct)
            THEN round(corr(a.change_pct, b.change_pct), 4) END"""

ANCHOR_CORRELATION_SQL = "WITH " + FACTS_CTE + f"""
SELECT a.currency, {_CORR} AS correlation, count(*) AS n_days
FROM changes a JOIN changes b ON b.date = a.date AND b.currency = 'BRL'
WHERE a.currency <> 'BRL'
GROUP BY a.currency"""

ANCHOR_CORRELATION_BY_REGIME_SQL = "WITH " + FACTS_CTE + f"""
SELECT a.currency, a.regime, {_CORR} AS correlation, count(*) AS n_days
FROM changes a JOIN changes b ON b.date = a.date AND b.currency = 'BRL'
WHERE a.currency <> 'BRL'
GROUP BY a.currency, a.regime"""

CORRELATION_MATRIX_SQL = "WITH " + FACTS_CTE + f"""
SELECT a.currency AS currency_a, b.currency AS currency_b, {_CORR} AS correlation,
  count(*) AS n_days
FROM changes a JOIN changes b ON b.date = a.date AND a.currency < b.currency
GROUP BY a.currency, b.currency"""

REGIME_SUMMARY_SQL = "WITH " + FACTS_CTE + f"""
SELECT currency, regime, {_MEAN_CHANGE} AS mean_change,
  round(stddev_samp(change_pct), 4) AS volatility,
  min(change_pct) AS min_change, max(change_pct) AS max_change, count(*) AS n_days,
  min(date) AS first_date, max(date) AS last_date
FROM changes GROUP BY currency, regime"""

_ROLLING_FRAME = "(PARTITION BY currency ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
_ROLLING_MEAN = _exact_mean(f"sum(CAST(round(change_pct * 10000) AS HUGEINT)) OVER {_ROLLING_FRAME}",
                            f"count(*) OVER {_ROLLING_FRAME}", 4)

ROLLING_STATS_SQL = "WITH " + FACTS_CTE + f"""
SELECT currency, date, regime, rate, change_pct,
  round(stddev_samp(change_pct) OVER {_ROLLING_FRAME}, 4) AS rolling_volatility,
  {_ROLLING_MEAN} AS rolling_mean
FROM changes"""

PEAK_ROLLING_VOLATILITY_SQL = f"""
WITH r AS ({ROLLING_STATS_SQL}),
v AS (SELECT * FROM r WHERE rolling_volatility IS NOT NULL),
p AS (SELECT currency, regime, max(rolling_volatility) AS peak_volatility, count(*) AS n_days
      FROM v GROUP BY currency, regime)
SELECT p.currency, p.regime, p.peak_volatility,
  (SELECT min(v.date) FROM v WHERE v.currency = p.currency AND v.regime = p.regime
     AND v.rolling_volatility = p.peak_volatility) AS peak_date,
  p.n_days
FROM p"""

EXTREME_DAYS_SQL = "WITH " + FACTS_CTE + """,
m AS (SELECT currency, max(change_pct) AS max_change, min(change_pct) AS min_change
      FROM changes GROUP BY currency)
SELECT m.currency,
  (SELECT min(c.date) FROM changes c WHERE c.currency = m.currency AND c.change_pct = m.max_change)
    AS max_date,
  m.max_change,
  (SELECT min(c.date) FROM changes c WHERE c.currency = m.currency AND c.change_pct = m.min_change)
    AS min_date,
  m.min_change
FROM m"""

TOP_DAILY_MOVES_SQL = "WITH " + FACTS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY abs(change_pct) DESC, currency, date) AS INTEGER)
         AS position, currency, date, change_pct, rate
FROM changes
ORDER BY position
LIMIT 10"""

TREND_LABEL_SQL = f"""
WITH s AS ({RECENT_SUMMARY_SQL})
SELECT currency, mean_change,
  CASE WHEN mean_change > 0 THEN 'devalued' WHEN mean_change < 0 THEN 'appreciated'
       ELSE 'stable' END AS trend
FROM s ORDER BY mean_change DESC NULLS LAST, currency"""

VOLATILITY_LEADERBOARD_SQL = f"""
WITH s AS ({RECENT_SUMMARY_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY volatility DESC NULLS LAST, currency) AS INTEGER)
         AS position, currency, volatility, mean_change
FROM s ORDER BY position LIMIT 5"""

SERIES_HISTORY_SQL = f"""
WITH r AS ({ROLLING_STATS_SQL})
SELECT date, rate, rolling_volatility FROM r WHERE currency = 'BRL' ORDER BY date"""

LATEST_QUOTE_SQL = "WITH " + FACTS_CTE + """,
l AS (SELECT currency, date, rate,
        ROW_NUMBER() OVER (PARTITION BY currency ORDER BY date DESC) AS rn FROM facts)
SELECT currency, date, rate,
  CAST(date_diff('day', date, (SELECT max(date) FROM facts)) AS INTEGER) AS days_behind
FROM l WHERE rn = 1"""

_LEVEL = _exact_mean("sum(CAST(round(rate * 1000000) AS HUGEINT)) FILTER (WHERE regime = '{r}')",
                     "(1000 * count(*) FILTER (WHERE regime = '{r}'))", 3)

REGIME_LEVEL_PIVOT_SQL = "WITH " + FACTS_CTE + f"""
SELECT currency,
  CASE WHEN count(*) FILTER (WHERE regime = 'pre_pandemic') > 0
       THEN {_LEVEL.format(r='pre_pandemic')} END AS pre_pandemic,
  CASE WHEN count(*) FILTER (WHERE regime = 'pandemic') > 0
       THEN {_LEVEL.format(r='pandemic')} END AS pandemic,
  CASE WHEN count(*) FILTER (WHERE regime = 'post_pandemic') > 0
       THEN {_LEVEL.format(r='post_pandemic')} END AS post_pandemic
FROM facts WHERE regime <> 'undefined'
GROUP BY currency"""

WEEKLY_MEAN_RATE_SQL = "WITH " + FACTS_CTE + """
SELECT currency, CAST(date_trunc('week', date) AS DATE) AS week_start,
  avg(rate) AS mean_rate, count(*) AS n_days
FROM facts GROUP BY ALL ORDER BY currency, week_start"""

YEARLY_MEAN_RATE_SQL = "WITH " + FACTS_CTE + """
SELECT currency, CAST(date_trunc('year', date) AS DATE) AS year_start,
  avg(rate) AS mean_rate, count(*) AS n_days
FROM facts GROUP BY ALL ORDER BY currency, year_start"""

CROSS_RATE_SQL = "WITH " + FACTS_CTE + """
SELECT a.currency AS currency_a, b.currency AS currency_b, a.date, a.rate / b.rate AS cross_rate
FROM facts a JOIN facts b ON a.date = b.date AND a.currency <> b.currency
WHERE a.currency IN ('BRL','EUR','GBP','JPY','MXN','CAD','AUD','CHF','CNY','INR','KRW')
  AND b.currency IN ('BRL','EUR','GBP','JPY','MXN','CAD','AUD','CHF','CNY','INR','KRW')"""

SERIES_GAPS_SQL = "WITH " + FACTS_CTE + """,
g AS (SELECT currency, date,
        date_diff('day', LAG(date) OVER (PARTITION BY currency ORDER BY date), date) AS gap
      FROM facts),
s AS (SELECT currency, min(date) AS first_date, max(date) AS last_date, count(*) AS n_facts,
        count(*) FILTER (WHERE isodow(date) <= 5) AS weekday_facts,
        coalesce(max(gap), 0) AS longest_gap_days
      FROM g GROUP BY currency)
SELECT currency, first_date, last_date, n_facts,
  (SELECT count(*) FROM range(first_date, last_date + 1, INTERVAL 1 DAY) t(d)
     WHERE isodow(d) <= 5) - weekday_facts AS n_missing,
  CAST(longest_gap_days AS INTEGER) AS longest_gap_days
FROM s"""

STALE_SERIES_SQL = "WITH " + FACTS_CTE + """,
l AS (SELECT currency, max(date) AS last_date FROM facts GROUP BY currency)
SELECT currency, last_date,
  CAST(date_diff('day', last_date, (SELECT max(date) FROM facts)) AS INTEGER) AS days_behind
FROM l WHERE date_diff('day', last_date, (SELECT max(date) FROM facts)) > 10"""

COVERAGE_AUDIT_SQL = """
WITH seen AS (SELECT DISTINCT country AS label FROM fx_history_rows WHERE country IS NOT NULL)
SELECT 'unmapped' AS kind, label FROM seen WHERE label NOT IN (SELECT label FROM fx_labels)
UNION ALL
SELECT 'missing' AS kind, label FROM fx_labels WHERE label NOT IN (SELECT label FROM seen)"""

_RAW_CTE = "WITH " + CLASSIFIED_LINES_CTE + """,
raw AS (SELECT obs_date AS date, currency, rate, substr(obs_date, 1, 7) AS year_month FROM valid)
"""

VOLUME_PROFILE_SQL = _RAW_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT currency) AS n_currencies,
  count(DISTINCT date) AS n_dates, min(CAST(date AS DATE)) AS min_date,
  max(CAST(date AS DATE)) AS max_date
FROM raw"""

SERIES_PROFILE_SQL = _RAW_CTE + f"""
SELECT currency, count(*) AS n_rows, min(CAST(date AS DATE)) AS first_date,
  max(CAST(date AS DATE)) AS last_date,
  {_exact_mean("sum(CAST(round(rate * 1000000) AS HUGEINT))", "(100 * count(*))", 4)} AS mean_rate
FROM raw GROUP BY currency ORDER BY mean_rate DESC, currency"""

PARTITION_PROFILE_SQL = _RAW_CTE + """
SELECT DISTINCT year_month FROM raw"""

REJECTED_LINES_QUARANTINE_SQL = "WITH " + CLASSIFIED_LINES_CTE + """
SELECT landing_file, line_no, obs_date, country, rate_text, reason
FROM classified WHERE reason IS NOT NULL"""

REVISION_REPORT_SQL = "WITH " + CLASSIFIED_LINES_CTE + """,
o AS (SELECT currency, obs_day AS date, rate, landed_at,
        ROW_NUMBER() OVER (PARTITION BY currency, obs_day ORDER BY landed_at, rate DESC) AS first_rn,
        ROW_NUMBER() OVER (PARTITION BY currency, obs_day ORDER BY landed_at DESC, rate DESC)
          AS last_rn
      FROM valid)
SELECT currency, date, count(DISTINCT rate) AS n_rates,
  max(rate) FILTER (WHERE first_rn = 1) AS first_rate,
  max(rate) FILTER (WHERE last_rn = 1) AS last_rate,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM o GROUP BY currency, date HAVING count(DISTINCT rate) >= 2"""

DUPLICATE_LANDING_FILES_SQL = """
WITH per_line AS (SELECT landing_file, line_no, count(*) AS copies
                  FROM fx_history_rows GROUP BY landing_file, line_no)
SELECT landing_file, count(*) AS n_lines, max(copies) AS n_copies
FROM per_line GROUP BY landing_file HAVING max(copies) > 1"""

LATE_LINES_REPORT_SQL = "WITH " + CLASSIFIED_LINES_CTE + """,
l AS (SELECT currency,
        date_diff('day', obs_day, CAST(timezone('UTC', landed_at) AS DATE)) AS lag FROM valid)
SELECT currency, count(*) AS n_lines, count(*) FILTER (WHERE lag > 10) AS n_late,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY currency"""

REPLAY_HISTORY_LANDINGS_SQL = "WITH " + CLASSIFIED_LINES_CTE + """,
first_landed AS (
  SELECT currency, obs_day AS date, rate, landed_at,
    ROW_NUMBER() OVER (PARTITION BY currency, obs_day ORDER BY landed_at, rate DESC) AS rn
  FROM valid
)
SELECT currency, 'USD' AS base, date, rate, """ + REGIME_CASE.format(d="date") + """ AS regime,
  landed_at AS _processed_at
FROM first_landed WHERE rn = 1"""

DOLLAR_INDEX_SQL = "WITH " + FACTS_CTE + """,
days AS (
  SELECT date, count(*) AS n_currencies, count(*) FILTER (rate > prev_rate) AS n_weaker, avg(ln(rate / prev_rate)) AS step
  FROM changes GROUP BY date
)
SELECT date, n_currencies, n_weaker, 100 * exp(sum(step) OVER (ORDER BY date)) AS index_level FROM days"""

# Lows are found by comparison with all earlier facts; each episode lies between two neighbouring lows.
DEPRECIATION_EPISODES_SQL = "WITH " + FACTS_CTE + """,
lowest AS (
  SELECT *, min(rate) OVER (PARTITION BY currency ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low
  FROM facts
),
lows AS (
  SELECT currency, date AS low_date, rate AS low_rate, lead(date) OVER (PARTITION BY currency ORDER BY date) AS recovered_date
  FROM lowest WHERE low IS NULL OR rate <= low
)
SELECT l.currency, low_date, low_rate, arg_max(f.date, (f.rate, -epoch(f.date))) AS peak_date, max(f.rate) AS peak_rate,
  (max(f.rate) - low_rate) / low_rate * 100 AS rise_pct, count(*) AS n_facts, recovered_date
FROM lows l JOIN facts f ON f.currency = l.currency AND f.date > low_date AND (recovered_date IS NULL OR f.date < recovered_date)
GROUP BY l.currency, low_date, low_rate, recovered_date"""

FACT_VERSIONS_SQL = "WITH " + CLASSIFIED_LINES_CTE + """,
known AS (
  SELECT DISTINCT v.currency, v.obs_day AS date, v.landed_at,
    (SELECT max(w.rate) FROM valid w WHERE w.currency = v.currency AND w.obs_day = v.obs_day AND w.landed_at = v.landed_at) AS rate
  FROM valid v
),
stretches AS (
  SELECT *, row_number() OVER (PARTITION BY currency, date ORDER BY landed_at)
          - row_number() OVER (PARTITION BY currency, date, rate ORDER BY landed_at) AS stretch
  FROM known
),
periods AS (SELECT currency, date, rate, min(landed_at) AS known_from FROM stretches GROUP BY currency, date, rate, stretch)
SELECT p.currency, p.date, CAST(rank() OVER (PARTITION BY p.currency, p.date ORDER BY p.known_from) AS INTEGER) AS version, p.rate,
  p.known_from, (SELECT min(q.known_from) FROM periods q WHERE q.currency = p.currency AND q.date = p.date AND q.known_from > p.known_from) AS known_to
FROM periods p"""
