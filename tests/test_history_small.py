"""Small daily-rate files with known answers: cleaning, facts, changes and every mart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fxlake.config import CORE_CURRENCIES, RunContext
from fxlake.operators import facts as facts_ops
from fxlake.operators import normalize, quality, series
from fxlake.plans import history_jobs

D = dt.date
LANDED = dt.datetime(2020, 3, 5, 8, 0, 0)

# Made-up landed lines: valid quotes, a blank rate, ND, a zero, and an unknown label.
LINES = [
    ("2014-12-31", "Brazil", "2.65"), ("2020-02-27", "Brazil", "4.00"),
    ("2020-02-28", "Brazil", "4.20"), ("2020-03-02", "Brazil", "3.99"),
    ("2020-03-03", "Brazil", "3.99"), ("2020-02-27", "Euro", "1.25"),
    ("2020-02-28", "Euro", "1.00"), ("2020-03-02", "Euro", "1.60"),
    ("2020-03-03", "Euro", ""), ("2020-02-28", "Japan", "0"),
    ("2020-03-02", "Japan", "ND"), ("2020-03-04", "Norway", "9.30"),
]


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "fx_labels.parquet"))
    labels = labels.filter(F.col("currency").isin(*CORE_CURRENCIES))
    lines = spark.createDataFrame(
        [("f1.csv", i + 2, LANDED, d, c, r) for i, (d, c, r) in enumerate(LINES)],
        "landing_file string, line_no bigint, landed_at timestamp, obs_date string, "
        "country string, rate_text string")
    return lines, labels


@pytest.fixture(scope="module")
def facts(inputs):
    lines, labels = inputs
    valid = normalize.valid_history_lines(lines, labels)
    return facts_ops.conform_facts(valid, dt.datetime(2020, 3, 5)).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning_and_inversion(inputs):
    lines, labels = inputs
    valid = normalize.valid_history_lines(lines, labels, start=None)
    assert valid.count() == 8
    eur = sorted(r.rate for r in valid.filter("currency = 'EUR'").collect())
    assert eur == [0.625, 0.8, 1.0]
    assert normalize.valid_history_lines(lines, labels).count() == 7


def test_every_line_accounted_once(inputs):
    lines, labels = inputs
    kept = normalize.valid_history_lines(lines, labels).count()
    rejected = normalize.rejected_history_lines(lines, labels)
    assert kept + rejected.count() == len(LINES)
    reasons = dict(rows(rejected.groupBy("reason").count(), "reason", "count"))
    assert reasons == {"unmapped_label": 1, "bad_rate": 3, "before_start": 1}


def test_last_n_dates(inputs):
    lines, labels = inputs
    raw = normalize.load_history_rows(lines, labels, RunContext(), start=None, last_dates=2)
    assert rows(raw, "date", "currency") == [("2020-03-02", "BRL"), ("2020-03-02", "EUR"),
                                             ("2020-03-03", "BRL")]


def test_regimes(facts):
    assert rows(facts, "date", "regime")[:3] == [
        (D(2020, 2, 27), "pre_pandemic"), (D(2020, 2, 27), "pre_pandemic"),
        (D(2020, 2, 28), "pre_pandemic")]
    assert set(r.regime for r in facts.filter("date >= '2020-03-01'").collect()) == {"pandemic"}


def test_daily_change(facts):
    ch = series.daily_change(facts)
    assert rows(ch, "currency", "change_pct") == sorted(
        [("BRL", 5.0), ("BRL", -5.0), ("BRL", 0.0), ("EUR", 25.0), ("EUR", -37.5)])


def test_recent_summary_and_friends(facts):
    ch = series.daily_change(facts)
    summary = series.recent_summary(series.recent_window(ch, facts))
    got = {r.currency: (r.latest_rate, r.mean_change, r.max_change, r.min_change, r.volatility,
                        r.n_days) for r in summary.collect()}
    assert got == {"BRL": (3.99, 0.0, 5.0, -5.0, 5.0, 3),
                   "EUR": (0.625, -6.25, 25.0, -37.5, 44.1942, 2)}
    assert rows(series.change_ranking(summary), "currency", "rank") == [("BRL", 2), ("EUR", 1)]
    assert [(r.currency, r.trend) for r in series.trend_label(summary).collect()] == [
        ("BRL", "stable"), ("EUR", "appreciated")]
    alerts = series.threshold_alerts(series.recent_window(ch, facts))
    assert rows(alerts, "date", "currency", "change_pct") == [(D(2020, 3, 2), "BRL", -5.0)]


def test_rolling_and_extremes(facts):
    ch = series.daily_change(facts)
    brl = series.rolling_stats(ch).filter("currency = 'BRL'").orderBy("date")
    assert [(r.rolling_volatility, r.rolling_mean) for r in brl.collect()] == [
        (None, 5.0), (7.0711, 0.0), (5.0, 0.0)]
    ext = {r.currency: (r.max_date, r.min_date) for r in series.extreme_days(ch).collect()}
    assert ext == {"BRL": (D(2020, 2, 28), D(2020, 3, 2)), "EUR": (D(2020, 2, 28), D(2020, 3, 2))}


def test_correlations(facts):
    ch = series.daily_change(facts)
    assert rows(series.anchor_correlation(ch), "currency", "correlation", "n_days") == [
        ("EUR", 1.0, 2)]
    assert rows(series.anchor_correlation_by_regime(ch), "regime", "correlation", "n_days") == [
        ("pandemic", None, 1), ("pre_pandemic", None, 1)]
    assert rows(series.correlation_matrix(ch), "currency_a", "currency_b", "correlation") == [
        ("BRL", "EUR", 1.0)]


def test_cross_rate_pivot_and_resample(facts):
    cross = series.cross_rate(facts, [("BRL", "EUR")]).orderBy("date")
    assert [round(r.cross_rate, 6) for r in cross.collect()] == [5.0, 4.2, 6.384]
    pivot = series.regime_level_pivot(facts).filter("currency = 'BRL'").first()
    assert (pivot.pre_pandemic, pivot.pandemic, pivot.post_pandemic) == (4.1, 3.99, None)
    weeks = series.resample_mean(facts, "week").filter("currency = 'BRL'")
    assert [(r.week_start, r.mean_rate) for r in weeks.collect()] == [
        (D(2020, 2, 24), pytest.approx(4.1)), (D(2020, 3, 2), 3.99)]


def test_coverage_and_freshness(inputs, facts):
    lines, labels = inputs
    audit = quality.coverage_audit(lines, labels)
    kinds = rows(audit, "kind", "label")
    assert ("unmapped", "Norway") in kinds
    assert sum(1 for k, _ in kinds if k == "missing") == 8
    fresh = quality.freshness_check(
        lines.select(F.to_date("obs_date").alias("date")), facts).first()
    assert (fresh.source_max_date, fresh.table_max_date, fresh.verdict) == (
        D(2020, 3, 4), D(2020, 3, 3), "pipeline_behind")


def test_empty_facts_fail(spark, inputs, tmp_path):
    lines, labels = inputs
    lines.limit(0).write.parquet(str(tmp_path / "fx_history_rows.parquet"))
    labels.write.parquet(str(tmp_path / "fx_labels.parquet"))
    with pytest.raises(quality.EmptyTableError, match="fact table is empty"):
        history_jobs.recent_summary(spark, str(tmp_path))
    with pytest.raises(quality.EmptyTableError):
        history_jobs.conform_history_facts(spark, str(tmp_path))
