"""State of earlier runs, very large rates, late and repeated moves, and empty retrieval inputs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fxlake.operators import dimension, retrieval, series
from fxlake.plans import history_jobs, refresh
from fxlake.sources import sinks, tables

D = dt.date


def test_only_a_missing_path_is_no_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert not sinks.table_exists(spark, os.path.join(root, "none"))
    with open(os.path.join(root, "part-0.parquet"), "w") as damaged:
        damaged.write("made up: not a Parquet file")
    assert sinks.table_exists(spark, root)
    with pytest.raises(Exception):
        sinks.stored_table(spark, root, spark.range(1).schema).collect()
    with pytest.raises(FileNotFoundError):
        sinks.stored_table(spark, os.path.join(root, "none"), spark.range(1).schema)


def test_second_refresh_adds_nothing_and_needs_its_state(spark, data_root):
    data, roots = os.path.join(data_root, "sf0.001"), [tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3)]
    counts = lambda rows: {r["table_name"]: r["n_rows"] for r in rows.collect() if r["table_name"] != "export_status"}
    first = counts(refresh.refresh_fx_lake(spark, data, roots[0]))
    assert counts(refresh.refresh_fx_lake(spark, data, roots[1], previous_root=roots[0])) == first
    with pytest.raises(FileNotFoundError):
        refresh.refresh_fx_lake(spark, data, roots[2], previous_root=os.path.join(roots[0], "missing"))


def test_late_and_same_day_moves_keep_versions_valid(spark):
    quote = lambda rate, day: spark.createDataFrame([("BRL", rate, "USD", day)], "currency string, rate double, base string, date date")
    dim = None
    for rate, day in [(5.0, D(2024, 1, 5)), (6.0, D(2024, 1, 10)), (5.0, D(2024, 1, 3)), (7.0, D(2024, 1, 10))]:
        dim, _ = dimension.scd2_apply(dim, quote(rate, day), day)
    assert dimension.integrity_problems(dim).isEmpty()
    assert [(r.rate, r.valid_from) for r in dim.orderBy("valid_from").collect()] == [(5.0, D(2024, 1, 5)), (7.0, D(2024, 1, 10))]


def test_very_large_rates_stop_nothing(spark):
    rates = [5.0, 1e15, 5.0, 5.1]
    facts = spark.createDataFrame([(c, D(2024, 1, 1 + i), x, "r") for c in ("BRL", "EUR") for i, x in enumerate(rates)],
                                  "currency string, date date, rate double, regime string")
    changes = series.daily_change(facts)
    assert series.recent_summary(changes).count() == 2
    assert len(series.rolling_stats(changes).collect()) == 6
    assert [tuple(r) for r in series.correlation_matrix(changes).collect()] == [("BRL", "EUR", 1.0, 3)]
    for found in (series.anchor_correlation(changes, "BRL"), series.anchor_correlation_by_regime(changes, "BRL")):
        assert [(r.currency, r.correlation, r.n_days) for r in found.collect()] == [("EUR", 1.0, 3)]


def test_empty_retrieval_input_leaves_later_calls_alone(spark):
    index = spark.createDataFrame([("a.md", "a", 0, [1.0, 0.0])], "path string, origin string, chunk_no int, embedding array<float>")
    questions = spark.createDataFrame([(1, [1.0, 0.0])], "question_id long, embedding array<float>")
    empty = retrieval.cosine_top_k(questions, index.filter(F.lit(False)))
    full = retrieval.cosine_top_k(questions, index)
    assert empty.columns == full.columns and empty.isEmpty() and full.count() == 1


def test_query_may_end_in_a_comment(spark):
    assert refresh.run_mart_query(spark, "SELECT 1 AS one -- the end").first().one == 1


def test_csv_files_with_different_column_orders(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in {"a.csv": 'Date,Country,Exchange rate\n2024-01-02,Brazil,5.1\n2024-01-03,"Bra,zil",5.2\n',
                       "b.csv": "Country,Exchange rate,Date\nBrazil, 5.3 ,2024-01-04\n",
                       "c.csv": 'Id,Note,Date,Source,Country,"Exchange rate"\n1,"a, b\nc",2024-01-05,x,Brazil,5.4,more\n2,,2024-01-06\n',
                       "d.csv": "Date,Country\n2024-01-07,Brazil\n", "e.csv": "2024-01-08,Brazil,5.5\n"}.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    got = {(r.obs_date, r.country, r.rate_text) for r in tables.history_files(spark, folder).collect()}
    assert got == {("2024-01-02", "Brazil", "5.1"), ("2024-01-03", "Bra,zil", "5.2"), ("2024-01-04", "Brazil", " 5.3 "),
                   ("2024-01-05", "Brazil", "5.4"), ("2024-01-06", None, None)}
    missing = {r.landing_file[-5:]: r.missing_columns for r in tables.history_layouts(spark, folder).collect()}
    assert missing == {"a.csv": [], "b.csv": [], "c.csv": [], "d.csv": ["Exchange rate"], "e.csv": ["Country", "Date", "Exchange rate"]}


def test_mart_listing_has_each_mart_in_order(spark, data_root):
    rows = history_jobs.mart_listing(spark, os.path.join(data_root, "sf0.001")).collect()
    order = [(("ranking", "alerts", "correlations").index(r.listing), r.position) for r in rows]
    assert order == sorted(order) and {r.listing for r in rows} >= {"ranking", "correlations"}
