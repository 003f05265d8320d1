"""Writes that fail, repeat or touch only part of a table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fxlake.plans import incremental
from fxlake.schemas import FACT_RATE
from fxlake.sources import folders, sinks, versions

AT = dt.datetime(2024, 7, 1)


def failing(spark, n=200):
    """Rows of which the last can't be computed, so that the job fails while it writes."""
    broken = F.when(F.col("id") < n - 1, F.col("id")).otherwise(F.raise_error(F.lit("disk full")))
    return spark.range(0, n, 1, 8).select(broken.alias("id"), (F.col("id") % 3).alias("part"))


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_a_failed_write_keeps_the_old_table(spark, tmp_path, partition_by):
    path = str(tmp_path / "lake" / "table")
    sinks.write_table(spark.range(6).select("id", (F.col("id") % 3).alias("part")), path, partition_by)
    with pytest.raises(Exception, match="disk full"):
        sinks.write_table(failing(spark), path, partition_by)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(6))
    assert sinks.write_table(spark.read.parquet(path).filter("id < 2"), path).count() == 2  # a job may replace what it reads


def test_a_run_that_died_between_the_renames_is_repaired(spark, tmp_path):
    path = str(tmp_path / "table")
    table = sinks.write_table(spark.range(3), path)
    os.rename(path, folders.hidden_beside(path, "replaced-00000000000000000001"))
    assert sinks.stored_table(spark, path, table.schema).count() == 3


def test_a_switch_that_fails_puts_the_old_table_back(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.write_table(spark.range(3), path)
    with pytest.raises(Exception):
        folders.switch(spark, str(tmp_path / "missing"), path)
    assert spark.read.parquet(path).count() == 3


def test_only_complete_versions_are_seen(spark, tmp_path):
    root, rows = str(tmp_path / "lake"), lambda n: (spark.range(n), ())
    assert versions.latest_version(spark, root) is None
    with pytest.raises(FileNotFoundError):
        versions.published_table(spark, root, "a")
    assert versions.publish(spark, root, {"a": rows(1), "b": rows(1)}) == 1
    with pytest.raises(Exception, match="disk full"):
        versions.publish(spark, root, {"a": rows(2), "b": (failing(spark), ())})
    assert [versions.published_table(spark, root, name).count() for name in "ab"] == [1, 1]
    assert versions.publish(spark, root, {"a": rows(3), "b": rows(3)}) == 2
    assert [versions.published_table(spark, root, name).count() for name in "ab"] == [3, 3]


def facts(spark, rows):
    return spark.createDataFrame([(c, "USD", d, r, "x", AT) for c, d, r in rows], FACT_RATE)


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet") and "/." not in folder}


def test_merges_touch_only_the_months_of_the_batch(spark, tmp_path):
    path, day = str(tmp_path / "facts"), dt.date
    incremental.merge_into_facts(spark, path, facts(spark, [("BRL", day(2024, 1, 5), 5.0), ("BRL", day(2024, 2, 5), 5.1)]))
    first = files(path)
    batch = facts(spark, [("BRL", day(2024, 2, 5), 9.0), ("BRL", day(2024, 2, 6), 5.2)])
    plan = incremental.lacking_facts(spark, path, batch)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-02" in plan
    merged = lambda df: sorted((r.date.month, r.date.day, r.rate) for r in df.collect())
    assert merged(incremental.merge_into_facts(spark, path, batch)) == [(1, 5, 5.0), (2, 5, 5.1), (2, 6, 5.2)]
    second = files(path)
    assert first < second and all("year_month=2024-02" in x for x in second - first)
    assert merged(incremental.merge_into_facts(spark, path, batch)) == [(1, 5, 5.0), (2, 5, 5.1), (2, 6, 5.2)]
    assert merged(incremental.upsert_into_facts(spark, path, batch)) == [(1, 5, 5.0), (2, 5, 9.0), (2, 6, 5.2)]
    assert {x for x in files(path) if "2024-01" in x} == {x for x in first if "2024-01" in x}


def test_late_fact_changes_only_what_follows_it(spark, tmp_path):
    root, start = str(tmp_path), dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=2 * i) for i in range(80)]
    rows = [(c, d, 1.0 + i % 7 / 10) for c in ("BRL", "EUR") for i, d in enumerate(days)]
    first = incremental.refresh_rolling_stats(spark, root, facts(spark, rows))
    assert first.count() == 2 * 79 and {r.kind for r in first.select("kind").distinct().collect()} == {"new"}
    late = facts(spark, [("BRL", days[40] + dt.timedelta(days=1), 3.0), ("BRL", days[3], 99.0)])  # the second is stored already
    got = incremental.refresh_rolling_stats(spark, root, late).orderBy("date").collect()
    assert [(r.currency, r.date, r.kind) for r in got][:2] == [("BRL", days[40] + dt.timedelta(days=1), "new"), ("BRL", days[41], "changed")]
    assert len(got) == 31  # the new date, the next change, and the 29 frames that still hold it
    assert incremental.refresh_rolling_stats(spark, root, late).isEmpty()
    stored = incremental.rolling_table(spark, os.path.join(root, "rolling_stats"))
    assert stored.count() == 2 * 79 + 1 and stored.select("currency", "date").distinct().count() == 2 * 79 + 1
