"""Jobs that replace a table of the lake: what they write, and when they stop instead."""

import datetime as dt
import os

import pytest

from fxlake.operators.quality import EmptyTableError
from fxlake.plans import history_jobs, knowledge_jobs

D = dt.date


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def partitions(root, name):
    return {x.split("=")[0] for x in os.listdir(os.path.join(root, name)) if "=" in x}


@pytest.mark.parametrize("job,table,column", [
    (history_jobs.load_history_backfill, "raw_history", "year_month"),
    (history_jobs.load_history_incremental, "raw_history", "year_month"),
    (history_jobs.conform_history_facts, "facts", "currency"),
    (history_jobs.regime_summary, "regime_summary", "regime"),
    (history_jobs.anchor_correlation_by_regime, "anchor_correlation_by_regime", "regime"),
    (history_jobs.rolling_stats, "rolling_stats", "currency"),
])
def test_partitioned_tables_hold_what_the_job_returns(spark, small, tmp_path, job, table, column):
    returned = job(spark, small, root=str(tmp_path))
    assert partitions(tmp_path, table) == {column}
    assert spark.read.parquet(str(tmp_path / table)).count() == returned.count() > 0


@pytest.mark.parametrize("job,table", [
    (history_jobs.rejected_lines_quarantine, "rejected_lines"),
    (history_jobs.recent_summary, "recent_summary"),
    (history_jobs.threshold_alerts, "threshold_alerts"),
    (history_jobs.anchor_correlation, "anchor_correlation"),
    (knowledge_jobs.build_hashed_index, "index"),
])
def test_other_tables_hold_what_the_job_returns(spark, small, tmp_path, job, table):
    returned = job(spark, small, root=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / table)).count() == returned.count()
