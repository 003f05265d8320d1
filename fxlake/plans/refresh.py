"""End-to-end runs: derive the marts, export the served tables, refresh the whole lake.

A refresh reads landed lines and polls, writes the raw tables, versions the rate
dimension, merges new facts, derives every mart from the facts once, and exports.
Each table is written once to the run's folder and read back from there, so later
stages start from materialised data instead of recomputing the lineage, and the
daily changes that feed six marts are computed once.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fxlake import schemas
from fxlake.config import BACKFILL_START, QUERY_ROW_CAP, SCD2_THRESHOLD_PCT, RunContext
from fxlake.operators import dimension, facts as facts_ops, normalize, series, snapshots
from fxlake.operators.quality import require_rows
from fxlake.session import new_work_dir
from fxlake.sources import sinks, tables, versions

log = logging.getLogger("fxlake")

RUN_STATUS = StructType([
    StructField("table_name", StringType()), StructField("n_rows", LongType()),
    StructField("location", StringType()),
])

# Served table name -> name in the serving database.
SERVED = {
    "facts": "fact_rate", "recent_summary": "recent_summary", "threshold_alerts": "alerts",
    "anchor_correlation": "correlation", "regime_summary": "regime_summary",
    "rolling_stats": "rolling_stats", "anchor_correlation_by_regime": "regime_correlation",
}


def derive_marts(facts: DataFrame) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """Every mart as a lazy plan over ``facts``, with the columns it is partitioned by."""
    changes = series.daily_change(facts)
    recent = series.recent_window(changes, facts)
    summary = series.recent_summary(recent)
    return {
        "recent_summary": (summary, ()),
        "change_ranking": (series.change_ranking(summary), ()),
        "threshold_alerts": (series.threshold_alerts(recent), ()),
        "anchor_correlation": (series.anchor_correlation(changes), ()),
        "regime_summary": (series.regime_summary(changes), ("regime",)),
        "rolling_stats": (series.rolling_stats(changes), ("currency",)),
        "anchor_correlation_by_regime": (series.anchor_correlation_by_regime(changes), ("regime",)),
    }


def write_marts(facts: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the daily changes once, then every mart from them; return the marts read back.

    One-row-per-series marts are not partitioned by key: that would make one tiny
    file per series.
    """
    facts = require_rows(facts, "fact table")
    changes = sinks.write_table(series.daily_change(facts), os.path.join(root, "daily_change"))
    recent = series.recent_window(changes, facts)
    summary = sinks.write_table(series.recent_summary(recent), os.path.join(root, "recent_summary"))
    plans = {
        "change_ranking": (series.change_ranking(summary), ()),
        "threshold_alerts": (series.threshold_alerts(recent), ()),
        "anchor_correlation": (series.anchor_correlation(changes), ()),
        "regime_summary": (series.regime_summary(changes), ("regime",)),
        "rolling_stats": (series.rolling_stats(changes), ("currency",)),
        "anchor_correlation_by_regime": (series.anchor_correlation_by_regime(changes), ("regime",)),
    }
    out = {"recent_summary": summary}
    for name, (df, parts) in plans.items():
        out[name] = sinks.write_table(df, os.path.join(root, name), parts)
    return out


def _status(spark: SparkSession, written: dict[str, DataFrame], root: str) -> DataFrame:
    rows = [(name, df.count(), os.path.join(root, name)) for name, df in written.items()]
    return spark.createDataFrame(rows, RUN_STATUS)


def build_gold_marts(spark: SparkSession, data_dir: str, lake_root: str | None = None,
                     run: RunContext | None = None) -> DataFrame:
    """Write the fact table and every mart derived from it; report each table's rows and place."""
    run = run or RunContext()
    root = lake_root or new_work_dir(spark, "marts")
    return _status(spark, write_facts_and_marts(spark, data_dir, root, run), root)


def write_facts_and_marts(spark: SparkSession, data_dir: str, root: str, run: RunContext | None = None
                          ) -> dict[str, DataFrame]:
    """Write the facts from one pass over the landed lines, then every mart from them; all are returned read back."""
    valid = normalize.valid_history_lines(tables.history_lines(spark, data_dir),
                                          tables.labels(spark, data_dir))
    facts = sinks.write_table(facts_ops.conform_facts(valid, (run or RunContext()).run_time),
                              os.path.join(root, "facts"), ("currency",))
    return {"facts": facts, **write_marts(facts, root)}


def served_tables(spark: SparkSession, data_dir: str, run: RunContext | None = None
                  ) -> dict[str, DataFrame]:
    """The seven served tables, as lazy plans over the landed data of ``data_dir``."""
    run = run or RunContext()
    valid = normalize.valid_history_lines(tables.history_lines(spark, data_dir),
                                          tables.labels(spark, data_dir))
    facts = facts_ops.conform_facts(valid, run.run_time)
    marts = derive_marts(facts)
    out = {"facts": facts}
    for name in SERVED:
        if name != "facts":
            out[name] = marts[name][0]
    return out


def served_version(lines: DataFrame, labels: DataFrame, run: RunContext | None = None) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The served tables over the given lines, with their partition columns, for :func:`versions.publish`.

    The facts are written to the shared folder once, and the marts derived from there. Stops if there is no fact.
    """
    facts = facts_ops.conform_facts(normalize.valid_history_lines(lines, labels), (run or RunContext()).run_time)
    facts = require_rows(sinks.replace_table(facts, "facts"), "fact table")
    plans = {"facts": (facts, ("currency",)), **derive_marts(facts)}
    return {name: plans[name] for name in SERVED}


def publish_served_tables(spark: SparkSession, data_dir: str, root: str, run: RunContext | None = None) -> int:
    """Publish the facts and six marts under ``root`` as one version and return its number."""
    lines, labels = tables.history_lines(spark, data_dir), tables.labels(spark, data_dir)
    return versions.publish(spark, root, served_version(lines, labels, run))


def export_served_tables(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                         csv_root: str | None = None, properties: dict | None = None
                         ) -> DataFrame:
    """Publish the facts and six marts to a database, falling back to CSV folders per table.

    The ranking and the dimension are not served. Returns one status row per table.
    """
    csv_root = csv_root or new_work_dir(spark, "export")
    written = write_facts_and_marts(spark, data_dir, os.path.join(csv_root, "_staged"))
    staged = {name: written[name] for name in SERVED}
    return sinks.export_with_csv_fallback(staged, jdbc_url, csv_root, properties, SERVED)


def register_served_views(spark: SparkSession, served: dict[str, DataFrame]) -> None:
    """Expose the served tables as temporary views under their database names."""
    for name, df in served.items():
        df.createOrReplaceTempView(SERVED[name])


def run_mart_query(spark: SparkSession, sql: str, args: dict | None = None,
                   limit: int = QUERY_ROW_CAP) -> DataFrame:
    """Run a caller's SELECT/WITH query over the served views, capped at ``limit`` rows.

    The text is wrapped as a subquery, so a statement other than a query fails to
    parse, and the cap is applied to the DataFrame rather than appended as text. This
    is for trusted callers: a query can still call any SQL function.
    """
    body = sql.strip().rstrip(";")
    # The line break ends a comment in the caller's last line.
    return spark.sql(f"SELECT * FROM ({body}\n) AS caller_query", args=args or {}).limit(limit)


DASHBOARD_QUERY = """
SELECT currency, volatility, mean_change
FROM recent_summary
WHERE currency <> :excluded
ORDER BY volatility DESC NULLS LAST, currency
"""


def query_marts(spark: SparkSession, data_dir: str, sql: str = DASHBOARD_QUERY,
                args: dict | None = None, limit: int = QUERY_ROW_CAP) -> DataFrame:
    """Run read-only SQL over the served tables of ``data_dir`` (default: a dashboard query)."""
    register_served_views(spark, served_tables(spark, data_dir))
    return run_mart_query(spark, sql, args if args is not None else {"excluded": "USD"}, limit)


def refresh_fx_lake(spark: SparkSession, data_dir: str, lake_root: str | None = None,
                    previous_root: str | None = None, run: RunContext | None = None,
                    start: dt.date | None = BACKFILL_START, last_dates: int | None = None,
                    jdbc_url: str | None = None, pct: float = SCD2_THRESHOLD_PCT) -> DataFrame:
    """Refresh raw tables, dimension, facts and marts from landed data, then export.

    ``previous_root`` is the folder of the previous run: its dimension and facts are
    the state this run extends (insert-only facts, threshold-versioned dimension), so
    a rerun on the same input adds no fact rows and no versions. The run stops if that folder lacks either
    or can't be read, and if a served table can't be exported anywhere. Returns one row per written table.
    """
    run = run or RunContext()
    root = lake_root or new_work_dir(spark, "refresh")
    lines, labels = tables.history_lines(spark, data_dir), tables.labels(spark, data_dir)
    written: dict[str, DataFrame] = {}

    # Raw history: an empty load stops the run and leaves the previous table in place.
    raw = normalize.load_history_rows(lines, labels, run, start=start, last_dates=last_dates)
    raw_path = os.path.join(root, "raw_history")
    written["raw_history"] = sinks.write_table(require_rows(raw, "history load"), raw_path,
                                               ("year_month",))
    written["rejected_lines"] = sinks.replace_table(normalize.rejected_history_lines(lines, labels, start), "rejected_lines", root)
    for row in written["rejected_lines"].groupBy("reason").count().collect():
        log.info("rejected %s lines: %s", row["count"], row["reason"])

    # Raw snapshot and the rate dimension.
    entries = snapshots.rate_entries(tables.payloads(spark, data_dir), labels)
    snap = snapshots.stamp_snapshot_lineage(entries, run)
    written["raw_snapshot"] = sinks.write_table(require_rows(snap, "snapshot load"),
                                                os.path.join(root, "raw_snapshot"), ("base",))
    written["rejected_payloads"] = sinks.replace_table(
        snapshots.quarantine_payloads(tables.payloads(spark, data_dir), labels), "rejected_payloads", root)
    latest = snapshots.latest_usd_quotes(entries)
    prev_dim = (sinks.stored_table(spark, os.path.join(previous_root, "dim_rate"), schemas.DIM_RATE)
                if previous_root else None)
    next_dim, changes = dimension.scd2_apply(prev_dim, latest, run.run_time.date(), pct)
    dim_path = os.path.join(root, "dim_rate")
    if prev_dim is not None and changes.isEmpty():
        written["dim_rate"] = sinks.write_table(prev_dim, dim_path, ("is_current",))
    else:
        written["dim_rate"] = sinks.write_table(next_dim, dim_path, ("is_current",))

    # Facts: insert-only merge into the previous run's facts.
    valid = normalize.valid_history_lines(lines, labels, start)
    if last_dates is not None and start is None:
        valid = normalize.last_n_dates(valid, last_dates)
    batch = facts_ops.conform_facts(valid, run.run_time)
    prev_facts = (sinks.stored_table(spark, os.path.join(previous_root, "fact_rate"), schemas.FACT_RATE)
                  if previous_root else None)
    facts = sinks.write_table(facts_ops.merge_new_facts(prev_facts, batch),
                              os.path.join(root, "fact_rate"), ("currency",))
    written["fact_rate"] = facts

    written.update(write_marts(facts, root))
    served = {"facts": facts, **{k: written[k] for k in SERVED if k != "facts"}}
    exported = sinks.export_with_csv_fallback(served, jdbc_url, os.path.join(root, "export"), None, SERVED)
    written["export_status"] = sinks.write_table(exported, os.path.join(root, "export_status"))
    failed = [row["table_name"] for row in exported.filter("not ok").collect()]
    if failed:
        raise RuntimeError(f"neither the database nor the CSV folder took {', '.join(failed)}; see {root}/export_status")
    return _status(spark, written, root)

