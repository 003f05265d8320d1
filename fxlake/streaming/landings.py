"""Streaming ingestion of landed daily-rate files and latest-rate polls.

Each job reads a landing folder as a file stream with a declared schema, keeps its
progress in a checkpoint folder, and applies every micro-batch with ``foreachBatch``
through a step that is safe to repeat: Spark may re-run the last micro-batch after a
failure, so each step either inserts only keys the target lacks (facts) or replaces
a folder owned by that micro-batch (snapshots, dimension versions).

Files are taken oldest first (by modification time), which is landing order when
files are moved into the folder as they land.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from fxlake import schemas
from fxlake.config import ALERT_BELOW_PCT, ALERT_CURRENCY, ALERT_FLAG, SCD2_THRESHOLD_PCT, RunContext
from fxlake.functions.dates import utc_date
from fxlake.operators import dimension, facts as facts_ops, normalize, series, snapshots
from fxlake.sources import sinks


def _stream(spark: SparkSession, landing_dir: str, schema, max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(landing_dir))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def read_facts(spark: SparkSession, facts_path: str) -> DataFrame | None:
    if not sinks.table_exists(spark, facts_path):
        return None
    return spark.read.schema(schemas.FACT_RATE).parquet(facts_path).select(*facts_ops.FACT_COLUMNS)


def anchor_alerts(facts: DataFrame, currency: str = ALERT_CURRENCY,
                  below: float = ALERT_BELOW_PCT, flag: str = ALERT_FLAG) -> DataFrame:
    """All-history alerts of one series, recomputed from its stored facts."""
    changes = series.daily_change(facts.filter(F.col("currency") == currency))
    return series.threshold_alerts(changes, currency, below, flag)


def history_merge_step(labels: DataFrame, facts_path: str, alerts_path: str | None = None):
    """The micro-batch step: insert the batch's earliest-landed valid line per new key.

    Keys already stored are skipped, so repeating a micro-batch inserts nothing twice
    and later revisions never replace an earlier landing. With ``alerts_path`` the
    alert series' all-history alerts are rewritten from the updated facts, so an
    alert that a late line made obsolete disappears.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        new = facts_ops.first_landed_facts(normalize.valid_history_lines(batch, labels))
        stored = read_facts(spark, facts_path)
        if stored is not None:
            new = new.join(stored.select(*facts_ops.FACT_KEY), list(facts_ops.FACT_KEY),
                           "left_anti")
        new.write.mode("append").partitionBy("currency").parquet(facts_path)
        if alerts_path is not None:
            facts = read_facts(spark, facts_path)
            if facts is not None:
                anchor_alerts(facts).write.mode("overwrite").parquet(alerts_path)
    return step


def start_history_stream(spark: SparkSession, landing_dir: str, labels: DataFrame,
                         facts_path: str, checkpoint_dir: str, alerts_path: str | None = None,
                         max_files: int = 16, available_now: bool = True) -> StreamingQuery:
    """Keep the fact table (and optionally the alerts) current from landed daily-rate files."""
    source = _stream(spark, landing_dir, schemas.FX_HISTORY_ROWS, max_files)
    writer = (source.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(history_merge_step(labels, facts_path, alerts_path)))
    return _run(writer, available_now)


def snapshot_append_step(labels: DataFrame, snapshot_path: str, run: RunContext):
    """The micro-batch step: flatten the batch's polls into ``epoch=<id>/base=<base>``.

    The folder of a micro-batch is replaced as a whole, so a repeated micro-batch
    rewrites the same rows instead of adding them again.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        rows = snapshots.stamp_snapshot_lineage(snapshots.rate_entries(batch, labels), run)
        (rows.write.mode("overwrite").partitionBy("base")
         .parquet(os.path.join(snapshot_path, f"epoch={epoch_id}")))
    return step


def start_snapshot_stream(spark: SparkSession, landing_dir: str, labels: DataFrame,
                          snapshot_path: str, checkpoint_dir: str, run: RunContext | None = None,
                          max_files: int = 16, available_now: bool = True) -> StreamingQuery:
    """Append landed poll bodies to the raw snapshot table as they arrive."""
    source = _stream(spark, landing_dir, schemas.FX_PAYLOADS, max_files)
    writer = (source.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(snapshot_append_step(labels, snapshot_path, run or RunContext())))
    return _run(writer, available_now)


def read_versioned(spark: SparkSession, root: str, schema, before_epoch: int | None = None
                   ) -> DataFrame | None:
    """The newest epoch folder's rows of a table kept as ``epoch=<id>`` versions."""
    if not sinks.table_exists(spark, root):
        return None
    versioned = StructType(list(schema.fields) + [StructField("epoch", LongType())])
    all_versions = spark.read.schema(versioned).parquet(root)
    if before_epoch is not None:
        all_versions = all_versions.filter(F.col("epoch") < before_epoch)
    if all_versions.isEmpty():
        return None
    newest = all_versions.agg(F.max("epoch")).scalar()
    return all_versions.filter(F.col("epoch") == newest).drop("epoch")


def dimension_step(labels: DataFrame, dim_root: str, pct: float):
    """The micro-batch step: version the batch's newest USD quotes into the dimension.

    The next dimension is written to the micro-batch's own ``epoch=<id>`` folder, built
    from the newest earlier version, so a repeated micro-batch recomputes the same
    folder. Nothing is written when no rate moved beyond the threshold.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        entries = snapshots.rate_entries(batch, labels)
        latest = snapshots.latest_usd_quotes(entries)
        last_day = entries.agg(F.max(utc_date(F.col("fetched_at")))).first()[0]
        if last_day is None:
            return
        current = read_versioned(spark, dim_root, schemas.DIM_RATE, before_epoch=epoch_id)
        nxt, changes = dimension.scd2_apply(current, latest, last_day, pct)
        if current is not None and changes.isEmpty():
            return
        nxt.write.mode("overwrite").parquet(os.path.join(dim_root, f"epoch={epoch_id}"))
    return step


def start_dimension_stream(spark: SparkSession, landing_dir: str, labels: DataFrame,
                           dim_root: str, checkpoint_dir: str, pct: float = SCD2_THRESHOLD_PCT,
                           max_files: int = 1, available_now: bool = True) -> StreamingQuery:
    """Maintain the rate dimension from landed poll bodies, one micro-batch at a time."""
    source = _stream(spark, landing_dir, schemas.FX_PAYLOADS, max_files)
    writer = (source.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(dimension_step(labels, dim_root, pct)))
    return _run(writer, available_now)

