"""Daily runs that touch only what newly landed lines change: facts, and the rolling statistics derived from them.

Both tables are partitioned by month. Merging reads the keys of the batch's months only and adds files; nothing stored is rewritten.
Of the rolling statistics, only months with an affected row are replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fxlake import schemas
from fxlake.config import ROLLING_ROWS
from fxlake.operators import facts as facts_ops, series
from fxlake.session import new_work_dir
from fxlake.sources import folders, sinks

MONTH = "year_month"
_FACTS = StructType([*schemas.FACT_RATE, StructField(MONTH, StringType())])


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, F.date_format("date", "yyyy-MM"))


def _months(rows: DataFrame) -> list[str]:
    return sorted(r[0] for r in rows.select(MONTH).distinct().collect())  # at most one for each month of history


def facts_table(spark: SparkSession, path: str) -> DataFrame:
    """The fact table at ``path`` with its month; empty if it was never written."""
    return spark.read.schema(_FACTS).parquet(path) if folders.exists(spark, path) else spark.createDataFrame([], _FACTS)


def lacking_facts(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose (currency, date) the stored table lacks, with their month; only the batch's months are read."""
    batch = sinks.write_table(_by_month(batch.select(*facts_ops.FACT_COLUMNS)), os.path.join(new_work_dir(spark, "batch"), "facts"))
    keys = facts_table(spark, path).filter(F.col(MONTH).isin(_months(batch))).select(*facts_ops.FACT_KEY)
    return batch.join(keys, list(facts_ops.FACT_KEY), "left_anti")


def append_facts(rows: DataFrame, path: str) -> None:
    """Add rows with their month to the fact table, which is created if it doesn't exist."""
    rows.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(path)


def merge_into_facts(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Insert the facts that the table at ``path`` lacks and return the whole table.

    Stored rows keep their rate. After a failure the run can be repeated: keys that were added already are skipped.
    """
    append_facts(lacking_facts(spark, path, batch), path)
    return facts_table(spark, path).select(*facts_ops.FACT_COLUMNS)


def upsert_into_facts(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Let the batch's facts replace stored ones with their key, add the rest, and return the whole table.

    Only months that the batch has rows for are read and written anew.
    """
    batch = _by_month(batch.select(*facts_ops.FACT_COLUMNS))
    stored = facts_table(spark, path).filter(F.col(MONTH).isin(_months(batch)))
    kept = stored.join(batch.select(*facts_ops.FACT_KEY), list(facts_ops.FACT_KEY), "left_anti")
    sinks.replace_partitions(kept.unionByName(batch), path, MONTH)
    return facts_table(spark, path).select(*facts_ops.FACT_COLUMNS)


def affected_rolling_stats(new: DataFrame, stored: DataFrame, mart: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Rolling statistics that new facts add or change, with ``kind`` ('new' or 'changed').

    A new fact changes the daily change of its own date and that of the next one. Every row is affected whose frame holds a daily
    change that ``mart`` lacks or has with another value. From the stored facts of a series come those since its first new date,
    and the ``rows`` before it, which the first frames need.
    """
    since = new.groupBy("currency").agg(F.min("date").alias("since"))
    known = stored.join(since, "currency").select("currency", "date", "rate", "regime", "since")
    newest_first = Window.partitionBy("currency").orderBy(F.desc("date"))
    before = known.filter("date < since").withColumn("n", F.row_number().over(newest_first)).filter(F.col("n") <= rows).drop("n")
    facts = known.filter("date >= since").unionByName(before).drop("since").unionByName(new.select("currency", "date", "rate", "regime"))
    rolled = series.rolling_stats(series.daily_change(facts), rows)
    old = mart.select("currency", "date", F.col("change_pct").alias("old_pct"), F.lit(True).alias("known"))
    compared = rolled.join(old, ["currency", "date"], "left").join(since, "currency")
    moved = F.col("known").isNull() | ~F.col("old_pct").eqNullSafe(F.col("change_pct"))
    frame = Window.partitionBy("currency").orderBy("date").rowsBetween(1 - rows, 0)
    kind = F.when(F.col("known").isNull(), "new").otherwise("changed")
    return (compared.withColumns({"moved": F.max(F.when(F.col("date") >= F.col("since"), moved).otherwise(False)).over(frame), "kind": kind})
            .filter("moved and date >= since").select(*rolled.columns, "kind"))


def rolling_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rolling statistics with their month; empty if they were never written."""
    schema = f"currency string, date date, regime string, rate double, change_pct double, rolling_volatility double, rolling_mean double, {MONTH} string"
    return spark.read.schema(schema).parquet(path) if folders.exists(spark, path) else spark.createDataFrame([], schema)


def refresh_rolling_stats(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge facts into ``root``/facts insert-only, bring ``root``/rolling_stats up to date, and return the mart rows that changed.

    The mart is brought up to date first: if the run fails before the facts are stored, the next one finds the same new
    facts and completes both. A run without new facts changes nothing.
    """
    facts_path, mart_path = os.path.join(root, "facts"), os.path.join(root, "rolling_stats")
    work = new_work_dir(spark, "rolling")
    new = sinks.write_table(lacking_facts(spark, facts_path, batch), os.path.join(work, "new"))
    mart = rolling_table(spark, mart_path)
    affected = sinks.write_table(_by_month(affected_rolling_stats(new, facts_table(spark, facts_path), mart)), os.path.join(work, "affected"))
    months = _months(affected)
    if months:
        kept = mart.filter(F.col(MONTH).isin(months)).join(affected.select("currency", "date"), ["currency", "date"], "left_anti")
        sinks.replace_partitions(kept.unionByName(affected.drop("kind")), mart_path, MONTH)
    append_facts(new, facts_path)
    return affected.drop(MONTH)
