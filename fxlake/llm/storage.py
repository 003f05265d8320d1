"""Intermediate tables in the cluster's shared folder, and an exact global order of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.session import new_work_dir


def stored(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, purpose)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, *order: str, purpose: str = "order") -> DataFrame:
    """Number all rows 0, 1, 2 ... in the order of the given columns, without one task seeing all rows.

    Rows are range-partitioned and sorted; the only global step adds up one row count a partition.
    """
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_slot", F.monotonically_increasing_id()))
    ordered = stored(ordered, purpose).withColumn("_part", F.shiftright("_slot", 33))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    # One row for each partition of the range exchange: bounded by the number of partitions.
    return (ordered.join(F.broadcast(starts), "_part")
            .withColumn("position", F.col("_start") + F.col("_slot") - F.shiftleft(F.col("_part"), 33))
            .drop("_slot", "_part", "_start"))


def map_by_id(df: DataFrame, function, schema: str, key: str = "doc_id") -> DataFrame:
    """``mapInPandas`` for rows with a whole number ``key`` that may be null; ``function`` sees and returns it as text.

    Beside a null, pandas holds whole numbers as doubles, which changes large ones.
    """
    found = df.withColumn(key, F.col(key).cast("string")).mapInPandas(function, schema.replace(f"{key} long", f"{key} string"))
    return found.withColumn(key, F.col(key).cast("long"))
