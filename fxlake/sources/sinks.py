"""Writers: lake tables, relational export with a CSV fallback, and the vector index.

A table is written beside the one it replaces and takes its place when it is complete. A job may therefore read the table it
replaces, and one that fails leaves the old rows as they were.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from fxlake.session import new_work_dir
from fxlake.sources import folders

log = logging.getLogger("fxlake")

EXPORT_STATUS = StructType([
    StructField("table_name", StringType()), StructField("n_rows", LongType()),
    StructField("target", StringType()), StructField("ok", BooleanType()),
    StructField("error", StringType()),
])


def _write_files(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    # Rows of a partition are brought together first, so that the number of files follows the data and not the
    # number of tasks; large partitions are split.
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` as Parquet (optionally partitioned) and return it read back.

    ``check`` sees the written rows before they take the old ones' place and stops that by raising an error. A failure at any
    point leaves the old table readable.
    """
    spark, new = df.sparkSession, folders.unfinished(path)
    folders.restore(spark, path)
    _write_files(df, new, partition_by)
    if check:
        check(spark.read.schema(df.schema).parquet(new))
    folders.switch(spark, new, path)
    # Read back with the written schema: partition values would otherwise be re-inferred.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace those partitions of the table at ``path`` that ``df`` has rows for, one after the other; all others stay untouched.

    A failure leaves each partition either old or new, so a run that can be repeated gets the table right.
    """
    spark, new = df.sparkSession, folders.unfinished(path)
    _write_files(df, new, (column,))
    folders.create(spark, path)
    for name in folders.names(spark, new):
        if "=" in name:
            folders.restore(spark, os.path.join(path, name))
            folders.switch(spark, os.path.join(new, name), os.path.join(path, name))


def replace_table(df: DataFrame, name: str, root: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as table ``name`` of the lake under ``root``, by default a new folder, and return it read back."""
    return write_table(df, os.path.join(root or new_work_dir(df.sparkSession, name), name), partition_by)


def table_exists(spark: SparkSession, path: str) -> bool:
    """False only if there is nothing at ``path``.

    Any other failure (no access, a damaged file, a broken connection) is raised: a table that cannot be read
    now must not be taken for one that was never written.
    """
    try:
        spark.read.format("binaryFile").load(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that an earlier run left at ``path``; an error if it is missing."""
    folders.restore(spark, path)
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no table of an earlier run at {path}")
    return spark.read.schema(schema).parquet(path)


def first_line(error: BaseException) -> str:
    text = str(error).strip()
    return text.splitlines()[0] if text else type(error).__name__


def export_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                num_partitions: int = 4) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``df``.

    ``num_partitions`` bounds the number of concurrent database connections.
    """
    (df.coalesce(num_partitions).write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table).option("truncate", "false")
     .options(**(properties or {})).save())


def export_with_csv_fallback(tables: Mapping[str, DataFrame], url: str | None, csv_root: str,
                             properties: Mapping[str, str] | None = None,
                             table_names: Mapping[str, str] | None = None) -> DataFrame:
    """Export each table to the database; write failures as headed CSV folders instead.

    Returns one status row per table: rows, target ('database' or 'csv'), whether that
    target was written, and the first line of the database error. Errors are reported,
    never swallowed: a table whose CSV write also fails has ``ok`` false.
    """
    status = []
    for name, df in tables.items():
        n_rows = df.count()
        target_name = (table_names or {}).get(name, name)
        try:
            if not url:
                raise RuntimeError("no database URL configured")
            export_jdbc(df, url, target_name, properties)
            status.append((name, n_rows, "database", True, None))
            continue
        except Exception as err:
            db_error = first_line(err)
            log.warning("export of %s failed: %s; writing CSV", name, db_error)
        try:
            df.write.mode("overwrite").option("header", "true").csv(os.path.join(csv_root, name))
            status.append((name, n_rows, "csv", True, db_error))
        except Exception as err:
            status.append((name, n_rows, "csv", False, f"{db_error}; csv: {first_line(err)}"))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(status, EXPORT_STATUS)


def _require_equal_lengths(index: DataFrame) -> None:
    sizes = index.agg(F.min(F.size("embedding")).alias("lo"), F.max(F.size("embedding")).alias("hi")).first()
    if sizes["lo"] != sizes["hi"]:
        raise ValueError(f"vector index has vectors of {sizes['lo']} to {sizes['hi']} entries")


def write_vector_index(index: DataFrame, path: str) -> DataFrame:
    """Store chunk text, origin and vector; unless all vectors have the same length, fail and keep the old index."""
    return write_table(index, path, check=_require_equal_lengths)
