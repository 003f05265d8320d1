"""Readers for the landed tables of a lake folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxlake import schemas

DECLARED = {
    "fx_labels": schemas.FX_LABELS,
    "fx_history_rows": schemas.FX_HISTORY_ROWS,
    "fx_payloads": schemas.FX_PAYLOADS,
    "kb_docs": schemas.KB_DOCS,
    "kb_questions": schemas.KB_QUESTIONS,
    "kb_word_vectors": schemas.KB_WORD_VECTORS,
    "kb_sql_forms": schemas.KB_SQL_FORMS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read a landed table by name with its declared schema, so a drifted file fails loudly."""
    schema = schema or DECLARED.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_history_rows")


HISTORY_FIELDS = dict(zip([field.name for field in schemas.HISTORY_CSV], ("obs_date", "country", "rate_text")))


def _csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder of CSV files with all their fields, and the first record of their file as its header."""
    # No header has more fields than the most commas, plus one, of the text lines that name a wanted column.
    named = spark.read.text(folder).filter(F.col("value").rlike("|".join(HISTORY_FIELDS)))
    width = named.agg(F.max(F.size(F.split("value", ",")))).first()[0] or len(HISTORY_FIELDS)
    fields = [f"f{i}" for i in range(width)]
    records = (spark.read.option("multiLine", True).option("escape", '"').csv(folder, schema=", ".join(f"{f} string" for f in fields))
               .select(F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("landing_file")))
    first = (records.withColumn("place", F.monotonically_increasing_id())  # a file of quoted line breaks is read by one task, in order
             .groupBy("landing_file").agg(F.min_by("fields", "place").alias("header")))
    return records.join(first, "landing_file")


def history_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a folder of daily-rate CSV files, with the needed columns that its first line doesn't name, in alphabetical order."""
    missing = F.array_except(F.array(*map(F.lit, sorted(HISTORY_FIELDS))), "header")
    return _csv_records(spark, folder).select("landing_file", missing.alias("missing_columns")).distinct()


def history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder of daily-rate CSV files: landing_file, obs_date, country and rate_text.

    Fields are found by each file's own header line, as deliveries order their columns differently and some have more. Files whose
    first line lacks a needed column give no lines; :func:`history_layouts` names them.
    """
    records = _csv_records(spark, folder).filter(~F.col("fields").eqNullSafe(F.col("header")))
    complete = F.size(F.array_except(F.array(*map(F.lit, HISTORY_FIELDS)), "header")) == 0
    field = lambda name: F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)
    return records.filter(complete).select("landing_file", *[field(name).alias(to) for name, to in HISTORY_FIELDS.items()])


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_labels")


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_payloads")


def kb_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kb_docs")


def kb_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kb_questions")
