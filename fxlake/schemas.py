"""Declared schemas of the landed inputs and the lake's tables."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

FX_LABELS = StructType([
    StructField("label", StringType()),
    StructField("currency", StringType()),
    StructField("inverted", BooleanType()),
])

# Lines of the landed daily CSV files, one row per line, all fields as text.
FX_HISTORY_ROWS = StructType([
    StructField("landing_file", StringType()),
    StructField("line_no", LongType()),
    StructField("landed_at", TimestampType()),
    StructField("obs_date", StringType()),
    StructField("country", StringType()),
    StructField("rate_text", StringType()),
])

# The daily CSV file itself: a header line and three text fields.
HISTORY_CSV = StructType([
    StructField("Date", StringType()),
    StructField("Country", StringType()),
    StructField("Exchange rate", StringType()),
])

FX_PAYLOADS = StructType([
    StructField("payload_id", LongType()),
    StructField("run_id", StringType()),
    StructField("base", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("poller", StringType()),
])

# The part of a latest-rates body the lake uses; values stay untyped so that a
# number, a string such as "N/A" and a JSON null can be told apart per entry.
RATES_BODY = "struct<rates: map<string, variant>>"

KB_DOCS = StructType([
    StructField("doc_id", LongType()),
    StructField("path", StringType()),
    StructField("modified_at", TimestampType()),
    StructField("text", StringType()),
])

KB_QUESTIONS = StructType([
    StructField("question_id", LongType()),
    StructField("asked_at", TimestampType()),
    StructField("session_id", StringType()),
    StructField("text", StringType()),
    StructField("route", StringType()),
])

FACT_RATE = StructType([
    StructField("currency", StringType()),
    StructField("base", StringType()),
    StructField("date", DateType()),
    StructField("rate", DoubleType()),
    StructField("regime", StringType()),
    StructField("_processed_at", TimestampType()),
])

DIM_RATE = StructType([
    StructField("currency", StringType()),
    StructField("rate", DoubleType()),
    StructField("base", StringType()),
    StructField("date", DateType()),
    StructField("valid_from", DateType()),
    StructField("valid_to", DateType()),
    StructField("is_current", BooleanType()),
])

KB_WORD_VECTORS = StructType([
    StructField("token", StringType()),
    StructField("vector", ArrayType(IntegerType())),
])

KB_SQL_FORMS = StructType([
    StructField("form", StringType()),
    StructField("replies", ArrayType(StringType())),
])

# The stored retrieval index: every chunk with its vector.
VECTOR_INDEX = StructType([
    StructField("path", StringType()),
    StructField("origin", StringType()),
    StructField("chunk_no", IntegerType()),
    StructField("text", StringType()),
    StructField("embedding", ArrayType(FloatType())),
])
