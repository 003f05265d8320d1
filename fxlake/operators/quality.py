"""Data-quality operators: coverage, freshness, profiles, revisions, duplicates, lateness.

They return DataFrames (one row per finding or one summary row) rather than printing,
so a run can store or assert on them. Only :func:`require_rows` runs an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.dates import utc_date
from fxlake.functions.numeric import exact_mean


class EmptyTableError(RuntimeError):
    """Raised when a table that a run depends on has no rows."""


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Stop the run if ``df`` is empty; otherwise return it unchanged."""
    if df.isEmpty():
        raise EmptyTableError(f"{name} is empty")
    return df


def coverage_audit(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Seen source labels that map to nothing ('unmapped') and labels never seen ('missing').

    Labels compare exactly (case and spaces count); a label is seen even if none of its
    lines is valid.
    """
    seen = lines.select(F.col("country").alias("label")).filter(F.col("label").isNotNull()).distinct()
    known = labels.select("label")
    unmapped = seen.join(known, "label", "left_anti").select(F.lit("unmapped").alias("kind"), "label")
    missing = known.join(seen, "label", "left_anti").select(F.lit("missing").alias("kind"), "label")
    return unmapped.unionByName(missing)


def freshness_check(source_dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Newest source date vs newest stored fact date, and the verdict.

    Equal dates (two NULLs count as equal) mean the source itself has stalled;
    otherwise the pipeline is behind. ``source_dates`` has one ``date`` column.
    """
    src = source_dates.agg(F.max("date").alias("source_max_date"))
    table_max = facts.agg(F.max("date")).scalar()
    last_loaded = facts.agg(F.max("_processed_at")).scalar()
    verdict = F.when(F.col("source_max_date").eqNullSafe(F.col("table_max_date")),
                     "source_stalled").otherwise("pipeline_behind")
    return (src.select("source_max_date", table_max.alias("table_max_date"),
                       last_loaded.alias("last_loaded_at"))
            .select("source_max_date", "table_max_date", "last_loaded_at",
                    verdict.alias("verdict")))


def volume_profile(raw: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows, distinct currencies, distinct date texts, and the date range of raw history.

    With ``approximate`` the two distinct counts use HyperLogLog++ sketches (relative
    standard deviation ``rsd``), which merge partially and need no shuffle of keys.
    """
    distinct = (lambda c: F.approx_count_distinct(c, rsd)) if approximate else F.count_distinct
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct(F.col("currency")).cast("long").alias("n_currencies"),
        distinct(F.col("date")).cast("long").alias("n_dates"),
        F.min(F.to_date("date")).alias("min_date"),
        F.max(F.to_date("date")).alias("max_date"),
    )


def series_profile(raw: DataFrame) -> DataFrame:
    """Per currency: rows, first and last date, mean rate (4 places); highest mean first."""
    return (raw.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.to_date("date")).alias("first_date"),
        F.max(F.to_date("date")).alias("last_date"),
        exact_mean(F.col("rate"), 6, 4).alias("mean_rate"))
        .orderBy(F.col("mean_rate").desc(), F.col("currency")))


def partition_profile(raw: DataFrame) -> DataFrame:
    """The distinct month buckets (``year_month``) holding at least one row."""
    return raw.select("year_month").distinct()


def revision_report(valid: DataFrame) -> DataFrame:
    """Keys with two or more distinct rates, with the first- and last-landed rate."""
    landed, rate = F.col("landed_at"), F.col("rate")
    return (valid.groupBy("currency", F.col("obs_day").alias("date")).agg(
        F.count_distinct(rate).alias("n_rates"),
        F.min_by(rate, F.struct(landed.alias("t"), (-rate).alias("r"))).alias("first_rate"),
        F.max_by(rate, F.struct(landed.alias("t"), rate.alias("r"))).alias("last_rate"),
        F.min(landed).alias("first_landed_at"),
        F.max(landed).alias("last_landed_at"))
        .filter(F.col("n_rates") >= 2))


def duplicate_landing_files(lines: DataFrame) -> DataFrame:
    """Files in which some line number occurs more than once, with how many copies."""
    per_line = lines.groupBy("landing_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return (per_line.groupBy("landing_file")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.max("copies").alias("n_copies"))
            .filter(F.col("n_copies") > 1))


def late_lines_report(valid: DataFrame, late_after_days: int = 10) -> DataFrame:
    """Per currency: valid lines, lines landing more than ``late_after_days`` late, worst lag."""
    lag = F.datediff(utc_date(F.col("landed_at")), F.col("obs_day"))
    return (valid.select("currency", lag.alias("lag")).groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("lag") > late_after_days).alias("n_late"),
        F.max("lag").cast("int").alias("max_lag_days")))


def load_log(lines: DataFrame) -> DataFrame:
    """One row per landing day, from classified lines, as daily insert-only loads would have counted them.

    A fact is added on the first day that brings a valid line for its currency and date; of that day's lines the
    earliest wins, then the highest rate. Later days with another rate are revisions, counted once a day and key.
    """
    landed, valid = lines.withColumn("landing_day", utc_date(F.col("landed_at"))), F.col("reason").isNull()
    days = landed.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(valid).alias("n_valid"),
        F.min(F.when(valid, F.col("obs_day"))).alias("first_date"), F.max(F.when(valid, F.col("obs_day"))).alias("last_date"))
    # One row for each key and day: copies of a line and hot series are summed up before anything else.
    by_day = landed.filter(valid).groupBy("currency", "obs_day", "landing_day").agg(
        F.min("rate").alias("lowest"), F.max("rate").alias("highest"), F.min_by("rate", F.struct("landed_at", -F.col("rate"))).alias("won"))
    key = Window.partitionBy("currency", "obs_day").orderBy("landing_day")
    stored = F.first("won").over(key)
    counted = (by_day.select("landing_day", (F.row_number().over(key) == 1).alias("inserted"),
                             ((F.col("lowest") != stored) | (F.col("highest") != stored)).alias("differs"))
               .groupBy("landing_day").agg(F.count_if("inserted").alias("n_inserted"), F.count_if(F.col("differs") & ~F.col("inserted")).alias("n_ignored_revisions")))
    n = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return days.join(counted, "landing_day", "left").select(
        "landing_day", "n_lines", "n_valid", n("n_inserted"), n("n_ignored_revisions"), "first_date", "last_date")


def suspect_rates(facts: DataFrame, factor: float = 1.25, reach: int = 5) -> DataFrame:
    """Facts whose rate is more than ``factor`` times above or below the median of their neighbours.

    Neighbours are the up to ``reach`` facts of the series before a fact and as many after it, whatever days lie between. The
    median isn't moved by a few other bad rates among them. A series' only fact has no neighbours and is never suspect.
    """
    by_date = Window.partitionBy("currency").orderBy("date")
    around = F.array_sort(F.concat(F.collect_list("rate").over(by_date.rowsBetween(-reach, -1)),
                                   F.collect_list("rate").over(by_date.rowsBetween(1, reach))))
    n = F.size("around")
    middle = lambda place: F.get("around", F.floor(place).cast("int")) / 2
    return (facts.select("currency", "date", "rate", around.alias("around"))
            .withColumn("expected_rate", middle((n - 1) / 2) + middle(n / 2))
            .withColumn("ratio", F.col("rate") / F.col("expected_rate"))
            .filter((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor))
            .select("currency", "date", "rate", "expected_rate", "ratio"))
