"""Cleaning of landed daily-rate lines: label mapping, rate parsing, quote direction.

One classification pass gives every line either a clean (currency, date, rate) or the
first reason it is rejected. The history load keeps the clean lines, the quarantine
keeps the rest, so every landed line is accounted for exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.config import BACKFILL_START, BASE_CURRENCY, HISTORY_SOURCE_TAG, RunContext
from fxlake.functions.dates import strict_iso_date

# A plain decimal number: optional sign, digits, optional fraction and exponent,
# with surrounding white space allowed (and removed).
PLAIN_NUMBER = r"(?U)^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$"

REASON_UNMAPPED = "unmapped_label"
REASON_BAD_RATE = "bad_rate"
REASON_BAD_DATE = "bad_date"
REASON_BEFORE_START = "before_start"


def parse_plain_rate(text: Column) -> Column:
    """The number written in ``text``, or NULL unless it is a plain finite decimal."""
    digits = F.regexp_extract(text, PLAIN_NUMBER, 1)
    value = F.when(text.rlike(PLAIN_NUMBER), digits.try_cast("double"))
    return F.when(value < F.lit(float("inf")), value)


def classify_history_lines(lines: DataFrame, labels: DataFrame,
                           start: dt.date | None = BACKFILL_START) -> DataFrame:
    """Attach ``currency``, the cleaned ``rate``, the typed ``obs_day`` and a ``reason``.

    ``reason`` is NULL for a line the load keeps, else the first failed test in the
    order unmapped label, bad rate, bad date, before start. The label lookup is a
    small reference table; the planner broadcasts it when its size allows and falls
    back to a shuffle join otherwise.
    """
    lookup = labels.select(F.col("label"), F.col("currency"), F.col("inverted"))
    joined = lines.join(lookup, lines["country"] == lookup["label"], "left").drop("label")
    parsed = parse_plain_rate(F.col("rate_text"))
    directed = F.when(F.col("inverted"), F.lit(1.0) / parsed).otherwise(parsed)
    rounded = F.round(directed, 6)
    obs_day = strict_iso_date(F.col("obs_date"))
    reason = (
        F.when(F.col("currency").isNull(), F.lit(REASON_UNMAPPED))
        .when(parsed.isNull() | (parsed <= 0) | (rounded == 0) | (rounded >= F.lit(float("inf"))),
              F.lit(REASON_BAD_RATE))
        .when(obs_day.isNull(), F.lit(REASON_BAD_DATE))
    )
    if start is not None:
        reason = reason.when(obs_day < F.lit(start), F.lit(REASON_BEFORE_START))
    return joined.select(
        *lines.columns,
        F.col("currency"),
        rounded.alias("rate"),
        obs_day.alias("obs_day"),
        reason.alias("reason"),
    )


def valid_history_lines(lines: DataFrame, labels: DataFrame,
                        start: dt.date | None = BACKFILL_START) -> DataFrame:
    """Kept lines with their landing metadata: landed_at, obs_date text, obs_day, currency, rate."""
    return (classify_history_lines(lines, labels, start)
            .filter(F.col("reason").isNull())
            .drop("reason"))


def rejected_history_lines(lines: DataFrame, labels: DataFrame,
                           start: dt.date | None = BACKFILL_START) -> DataFrame:
    """Every line the load drops, as landed, with the first reason that applies."""
    return (classify_history_lines(lines, labels, start)
            .filter(F.col("reason").isNotNull())
            .select("landing_file", "line_no", "obs_date", "country", "rate_text", "reason"))


def last_n_dates(valid: DataFrame, n: int) -> DataFrame:
    """Keep lines whose date is among the latest ``n`` distinct dates over all series.

    The distinct dates are bounded by the calendar (one per day), so ordering them on
    one task and broadcasting the ``n`` survivors for a semi join is cheap.
    """
    latest = (valid.select(F.col("obs_day")).distinct()
              .orderBy(F.col("obs_day").desc()).limit(n))
    return valid.join(F.broadcast(latest), "obs_day", "left_semi")


def stamp_history_lineage(valid: DataFrame, run: RunContext,
                          source: str = HISTORY_SOURCE_TAG) -> DataFrame:
    """Raw-history rows: the obs_date text, currency, rate, base, month bucket and lineage."""
    return valid.select(
        F.col("obs_date").alias("date"),
        F.col("currency"),
        F.col("rate"),
        F.lit(BASE_CURRENCY).alias("base"),
        F.substring(F.col("obs_date"), 1, 7).alias("year_month"),
        F.lit(run.run_time).cast("timestamp").alias("_ingested_at"),
        F.lit(run.run_id).alias("_run_id"),
        F.lit(source).alias("_source"),
    )


def load_history_rows(lines: DataFrame, labels: DataFrame, run: RunContext,
                      start: dt.date | None = BACKFILL_START,
                      last_dates: int | None = None) -> DataFrame:
    """Raw-history rows of a load: a backfill from ``start``, or the latest ``last_dates`` dates.

    When both are given the start date wins, as in a backfill; with neither all valid
    lines stay. Repeated and revised lines all stay.
    """
    if start is not None:
        valid = valid_history_lines(lines, labels, start)
    else:
        valid = valid_history_lines(lines, labels, None)
        if last_dates is not None:
            valid = last_n_dates(valid, last_dates)
    return stamp_history_lineage(valid, run)
