"""Type-2 rate dimension: versions open and close when a quote moves beyond a threshold.

A version is ``[valid_from, valid_to)``; the open one has ``valid_to = 9999-12-31`` and
``is_current``. Comparisons are always with the current version's rate, so small
daily drifts add up until one comparison exceeds the threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.config import OPEN_VALID_TO, SCD2_THRESHOLD_PCT

DIM_COLUMNS = ("currency", "rate", "base", "date", "valid_from", "valid_to", "is_current")

def _moved(new_rate, old_rate):
    # abs((new - old) / old * 100) > pct, in that order, in doubles
    return F.abs(F.try_divide(new_rate - old_rate, old_rate) * 100)


def threshold_changes(snapshot: DataFrame, current: DataFrame,
                      pct: float = SCD2_THRESHOLD_PCT) -> DataFrame:
    """Currencies whose snapshot rate is more than ``pct`` percent from the current version.

    ``current`` holds one row per currency (the current versions). Currencies only in
    the snapshot are not listed.
    """
    cur = current.select("currency", F.col("rate").alias("old_rate"))
    snap = snapshot.select("currency", F.col("rate").alias("new_rate"))
    change = _moved(F.col("new_rate"), F.col("old_rate"))
    return (snap.join(cur, "currency")
            .select("currency", "old_rate", "new_rate", change.alias("change_pct"))
            .filter(F.col("change_pct") > pct))


def open_versions(snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """A first dimension: one open version per snapshot currency, valid from ``as_of``."""
    return snapshot.select(
        "currency", "rate", "base", "date",
        F.lit(as_of).alias("valid_from"), F.lit(OPEN_VALID_TO).alias("valid_to"),
        F.lit(True).alias("is_current"))


def scd2_apply(dim: DataFrame | None, snapshot: DataFrame, as_of: dt.date,
               pct: float = SCD2_THRESHOLD_PCT) -> tuple[DataFrame, DataFrame]:
    """Apply one snapshot to the dimension; return ``(next_dimension, changes)``.

    Each changed currency's current row closes at ``as_of`` and a new open row starts
    there with the snapshot's rate and date. Unchanged and absent currencies are
    untouched, and snapshot currencies the dimension lacks are not added. With no
    dimension every snapshot currency opens one version. Applying the same snapshot
    and ``as_of`` again changes nothing. A late snapshot, from before the current version's
    start, doesn't touch it; a second move on the day it started replaces it.
    """
    if dim is None:
        opened = open_versions(snapshot, as_of)
        return opened, opened.select("currency")
    dim = dim.select(*DIM_COLUMNS)
    changes = threshold_changes(snapshot, dim.filter(F.col("is_current") & (F.col("valid_from") <= F.lit(as_of))), pct)
    changed = changes.select("currency", F.lit(True).alias("_changed"))
    flagged = dim.join(changed, "currency", "left")
    closing = F.col("is_current") & F.col("_changed").isNotNull()
    kept = flagged.filter(~(closing & (F.col("valid_from") == F.lit(as_of)))).select(
        "currency", "rate", "base", "date", "valid_from",
        F.when(closing, F.lit(as_of)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))
    opened = open_versions(snapshot.join(changes.select("currency"), "currency", "left_semi"),
                           as_of)
    return kept.unionByName(opened), changes


def replay_versions(daily: DataFrame, pct: float = SCD2_THRESHOLD_PCT) -> DataFrame:
    """The dimension that applying each day's snapshot in day order would leave.

    ``daily`` has one row per (currency, day) with that day's quote (``rate``,
    ``base``, ``date``). Only currencies quoted on the first day overall are versioned
    (later newcomers are never added). Each currency's days are folded in order in one
    ``aggregate`` over its sorted quotes; a currency has at most one quote per
    calendar day, so a group is bounded by the length of the calendar, not by the
    number of polls.
    """
    per_currency = daily.groupBy("currency").agg(
        F.array_sort(F.collect_list(F.struct("day", "rate", "base", "date"))).alias("q"))
    # The same grouping serves both, so the quotes are read once.
    started = F.col("q")[0]["day"]
    per_currency = per_currency.filter(started == per_currency.agg(F.min(started)).scalar())
    fold = F.expr(f"""
      aggregate(
        q,
        named_struct('cur', CAST(NULL AS DOUBLE),
                     'v', CAST(array() AS ARRAY<STRUCT<rate: DOUBLE, base: STRING, date: DATE,
                                                      valid_from: DATE>>)),
        (acc, e) -> CASE
          WHEN acc.cur IS NULL
            OR abs(try_divide(e.rate - acc.cur, acc.cur) * 100) > {float(pct)!r}
          THEN named_struct('cur', e.rate,
                            'v', array_append(acc.v, named_struct('rate', e.rate, 'base', e.base,
                                                                  'date', e.date,
                                                                  'valid_from', e.day)))
          ELSE acc END,
        acc -> acc.v)""")
    versions = per_currency.select("currency", F.posexplode(fold).alias("i", "v"))
    nxt = F.lead("v.valid_from").over(Window.partitionBy("currency").orderBy("i"))
    return versions.select(
        "currency", F.col("v.rate").alias("rate"), F.col("v.base").alias("base"),
        F.col("v.date").alias("date"), F.col("v.valid_from").alias("valid_from"),
        F.coalesce(nxt, F.lit(OPEN_VALID_TO)).alias("valid_to"),
        nxt.isNull().alias("is_current"))


def states_by_day(versions: DataFrame) -> DataFrame:
    """The dimension as it stood on each day (``as_of``) on which a version opened."""
    days = versions.select(F.col("valid_from").alias("as_of")).distinct()  # at most one row per calendar day
    still_open = F.col("valid_to") > F.col("as_of")
    return (versions.join(F.broadcast(days), F.col("valid_from") <= F.col("as_of"))
            .select("currency", "rate", "base", "date", "valid_from",
                    F.when(still_open, F.lit(OPEN_VALID_TO)).otherwise(F.col("valid_to")).alias("valid_to"),
                    still_open.alias("is_current"), "as_of"))


def listing(dim: DataFrame) -> DataFrame:
    """Every version, rate to 4 places, ordered by currency then start date."""
    return (dim.select("currency", F.round("rate", 4).alias("rate"), "date", "valid_from",
                       "valid_to", "is_current")
            .orderBy("currency", "valid_from"))


def integrity_problems(dim: DataFrame) -> DataFrame:
    """One row per (currency, problem): missing or repeated current rows, bad or overlapping
    intervals, and open/current flags that disagree. Empty for a sound dimension."""
    by_start = Window.partitionBy("currency").orderBy("valid_from", "valid_to")
    prev_end = F.max("valid_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    rows = dim.select(
        "currency", "is_current",
        (F.col("valid_to") <= F.col("valid_from")).alias("bad_interval"),
        (prev_end > F.col("valid_from")).alias("overlap"),
        (F.col("is_current") != (F.col("valid_to") == F.lit(OPEN_VALID_TO))).alias("mismatch"))
    per = rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_current")).alias("n_current"),
        F.bool_or(F.col("bad_interval")).alias("bad_interval"),
        F.bool_or(F.coalesce(F.col("overlap"), F.lit(False))).alias("overlap"),
        F.bool_or(F.col("mismatch")).alias("open_mismatch"))
    flags = F.array(
        F.when(F.col("n_current") == 0, F.lit("no_current")),
        F.when(F.col("n_current") > 1, F.lit("many_current")),
        F.when(F.col("bad_interval"), F.lit("bad_interval")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("open_mismatch"), F.lit("open_mismatch")))
    return (per.select("currency", F.explode(F.array_compact(flags)).alias("problem"), "n_rows"))


class DimensionIntegrityError(RuntimeError):
    """Raised when a stored dimension breaks the type-2 rules."""


def require_sound(dim: DataFrame) -> DataFrame:
    """Fail the run if :func:`integrity_problems` finds anything; else return ``dim``."""
    found = integrity_problems(dim).groupBy("problem").count().orderBy("problem").collect()  # a few kinds of problem
    if found:
        raise DimensionIntegrityError("series with problems: " + ", ".join(f"{r['problem']} {r['count']}" for r in found))
    return dim


def as_of_days(dim: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """For each currency and calendar day in [start, end], the version in force that day.

    Each version expands to the days of its interval clipped to the span, so the
    lookup is a per-row ``sequence`` with no range join; days before a currency's
    first version give no row.
    """
    lo = F.greatest(F.col("valid_from"), F.lit(start))
    hi = F.least(F.date_sub(F.col("valid_to"), 1), F.lit(end))
    return (dim.filter(lo <= hi)
            .select("currency", F.explode(F.sequence(lo, hi)).alias("day"), "rate", "valid_from"))
