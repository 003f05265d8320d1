"""The typed fact table: one rate per (currency, date), tagged with its market regime.

Facts are built from cleaned lines (see :mod:`fxlake.operators.normalize`), merged
insert-only or by upsert, and rebuilt as a replay of daily loads. Every step is a
keyed aggregation or a keyed anti/semi join, so it shuffles on (currency, date) and
never collects a series in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.config import BASE_CURRENCY, REGIMES
from fxlake.functions.dates import regime_of, utc_date

FACT_COLUMNS = ("currency", "base", "date", "rate", "regime", "_processed_at")
FACT_KEY = ("currency", "date")


def _facts_from_winners(winners: DataFrame, processed_at, regimes=REGIMES) -> DataFrame:
    return winners.select(
        F.col("currency"),
        F.lit(BASE_CURRENCY).alias("base"),
        F.col("date"),
        F.col("rate"),
        regime_of(F.col("date"), regimes).alias("regime"),
        processed_at.alias("_processed_at"),
    )


def conform_facts(valid: DataFrame, processed_at: dt.datetime, regimes=REGIMES) -> DataFrame:
    """One row per (currency, date): the latest-landed valid line, then the highest rate.

    ``valid`` carries ``currency``, ``obs_day``, ``rate`` and ``landed_at``. The pick
    is a ``max_by`` on (landed_at, rate), which aggregates partially before the
    shuffle, so re-sent lines of a hot series collapse on the map side.
    """
    winners = (valid.groupBy("currency", F.col("obs_day").alias("date"))
               .agg(F.max_by(F.col("rate"), F.struct("landed_at", "rate")).alias("rate")))
    return _facts_from_winners(winners, F.lit(processed_at).cast("timestamp"), regimes)


def first_landed_facts(valid: DataFrame, regimes=REGIMES) -> DataFrame:
    """Facts as daily insert-only loads leave them: per key the earliest-landed valid line.

    Applying landing days in order with an insert-only merge keeps, for every key, a
    line of the first landing day that carried it; within that day the conform rule
    picks the highest rate (all lines of a landing day share one landing time). The
    result is therefore a single ``min_by`` per key, with no loop over days. The
    processing time is the landing time of the winning line, i.e. the day it was
    inserted.
    """
    winners = (valid.groupBy("currency", F.col("obs_day").alias("date"))
               .agg(F.min_by(F.struct("landed_at", "rate"),
                             F.struct(F.col("landed_at"), (-F.col("rate")).alias("neg")))
                    .alias("w"))
               .select("currency", "date", F.col("w.rate").alias("rate"),
                       F.col("w.landed_at").alias("landed_at")))
    return _facts_from_winners(winners, F.col("landed_at"), regimes)


def landing_day(col) -> F.Column:
    """UTC landing day of a line, the unit of a daily load."""
    return utc_date(col)


def merge_new_facts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Insert-only merge: stored rows unchanged plus batch rows whose key is not stored.

    A revised rate for a stored key is ignored, so merging the same batch twice gives
    the same table. With no stored table the batch becomes the table.
    """
    batch = batch.select(*FACT_COLUMNS)
    if stored is None:
        return batch
    stored = stored.select(*FACT_COLUMNS)
    new_rows = batch.join(stored.select(*FACT_KEY), list(FACT_KEY), "left_anti")
    return stored.unionByName(new_rows).select(*FACT_COLUMNS)


def upsert_facts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert merge: batch rows replace stored rows with the same key; other stored rows stay."""
    batch = batch.select(*FACT_COLUMNS)
    if stored is None:
        return batch
    stored = stored.select(*FACT_COLUMNS)
    kept = stored.join(batch.select(*FACT_KEY), list(FACT_KEY), "left_anti")
    return kept.unionByName(batch).select(*FACT_COLUMNS)


def fact_versions(valid: DataFrame) -> DataFrame:
    """Every rate a (currency, date) has had, with the period in which it was the known one.

    A rate is known from the landing of its line until a later landing brings another one; of lines that landed at the same
    instant the highest rate counts. ``known_to`` is exclusive, and NULL for the rate known now. Repeated lines open no version.
    """
    landings = (valid.groupBy("currency", F.col("obs_day").alias("date"), F.col("landed_at").alias("known_from"))
                .agg(F.max("rate").alias("rate")))
    key = Window.partitionBy("currency", "date").orderBy("known_from")
    changed = landings.withColumn("before", F.lag("rate").over(key)).filter(~F.col("before").eqNullSafe(F.col("rate")))
    return changed.select("currency", "date", F.row_number().over(key).alias("version"), "rate", "known_from",
                          F.lead("known_from").over(key).alias("known_to"))


def known_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The rates known at ``moment``, so that a backtest uses no later revision: currency, date and rate."""
    since, until = F.col("known_from") <= F.lit(moment), F.col("known_to") > F.lit(moment)
    return versions.filter(since & (until | F.col("known_to").isNull())).select("currency", "date", "rate")
