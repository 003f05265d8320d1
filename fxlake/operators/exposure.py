"""Amounts in foreign currencies: their value in USD on a day, and what balances could lose in a day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.config import CORE_CURRENCIES


def rates_as_of(facts: DataFrame, days: DataFrame, currencies: Sequence[str] = CORE_CURRENCIES) -> DataFrame:
    """The latest fact of each currency on or before each of ``days`` (column ``day``), however old.

    One row per distinct day and currency, with ``rate_date`` and ``rate`` NULL before the currency's first fact. The result is
    bounded by the calendar, not by what is converted with it.
    """
    wanted = days.filter("day is not null").distinct().select(
        F.explode(F.array(*map(F.lit, currencies))).alias("currency"), "day", F.lit(None).cast("struct<rate_date: date, rate: double>").alias("fact"))
    known = facts.filter(F.col("currency").isin(*currencies)).select(
        "currency", F.col("date").alias("day"), F.struct(F.col("date").alias("rate_date"), "rate").alias("fact"))
    # The default frame ends with all rows of the same day, so a fact counts on its own day.
    latest = F.last("fact", ignorenulls=True).over(Window.partitionBy("currency").orderBy("day"))
    return (known.withColumn("asked", F.lit(False)).unionByName(wanted.withColumn("asked", F.lit(True)))
            .withColumn("latest", latest).filter("asked").select("currency", "day", "latest.rate_date", "latest.rate"))


def convert_to_usd(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date``, ``rate`` and ``amount_usd`` to rows with ``currency``, ``day`` and ``amount``; NULL where no rate is known.

    ``rates`` has one row per currency and day, see :func:`rates_as_of`. Every row stays.
    """
    return amounts.join(rates, ["currency", "day"], "left").withColumn("amount_usd", F.col("amount") / F.col("rate"))


def value_at_risk(balances: DataFrame, changes: DataFrame, currencies: Sequence[str] = CORE_CURRENCIES,
                  percents: Mapping[str, int] = {"var_95": 5, "var_99": 1}) -> DataFrame:
    """What each owner's balances could lose in USD in one day, by repeating every past day's rate changes on them.

    ``balances`` has ``owner`` (NULL is an owner, too), ``currency`` and ``balance`` in USD; balances that aren't finite or have no
    currency don't count. A day's result adds up ``balance * (prev_rate / rate - 1)``; currencies without a change that day
    stand still. Each of ``percents`` becomes a column with the loss that this share of days reaches or exceeds. Balances are
    summed up before they meet the changes, and an owner has at most one result for each day of the calendar.
    """
    finite = F.abs("balance") < F.lit(float("inf"))  # NaN is greater than any number
    held = (balances.filter(finite & F.col("currency").isin(*currencies)).groupBy("owner", "currency").agg(F.sum("balance").alias("balance"))
            .groupBy("owner").agg(F.sum("balance").alias("balance_usd"), F.map_from_entries(F.collect_list(F.struct("currency", "balance"))).alias("held")))
    # A currency the owner doesn't hold still adds its days, with a result of 0.
    positions = (held.withColumn("currency", F.explode(F.array(*map(F.lit, currencies))))
                 .withColumn("balance", F.coalesce(F.try_element_at("held", F.col("currency")), F.lit(0.0))))
    moves = changes.select("currency", "date", (F.col("prev_rate") / F.col("rate") - 1).alias("move"))
    by_day = (positions.join(moves, "currency", "left").groupBy("owner", "balance_usd", "date")
              .agg(F.sum(F.col("balance") * F.col("move")).alias("result")))
    n_days = F.size("results")
    lowest = lambda percent: -F.get("results", F.floor((n_days * percent + 99) / 100).cast("int") - 1)
    return (by_day.groupBy("owner", "balance_usd").agg(F.array_sort(F.collect_list(F.when(F.col("date").isNotNull(), F.col("result")))).alias("results"))
            .select("owner", "balance_usd", n_days.cast("long").alias("n_days"),
                    *[lowest(percent).alias(name) for name, percent in percents.items()], F.get("results", F.lit(0)).alias("worst_result")))
