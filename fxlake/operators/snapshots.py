"""Latest-rate poll bodies: flattening, quarantine, duplicate landings, latest USD quotes.

A poll body is parsed once against a declared schema whose ``rates`` values stay
untyped (``variant``), so each entry can be checked for being a JSON number; one
bad entry (``"N/A"``, ``null``) never discards the rest of the body.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.config import BASE_CURRENCY, SNAPSHOT_SOURCE_TAG, RunContext
from fxlake.functions.dates import utc_date
from fxlake.schemas import RATES_BODY

REASON_HTTP = "http_error"
REASON_EMPTY = "empty_body"
REASON_INVALID = "invalid_json"
REASON_NO_RATES = "no_rates"
REASON_NO_TARGETS = "no_target_rates"


def _is_json_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") \
        | kind.startswith("DECIMAL")


def _parsed(body: Column, kind: str) -> Column:
    """A body that is one JSON value, and nothing else, read as ``kind``; NULL otherwise.

    Spark's parser stops after the first value. As the only entry of an array, a body with anything behind it is an error.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), body, F.lit("\n]")), f"array<{kind}>", strict)
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def _rates(body: Column) -> Column:
    """The entries of a body's ``rates``, the last of each repeated key; NULL if the body isn't a JSON object with such an object."""
    rates = _parsed(body, RATES_BODY).getField("rates")
    keys = F.map_keys(rates)
    last = F.filter(F.map_entries(rates), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), last).otherwise(F.map_entries(rates))


def _is_usable(entry: Column, base: Column) -> Column:
    return (entry["key"] != base) & _is_json_number(entry["value"])


def rate_entries(payloads: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per usable rates entry of a successful poll, with the poll's metadata.

    Usable: the key equals a target currency exactly (case counts), differs from the
    poll's base, and its value is a JSON number. The target set is the label lookup,
    a small reference table the planner broadcasts.
    """
    entries = (payloads.filter(F.col("http_status") == 200)
               .select("payload_id", "base", "fetched_at", F.explode(_rates(F.col("body"))).alias("entry"))
               .filter(_is_usable(F.col("entry"), F.col("base")))
               .select("payload_id", "base", "fetched_at", "entry.key", "entry.value"))
    targets = labels.select(F.col("currency").alias("key")).distinct()
    return (entries.join(targets, "key", "left_semi")
            .select("payload_id", "base", F.col("key").alias("currency"),
                    F.try_variant_get(F.col("value"), "$", "double").alias("rate"),
                    "fetched_at"))


def stamp_snapshot_lineage(entries: DataFrame, run: RunContext,
                           source: str = SNAPSHOT_SOURCE_TAG) -> DataFrame:
    """Raw-snapshot rows: poll id, base, currency, rate, UTC poll date text, lineage."""
    return entries.select(
        "payload_id", "base", "currency", "rate",
        F.date_format(utc_date(F.col("fetched_at")), "yyyy-MM-dd").alias("date"),
        F.lit(run.run_time).cast("timestamp").alias("_ingested_at"),
        F.lit(run.run_id).alias("_run_id"),
        F.lit(source).alias("_source"),
    )


def quarantine_payloads(payloads: DataFrame, labels: DataFrame) -> DataFrame:
    """Polls that yield no usable rate, with the first reason that applies.

    Reasons in order: HTTP error, empty body, invalid JSON, no ``rates`` object, no usable entry. Each poll is judged by itself, in
    one scan; the target currencies go along as one small array from the label lookup.
    """
    body, targets = F.col("body"), labels.agg(F.collect_set("currency").alias("targets"))
    usable = F.exists("rates", lambda e: _is_usable(e, F.col("base")) & F.array_contains("targets", e["key"]))
    is_json = _parsed(body, "string").isNotNull() | body.rlike(r"^\s*null\s*$")
    reason = (F.when(F.col("http_status") != 200, F.lit(REASON_HTTP))
              .when(body.isNull() | body.rlike(r"(?U)^\s*$"), F.lit(REASON_EMPTY))
              .when(F.col("rates").isNull() & ~is_json, F.lit(REASON_INVALID))
              .when(F.col("rates").isNull(), F.lit(REASON_NO_RATES))
              .when(~usable, F.lit(REASON_NO_TARGETS)))
    return (payloads.withColumn("rates", _rates(body)).crossJoin(F.broadcast(targets))  # one row
            .select("payload_id", "base", "fetched_at", "http_status", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def count_by_base(snapshot: DataFrame) -> DataFrame:
    """Raw snapshot rows per base currency."""
    return snapshot.groupBy("base").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_landings(payloads: DataFrame) -> DataFrame:
    """Polls landed more than once: same run, base, fetch time and body (NULL bodies equal).

    Bodies are grouped by their SHA-256 digest, so the shuffle moves 64-character
    digests instead of whole bodies.
    """
    return (payloads.groupBy("run_id", "base", "fetched_at",
                             F.sha2(F.col("body"), 256).alias("digest"))
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min("payload_id").alias("first_payload_id"),
                 F.max("landed_at").alias("last_landed_at"))
            .filter(F.col("n_copies") >= 2)
            .drop("digest"))


def repeated_landings(payloads: DataFrame) -> DataFrame:
    """``payload_id`` of every landing of a poll but its first (the lowest id)."""
    copies = Window.partitionBy("run_id", "base", "fetched_at", "digest").orderBy("payload_id")
    return (payloads.select("payload_id", "run_id", "base", "fetched_at", F.sha2("body", 256).alias("digest"))
            .withColumn("copy", F.row_number().over(copies)).filter("copy > 1").select("payload_id"))


def daily_quote_bars(entries: DataFrame, repeated: DataFrame) -> DataFrame:
    """One bar per base, currency and UTC day of polling: number of quotes, first, highest, lowest and last rate.

    Only finite rates above 0 count. ``repeated`` names the polls to leave out because they landed before. Of quotes polled at
    the same moment the lowest payload id comes first. A day without quotes has no bar.
    """
    rate, at = F.col("rate"), F.struct("fetched_at", "payload_id")
    usable = entries.filter((rate > 0) & (rate < F.lit(float("inf")))).join(repeated, "payload_id", "left_anti")
    return usable.groupBy("base", "currency", utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_quotes"), F.min_by(rate, at).alias("open_rate"), F.max(rate).alias("high_rate"),
        F.min(rate).alias("low_rate"), F.max_by(rate, at).alias("close_rate"))


def latest_usd_quotes(entries: DataFrame, fetched_before: dt.datetime | None = None,
                      by_day: bool = False) -> DataFrame:
    """Per currency (and UTC poll day with ``by_day``), the newest usable USD quote.

    Only base-USD entries with a finite rate above 0 count; the pick is the latest
    fetch time, then the highest rate, then the lowest payload id, as one ``max_by``
    that aggregates partially before the shuffle.
    """
    usd = entries.filter((F.col("base") == BASE_CURRENCY) & (F.col("rate") > 0)
                         & (F.col("rate") < F.lit(float("inf"))))
    if fetched_before is not None:
        usd = usd.filter(F.col("fetched_at") < F.lit(fetched_before))
    keys = [F.col("currency")]
    if by_day:
        keys.append(utc_date(F.col("fetched_at")).alias("day"))
    pick = F.max_by(F.struct("rate", "fetched_at"),
                    F.struct(F.col("fetched_at"), F.col("rate"), (-F.col("payload_id")).alias("p")))
    out = usd.groupBy(*keys).agg(pick.alias("q"))
    cols = ["currency", F.col("q.rate").alias("rate"), F.lit(BASE_CURRENCY).alias("base"),
            utc_date(F.col("q.fetched_at")).alias("date")]
    if by_day:
        cols.append("day")
    return out.select(*cols)


def cross_base_check(entries: DataFrame, off_pct: float = 1.0) -> DataFrame:
    """Quotes of other bases against the rate that the same day's newest USD quotes imply, per base and day.

    A quote is compared if its currency and its base both have a USD quote that day. The USD quotes go along as one map a
    day, which holds at most one entry for each currency. Both sides are shuffled by day: from the size of the poll files, the
    planner takes the quotes inside their bodies for few enough to send them all through the driver.
    """
    usd = (latest_usd_quotes(entries, by_day=True).groupBy("day")
           .agg(F.map_from_entries(F.collect_list(F.struct("currency", "rate"))).alias("usd")))
    quotes = entries.filter(F.col("base") != BASE_CURRENCY).withColumn("day", utc_date(F.col("fetched_at")))
    implied = F.try_element_at("usd", F.col("currency")) / F.try_element_at("usd", F.col("base"))
    gap = (F.col("rate") - F.col("implied")) / F.col("implied") * 100
    worst = F.min(F.struct((-F.abs("gap")).alias("size"), "currency", "gap"))
    return (quotes.join(usd.hint("merge"), "day").withColumn("implied", implied).withColumn("gap", gap).filter("gap is not null")
            .groupBy("base", "day").agg(F.count(F.lit(1)).alias("n_quotes"), F.count_if(F.abs("gap") > off_pct).alias("n_off"),
                                        worst.alias("worst"))
            .select("base", "day", "n_quotes", "n_off", F.col("worst.currency").alias("worst_currency"),
                    F.col("worst.gap").alias("worst_gap_pct")))
