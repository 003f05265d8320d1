"""Revisions over time, suspect rates, quote bars, conversion and value at risk on small cases with known answers."""

import datetime as dt
import math

import pytest

from fxlake.operators import exposure, facts, quality, snapshots

D, T = dt.date, dt.datetime
FACT = "currency string, date date, rate double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_fact_versions(spark):
    day, landed = D(2024, 1, 1), lambda n: T(2024, 1, n)
    lines = [("BRL", day, 5.0, landed(2)), ("BRL", day, 5.0, landed(3)), ("BRL", day, 6.0, landed(4)), ("BRL", day, 5.5, landed(4)),
             ("BRL", day, 5.0, landed(5)), ("BRL", day, 5.0, landed(5)), ("EUR", day, 0.9, landed(4))]
    versions = facts.fact_versions(spark.createDataFrame(lines, "currency string, obs_day date, rate double, landed_at timestamp"))
    assert rows(versions, "currency", "version") == [
        ("BRL", day, 1, 5.0, landed(2), landed(4)), ("BRL", day, 2, 6.0, landed(4), landed(5)), ("BRL", day, 3, 5.0, landed(5), None),
        ("EUR", day, 1, 0.9, landed(4), None)]
    assert rows(facts.known_at(versions, landed(3)), "currency") == [("BRL", day, 5.0)]
    assert rows(facts.known_at(versions, landed(4)), "currency") == [("BRL", day, 6.0), ("EUR", day, 0.9)]


def test_suspect_rates(spark):
    rates = [("BRL", D(2024, 1, n), 0.2 if n == 4 else 5.0) for n in range(1, 9)] + [("EUR", D(2024, 1, 1), 7.0)]
    rates += [("INR", D(2024, 1, 1), 4.0), ("INR", D(2024, 3, 1), 5.0), ("CHF", D(2024, 1, 1), 1.0), ("CHF", D(2024, 1, 2), 1.5)]
    found = quality.suspect_rates(spark.createDataFrame(rates, FACT))
    assert rows(found, "currency", "date") == [("BRL", D(2024, 1, 4), 0.2, 5.0, 0.04),  # 5 / 4 is just the factor, so INR isn't suspect
                                               ("CHF", D(2024, 1, 1), 1.0, 1.5, 1 / 1.5), ("CHF", D(2024, 1, 2), 1.5, 1.0, 1.5)]


def test_daily_quote_bars(spark):
    noon, night = T(2024, 1, 1, 12), T(2024, 1, 1, 23, 59)
    entries = [(1, "USD", "BRL", 5.0, noon), (2, "USD", "BRL", 4.0, noon), (3, "USD", "BRL", 6.0, night), (4, "USD", "BRL", 5.5, night),
               (5, "USD", "BRL", 6.0, night), (6, "USD", "BRL", -1.0, night), (7, "USD", "BRL", math.inf, night), (8, "USD", "BRL", 9.0, T(2024, 1, 3))]
    polls = [(n, "run", base, at, body) for n, base, at, body in
             ((1, "USD", noon, "a"), (3, "USD", night, "b"), (5, "USD", night, "b"), (9, "EUR", night, "b"), (10, "USD", night, None))]
    repeated = snapshots.repeated_landings(spark.createDataFrame(polls, "payload_id long, run_id string, base string, fetched_at timestamp, body string"))
    assert rows(repeated, "payload_id") == [(5,)]
    bars = snapshots.daily_quote_bars(spark.createDataFrame(entries, "payload_id long, base string, currency string, rate double, fetched_at timestamp"), repeated)
    assert rows(bars, "day") == [("USD", "BRL", D(2024, 1, 1), 4, 5.0, 6.0, 4.0, 5.5), ("USD", "BRL", D(2024, 1, 3), 1, 9.0, 9.0, 9.0, 9.0)]


def test_conversion_takes_the_last_earlier_rate(spark):
    known = spark.createDataFrame([("BRL", D(2024, 1, 5), 5.0), ("BRL", D(2024, 1, 8), 4.0), ("EUR", D(2024, 1, 9), 0.5)], FACT)
    amounts = spark.createDataFrame([(1, "BRL", D(2024, 1, 7), 10.0), (2, "BRL", D(2024, 1, 8), 10.0), (3, "BRL", D(2024, 1, 4), 10.0),
                                     (4, None, D(2024, 1, 8), 10.0), (5, "EUR", None, 10.0), (6, "BRL", D(2030, 1, 1), None), (7, "BRL", D(2024, 1, 7), 20.0)],
                                    "id int, currency string, day date, amount double")
    converted = exposure.convert_to_usd(amounts, exposure.rates_as_of(known, amounts.select("day")))
    assert rows(converted.select("id", "rate_date", "amount_usd"), "id") == [
        (1, D(2024, 1, 5), 2.0), (2, D(2024, 1, 8), 2.5), (3, None, None), (4, None, None), (5, None, None), (6, D(2024, 1, 8), None), (7, D(2024, 1, 5), 4.0)]


@pytest.mark.parametrize("n_days", [0, 1, 40])
def test_value_at_risk(spark, n_days):
    balances = [("a", "BRL", 100.0), ("a", "BRL", 100.0), ("a", None, 5.0), ("a", "EUR", math.nan), (None, "EUR", 50.0), ("none", "BRL", None)]
    # On day n the balance in BRL loses n percent.
    changes = [("BRL", D(2024, 1, 1) + dt.timedelta(n), 1 - n / 100, 1.0) for n in range(1, n_days + 1)] + [("XYZ", D(2023, 1, 1), 9.0, 1.0)]
    risk = exposure.value_at_risk(spark.createDataFrame(balances, "owner string, currency string, balance double"),
                                  spark.createDataFrame(changes, "currency string, date date, prev_rate double, rate double"))
    expected = {0: [None, None, None], 1: [2.0, 2.0, -2.0], 40: [78.0, 80.0, -80.0]}[n_days]
    other, a = rows(risk, "owner")
    assert a[:3] == ("a", 200.0, n_days) and [x if x is None else round(x, 9) for x in a[3:]] == expected
    assert other == (None, 50.0, n_days, *([0.0] * 3 if n_days else [None] * 3))
