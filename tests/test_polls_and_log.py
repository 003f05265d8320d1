"""Which poll bodies count as valid JSON, and what the load log says about small landings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxlake.operators import quality, snapshots

D = dt.date


@pytest.mark.parametrize("body,rate,reason", [
    ('{"rates":{"BRL":5.0}}', 5.0, None),
    (' {"rates":{"BRL":4,"BRL":5e0,"EUR":"N/A"}} \n', 5.0, None),
    ('{"rates":{"BRL":5.0}}}', None, "invalid_json"),
    ("{'rates':{'BRL':5.0}}", None, "invalid_json"),
    ('{"rates":{"BRL":NaN}}', None, "invalid_json"),
    ('{"rates":{"BRL":5.0}} {}', None, "invalid_json"),
    ('{},{"rates":{"BRL":5.0}}', None, "invalid_json"),
    ('{"rates":{"BRL":', None, "invalid_json"),
    ("[]", None, "no_rates"), ("null", None, "no_rates"), ('"x"', None, "no_rates"), ("12", None, "no_rates"), ("{}", None, "no_rates"),
    ('{"rates":[5]}', None, "no_rates"), ('{"rates":null}', None, "no_rates"),
    ('{"rates":{"USD":1,"BRL":"5"}}', None, "no_target_rates"), (" ", None, "empty_body"), (None, None, "empty_body"),
])
def test_poll_bodies(spark, body, rate, reason):
    polls = spark.createDataFrame([(1, "USD", dt.datetime(2024, 1, 1), 200, body)], "payload_id long, base string, fetched_at timestamp, http_status int, body string")
    labels = spark.createDataFrame([("Brazil", "BRL", False), ("Euro", "EUR", True)], "label string, currency string, inverted boolean")
    assert [r.rate for r in snapshots.rate_entries(polls, labels).collect()] == ([] if rate is None else [rate])
    assert [r.reason for r in snapshots.quarantine_payloads(polls, labels).collect()] == ([] if reason is None else [reason])


def test_load_log(spark):
    rows = [(1, "BRL", D(2024, 1, 1), 5.0, None), (1, "BRL", D(2024, 1, 1), 5.0, None), (1, None, None, None, "bad_rate"),
            (2, "BRL", D(2024, 1, 1), 5.0, None), (2, "BRL", D(2024, 1, 2), 5.1, None),
            (3, "BRL", D(2024, 1, 1), 6.0, None), (3, "BRL", D(2024, 1, 1), 7.0, None), (4, None, None, None, "bad_date")]
    lines = (spark.createDataFrame(rows, "day int, currency string, obs_day date, rate double, reason string")
             .withColumn("landed_at", F.expr("timestamp'2024-01-05 08:00:00' + make_dt_interval(day)")))
    assert [tuple(r) for r in quality.load_log(lines).orderBy("landing_day").collect()] == [
        (D(2024, 1, 6), 3, 2, 1, 0, D(2024, 1, 1), D(2024, 1, 1)), (D(2024, 1, 7), 2, 2, 1, 0, D(2024, 1, 1), D(2024, 1, 2)),
        (D(2024, 1, 8), 2, 2, 0, 1, D(2024, 1, 1), D(2024, 1, 1)), (D(2024, 1, 9), 1, 0, 0, 0, None, None)]
