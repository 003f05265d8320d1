"""Type-2 dimension versioning, fact merges and poll flattening on small made-up inputs."""

import datetime as dt


from fxlake.operators import dimension, facts as facts_ops, snapshots

D = dt.date


def snap(spark, rows):
    return spark.createDataFrame([(c, r, "USD", D(2024, 1, 1)) for c, r in rows],
                                 "currency string, rate double, base string, date date")


def current(dim):
    return {r.currency: r.rate for r in dim.filter("is_current").collect()}


def test_scd2_sequence(spark):
    dim, _ = dimension.scd2_apply(None, snap(spark, [("BRL", 5.00), ("EUR", 0.800)]), D(2024, 1, 1))
    assert dim.count() == 2
    dim, _ = dimension.scd2_apply(dim, snap(spark, [("BRL", 5.25), ("EUR", 0.804)]), D(2024, 1, 2))
    dim = dim.cache()
    assert dim.count() == 3 and current(dim) == {"BRL": 5.25, "EUR": 0.8}
    again, changes = dimension.scd2_apply(dim, snap(spark, [("BRL", 5.25), ("EUR", 0.804)]),
                                          D(2024, 1, 2))
    assert changes.isEmpty() and again.count() == 3
    dim, _ = dimension.scd2_apply(dim, snap(spark, [("EUR", 0.812), ("JPY", 150.0)]), D(2024, 1, 3))
    dim = dim.cache()
    assert dim.count() == 3 and "JPY" not in current(dim)
    dim, _ = dimension.scd2_apply(dim, snap(spark, [("EUR", 0.820)]), D(2024, 1, 4))
    assert dim.count() == 4 and current(dim)["EUR"] == 0.82
    assert dimension.integrity_problems(dim).isEmpty()
    closed = dim.filter("currency = 'BRL' AND NOT is_current").first()
    assert (closed.valid_from, closed.valid_to) == (D(2024, 1, 1), D(2024, 1, 2))


def test_threshold_is_strict_and_in_doubles(spark):
    cur = snap(spark, [("A", 1.00), ("B", 5.00)])
    new = snap(spark, [("A", 1.02), ("B", 5.10)])
    assert [r.currency for r in dimension.threshold_changes(new, cur).collect()] == ["A"]


def test_replay_matches_sequential_application(spark):
    days = [(D(2024, 1, 1), [("BRL", 5.0), ("EUR", 0.8)]),
            (D(2024, 1, 2), [("BRL", 5.05), ("EUR", 0.81), ("JPY", 150.0)]),
            (D(2024, 1, 3), [("BRL", 5.11), ("EUR", 0.82)]),
            (D(2024, 1, 4), [("BRL", 5.2)])]
    daily = spark.createDataFrame(
        [(c, day, r, "USD", day) for day, quotes in days for c, r in quotes],
        "currency string, day date, rate double, base string, date date")
    replayed = dimension.replay_versions(daily)
    dim = None
    for day, quotes in days:
        s = spark.createDataFrame([(c, r, "USD", day) for c, r in quotes],
                                  "currency string, rate double, base string, date date")
        dim, _ = dimension.scd2_apply(dim, s, day)
        dim = dim.cache()
    cols = list(dimension.DIM_COLUMNS)
    assert sorted(replayed.select(*cols).collect()) == sorted(dim.select(*cols).collect())
    assert dimension.integrity_problems(replayed).isEmpty()


def test_integrity_finds_problems(spark):
    bad = spark.createDataFrame([
        ("X", 1.0, "USD", D(2024, 1, 1), D(2024, 1, 1), D(2024, 1, 5), True),
        ("X", 1.1, "USD", D(2024, 1, 3), D(2024, 1, 3), D(9999, 12, 31), True),
    ], "currency string, rate double, base string, date date, valid_from date, valid_to date, "
       "is_current boolean")
    problems = {r.problem for r in dimension.integrity_problems(bad).collect()}
    assert problems == {"many_current", "overlap", "open_mismatch"}


def fact_rows(spark, rows, at):
    return spark.createDataFrame(
        [(c, "USD", d, r, "post_pandemic", at) for c, d, r in rows],
        "currency string, base string, date date, rate double, regime string, "
        "_processed_at timestamp")


def test_merge_insert_only_and_upsert(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    stored = fact_rows(spark, [("BRL", D(2024, 1, 1), 5.0)], t0)
    batch = fact_rows(spark, [("BRL", D(2024, 1, 1), 5.5), ("BRL", D(2024, 1, 2), 5.1)], t1)
    merged = facts_ops.merge_new_facts(stored, batch)
    assert sorted(r.rate for r in merged.collect()) == [5.0, 5.1]
    assert sorted(facts_ops.merge_new_facts(merged, batch).collect()) == sorted(merged.collect())
    upserted = facts_ops.upsert_facts(stored, batch)
    assert sorted(r.rate for r in upserted.collect()) == [5.1, 5.5]
    assert list(upserted.columns) == list(facts_ops.FACT_COLUMNS)


def test_conform_picks_latest_landing(spark):
    valid = spark.createDataFrame([
        ("BRL", D(2024, 1, 1), 5.0, dt.datetime(2024, 1, 2)),
        ("BRL", D(2024, 1, 1), 5.5, dt.datetime(2024, 1, 9)),
        ("BRL", D(2024, 1, 1), 5.4, dt.datetime(2024, 1, 9)),
    ], "currency string, obs_day date, rate double, landed_at timestamp")
    assert facts_ops.conform_facts(valid, dt.datetime(2024, 2, 1)).first().rate == 5.5
    assert facts_ops.first_landed_facts(valid).first().rate == 5.0


def test_poll_flattening(spark):
    labels = spark.createDataFrame([("Brazil", "BRL", False), ("Euro", "EUR", True),
                                    ("United States", "USD", False)],
                                   "label string, currency string, inverted boolean")
    t = dt.datetime(2024, 1, 2, 23, 59)
    # Made-up poll bodies: good, partly bad entries, empty, truncated, and an HTTP failure.
    polls = spark.createDataFrame([
        (1, "r", "USD", t, t, 200, '{"rates":{"USD":1,"BRL":5.0,"EUR":0.8,"NOK":9.3}}', "p"),
        (2, "r", "EUR", t, t, 200, '{"rates":{"EUR":1,"BRL":6.25,"USD":1.25,"eur":2}}', "p"),
        (3, "r", "USD", t, t, 200, '{"rates":{"BRL":"N/A","EUR":null,"USD":1}}', "p"),
        (4, "r", "USD", t, t, 200, "{}", "p"),
        (5, "r", "USD", t, t, 200, '{"rates":{"BRL":5', "p"),
        (6, "r", "USD", t, t, 503, None, "p"),
        (7, "r", "USD", t, t, 200, "   ", "p"),
        (8, "r", "GBP", t, t, 200, '{"rates":{"BRL":5.5,"GBP":1,"BRL":6.5}}', "p"),
        (9, "r", "GBP", t, t, 200, '{"rates":{"BRL":5.5}} and more', "p"),
    ], "payload_id bigint, run_id string, base string, fetched_at timestamp, landed_at timestamp, "
       "http_status int, body string, poller string")
    entries = snapshots.rate_entries(polls, labels)
    got = sorted((r.payload_id, r.currency, r.rate) for r in entries.collect())
    assert got == [(1, "BRL", 5.0), (1, "EUR", 0.8), (2, "BRL", 6.25), (2, "USD", 1.25),
                   (8, "BRL", 6.5)]
    q = {r.payload_id: r.reason for r in snapshots.quarantine_payloads(polls, labels).collect()}
    assert q == {3: "no_target_rates", 4: "no_rates", 5: "invalid_json", 6: "http_error",
                 7: "empty_body", 9: "invalid_json"}
    latest = snapshots.latest_usd_quotes(entries).collect()
    assert sorted((r.currency, r.rate, r.date) for r in latest) == [
        ("BRL", 5.0, D(2024, 1, 2)), ("EUR", 0.8, D(2024, 1, 2))]
