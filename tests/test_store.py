"""Feature log: latest values, upserts, lookups and validation."""

import datetime as dt
import random

from pyspark.sql import functions as F

from kestrel.operators import store
from kestrel.schemas import FEATURE_RECORDS, LOOKUP_REQUESTS
from tests.helpers import ts

T0 = ts("2026-05-04T10:00:00Z")


def record(off, secs, entity, name, value="1", computed="2026-05-04T10:00:00.000000Z"):
    return (off, T0 + dt.timedelta(seconds=secs), entity, name, value, computed)


def test_latest_uses_log_order_and_exact_pairs(spark):
    rows = [record(0, 0, "a_b", "c"), record(1, 0, "a", "b_c"),
            record(2, 5, "u", "click_rate", "0.10"), record(3, 5, "u", "click_rate", "0.20"),
            record(4, 1, "u", "click_rate", "0.30"), record(5, 0, "u", None, "7"),
            record(6, 9, "u", None, "8")]
    got = {(r["entity_id"], r["feature_name"]): r["feature_value"]
           for r in store.latest_features(spark.createDataFrame(rows, FEATURE_RECORDS)).collect()}
    assert got == {("a_b", "c"): "1", ("a", "b_c"): "1", ("u", "click_rate"): "0.20", ("u", None): "8"}


def test_upsert_in_any_batches_equals_latest(spark):
    rnd = random.Random(3)
    rows = [record(i, rnd.randint(0, 300), f"e{rnd.randint(0, 9)}", rnd.choice(["click_rate", None]),
                   str(i)) for i in range(300)]
    log = spark.createDataFrame(rows, FEATURE_RECORDS)
    want = sorted((tuple(r) for r in store.latest_features(log).collect()), key=repr)
    for edges in ([0, 301], [0, 50, 51, 200, 301], list(range(0, 302, 30))):
        snap = spark.createDataFrame([], log.select(*store.LATEST_COLUMNS, "arrival_ts").schema)
        for lo, hi in zip(edges, edges[1:]):
            batch = log.filter((F.col("record_offset") >= lo) & (F.col("record_offset") < hi))
            snap = store.merge_latest(snap, batch)
            snap = store.merge_latest(snap, batch)  # applying a batch twice is harmless
            snap = spark.createDataFrame(snap.collect(), snap.schema)
        assert sorted((tuple(r) for r in snap.select(*store.LATEST_COLUMNS).collect()), key=repr) == want


def test_lookup_trims_the_request_only(spark):
    rows = [record(0, 0, "u1", "click_rate"), record(1, 0, " u1", "click_rate")]
    latest = store.latest_features(spark.createDataFrame(rows, FEATURE_RECORDS))
    assert [r["record_offset"] for r in store.lookup_entity(latest, "\tu1 ").collect()] == [0]
    assert store.lookup_entity(latest, "  ").count() == 2
    assert store.lookup_entity(latest, "U1").count() == 0


def test_serving_answers_with_values_known_at_request_time(spark):
    rows = [record(0, 0, "u1", "click_rate", "0.1"), record(1, 10, "u1", "click_rate", "0.2"),
            record(2, 20, "u1", "avg_dwell_time", "5.0"), record(3, 10, "u1", "click_rate", "0.3")]
    requests = [(1, T0 + dt.timedelta(seconds=5), "u1"), (2, T0 + dt.timedelta(seconds=10), " u1\t"),
                (2, T0 + dt.timedelta(seconds=10), " u1\t"), (3, T0, "nobody"), (4, T0, "   "),
                (5, T0, None), (6, T0 - dt.timedelta(seconds=1), "u1")]
    got = sorted((r["request_id"], r["entity_id"], r["feature_name"], r["feature_value"]) for r in
                 store.serve_lookups(spark.createDataFrame(requests, LOOKUP_REQUESTS),
                                     spark.createDataFrame(rows, FEATURE_RECORDS)).collect())
    assert got == [(1, "u1", "click_rate", "0.1"), (2, "u1", "click_rate", "0.3")]


def test_validation_reports_first_failed_check(spark):
    rows = [record(0, 0, "u", None), record(1, 0, "u", "clicks"), record(2, 0, "u", "click_rate", "x"),
            record(3, 0, "u", "click_rate", "1", "yesterday"), record(4, 0, "u", "affinity_news", "3"),
            record(5, 0, "u", "affinity_", "3", "2026-05-04 11:00:31.123")]
    got = {r["record_offset"]: r["reason"] for r in
           store.invalid_feature_records(spark.createDataFrame(rows, FEATURE_RECORDS)).collect()}
    assert got == {0: "null_name", 1: "unknown_name", 2: "bad_value", 3: "bad_time"}


def test_freshness_is_not_clamped(spark):
    rows = [record(0, 0, "u", "click_rate", computed="2026-05-04T10:00:00.000500Z"),
            record(1, 0, "u", "affinity_news", computed="2026-05-04 10:00:10.000"),
            record(2, 0, "u", "click_rate", computed="junk")]
    got = {r["record_offset"]: r["freshness_ms"] for r in store.freshness(
        spark.createDataFrame(rows, FEATURE_RECORDS), F.lit(ts("2026-05-04T10:00:01Z"))).collect()}
    assert got == {0: 999.5, 1: -9000.0, 2: None}


def test_feature_vector_holds_current_values(spark):
    rows = [record(0, 0, "u", "click_rate", "0.1"), record(1, 1, "u", "click_rate", "0.2"),
            record(2, 0, "u", "affinity_news", "4"), record(3, 0, "u", None, "9")]
    row = store.feature_vectors(store.latest_features(spark.createDataFrame(rows, FEATURE_RECORDS))).first()
    assert row["features"] == {"click_rate": "0.2", "affinity_news": "4"} and row["n_features"] == 2


def test_history_numbers_records_per_feature_in_log_order(spark):
    rnd = random.Random(11)
    rows = [record(i, rnd.randint(0, 50), rnd.choice(["u", "v"]), rnd.choice(["click_rate", None, "affinity_x"]))
            for i in range(500)]
    got = {r["record_offset"]: r["seq"] for r in
           store.entity_history(spark.createDataFrame(rows, FEATURE_RECORDS), " u ").collect()}
    want, seen = {}, {}
    for r in sorted((r for r in rows if r[2] == "u"), key=lambda r: (r[1], r[0])):
        seen[r[3]] = seen.get(r[3], 0) + 1
        want[r[0]] = seen[r[3]]
    assert got == want


def test_numbering_spans_many_ranges(spark):
    from kestrel.operators.ordered import number_in_order

    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 40), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, t int, k int")
    got = {r["k"]: r["seq"] for r in number_in_order(df, ["g"], ["t", "k"], partitions=7).collect()}
    want, seen = {}, {}
    for g, t, k in sorted(rows, key=lambda r: (r[1], r[2])):
        seen[g] = seen.get(g, 0) + 1
        want[k] = seen[g]
    assert got == want


def test_lookups_of_a_hot_entity_match_brute_force(spark):
    rnd = random.Random(8)
    rows = [record(i, rnd.randint(0, 400), rnd.choice(["hot", "hot", "hot", "u", "v"]),
                   rnd.choice(["click_rate", "affinity_x", None]), str(i)) for i in range(600)]
    requests = [(i, T0 + dt.timedelta(seconds=rnd.randint(-20, 420)), rnd.choice(["hot", "u", "w"]))
                for i in range(150)]
    got = {(r["request_id"], r["feature_name"]): r["feature_value"] for r in
           store.serve_lookups(spark.createDataFrame(requests, LOOKUP_REQUESTS),
                               spark.createDataFrame(rows, FEATURE_RECORDS)).collect()}
    want = {}
    for request, when, entity in requests:
        for r in sorted((r for r in rows if r[2] == entity and r[1] <= when), key=lambda r: (r[1], r[0])):
            want[request, r[3]] = r[4]
    assert got == want


def test_values_carry_over_many_ranges(spark):
    from kestrel.operators.ordered import carry_forward

    rnd = random.Random(9)
    rows = [(rnd.choice(["a", "a", "a", "b", None]), i, i if rnd.random() < 0.01 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    want, last = {}, {}
    for g, t, v in rows:
        last[g] = v if v is not None else last.get(g)
        want[t] = last[g]
    assert {r["t"]: r["v"] for r in carry_forward(df, ["g"], ["t"], "v", partitions=9).collect()} == want
