"""Batch write jobs, dashboard feed and quantile queries on the stored tables."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import feature_log, features, health, jobs, streams
from kestrel.sources import tables
from tests.helpers import duck

NOW = dt.datetime(2026, 5, 20, 12, 0, 0)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_published_records_have_one_key_per_feature(spark, odd, scratch):
    out = os.path.join(scratch, "log")
    recs = jobs.publish_feature_records(spark, odd, now=NOW, out_dir=out).collect()
    rows = features.all_features(spark, odd).collect()
    assert len(recs) == len(rows)
    keys = {}
    for r in recs:
        value = json.loads(r["value"])
        assert set(value) == {"entity_id", "feature_name", "feature_value", "computed_at"}
        assert value["computed_at"] == "2026-05-20T12:00:00.000000Z"
        etype, eid, name = json.loads(r["key"])
        assert (eid, name) == (value["entity_id"], value["feature_name"])
        keys.setdefault(r["key"], set()).add((etype, eid, name))
    assert all(len(v) == 1 for v in keys.values())
    with pytest.raises(Exception):  # a run never writes over an existing log
        jobs.publish_feature_records(spark, odd, now=NOW, out_dir=out)


def test_backfill_rerun_replaces_its_output(spark, odd, scratch):
    out = os.path.join(scratch, "features")
    first = jobs.feature_backfill_job(spark, odd, run_time=NOW, out_dir=out).count()
    again = jobs.feature_backfill_job(spark, odd, run_time=NOW, out_dir=out)
    assert again.count() == first == features.all_features(spark, odd).count()
    assert again.filter(F.col("computed_at") != F.lit(NOW)).count() == 0
    keys = ["entity_type", "entity_id", "feature_name", "window_start"]
    assert again.groupBy(*keys).count().filter("count > 1").count() == 0


def test_backfill_rerun_drops_rows_that_are_gone(spark, odd, scratch):
    out, less = os.path.join(scratch, "features"), os.path.join(scratch, "less")
    jobs.feature_backfill_job(spark, odd, run_time=NOW, out_dir=out)
    events = tables.event_messages(spark, odd)
    day = events.agg(F.min(F.to_date("arrival_ts"))).first()[0]
    events.where(F.to_date("arrival_ts") != F.lit(day)).write.parquet(f"{less}/event_messages.parquet")
    tables.content_updates(spark, odd).write.parquet(f"{less}/content_updates.parquet")
    again = jobs.feature_backfill_job(spark, less, run_time=NOW, out_dir=out)
    assert again.count() == features.all_features(spark, less).count()


def test_empty_logs_give_empty_tables(spark, odd, scratch):
    out, none = os.path.join(scratch, "features"), os.path.join(scratch, "none")
    tables.event_messages(spark, odd).where("false").write.parquet(f"{none}/event_messages.parquet")
    tables.content_updates(spark, odd).where("false").write.parquet(f"{none}/content_updates.parquet")
    jobs.feature_backfill_job(spark, odd, run_time=NOW, out_dir=out)
    assert jobs.feature_backfill_job(spark, none, run_time=NOW, out_dir=out).count() == 0
    assert streams.land_event_stream(spark, none).count() == 0
    assert streams.feature_stream_job(spark, none).count() == 0


def test_metadata_records_follow_the_wire_format(spark, odd, scratch):
    got = jobs.metadata_publish_job(spark, odd, out_dir=os.path.join(scratch, "meta")).collect()
    source = {r["update_offset"]: r for r in tables.content_updates(spark, odd).collect()}
    assert len(got) == sum(1 for r in source.values() if r["content_id"] is not None)
    for r in got:
        row, value = source[r["update_offset"]], json.loads(r["value"])
        assert r["key"] == row["content_id"] == value["content_id"]
        assert value["category"] == row["category"] and value["creator_id"] == row["creator_id"]
        ts = row["publish_ts"]
        if ts is None:
            assert value["publish_timestamp"] is None
        else:
            text = ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "") + "Z"
            assert value["publish_timestamp"] == text


def test_dashboard_feed_equals_latest_with_freshness(spark, odd):
    feed = streams.feature_dashboard_feed(spark, odd, now=NOW)
    latest = feature_log.latest_features(spark, odd)
    cols = ["entity_id", "feature_name", "record_offset", "feature_value", "computed_at"]
    assert sorted(map(tuple, feed.select(*cols).collect()), key=repr) == sorted(
        map(tuple, latest.collect()), key=repr)
    fresh = {r["record_offset"]: r["freshness_ms"] for r in
             feature_log.feature_freshness(spark, odd, now=NOW).collect()}
    assert all(fresh[r["record_offset"]] == r["freshness_ms"] for r in feed.collect())


def within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    lo, hi = max(1, exact - math.floor(0.01 * n)), min(n, exact + math.floor(0.01 * n))
    return got in values[lo - 1:hi]


def test_lag_and_freshness_percentiles_are_within_rank_error(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    lags = health.watermark_lag(spark, tables_dir).filter("has_watermark").toPandas()
    for r in health.lag_percentiles(spark, tables_dir).collect():
        vals = lags[lags.vertex_name == r["vertex_name"]].lag_ms.tolist()
        assert r["samples"] == len(vals)
        assert within_rank(vals, 0.5, r["p50_lag_ms"]) and within_rank(vals, 0.99, r["p99_lag_ms"])
    delays = duck(tables_dir, feature_log._DELAYS_SQL + " SELECT * FROM d WHERE family IS NOT NULL AND delay_ms IS NOT NULL")
    for r in feature_log.freshness_percentiles(spark, tables_dir).collect():
        vals = delays[delays.family == r["family"]].delay_ms.tolist()
        assert r["records"] == len(vals)
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            assert within_rank(vals, q, r[col]), (r["family"], col)


def test_skew_report_marks_late_data_differences(spark, odd):
    skew = streams.batch_stream_skew(spark, odd)
    counts = {r["status"]: r["count"] for r in skew.groupBy("status").count().collect()}
    assert counts.get("match", 0) > 0
    assert skew.filter("status = 'match' AND diff != 0").count() == 0
    assert skew.filter("status IN ('batch_only', 'stream_only') AND diff IS NOT NULL").count() == 0


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, odd, scratch):
    from kestrel.streaming.jobs import latest_features

    table, records = latest_features(spark, scratch), tables.feature_records(spark, odd)
    table.merge(records, 0)
    assert set(table.versions().values()) == {0} and len(table.versions()) > 50
    one = records.limit(1).withColumn("record_offset", F.lit(10**9)).withColumn("arrival_ts", F.lit(NOW)).collect()
    changed = spark.createDataFrame(one, records.schema).withColumn("feature_value", F.lit("7"))
    for _ in range(2):  # the second time as after a failure
        table.merge(changed, 1)
    assert sorted(table.versions().values())[-2:] == [0, 1]
    expected = feature_log.latest_features(spark, odd).where(
        (F.col("entity_id") != one[0]["entity_id"]) | ~F.col("feature_name").eqNullSafe(one[0]["feature_name"]))
    rest = table.read().where("record_offset != 1000000000")
    assert table.read().count() == rest.count() + 1
    columns = ["entity_id", "feature_name", "record_offset", "feature_value"]
    assert sorted(map(tuple, rest.select(*columns).collect()), key=repr) == sorted(
        map(tuple, expected.select(*columns).collect()), key=repr)


def test_latest_metadata_stream_survives_restart(spark, data_dir, scratch):
    from kestrel.plans.enrichment import latest_metadata
    from kestrel.streaming import jobs as sjobs

    tables_dir = os.path.join(data_dir, "sf0.01")
    updates = tables.content_updates(spark, tables_dir)
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    ck = os.path.join(out, "_checkpoint")
    updates.filter(F.col("update_offset") % 2 == 0).write.parquet(src, mode="append")
    sjobs.latest_metadata_stream(spark, src, out, ck)
    updates.filter(F.col("update_offset") % 2 == 1).write.parquet(src, mode="append")
    sjobs.latest_metadata_stream(spark, src, out, ck)
    got = sjobs.latest_metadata(spark, out).read().select(
        *latest_metadata(spark, tables_dir).columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, latest_metadata(spark, tables_dir).collect()), key=repr)


def test_feature_vectors_hold_every_named_latest_value(spark, odd):
    latest = feature_log.latest_features(spark, odd).collect()
    want = {}
    for r in latest:
        if r["feature_name"] is not None:
            want.setdefault(r["entity_id"], {})[r["feature_name"]] = r["feature_value"]
    got = {r["entity_id"]: (dict(r["features"]), r["n_features"])
           for r in feature_log.entity_feature_vector(spark, odd).collect()}
    assert got == {e: (m, len(m)) for e, m in want.items()}


def test_history_defaults_to_the_busiest_entity(spark, odd):
    records = tables.feature_records(spark, odd)
    busiest = feature_log.busiest_entity(records)
    history = feature_log.entity_feature_history(spark, odd)
    assert history.count() == records.filter(F.col("entity_id") == busiest).count() > 0


def test_wire_records_decode_to_the_published_features(spark, odd):
    from kestrel.operators.store import decode_wire_records

    columns = ["entity_id", "feature_name", "feature_value"]
    decoded = decode_wire_records(jobs.publish_feature_records(spark, odd, now=NOW)).select(*columns)
    published = features.all_features(spark, odd).select(*columns)
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, published.collect()), key=repr)


def test_long_histories_get_more_shuffle_partitions(spark, monkeypatch):
    from kestrel import session

    monkeypatch.setattr(session, "TASK_ROWS", 10)
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    with session.bounded_tasks(spark, 1001):
        assert spark.conf.get(setting) == "101"
    assert spark.conf.get(setting) == before
