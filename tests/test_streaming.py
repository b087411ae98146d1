"""Streaming jobs over several micro-batches, with stops and restarts."""

import datetime as dt
import json
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.operators import ingest
from kestrel.plans import lateness as late_plans
from kestrel.plans.streams import job_result
from kestrel.schemas import CONTENT_UPDATES, EVENT_MESSAGES
from kestrel.streaming import feature_job, jobs
from kestrel.streaming.batches import BatchTables
from tests.helpers import normalize, ts


def payload(user, kind, when, content="c1", dwell=1000):
    return json.dumps({"user_id": user, "content_id": content, "event_type": kind,
                       "dwell_time_ms": dwell, "timestamp": when})


def land_files(spark, folder, batches, start_offset=0):
    """Write each list of payloads as its own file, in order, arriving a second apart."""
    offset = start_offset
    for batch in batches:
        rows = []
        for p in batch:
            rows.append((offset, 0, ts("2023-10-27T12:00:00Z") + dt.timedelta(seconds=offset), p))
            offset += 1
        spark.createDataFrame(rows, EVENT_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return offset


def test_click_arriving_after_a_later_hour_is_dropped(spark, scratch):
    src = os.path.join(scratch, "events")
    land_files(spark, src, [
        [payload("user_123", "view", "2023-10-27T10:05:00Z"),
         payload("user_123", "click", "2023-10-27T10:15:00Z"),
         payload("user_123", "view", "2023-10-27T10:25:00Z")],
        [payload("user_123", "view", "2023-10-27T11:10:00Z")],
        [payload("user_123", "click", "2023-10-27T10:45:00Z")],
        [payload("user_123", "view", "2023-10-27T13:00:00Z")],
    ])
    out = os.path.join(scratch, "out")
    job = feature_job.FeatureStreamJob(out, affinity=False, max_files_per_trigger=1)
    job.start(spark, src, None, checkpoint=os.path.join(out, "_checkpoint"))
    rows = feature_job.written(spark, out, "user_windows", feature_job.USER_WINDOWS).collect()
    by_hour = {r["window_start"]: (r["events"], r["clicks"], r["click_rate"]) for r in rows}
    assert by_hour[dt.datetime(2023, 10, 27, 10)] == (3, 1, "0.33")
    assert by_hour[dt.datetime(2023, 10, 27, 11)] == (1, 0, "0.00")
    late = BatchTables(spark, out).read_all("late_events").filter("branch = 'user_hour'").collect()
    assert [r["log_offset"] for r in late] == [4]


def test_restart_after_every_batch_equals_one_run(spark, scratch, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    events = spark.read.schema(EVENT_MESSAGES).parquet(os.path.join(tables_dir, "event_messages.parquet"))
    updates = spark.read.schema(CONTENT_UPDATES).parquet(os.path.join(tables_dir, "content_updates.parquet"))
    cuts = events.select(F.percentile_approx(F.unix_micros("arrival_ts"), [0.25, 0.5, 0.75])).first()[0]
    bounds = [None, *cuts, None]
    out = os.path.join(scratch, "out")
    ev_src, up_src = os.path.join(scratch, "ev"), os.path.join(scratch, "up")
    arrival = F.unix_micros("arrival_ts")
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (arrival > lo)
        if hi is not None:
            cond = cond & (arrival <= hi)
        events.filter(cond).write.mode("append").parquet(ev_src)
        updates.filter(cond).write.mode("append").parquet(up_src)
        feature_job.FeatureStreamJob(out).start(
            spark, ev_src, up_src, checkpoint=os.path.join(out, "_checkpoint"))
    restarted = normalize(job_result(spark, out).drop("computed_at").toPandas())

    whole = os.path.join(scratch, "whole")
    feature_job.FeatureStreamJob(whole).start(spark, os.path.join(tables_dir, "event_messages.parquet"),
                                       os.path.join(tables_dir, "content_updates.parquet"),
                                       checkpoint=os.path.join(whole, "_checkpoint"))
    single = normalize(job_result(spark, whole).drop("computed_at").toPandas())
    pd.testing.assert_frame_equal(restarted, single)
    # the quarantine holds every rejected message exactly once across the runs
    quarantined = BatchTables(spark, out).read_all("quarantine").select("log_offset")
    assert quarantined.count() == quarantined.distinct().count() == ingest.rejected_messages(
        ingest.classify_messages(events)).count()


def test_stream_windows_equal_the_arrival_order_rule(spark, scratch, data_dir):
    tables_dir = os.path.join(data_dir, "odd")
    out = os.path.join(scratch, "out")
    feature_job.FeatureStreamJob(out, affinity=False).start(
        spark, os.path.join(tables_dir, "event_messages.parquet"), None,
        checkpoint=os.path.join(out, "_checkpoint"))
    streamed = feature_job.written(spark, out, "user_windows", feature_job.USER_WINDOWS)
    marked = late_plans.marked_events(spark, tables_dir)
    final = marked.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=30)
    expected = late_plans.closed_user_windows(marked, final)
    assert sorted(map(tuple, streamed.select(*expected.columns).collect())) == sorted(
        map(tuple, expected.collect()))


def test_landing_is_exactly_once_across_restarts(spark, scratch, data_dir):
    events = spark.read.schema(EVENT_MESSAGES).parquet(
        os.path.join(data_dir, "sf0.001", "event_messages.parquet"))
    src, out, ck = (os.path.join(scratch, p) for p in ("src", "landed", "ck"))
    first = events.filter(F.col("log_offset") < 1000)
    first.write.parquet(src, mode="append")
    jobs.land_event_stream(spark, src, out, ck)
    jobs.land_event_stream(spark, src, out, ck)  # restart with nothing new
    assert jobs.read_landed(spark, out).count() == first.count()
    events.filter(F.col("log_offset") >= 1000).write.parquet(src, mode="append")
    jobs.land_event_stream(spark, src, out, ck)  # restart after more messages landed
    landed = jobs.read_landed(spark, out)
    assert landed.count() == events.count() == landed.select("log_offset").distinct().count()
    assert landed.filter(F.col("arrival_date") != F.to_date("arrival_ts")).count() == 0


def test_native_watermark_keeps_a_late_event_of_the_next_batch(spark, scratch):
    src = os.path.join(scratch, "events")
    land_files(spark, src, [
        [payload("user_123", "view", "2023-10-27T10:05:00Z"),
         payload("user_123", "click", "2023-10-27T10:15:00Z"),
         payload("user_123", "view", "2023-10-27T10:25:00Z")],
        [payload("user_123", "view", "2023-10-27T11:10:00Z")],
        [payload("user_123", "click", "2023-10-27T10:45:00Z")],
        [payload("user_123", "view", "2023-10-27T13:00:00Z")],
    ])
    out = os.path.join(scratch, "out")
    jobs.native_window_stream(spark, src, out, os.path.join(scratch, "ck"), "user",
                              max_files_per_trigger=1)
    rows = {r["window_start"]: (r["events"], r["clicks"], r["click_rate"])
            for r in spark.read.parquet(out).collect()}
    # Spark's watermark moves between micro-batches, so the click one batch
    # behind 11:10 still counts; the per-event rule of the feature job drops it.
    assert rows[dt.datetime(2023, 10, 27, 10)] == (4, 2, "0.50")


def test_sql_views_give_the_dataframe_affinity(spark, data_dir):
    from kestrel.plans import enrichment

    tables_dir = os.path.join(data_dir, "odd")
    by_sql = enrichment.category_affinity_sql(spark, tables_dir)
    by_df = enrichment.category_affinity(spark, tables_dir)
    assert sorted(map(tuple, by_sql.collect()), key=repr) == sorted(map(tuple, by_df.collect()), key=repr)


def test_batch_metrics_add_up_to_the_job_output(spark, data_dir):
    from kestrel.plans import streams

    tables_dir = os.path.join(data_dir, "odd")
    metrics = streams.feature_job_batch_metrics(spark, tables_dir).collect()
    assert metrics and all(r["input_rows"] > 0 for r in metrics)
    total = {k: sum(r[k] for r in metrics) for k in ("input_rows", "rejected", "late_user_drops",
                                                     "user_windows_emitted")}
    events = spark.read.schema(EVENT_MESSAGES).parquet(os.path.join(tables_dir, "event_messages.parquet"))
    assert total["input_rows"] == events.count()
    assert total["rejected"] == ingest.rejected_messages(ingest.classify_messages(events)).count()
    assert total["user_windows_emitted"] == streams.stream_user_tumbling(spark, tables_dir).count()
    assert total["late_user_drops"] == late_plans.stream_late_drop(spark, tables_dir).filter(
        "branch = 'user_hour'").count()


def test_replaying_a_batch_changes_nothing(spark, data_dir, scratch):
    messages = spark.read.schema(EVENT_MESSAGES).parquet(os.path.join(data_dir, "sf0.001", "event_messages.parquet"))
    first, second = messages.filter("log_offset < 1500"), messages.filter("log_offset >= 1500")

    def run(out, times):
        job = feature_job.FeatureStreamJob(out)
        for batch_id, batch in enumerate((first, second)):
            for _ in range(times):  # more than once, as after a failure
                job.process(batch, batch_id)
        tables = BatchTables(spark, out)
        return {name: sorted(map(tuple, tables.read_all(name).drop("sampled_at", "started_at").collect()), key=repr)
                for name in ("user_counts", "content_counts", "pair_counts", "quarantine", "late_events", "progress")}

    assert run(os.path.join(scratch, "once"), 1) == run(os.path.join(scratch, "twice"), 2)


def test_last_health_sample_agrees_with_the_log(spark, data_dir):
    from kestrel.plans import streams

    tables_dir = os.path.join(data_dir, "odd")
    marked = late_plans.marked_events(spark, tables_dir)
    watermark = marked.agg(F.max(F.unix_millis("event_time"))).first()[0] - 30_000
    dropped = {r["branch"]: r["dropped_events"] for r in late_plans.late_event_count(spark, tables_dir).collect()}
    rows = {r["branch"]: r for r in streams.feature_job_live_health(spark, tables_dir).collect()}
    assert {b: (r["watermark_ms"], r["late_dropped"]) for b, r in rows.items()} == {
        b: (watermark, dropped.get(b)) for b in ("source", "user_hour", "content_15m")}


def test_dwell_sums_do_not_depend_on_batches(spark, scratch):
    src = os.path.join(scratch, "events")
    big = 9_000_000_000_000_000_000
    land_files(spark, src, [[payload("u", "view", "2026-05-04T10:00:00Z", dwell=d)] for d in (big, big, 5, -big)]
               + [[payload("v", "view", "2026-05-04T12:00:00Z")]])
    out = os.path.join(scratch, "out")
    feature_job.FeatureStreamJob(out, affinity=False, max_files_per_trigger=1).start(
        spark, src, None, checkpoint=os.path.join(out, "_checkpoint"))
    row = feature_job.written(spark, out, "user_windows", feature_job.USER_WINDOWS).first()
    assert (row["events"], row["dwell_sum"]) == (4, big + 5)


def test_affinity_changes_over_batches_are_sent_on(spark, scratch):
    ev, up, out = (os.path.join(scratch, p) for p in ("events", "updates", "out"))
    sent = []
    for step in range(2):
        land_files(spark, ev, [[payload("u", "view", "2026-05-04T10:00:00Z")] * 2], start_offset=2 * step)
        spark.createDataFrame([(step, "c1", "news", "a", None, ts("2026-05-04T10:00:00Z"))],
                              CONTENT_UPDATES).write.mode("append").parquet(up)
        feature_job.FeatureStreamJob(out, send=lambda rows: sent.extend(r["value"] for r in rows.collect())).start(
            spark, ev, up, checkpoint=os.path.join(out, "_checkpoint"))
    changes = feature_job.affinity_updates(spark, out).orderBy("batch_id").collect()
    assert [(r["category"], r["affinity"]) for r in changes] == [("news", 2), ("news", 8)]
    assert [json.loads(v)["feature_value"] for v in sent if "affinity_news" in v] == ["2", "8"]


def test_compacted_topic_serves_the_last_value_of_each_feature(spark, data_dir):
    from kestrel.plans import streams

    tables_dir = os.path.join(data_dir, "sf0.001")
    last = {}
    for r in streams.feature_stream_job(spark, tables_dir).orderBy("window_start").collect():
        last[r["entity_type"], r["entity_id"], r["feature_name"]] = r["feature_value"]
    served = streams.feature_topic_job(spark, tables_dir).collect()
    assert len(served) == len(last)
    assert {(r["entity_type"], r["entity_id"], r["feature_name"]): r["feature_value"] for r in served} == last


def test_long_logs_are_validated_in_bounded_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    src, out = os.path.join(scratch, "events"), os.path.join(scratch, "out")
    good = payload("u1", "click", "2023-10-27T12:00:00Z")
    land_files(spark, src, [[good, "{"], [good], [good]])
    jobs.validate_event_stream(spark, src, out, os.path.join(scratch, "ck"))
    tables = BatchTables(spark, out)
    assert sorted((r.log_offset, r.batch_id) for r in tables.read_all("events").collect()) == [(0, 0), (2, 1), (3, 2)]
    assert [(r.log_offset, r.payload) for r in tables.read_all("quarantine").collect()] == [(1, "{")]


def test_long_logs_are_landed_in_bounded_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    src, out, ck = (os.path.join(scratch, name) for name in ("events", "out", "ck"))
    land_files(spark, src, [["a"], ["b"], ["c"]])
    jobs.land_event_stream(spark, src, out, ck)
    assert sorted(r.payload for r in jobs.read_landed(spark, out).collect()) == ["a", "b", "c"]
    assert {"0", "1", "2"} <= set(os.listdir(f"{ck}/commits"))


def test_windows_complete_within_a_batch_take_no_state(spark, scratch):
    src, out = os.path.join(scratch, "events"), os.path.join(scratch, "out")
    land_files(spark, src, [  # made up for the test
        [payload("u", "view", "2026-05-04T09:50:00Z"), payload("u", "view", "2026-05-04T11:10:00Z"),
         payload("u", "view", "2026-05-04T12:10:00Z")],
        [payload("u", "click", "2026-05-04T12:20:00Z"), payload("u", "view", "2026-05-04T13:05:00Z"),
         payload("u", "view", "2026-05-04T15:00:00Z")],
    ])
    feature_job.FeatureStreamJob(out, affinity=False, max_files_per_trigger=1).start(
        spark, src, None, checkpoint=os.path.join(out, "_checkpoint"))
    tables = BatchTables(spark, out)
    # Hours 12 and 15, and their sliding windows, were open when a batch of events ended
    assert tables.read_all("user_counts").count() == 3
    assert tables.read_all("content_counts").count() == 7
    rows = feature_job.written(spark, out, "user_windows", feature_job.USER_WINDOWS).collect()
    assert sorted((r["window_start"].hour, r["events"], r["clicks"]) for r in rows) == [
        (9, 1, 0), (11, 1, 0), (12, 2, 1), (13, 1, 0)]


def test_skew_reads_typed_events_for_its_baselines(spark, data_dir):
    from kestrel.plans import streams

    skew = streams.batch_stream_skew(spark, os.path.join(data_dir, "odd"))
    plan = skew._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "payload" not in plan
