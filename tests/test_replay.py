"""Refused events whose timestamp names its instant in another form, replayed."""

import json
import os

from kestrel.plans import features, jobs
from kestrel.schemas import CONTENT_UPDATES, EVENT_MESSAGES
from tests.helpers import message_rows, ts


def _event(timestamp, user="u1", content="c1", kind="click"):
    return {"user_id": user, "content_id": content, "event_type": kind, "dwell_time_ms": 2000, "timestamp": timestamp}


# Events made up for the test: (timestamp as sent, the same instant in the usual form or None)
TIMES = [
    ("2026-05-04T10:00:00Z", "2026-05-04T10:00:00Z"),
    ("2026-05-04T12:10:00.5+02:00", "2026-05-04T10:10:00.500Z"),
    ("2026-05-04T05:00:00-05:30", "2026-05-04T10:30:00Z"),
    (1777892400123, "2026-05-04T11:00:00.123Z"),
    ("1777892400123", None),
    ("2026-05-04T12:10:00+19:00", None),
    ("2026-05-04T10:00:00", None),
    ("2026-05-04", None),
    (1777892400.5, None),
    (None, None),
]


def _write(spark, folder, payloads):
    spark.createDataFrame(message_rows(payloads), EVENT_MESSAGES).write.parquet(f"{folder}/event_messages.parquet")
    spark.createDataFrame([(0, "c1", None, "a", None, ts("2026-05-04T10:00:00Z")),
                           (1, "c1", "news", "a", None, ts("2026-05-04T10:00:00Z"))],
                          CONTENT_UPDATES).write.parquet(f"{folder}/content_updates.parquet")


def _values(rows):
    return {(r["entity_type"], r["entity_id"], r["feature_name"], r["window_start"]): r["feature_value"]
            for r in rows.collect()}


def test_replay_gives_the_features_of_a_log_with_usual_timestamps(spark, scratch):
    sent, usual = os.path.join(scratch, "sent"), os.path.join(scratch, "usual")
    others = [_event("2026-05-04T10:20:00Z", user="u2", content="c2", kind="view"), "{bad"]
    _write(spark, sent, [_event(t) for t, _ in TIMES] + others)
    _write(spark, usual, [_event(t) for _, t in TIMES] + others)
    before, after = (_values(features.all_features(spark, folder)) for folder in (sent, usual))
    got = {(r["entity_type"], r["entity_id"], r["feature_name"], r["window_start"]): (r["old_value"], r["new_value"])
           for r in jobs.quarantine_replay_job(spark, sent).collect()}
    assert got == {key: (before.get(key), after[key]) for key in got}
    assert {k for k in after if after[k] != before.get(k)} <= set(got)
    assert all(key[1] != "u2" and key[1] != "c2" for key in got)
    assert ("user", "u1", None, None) in got and json.loads(got["user", "u1", "affinity_news", None][1]) == 4


def test_replay_aggregates_the_history_once(spark, scratch):
    from kestrel.operators import replay

    events = spark.createDataFrame(
        [("u1", "c1", "view", 10, ts("2026-05-04T10:00:00Z"), False), ("u1", "c1", "click", 20, ts("2026-05-04T10:01:00Z"), True)],
        "user_id string, content_id string, event_type string, dwell_time_ms bigint, event_time timestamp, recovered boolean")
    metadata = spark.createDataFrame([(0, "c1", "news", "a", None, ts("2026-05-04T10:00:00Z"))], CONTENT_UPDATES)
    rows = replay.features_before_and_after(events, metadata)
    got = {r["feature_name"]: (r["old_value"], r["new_value"], r["touched"]) for r in rows.collect() if r["entity_type"] == "user"}
    assert got == {"click_rate": ("0.00", "0.50", True), "avg_dwell_time": ("10.00", "15.00", True),
                   "affinity_news": ("1", "2", True)}
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # the metadata
