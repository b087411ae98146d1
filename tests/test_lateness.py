"""Arrival-order watermarks: the distributed scan against a sequential one."""

import datetime as dt
import random

import pytest

from kestrel.operators import lateness, ordered
from kestrel.schemas import EVENTS


def sequential(rows, delay_s=30):
    out, best = {}, None
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        out[r[0]] = None if best is None else best - dt.timedelta(seconds=delay_s)
        best = r[6] if best is None else max(best, r[6])
    return out


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_watermarks_match_a_sequential_scan(spark, partitions):
    rnd = random.Random(partitions)
    base = dt.datetime(2026, 5, 4)
    rows = []
    for i in range(3000):
        arrival = base + dt.timedelta(seconds=rnd.randint(0, 400))  # many equal arrival times
        event = arrival - dt.timedelta(seconds=rnd.choice([0, 1, 5, 40, 90, 600, -20]))
        rows.append((i, arrival, "u", "c", "view", 0, event))
    rnd.shuffle(rows)
    marked = lateness.arrival_watermarks(spark.createDataFrame(rows, EVENTS), partitions=partitions)
    got = {r["log_offset"]: r["watermark"] for r in marked.collect()}
    assert got == sequential(rows)


def test_seeded_watermark_continues_a_stream(spark):
    base = dt.datetime(2026, 5, 4, 12)
    rows = [(0, base, "u", "c", "view", 0, base - dt.timedelta(hours=3))]
    seed = int((base - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    got = lateness.arrival_watermarks(spark.createDataFrame(rows, EVENTS), seed_max_us=seed).first()
    assert got["watermark"] == base - dt.timedelta(seconds=30)


def test_late_click_is_dropped_from_its_closed_hour(spark):
    # view 10:05, click 10:15, view 10:25, then 11:10 arrives before a click at 10:45
    times = ["10:05", "10:15", "10:25", "11:10", "10:45"]
    kinds = ["view", "click", "view", "view", "click"]
    base = dt.datetime(2023, 10, 27)
    rows = [(i, base + dt.timedelta(minutes=i), "user_123", "c", k, 0,
             base + dt.timedelta(hours=int(t[:2]), minutes=int(t[3:])))
            for i, (t, k) in enumerate(zip(times, kinds))]
    marked = lateness.arrival_watermarks(spark.createDataFrame(rows, EVENTS))
    drops = lateness.late_drops(marked).collect()
    assert [(r["branch"], r["log_offset"]) for r in drops if r["branch"] == "user_hour"] == [("user_hour", 4)]
    kept = lateness.kept_user_events(marked).filter("window_start = '2023-10-27 10:00:00'")
    assert kept.count() == 3 and kept.filter("event_type = 'click'").count() == 1


def test_long_logs_have_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordered, "RANGE_ROWS", 10)
    ranged = ordered.range_tagged(spark.range(400), ["id"])
    assert ranged.groupBy("part").count().count() > 20
