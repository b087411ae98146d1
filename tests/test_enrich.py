"""Metadata joins and affinity: hand cases and brute force."""

import datetime as dt

from kestrel.operators import enrich
from kestrel.schemas import CONTENT_UPDATES, EVENTS
from tests.helpers import ts

EVENT_TIMES = ["2026-05-04T10:00:00Z", "2026-05-04T10:01:00Z", "2026-05-04T10:02:00Z",
               "2026-05-04T10:03:00Z"]


def example(spark):
    """One user's events on c1, c1, c2, c3; records c1 news, c1 news, c1 comedy, c2 news."""
    events = spark.createDataFrame(
        [(i, ts(t), "u", c, "view", 0, ts(t)) for i, (c, t) in
         enumerate(zip(["c1", "c1", "c2", "c3"], EVENT_TIMES))], EVENTS)
    updates = spark.createDataFrame(
        [(i, c, cat, "cr", ts("2026-05-01T00:00:00Z") + dt.timedelta(days=i),
          ts("2026-05-01T00:00:00Z") + dt.timedelta(days=i))
         for i, (c, cat) in enumerate([("c1", "news"), ("c1", "news"), ("c1", "comedy"), ("c2", "news")])],
        CONTENT_UPDATES)
    return events, updates


def counts(df):
    return {r["category"]: (r["affinity"], r["feature_name"], r["feature_value"]) for r in df.collect()}


def test_plain_affinity_counts_every_record(spark):
    events, updates = example(spark)
    assert counts(enrich.category_affinity(events, updates)) == {
        "news": (5, "affinity_news", "5"), "comedy": (2, "affinity_comedy", "2")}
    assert counts(enrich.affinity_from_pairs(enrich.enrich_events(events, updates))) == counts(
        enrich.category_affinity(events, updates))


def test_latest_affinity_counts_each_event_once(spark):
    events, updates = example(spark)
    assert counts(enrich.category_affinity_latest(events, updates)) == {
        "news": (1, "affinity_news", "1"), "comedy": (2, "affinity_comedy", "2")}


def test_null_category_is_its_own_group(spark):
    events, _ = example(spark)
    updates = spark.createDataFrame(
        [(0, "c1", None, None, None, ts("2026-05-01T00:00:00Z"))], CONTENT_UPDATES)
    rows = enrich.category_affinity(events, updates).collect()
    assert [(r["category"], r["feature_name"], r["affinity"]) for r in rows] == [(None, None, 2)]


def test_unmatched_events_compare_ids_exactly(spark):
    events, updates = example(spark)
    rows = enrich.unmatched_events(events, updates).collect()
    assert [(r["content_id"], r["events"], r["users"]) for r in rows] == [("c3", 1, 1)]


def test_asof_join_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    base = ts("2026-05-01T00:00:00Z")
    updates = []
    for i in range(60):
        c = f"c{rnd.randint(0, 5)}"
        pub = None if i % 17 == 0 else base + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        updates.append((i, c, rnd.choice(["news", "sport", None]), "cr", pub,
                        base + dt.timedelta(minutes=rnd.randint(0, 1000))))
    # a resend with the same publish time, arriving later, wins ties
    updates.append((100, updates[1][1], "late-resend", "cr", updates[1][4], base + dt.timedelta(days=40)))
    events = []
    for i in range(400):
        t = base + dt.timedelta(minutes=rnd.randint(-600, 60 * 24 * 25))
        events.append((i, t, f"u{i % 7}", f"c{rnd.randint(0, 6)}", "view", 0, t))
    got = {(r["log_offset"]): (r["update_offset"], r["category"], r["publish_ts"]) for r in
           enrich.enrich_events_asof(spark.createDataFrame(events, EVENTS),
                                     spark.createDataFrame(updates, CONTENT_UPDATES)).collect()}
    want = {}
    for (off, _, _, c, _, _, t) in events:
        cands = [u for u in updates if u[1] == c and u[4] is not None and u[4] <= t]
        if cands:
            best = max(cands, key=lambda u: (u[4], u[5], u[0]))
            want[off] = (best[0], best[2], best[4])
    assert got == want


def test_version_ranges_tile_without_gaps(spark):
    updates = spark.createDataFrame([
        (0, "c1", "news", "a", ts("2026-05-01T00:00:00Z"), ts("2026-05-01T00:00:01Z")),
        (1, "c1", "sport", "a", ts("2026-05-03T00:00:00Z"), ts("2026-05-01T00:00:02Z")),
        (2, "c1", "music", "b", ts("2026-05-03T00:00:00Z"), ts("2026-05-01T00:00:03Z")),
        (3, "c1", "food", "a", ts("2026-05-02T00:00:00Z"), ts("2026-05-01T00:00:04Z")),
    ], CONTENT_UPDATES)
    rows = sorted(enrich.content_version_ranges(updates).collect(), key=lambda r: r["valid_from"])
    assert [(r["category"], r["valid_to"]) for r in rows] == [
        ("news", ts("2026-05-02T00:00:00Z")), ("food", ts("2026-05-03T00:00:00Z")), ("music", None)]
