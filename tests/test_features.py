"""Window features on hand-computed cases."""

import datetime as dt
import re

from pyspark.sql import functions as F

from kestrel.operators import features as feat
from kestrel.schemas import EVENTS
from tests.helpers import ts


def events(spark, specs):
    """(user, content, type, dwell, time) tuples as typed events."""
    rows = [(i, ts(t), u, c, e, d, ts(t)) for i, (u, c, e, d, t) in enumerate(specs)]
    return spark.createDataFrame(rows, EVENTS)


def user_rows(df):
    return {(r["user_id"], r["window_start"]): r
            for r in feat.with_user_feature_text(feat.user_window_counters(df)).collect()}


def test_click_rate_counts_all_events(spark):
    specs = [("u", "c", "click", 0, "2026-05-04T10:00:00Z")] + [
        ("u", "c", t, 0, f"2026-05-04T10:{i + 1:02d}:00Z")
        for i, t in enumerate(["view", "like", "share", "Click", "view", "purchase", "view"])]
    row = user_rows(events(spark, specs))[("u", dt.datetime(2026, 5, 4, 10))]
    assert (row["events"], row["clicks"], row["click_rate"]) == (8, 1, "0.13")


def test_missing_dwell_counts_as_zero(spark):
    specs = [("u", "c", "view", 1000, "2026-05-04T10:00:00Z"),
             ("u", "c", "view", 0, "2026-05-04T10:10:00Z"),
             ("u", "c", "view", 2000, "2026-05-04T10:20:00Z")]
    row = user_rows(events(spark, specs))[("u", dt.datetime(2026, 5, 4, 10))]
    assert row["avg_dwell_time"] == "1000.00"


def test_hour_boundary_is_half_open(spark):
    specs = [("u", "c", "view", 0, "2026-05-04T11:00:00Z")]
    assert list(user_rows(events(spark, specs))) == [("u", dt.datetime(2026, 5, 4, 11))]


def content_rows(df, slide="5 minutes"):
    return {(r["content_id"], r["window_start"]): r for r in feat.with_engagement_text(
        feat.content_window_counters(df, slide=slide)).collect()}


def test_engagement_rate_cases(spark):
    specs = [("u", "c1", "view", 0, "2026-05-04T10:07:00Z"),
             ("u", "c1", "like", 0, "2026-05-04T10:07:10Z"),
             ("u", "c1", "like", 0, "2026-05-04T10:07:20Z"),
             ("u", "c1", "share", 0, "2026-05-04T10:07:30Z"),
             ("u", "c2", "like", 0, "2026-05-04T10:07:00Z"),
             ("u", "c3", "click", 0, "2026-05-04T10:07:00Z")]
    rows = content_rows(events(spark, specs))
    starts = sorted(s for (c, s) in rows if c == "c1")
    assert starts == [dt.datetime(2026, 5, 4, 9, 55), dt.datetime(2026, 5, 4, 10, 0),
                      dt.datetime(2026, 5, 4, 10, 5)]
    assert rows[("c1", dt.datetime(2026, 5, 4, 10, 0))]["engagement_rate"] == "3.00"
    assert rows[("c2", dt.datetime(2026, 5, 4, 10, 0))]["engagement_rate"] == "0.00"
    assert rows[("c3", dt.datetime(2026, 5, 4, 10, 0))]["engagement_rate"] == "0.00"


def test_one_minute_slide_gives_fifteen_windows(spark):
    rows = content_rows(events(spark, [("u", "c", "view", 0, "2026-05-04T10:07:30Z")]),
                        slide="1 minute")
    assert len(rows) == 15


def test_merged_counters_recompute_ratios(spark):
    a = spark.createDataFrame([("u", dt.datetime(2026, 5, 4, 10), 1, 1, 100)],
                              "user_id string, window_start timestamp, events long, clicks long, dwell_sum long")
    b = spark.createDataFrame([("u", dt.datetime(2026, 5, 4, 10), 3, 0, 300)], a.schema)
    row = feat.merge_user_counters(a, b).first()
    assert row["click_rate"] == 0.25 and row["avg_dwell_time"] == 100.0


def test_unpivot_gives_two_rows_per_user_window(spark):
    specs = [("u", "c", "click", 10, "2026-05-04T10:00:00Z")]
    long = feat.user_feature_rows(feat.with_user_feature_text(
        feat.user_window_counters(events(spark, specs)))).collect()
    assert sorted((r["feature_name"], r["feature_value"]) for r in long) == [
        ("avg_dwell_time", "10.00"), ("click_rate", "1.00")]


def test_encoded_record_keeps_null_name(spark):
    df = spark.createDataFrame([("user", "u", None, "3", None, None)],
                               "entity_type string, entity_id string, feature_name string, "
                               "feature_value string, window_start timestamp, window_end timestamp")
    import json
    value = json.loads(feat.encode_feature_json(df, F.lit(ts("2026-05-04T10:00:00.5Z"))).first()["value"])
    assert value == {"entity_id": "u", "feature_name": None, "feature_value": "3",
                     "computed_at": "2026-05-04T10:00:00.500000Z"}


def test_dwell_sums_beyond_bigint_are_null(spark):
    from kestrel.operators import features as operators

    events = spark.sql("""SELECT 'u' AS user_id, 'view' AS event_type, 9000000000000000000 AS dwell_time_ms,
                          timestamp'2026-05-04 10:00:00' AS event_time FROM range(2)""")
    row = operators.with_user_feature_text(operators.user_window_counters(events)).first()
    assert (row.events, row.dwell_sum, row.avg_dwell_time) == (2, None, None)


def test_split_dwell_sums_equal_the_whole(spark):
    rows = [(d, part) for d, part in [(9 * 10**18, 0), (9 * 10**18, 1), (5, 0), (-9 * 10**18, 1)]]
    events = spark.createDataFrame(rows, "dwell_time_ms bigint, part int").selectExpr(
        "*", "'u' AS user_id", "'view' AS event_type", "timestamp'2026-05-04 10:00:00' AS event_time")
    for kept, wanted in (("true", 9 * 10**18 + 5), ("dwell_time_ms > 0", None)):
        partials = feat.user_window_counters(events.where(kept), extra_keys=("part",)).drop("part", "window_end")
        assert feat.merge_user_counters(partials).first()["dwell_sum"] == wanted


def test_counting_per_slide_first_gives_the_same_windows(spark):
    specs = [("u", f"c{i % 3}", ["view", "like", "click"][i % 7 % 3], 0, f"2026-05-04T10:{i % 60:02d}:{i % 59:02d}Z")
             for i in range(200)]
    for slide in ("5 minutes", "1 minute"):
        direct = feat.content_window_counters(events(spark, specs), slide=slide)
        assert sorted(feat.content_window_totals(events(spark, specs), slide=slide).collect()) == sorted(direct.collect())


def test_windows_are_spread_after_the_last_aggregate(spark):
    frame = spark.createDataFrame([], EVENTS)
    plan = feat.content_window_totals(frame, slide="1 minute")._jdf.queryExecution().analyzed().toString()
    assert re.search("Aggregate|Generate|Expand", plan).group() == "Generate"
