"""Health metrics on hand-built polls."""

import datetime as dt

from kestrel.operators import health
from kestrel.schemas import HEALTH_SAMPLES
from tests.helpers import ts

NOW = ts("2026-05-04T10:00:00Z")
NOW_MS = int((NOW - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_lag_is_clamped_and_zero_without_watermark(spark):
    rows = [(0, NOW, "j", "v", "src", NOW_MS - 1500, None),
            (1, NOW, "j", "v", "src", None, None),
            (2, NOW, "j", "v", "src", health.NO_WATERMARK, None),
            (3, NOW, "j", "v", "src", NOW_MS + 60_000, None)]
    got = {r["sample_id"]: (r["lag_ms"], r["has_watermark"]) for r in
           health.watermark_lag(spark.createDataFrame(rows, HEALTH_SAMPLES)).collect()}
    assert got == {0: (1500, True), 1: (0, False), 2: (0, False), 3: (0, True)}


def test_late_drop_totals_add_runs(spark):
    rows = [(0, NOW, "j1", "v1", "win", 0, 3), (1, NOW + dt.timedelta(seconds=2), "j1", "v1", "win", 0, 5),
            (2, NOW, "j2", "v2", "win", 0, 2), (3, NOW + dt.timedelta(seconds=2), "j2", "v2", "win", 0, None),
            (4, NOW, "j2", "v3", "src", 0, None)]
    df = spark.createDataFrame(rows, HEALTH_SAMPLES)
    got = [(r["vertex_name"], r["runs"], r["late_dropped_total"]) for r in health.late_dropped_total(df).collect()]
    assert got == [("win", 2, 7)]
    current = {(r["job_id"], r["vertex_id"]): r["late_dropped"] for r in health.current_job_health(df).collect()}
    assert current == {("j1", "v1"): 5, ("j2", "v2"): 2, ("j2", "v3"): 0}
