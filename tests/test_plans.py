"""Physical plans: pushdown, pruning, broadcasts and no Python in the hot path."""

import io
import os
from contextlib import redirect_stdout

import pytest

from kestrel.plans import enrichment, feature_log, features, health, lateness

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("fn", [
     features.user_click_rate,
    features.content_engagement_rate, features.all_features, enrichment.category_affinity,
    enrichment.enrich_events_asof, feature_log.latest_features, feature_log.serve_feature_lookup,
    health.current_job_health,
])
def test_no_python_evaluation(spark, tables_dir, fn):
    text = plan(fn(spark, tables_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_watermark_scan_stays_in_the_jvm(spark, tables_dir):
    text = plan(lateness.marked_events(spark, tables_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_lookup_filter_reaches_the_scan(spark, tables_dir):
    text = plan(feature_log.entity_lookup(spark, tables_dir, "u0000000042"))
    assert "EqualTo(entity_id,u0000000042)" in text


def test_event_scan_reads_only_needed_columns(spark, tables_dir):
    text = plan(features.user_click_rate(spark, tables_dir))
    assert "ReadSchema: struct<payload:string>" in text


def test_metadata_side_is_broadcast_after_its_check(spark, tables_dir):
    assert "BroadcastHashJoin" in plan(enrichment.enrich_events(spark, tables_dir))
    assert "BroadcastHashJoin" in plan(enrichment.category_affinity(spark, tables_dir))


@pytest.mark.parametrize("fn", [features.user_click_rate, features.content_engagement_rate,
                                enrichment.enrich_events])
def test_payload_is_parsed_and_checked_once_per_row(spark, tables_dir, fn):
    text = plan(fn(spark, tables_dir))
    assert text.count("from_json(") == text.count("lengthOfJsonArray") == 1
