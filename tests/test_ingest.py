"""Ingest rules on small hand-built message logs."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import ingest
from kestrel.schemas import EVENT_MESSAGES
from tests.helpers import message_rows, ts

GOOD = {"user_id": "u1", "content_id": "c1", "event_type": "view", "dwell_time_ms": 1000,
        "timestamp": "2026-05-04T10:00:00.123Z"}

# Made-up messages for the test, several deliberately broken.
PAYLOADS = [
    GOOD,                                                        # 0 valid
    "{bad",                                                      # 1 malformed
    None,                                                        # 2 malformed
    "[]",                                                        # 3 malformed: not an object
    "42",                                                        # 4 malformed
    {**GOOD, "user_id": None},                                   # 5 missing_field (JSON null)
    {k: v for k, v in GOOD.items() if k != "content_id"},        # 6 missing_field (absent)
    {**GOOD, "timestamp": "2026-05-04T10:00:00+02:00"},          # 7 bad_timestamp
    {**GOOD, "timestamp": 1778927318790},                        # 8 bad_timestamp
    {**GOOD, "user_id": 1001000, "dwell_time_ms": "12"},         # 9 valid, numeric id
    {**GOOD, "event_type": " Click", "dwell_time_ms": True},     # 10 valid, type kept as is
    {**GOOD, "user_id": " ué ", "dwell_time_ms": 12.9, "app": "web/1.0"},  # 11 valid
    "",                                                          # 12 malformed
    '{"user_id": "u1", "content_id": "c1", "event_type": "view", "timestamp": "2026-05-04T10:00:00Z"} x',  # 13
    {**GOOD, "timestamp": None},                                 # 14 bad_timestamp
]


@pytest.fixture
def messages(spark):
    return spark.createDataFrame(message_rows(PAYLOADS), EVENT_MESSAGES)


def test_classification_reasons(messages):
    got = {r["log_offset"]: r["reason"] for r in ingest.classify_messages(messages).collect()}
    assert got == {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed",
                   5: "missing_field", 6: "missing_field", 7: "bad_timestamp", 8: "bad_timestamp",
                   9: None, 10: None, 11: None, 12: "malformed", 13: "malformed",
                   14: "bad_timestamp"}


def test_valid_events_keep_text_exactly(messages):
    rows = {r["log_offset"]: r for r in ingest.parse_events(messages).collect()}
    assert rows[9]["user_id"] == "1001000" and rows[9]["dwell_time_ms"] == 12
    assert rows[10]["event_type"] == " Click" and rows[10]["dwell_time_ms"] == 0
    assert rows[11]["user_id"] == " ué " and rows[11]["dwell_time_ms"] == 12
    assert rows[0]["event_time"] == ts("2026-05-04T10:00:00.123Z")


def test_split_is_a_partition_of_the_log(messages):
    classified = ingest.classify_messages(messages)
    ok = {r[0] for r in ingest.valid_events(classified).select("log_offset").collect()}
    bad = {r[0] for r in ingest.rejected_messages(classified).select("log_offset").collect()}
    assert not ok & bad and ok | bad == set(range(len(PAYLOADS)))


def test_strict_mode_names_first_invalid_in_arrival_order(spark):
    rows = message_rows([GOOD, GOOD, "{bad", "{bad"])
    # offset 3 arrives before offset 2
    rows[3] = (3, 0, ts("2026-05-04T09:00:00"), "{bad")
    df = spark.createDataFrame(rows, EVENT_MESSAGES)
    with pytest.raises(ingest.InvalidEventMessage) as err:
        ingest.strict_parse_events(df)
    assert err.value.log_offset == 3
    clean = spark.createDataFrame(message_rows([GOOD, GOOD]), EVENT_MESSAGES)
    assert ingest.strict_parse_events(clean).count() == 2


def test_time_fallback_uses_clock_only_for_timestamp_faults(messages):
    now = ts("2030-01-01T00:00:00Z")
    rows = {r["log_offset"]: r for r in ingest.parse_events_with_time_fallback(
        messages, F.lit(now)).collect()}
    assert set(rows) == {0, 7, 8, 9, 10, 11, 14}
    assert rows[7]["time_fallback"] and rows[7]["event_time"] == now
    assert not rows[0]["time_fallback"] and rows[0]["event_time"] == ts("2026-05-04T10:00:00.123Z")


def test_deduplicate_keeps_first_arrival(spark):
    text = '{"user_id": "u1", "content_id": "c1", "event_type": "view", "timestamp": "2026-05-04T10:00:00Z"}'
    other_order = '{"content_id": "c1", "user_id": "u1", "event_type": "view", "timestamp": "2026-05-04T10:00:00Z"}'
    rows = message_rows([text, text, other_order, text])
    rows[3] = (3, 1, ts("2026-05-04T09:00:00"), text)
    df = spark.createDataFrame(rows, EVENT_MESSAGES)
    classified = ingest.classify_messages(df)
    valid = classified.filter("reason is null").select(*ingest.EVENT_COLUMNS, "payload")
    got = sorted((r["log_offset"], r["copies"]) for r in ingest.deduplicate_events(valid).collect())
    assert got == [(2, 1), (3, 3)]
    dups = ingest.duplicate_payloads(df).collect()
    assert [(r["first_log_offset"], r["copies"]) for r in dups] == [(3, 3)]
