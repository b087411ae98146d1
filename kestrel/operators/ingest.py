"""Ingest: raw event messages to typed events, with a quarantine.

One ``from_json`` pass classifies every message. A message is usable when its
payload is a JSON object with ``user_id``, ``content_id`` and ``event_type``
present and not null, and a ``timestamp`` in ISO-8601 UTC form. Everything
else is kept, with a reason, for the quarantine table instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.json_fields import (
    decimal_text_to_long,
    epoch_millis_instant,
    is_json_object,
    iso_utc_instant,
    offset_instant,
    parse_json_fields,
)
from kestrel.functions.labels import event_role

EVENT_FIELDS = ["user_id", "content_id", "event_type", "dwell_time_ms", "timestamp"]

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

EVENT_COLUMNS = [
    "log_offset", "arrival_ts", "user_id", "content_id", "event_type",
    "dwell_time_ms", "event_time",
]
REJECT_COLUMNS = ["log_offset", "arrival_ts", "payload", "reason"]


class InvalidEventMessage(ValueError):
    """Raised by strict ingest on the first unusable message."""

    def __init__(self, log_offset: int, reason: str):
        super().__init__(
            f"invalid event message at log_offset {log_offset}: {reason}"
        )
        self.log_offset = log_offset
        self.reason = reason


def _once(**values: Column) -> Column:
    """The named values as columns that are computed once, whatever reads them."""
    return F.inline(F.array(F.struct(*(value.alias(name) for name, value in values.items()))))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its typed fields and ``reason`` (null when usable).

    Keeps all input columns. ``reason`` is ``malformed`` when the payload is
    null or not a JSON object, else ``missing_field`` when an id or the type is
    absent or JSON null, else ``bad_timestamp``.
    """
    # Both steps are outputs of one-row generators. Filters on the typed fields then stay
    # above them, so each payload is parsed and checked exactly once, and never inside the
    # scan of a filter pushed down to the source.
    parsed = messages.select(*messages.columns, _once(_j=parse_json_fields(F.col("payload"), EVENT_FIELDS)))
    checked = parsed.select(*messages.columns, "_j", _once(_obj=is_json_object(F.col("payload"), F.col("_j"))))
    j, obj = F.col("_j"), F.col("_obj")
    typed = checked.select(*messages.columns, _once(
        user_id=F.when(obj, j["user_id"]),
        content_id=F.when(obj, j["content_id"]),
        event_type=F.when(obj, j["event_type"]),
        dwell_time_ms=F.when(obj, decimal_text_to_long(j["dwell_time_ms"])),
        event_time=F.when(obj, iso_utc_instant(j["timestamp"])),
        _obj=obj,
    ))
    reason = (
        F.when(~obj, F.lit(MALFORMED))
        .when(
            F.col("user_id").isNull() | F.col("content_id").isNull() | F.col("event_type").isNull(),
            F.lit(MISSING_FIELD),
        )
        .when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
    )
    return typed.withColumn("reason", reason).drop("_obj")


def valid_events(classified: DataFrame) -> DataFrame:
    """Usable messages as typed events."""
    return classified.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Unusable messages, unchanged, with the reason they were refused."""
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def with_recovered_times(classified: DataFrame) -> DataFrame:
    """``classified`` where events refused for their timestamp alone get the instant it names.

    Timestamps with a numeric offset and epoch milliseconds name an instant; those events
    become usable and are marked ``recovered``. All others keep their reason.
    """
    refused = F.coalesce(F.col("reason") == BAD_TIMESTAMP, F.lit(False))
    text = parse_json_fields(F.col("payload"), ["timestamp"])["timestamp"]
    instant = F.when(refused, F.coalesce(
        offset_instant(text), epoch_millis_instant(F.col("payload"), "timestamp", text)))
    recovered = F.col("_named").isNotNull()
    others = [c for c in classified.columns if c not in ("event_time", "reason")]
    return classified.withColumn("_named", instant).select(
        *others, F.coalesce("_named", "event_time").alias("event_time"),
        F.when(~recovered, F.col("reason")).alias("reason"), recovered.alias("recovered"))


def parse_events(messages: DataFrame) -> DataFrame:
    """Typed events from raw messages; unusable messages are left out."""
    return valid_events(classify_messages(messages))


def first_invalid_message(classified: DataFrame):
    """(log_offset, reason) of the first unusable message in arrival order."""
    row = (
        classified.filter(F.col("reason").isNotNull())
        .agg(F.min(F.struct("arrival_ts", "log_offset", "reason")).alias("first"))
        .first()
    )
    first = row["first"] if row is not None else None
    if first is None:
        return None
    return first["log_offset"], first["reason"]


def strict_parse_events(messages: DataFrame) -> DataFrame:
    """Typed events, or :class:`InvalidEventMessage` naming the first bad one."""
    classified = classify_messages(messages)
    bad = first_invalid_message(classified)
    if bad is not None:
        raise InvalidEventMessage(*bad)
    return valid_events(classified)


def parse_events_with_time_fallback(messages: DataFrame, now: Column) -> DataFrame:
    """Typed events where an unusable timestamp alone is replaced by ``now``."""
    classified = classify_messages(messages)
    kept = classified.filter(F.col("reason").isNull() | (F.col("reason") == BAD_TIMESTAMP))
    fallback = F.col("reason") == BAD_TIMESTAMP
    return kept.select(
        *[c for c in EVENT_COLUMNS if c != "event_time"],
        F.when(fallback, now.cast("timestamp")).otherwise(F.col("event_time")).alias("event_time"),
        fallback.alias("time_fallback"),
    )


def deduplicate_events(events_with_payload: DataFrame) -> DataFrame:
    """Collapse events whose payload text is identical, keeping the first arrival.

    Input: typed events that still carry ``payload``. One partial aggregate per
    payload, so even a payload resent millions of times is combined map-side.
    """
    order = F.struct("arrival_ts", "log_offset")
    kept = F.struct(*EVENT_COLUMNS)
    return (
        events_with_payload.groupBy("payload")
        .agg(F.min_by(kept, order).alias("e"), F.count(F.lit(1)).alias("copies"))
        .select("e.*", "copies")
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payload texts held by two or more messages (producer retries)."""
    order = F.struct("arrival_ts", "log_offset")
    return (
        messages.filter(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(
            F.min_by("log_offset", order).alias("first_log_offset"),
            F.count(F.lit(1)).alias("copies"),
            F.min("arrival_ts").alias("first_arrival_ts"),
            F.max("arrival_ts").alias("last_arrival_ts"),
        )
        .filter(F.col("copies") >= 2)
        .drop("payload")
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events per exact event type text, with the feature role of the type."""
    return (
        events.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("role", event_role(F.col("event_type")))
    )


def arrivals_per_minute(classified: DataFrame) -> DataFrame:
    """Messages, usable events and rejects per UTC minute of arrival."""
    from kestrel.functions.time import bucket_start

    return (
        classified.groupBy(bucket_start(F.col("arrival_ts"), 60).alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reason").isNull()).alias("valid_events"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        )
    )
