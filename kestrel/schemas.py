"""Fixed schemas of the logs the library reads and writes.

Readers always pass these schemas, so a stray column type in a new file
cannot silently change a feature.
"""

from pyspark.sql import types as T

# Raw event messages as landed from the event topic (messages carry no key).
EVENT_MESSAGES = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Content metadata records as read from the (keyed) metadata topic.
CONTENT_UPDATES = T.StructType([
    T.StructField("update_offset", T.LongType()),
    T.StructField("content_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("creator_id", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# The keyless feature log as a consumer receives it; every field is text.
FEATURE_RECORDS = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("feature_value", T.StringType()),
    T.StructField("computed_at", T.StringType()),
])

# Polled job metrics, one row per job vertex and poll.
HEALTH_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("sample_ts", T.TimestampType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("vertex_id", T.StringType()),
    T.StructField("vertex_name", T.StringType()),
    T.StructField("watermark_ms", T.LongType()),
    T.StructField("late_dropped", T.LongType()),
])

# Entity ids typed into a feature lookup.
LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("request_ts", T.TimestampType()),
    T.StructField("entity_id", T.StringType()),
])

# Typed events after ingest.
EVENTS = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("content_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("dwell_time_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
])

# The long feature table: one row per entity, feature and window.
FEATURES = T.StructType([
    T.StructField("entity_type", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("feature_name", T.StringType()),
    T.StructField("feature_value", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "event_messages": EVENT_MESSAGES,
    "content_updates": CONTENT_UPDATES,
    "feature_records": FEATURE_RECORDS,
    "health_samples": HEALTH_SAMPLES,
    "lookup_requests": LOOKUP_REQUESTS,
}
