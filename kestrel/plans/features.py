"""Feature queries over the stored event history (batch backfill form).

The same operator definitions run on streams in :mod:`kestrel.streaming`.
Here every usable event counts, late or not, and every window holding an
event is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.time import format_time_of_day
from kestrel.operators import features as feat
from kestrel.operators.enrich import category_affinity as affinity_counts
from kestrel.functions.numeric import ratio_text
from kestrel.plans.common import classified_messages, clock, updates, valid_events, valid_events_with
from kestrel.plans.sql_snippets import CLASSIFIED_MESSAGES_SQL, bucket_sql, ratio_text_sql
from kestrel.session import checkpoint_root


def user_features(events: DataFrame) -> DataFrame:
    return feat.with_user_feature_text(feat.user_window_counters(events))


def content_features(events: DataFrame, size: str = feat.CONTENT_WINDOW,
                     slide: str = feat.CONTENT_SLIDE) -> DataFrame:
    return feat.with_engagement_text(feat.content_window_totals(events, size, slide))


def user_click_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly click rate per user: clicks over all events, as two-decimal text."""
    return user_features(valid_events(spark, tables_dir)).select(
        "user_id", "window_start", "window_end", "events", "clicks", "click_rate"
    )


_USER_HOURS_SQL = f"""WITH {CLASSIFIED_MESSAGES_SQL}, hours AS (
  SELECT user_id, {bucket_sql('event_time', 3600)} AS window_start, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'click') AS clicks, sum(dwell_time_ms) AS dwell_sum
  FROM valid GROUP BY 1, 2)"""

USER_CLICK_RATE_SQL = f"""{_USER_HOURS_SQL}
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, events, clicks,
       {ratio_text_sql('clicks', 'events')} AS click_rate
FROM hours"""


def user_avg_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly average dwell per user; events without a dwell count as 0."""
    return user_features(valid_events(spark, tables_dir)).select(
        "user_id", "window_start", "window_end", "events", "dwell_sum", "avg_dwell_time"
    )


USER_AVG_DWELL_TIME_SQL = f"""{_USER_HOURS_SQL}
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, events,
       dwell_sum::BIGINT AS dwell_sum, {ratio_text_sql('dwell_sum::HUGEINT', 'events')} AS avg_dwell_time
FROM hours"""


def content_engagement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement rate per content over 15-minute windows sliding by 5 minutes."""
    return content_features(valid_events(spark, tables_dir)).select(
        "content_id", "window_start", "window_end", "views", "engagements", "engagement_rate"
    )


def _sliding_sql(slide_s: int, count: int) -> str:
    return f"""WITH {CLASSIFIED_MESSAGES_SQL}, w AS (
  SELECT content_id, {bucket_sql('event_time', slide_s)} - i * INTERVAL {slide_s} SECOND AS window_start,
         event_type
  FROM valid, (SELECT unnest(range({count})) AS i))
SELECT content_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type IN ('like', 'share')) AS engagements,
       {ratio_text_sql("count(*) FILTER (WHERE event_type IN ('like', 'share'))",
                       "count(*) FILTER (WHERE event_type = 'view')")} AS engagement_rate
FROM w GROUP BY content_id, window_start"""


CONTENT_ENGAGEMENT_RATE_SQL = _sliding_sql(300, 3)


def content_engagement_1m_slide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement rate over 15-minute windows sliding every minute."""
    return content_features(valid_events(spark, tables_dir), slide="1 minute").select(
        "content_id", "window_start", "window_end", "views", "engagements", "engagement_rate"
    )


CONTENT_ENGAGEMENT_1M_SLIDE_SQL = _sliding_sql(60, 15)


def merge_feature_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial user-hour counters per topic partition, merged into totals.

    Stands for combining counters stored by separate runs: the partials are
    added and the ratios recomputed from the sums, never averaged.
    """
    events = valid_events_with(spark, tables_dir, "log_partition")
    partials = feat.user_window_counters(events, extra_keys=("log_partition",))
    return feat.merge_user_counters(partials.drop("log_partition", "window_end")).select(
        "user_id", "window_start", "events", "clicks", "dwell_sum", "click_rate", "avg_dwell_time"
    )


MERGE_FEATURE_COUNTERS_SQL = f"""{_USER_HOURS_SQL}
SELECT user_id, window_start, events, clicks, dwell_sum::BIGINT AS dwell_sum,
       clicks / events AS click_rate, dwell_sum / events AS avg_dwell_time
FROM hours"""


def history_features(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """All four features of typed events, one long table."""
    return feat.union_features(
        feat.user_feature_rows(user_features(events)),
        feat.content_feature_rows(content_features(events)),
        feat.affinity_feature_rows(affinity_counts(events, metadata)),
    )


def all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four features over the whole history, one long table.

    The three branches read the same typed events, so the raw log is parsed
    once and its typed events are checkpointed (narrow columns only) for them.
    """
    checkpoint_root(spark)
    events = valid_events(spark, tables_dir).select(
        "user_id", "content_id", "event_type", "dwell_time_ms", "event_time"
    ).checkpoint(eager=True)
    return history_features(events, updates(spark, tables_dir))


ALL_FEATURES_SQL = f"""WITH {CLASSIFIED_MESSAGES_SQL}, hours AS (
  SELECT user_id, {bucket_sql('event_time', 3600)} AS window_start, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'click') AS clicks, sum(dwell_time_ms) AS dwell_sum
  FROM valid GROUP BY 1, 2
), slides AS (
  SELECT content_id, {bucket_sql('event_time', 300)} - i * INTERVAL 5 MINUTE AS window_start, event_type
  FROM valid, (SELECT unnest(range(3)) AS i)
), content AS (
  SELECT content_id, window_start, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type IN ('like', 'share')) AS engagements
  FROM slides GROUP BY 1, 2
), affinity AS (
  SELECT v.user_id, m.category, count(*) AS n
  FROM valid v JOIN content_updates m ON v.content_id = m.content_id GROUP BY 1, 2
)
SELECT 'user' AS entity_type, user_id AS entity_id, 'click_rate' AS feature_name,
       {ratio_text_sql('clicks', 'events')} AS feature_value,
       window_start, window_start + INTERVAL 1 HOUR AS window_end FROM hours
UNION ALL
SELECT 'user', user_id, 'avg_dwell_time', {ratio_text_sql('dwell_sum::HUGEINT', 'events')},
       window_start, window_start + INTERVAL 1 HOUR FROM hours
UNION ALL
SELECT 'content', content_id, 'engagement_rate', {ratio_text_sql('engagements', 'views')},
       window_start, window_start + INTERVAL 15 MINUTE FROM content
UNION ALL
SELECT 'user', user_id, 'affinity_' || category, n::VARCHAR, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ
FROM affinity"""


def encode_feature_json(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Each feature row as its wire record; ``now`` is the emission clock."""
    return feat.encode_feature_json(all_features(spark, tables_dir), clock(now))


def batch_click_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly report: per user and hour, events, clicks and click rate.

    Reads the dump with the fixed message schema. An event counts when it has
    a user, a type and a valid timestamp; content and dwell are not needed.
    Late events count. Rows are ordered by user, then hour.
    """
    events = classified_messages(spark, tables_dir).filter(
        F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_time").isNotNull()
    )
    hours = (
        events.groupBy("user_id", F.window("event_time", feat.USER_WINDOW).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(F.col("event_type") == "click").alias("clicks"),
        )
    )
    return hours.select(
        "user_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.concat(format_time_of_day(F.col("w.start")), F.lit(" - "),
                 format_time_of_day(F.col("w.end"))).alias("window_label"),
        "total_events", "clicks",
        ratio_text(F.col("clicks"), F.col("total_events")).alias("click_rate"),
    ).orderBy("user_id", "window_start")


BATCH_CLICK_RATE_REPORT_SQL = f"""WITH {CLASSIFIED_MESSAGES_SQL}, ok AS (
  SELECT user_id, event_type, event_time FROM classified
  WHERE reason IS NULL OR (reason = 'missing_field' AND user_id IS NOT NULL
                           AND event_type IS NOT NULL AND event_time IS NOT NULL)
), hours AS (
  SELECT user_id, {bucket_sql('event_time', 3600)} AS window_start, count(*) AS total_events,
         count(*) FILTER (WHERE event_type = 'click') AS clicks
  FROM ok GROUP BY 1, 2)
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       strftime(window_start AT TIME ZONE 'UTC', '%H:%M:%S') || ' - ' ||
       strftime((window_start + INTERVAL 1 HOUR) AT TIME ZONE 'UTC', '%H:%M:%S') AS window_label,
       total_events, clicks, {ratio_text_sql('clicks', 'total_events')} AS click_rate
FROM hours ORDER BY user_id, window_start"""
