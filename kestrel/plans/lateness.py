"""Late-data queries: what the 30-second watermark leaves out, exactly.

All of them start from :func:`kestrel.operators.lateness.arrival_watermarks`,
which gives every usable event the watermark in force when it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numeric import ratio_text
from kestrel.functions.labels import CLICK, ENGAGEMENT_TYPES, VIEW
from kestrel.functions.time import bucket_start
from kestrel.operators import lateness
from kestrel.operators.features import exact_sum
from kestrel.plans.common import valid_events, written
from kestrel.plans.sql_snippets import CLASSIFIED_MESSAGES_SQL, bucket_sql, ratio_text_sql


def marked_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable events with the watermark in force at their arrival."""
    return lateness.arrival_watermarks(valid_events(spark, tables_dir))


def events_behind_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events more than 30 s behind an earlier event in arrival order."""
    marked = marked_events(spark, tables_dir)
    return marked.filter(F.col("event_time") < F.col("watermark")).select(
        "log_offset", "event_time", "watermark", lateness.behind_ms(marked).alias("behind_ms")
    )


# Usable events with the watermark before each, in arrival order.
_MARKED_SQL = f"""{CLASSIFIED_MESSAGES_SQL}, marked AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_ts, log_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 30 SECOND AS watermark
  FROM valid
), cw AS (
  SELECT m.*, {bucket_sql('event_time', 300)} - i * INTERVAL 5 MINUTE AS window_start
  FROM marked m, (SELECT unnest(range(3)) AS i)
), drops AS (
  SELECT 'user_hour' AS branch, log_offset, user_id AS entity_id, event_time, watermark,
         {bucket_sql('event_time', 3600)} AS window_start
  FROM marked WHERE {bucket_sql('event_time', 3600)} + INTERVAL 1 HOUR <= watermark
  UNION ALL
  SELECT 'content_15m', log_offset, content_id, event_time, watermark, window_start
  FROM cw WHERE window_start + INTERVAL 15 MINUTE <= watermark
)"""

EVENTS_BEHIND_WATERMARK_SQL = f"""WITH {_MARKED_SQL}
SELECT log_offset, event_time, watermark, epoch_ms(watermark) - epoch_ms(event_time) AS behind_ms
FROM marked WHERE event_time < watermark"""


def stream_late_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late-event side table: one row per usable event and window that leaves it out."""
    return written(lateness.late_drops(marked_events(spark, tables_dir)), "late_events")


STREAM_LATE_DROP_SQL = f"""WITH {_MARKED_SQL}
SELECT branch, log_offset, entity_id, event_time, watermark, window_start FROM drops"""


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each late event: how far behind the watermark, and which windows it missed."""
    marked = marked_events(spark, tables_dir)
    drops = lateness.late_drops(marked)
    per_event = drops.groupBy("log_offset", "event_time", "watermark").agg(
        F.max(F.col("branch") == "user_hour").alias("user_window_dropped"),
        F.count_if(F.col("branch") == "content_15m").cast("int").alias("content_windows_dropped"),
    )
    return per_event.select(
        "log_offset", "event_time", "watermark",
        (F.unix_millis("watermark") - F.unix_millis("event_time")).alias("behind_ms"),
        "user_window_dropped", "content_windows_dropped",
    )


LATE_EVENT_AUDIT_SQL = f"""WITH {_MARKED_SQL}
SELECT log_offset, event_time, watermark, epoch_ms(watermark) - epoch_ms(event_time) AS behind_ms,
       bool_or(branch = 'user_hour') AS user_window_dropped,
       (count(*) FILTER (WHERE branch = 'content_15m'))::INTEGER AS content_windows_dropped
FROM drops GROUP BY log_offset, event_time, watermark"""


def late_drop_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window with late drops: events dropped and events kept."""
    marked = marked_events(spark, tables_dir)
    drops = lateness.late_drops(marked).groupBy("branch", "entity_id", "window_start").agg(
        F.count(F.lit(1)).alias("dropped")
    )
    kept_user = lateness.kept_user_events(marked).select(
        F.lit("user_hour").alias("branch"), F.col("user_id").alias("entity_id"), "window_start"
    )
    kept_content = lateness.kept_content_events(marked).select(
        F.lit("content_15m").alias("branch"), F.col("content_id").alias("entity_id"), "window_start"
    )
    kept = kept_user.unionByName(kept_content).groupBy("branch", "entity_id", "window_start").agg(
        F.count(F.lit(1)).alias("kept")
    )
    return drops.join(kept, ["branch", "entity_id", "window_start"], "left").select(
        "branch", "entity_id", "window_start", "dropped",
        F.coalesce("kept", F.lit(0).cast("bigint")).alias("kept"),
    )


LATE_DROP_BY_WINDOW_SQL = f"""WITH {_MARKED_SQL}, kept AS (
  SELECT 'user_hour' AS branch, user_id AS entity_id, {bucket_sql('event_time', 3600)} AS window_start
  FROM marked WHERE watermark IS NULL OR {bucket_sql('event_time', 3600)} + INTERVAL 1 HOUR > watermark
  UNION ALL
  SELECT 'content_15m', content_id, window_start FROM cw
  WHERE watermark IS NULL OR window_start + INTERVAL 15 MINUTE > watermark
), d AS (SELECT branch, entity_id, window_start, count(*) AS dropped FROM drops GROUP BY ALL),
k AS (SELECT branch, entity_id, window_start, count(*) AS kept FROM kept GROUP BY ALL)
SELECT d.branch, d.entity_id, d.window_start, d.dropped, coalesce(k.kept, 0) AS kept
FROM d LEFT JOIN k USING (branch, entity_id, window_start)"""


def content_window_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per content window, the share of its events that the streaming job kept.

    Events are counted per item and slide first; only the counts are copied into the
    three windows over a slide. What was left out comes from the late-event side table.
    """
    slide = bucket_start(F.col("event_time"), lateness.CONTENT_SLIDE_SECONDS)
    slides = valid_events(spark, tables_dir).groupBy("content_id", slide.alias("event_time")).agg(
        F.count(F.lit(1)).alias("n"))
    windows = lateness.content_windows(slides).groupBy("content_id", "window_start", "window_end").agg(
        F.sum("n").alias("events"))
    late = stream_late_drop(spark, tables_dir).filter(F.col("branch") == "content_15m").groupBy(
        F.col("entity_id").alias("content_id"), "window_start").agg(F.count(F.lit(1)).alias("late"))
    dropped = F.coalesce("late", F.lit(0).cast("bigint"))
    kept = F.col("events") - dropped
    return windows.join(late, ["content_id", "window_start"], "left").select(
        "content_id", "window_start", "window_end", "events", kept.alias("kept"), dropped.alias("dropped"),
        (kept / F.col("events")).alias("completeness"),
    )


CONTENT_WINDOW_COMPLETENESS_SQL = f"""WITH {_MARKED_SQL}, w AS (
  SELECT content_id, window_start, count(*) AS events,
         count(*) FILTER (WHERE window_start + INTERVAL 15 MINUTE <= watermark) AS dropped
  FROM cw GROUP BY ALL)
SELECT content_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, events,
       events - dropped AS kept, dropped, (events - dropped) / events AS completeness
FROM w"""


def late_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact late-drop counters per branch, as a health view would show them."""
    marked = marked_events(spark, tables_dir)
    per_event = lateness.late_drops(marked).groupBy("log_offset").agg(
        F.count_if(F.col("branch") == "user_hour").alias("u"),
        F.count_if(F.col("branch") == "content_15m").alias("c"),
    )
    totals = per_event.agg(
        F.count_if(F.col("u") > 0).alias("user_dropped"),
        F.count_if(F.col("c") == 3).alias("content_dropped"),
        F.count_if((F.col("c") > 0) & (F.col("c") < 3)).alias("content_partly"),
    )
    return totals.select(
        F.inline(F.array(
            F.struct(F.lit("user_hour").alias("branch"),
                     F.coalesce("user_dropped", F.lit(0)).cast("bigint").alias("dropped_events"),
                     F.lit(0).cast("bigint").alias("partly_dropped")),
            F.struct(F.lit("content_15m").alias("branch"),
                     F.coalesce("content_dropped", F.lit(0)).cast("bigint").alias("dropped_events"),
                     F.coalesce("content_partly", F.lit(0)).cast("bigint").alias("partly_dropped")),
        ))
    )


LATE_EVENT_COUNT_SQL = f"""WITH {_MARKED_SQL}, per AS (
  SELECT log_offset, count(*) FILTER (WHERE branch = 'user_hour') AS u,
         count(*) FILTER (WHERE branch = 'content_15m') AS c
  FROM drops GROUP BY log_offset)
SELECT 'user_hour' AS branch, (SELECT count(*) FROM per WHERE u > 0) AS dropped_events,
       0::BIGINT AS partly_dropped
UNION ALL
SELECT 'content_15m', (SELECT count(*) FROM per WHERE c = 3),
       (SELECT count(*) FROM per WHERE c > 0 AND c < 3)"""


def closed_user_windows(marked: DataFrame, final_watermark) -> DataFrame:
    """User hour windows over kept events that closed by ``final_watermark``."""
    kept = lateness.kept_user_events(marked)
    counts = kept.groupBy("user_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == CLICK).alias("clicks"),
        exact_sum("dwell_time_ms").try_cast("bigint").alias("dwell_sum"),
    )
    return counts.filter(F.col("window_end") <= F.lit(final_watermark)).select(
        "user_id", "window_start", "window_end", "events", "clicks", "dwell_sum",
        ratio_text(F.col("clicks"), F.col("events")).alias("click_rate"),
        ratio_text(F.col("dwell_sum"), F.col("events")).alias("avg_dwell_time"),
    )


def closed_content_windows(marked: DataFrame, final_watermark) -> DataFrame:
    """Content sliding windows over kept events that closed by ``final_watermark``."""
    kept = lateness.kept_content_events(marked)
    counts = kept.groupBy("content_id", "window_start", "window_end").agg(
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(F.col("event_type").isin(*ENGAGEMENT_TYPES)).alias("engagements"),
    )
    return counts.filter(F.col("window_end") <= F.lit(final_watermark)).select(
        "content_id", "window_start", "window_end", "views", "engagements",
        ratio_text(F.col("engagements"), F.col("views")).alias("engagement_rate"),
    )


STREAM_USER_TUMBLING_SQL = f"""WITH {_MARKED_SQL}, k AS (
  SELECT user_id, {bucket_sql('event_time', 3600)} AS window_start, event_type, dwell_time_ms
  FROM marked WHERE watermark IS NULL OR {bucket_sql('event_time', 3600)} + INTERVAL 1 HOUR > watermark
), c AS (
  SELECT user_id, window_start, count(*) AS events, count(*) FILTER (WHERE event_type = 'click') AS clicks,
         sum(dwell_time_ms)::BIGINT AS dwell_sum FROM k GROUP BY ALL)
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, events, clicks, dwell_sum,
       {ratio_text_sql('clicks', 'events')} AS click_rate,
       {ratio_text_sql('dwell_sum', 'events')} AS avg_dwell_time
FROM c WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(event_time) - INTERVAL 30 SECOND FROM valid)"""

STREAM_CONTENT_SLIDING_SQL = f"""WITH {_MARKED_SQL}, c AS (
  SELECT content_id, window_start, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type IN ('like', 'share')) AS engagements
  FROM cw WHERE watermark IS NULL OR window_start + INTERVAL 15 MINUTE > watermark GROUP BY ALL)
SELECT content_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, views, engagements,
       {ratio_text_sql('engagements', 'views')} AS engagement_rate
FROM c WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(event_time) - INTERVAL 30 SECOND FROM valid)"""
