"""Job health from polled metrics: watermark lag and late-drop counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sentinel the job reports before its first watermark.
NO_WATERMARK = -9223372036854775808


def watermark_lag(samples: DataFrame) -> DataFrame:
    """Lag of the watermark behind the poll time in ms, clamped at zero."""
    has = F.col("watermark_ms").isNotNull() & (F.col("watermark_ms") != F.lit(NO_WATERMARK))
    behind = F.try_subtract(F.unix_millis("sample_ts"), F.col("watermark_ms"))
    lag = F.when(has, F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0))).otherwise(F.lit(0))
    return samples.select(
        "sample_id", "sample_ts", "job_id", "vertex_id", "vertex_name", "late_dropped",
        lag.cast("bigint").alias("lag_ms"), has.alias("has_watermark"),
    )


def current_job_health(samples: DataFrame) -> DataFrame:
    """Latest reading per job run and vertex, with its latest late-drop count."""
    lags = watermark_lag(samples)
    order = F.struct("sample_ts", "sample_id")
    non_null_order = F.when(F.col("late_dropped").isNotNull(), order)
    return (
        lags.groupBy("job_id", "vertex_id")
        .agg(
            F.max_by(F.struct("vertex_name", "sample_ts", "lag_ms"), order).alias("last"),
            F.max_by("late_dropped", non_null_order).alias("late_dropped"),
        )
        .select(
            "job_id", "vertex_id", "last.vertex_name", "last.sample_ts", "last.lag_ms",
            F.coalesce("late_dropped", F.lit(0).cast("bigint")).alias("late_dropped"),
        )
    )


def late_dropped_total(samples: DataFrame) -> DataFrame:
    """Per operator: runs with a reading and the sum of each run's final count.

    The counter is cumulative within a job run and restarts with a new job id,
    so each run contributes its greatest reading.
    """
    per_run = (
        samples.filter(F.col("late_dropped").isNotNull())
        .groupBy("vertex_name", "job_id")
        .agg(F.max("late_dropped").alias("run_total"))
    )
    return per_run.groupBy("vertex_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("run_total").cast("bigint").alias("late_dropped_total"),
    )


#: Seconds between two polls of the feature job's own health.
POLL_SECONDS = 2


def poll_counts(classified: DataFrame) -> DataFrame:
    """Messages and the greatest usable event time since the previous poll, per poll.

    A message that arrives exactly at a poll belongs to it.
    """
    arrived = F.unix_micros("arrival_ts")
    poll = F.timestamp_micros(arrived + F.pmod(-arrived, F.lit(POLL_SECONDS * 1_000_000)))
    return classified.groupBy(poll.alias("poll_ts")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(F.when(F.col("reason").isNull(), F.col("event_time"))).alias("newest_event"),
    )


def watermark_at_polls(polls: DataFrame, delay_seconds: int) -> DataFrame:
    """Watermark and its lag at every poll, from :func:`poll_counts` of all batches.

    The greatest event time so far is taken within each day, which has a bounded number
    of polls, and carried from day to day over a table of one row per day.
    """
    merged = polls.groupBy("poll_ts").agg(
        F.sum("messages").alias("messages"), F.max("newest_event").alias("newest_event"),
    ).withColumn("day", F.to_date("poll_ts"))
    so_far = Window.partitionBy("day").orderBy("poll_ts").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = merged.groupBy("day").agg(F.max("newest_event").alias("newest_event")).select(
        "day", F.max("newest_event").over(earlier).alias("before"))
    newest = F.greatest(F.max("newest_event").over(so_far), F.col("before"))
    lag = F.unix_millis("poll_ts") - F.unix_millis("watermark")
    return merged.join(days, "day").withColumn(
        "watermark", newest - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    ).select("poll_ts", "messages", "watermark",
             F.coalesce(F.greatest(lag, F.lit(0)), F.lit(0)).cast("bigint").alias("lag_ms"))
