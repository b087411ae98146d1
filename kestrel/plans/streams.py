"""Streaming queries: run a job over the stored logs as streams, return its output.

Each function starts the job with a fresh output folder under the session's
checkpoint root, lets it process everything available (``availableNow``) and
returns what the job wrote, read back from its sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.labels import AVG_DWELL_TIME, CLICK_RATE, ENGAGEMENT_RATE
from kestrel.operators.enrich import METADATA_COLUMNS
from kestrel.operators import health, lateness, store
from kestrel.operators.store import freshness_ms
from kestrel.plans.common import clock, valid_events, written
from kestrel.plans.features import content_features, user_features
from kestrel.plans.sql_snippets import CLASSIFIED_MESSAGES_SQL
from kestrel.schemas import EVENTS
from kestrel.session import run_folder, use_utc
from kestrel.sources import tables
from kestrel.sources.tables import table_path
from kestrel.streaming import feature_job, jobs
from kestrel.streaming.batches import BatchTables

JOB_COLUMNS = ["entity_type", "entity_id", "feature_name", "feature_value", "window_start",
               "window_end", "computed_at"]


def run_feature_job(spark: SparkSession, events_source: str, updates_source: str | None,
                    out_dir: str, user: bool = True, content: bool = True,
                    affinity: bool = True) -> str:
    job = feature_job.FeatureStreamJob(out_dir, user_windows=user, content_windows=content, affinity=affinity)
    job.start(spark, events_source, updates_source if affinity else None,
              checkpoint=f"{out_dir}/_checkpoint")
    return out_dir


def _feature_job(spark: SparkSession, tables_dir: str, name: str, **branches) -> str:
    use_utc(spark)
    return run_feature_job(
        spark, table_path(tables_dir, "event_messages"), table_path(tables_dir, "content_updates"),
        run_folder(spark, name), **branches,
    )


def stream_user_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly user features from the event stream, each window emitted once when it closes."""
    out = _feature_job(spark, tables_dir, "stream_user_tumbling", content=False, affinity=False)
    return feature_job.written(spark, out, "user_windows", feature_job.USER_WINDOWS).drop("batch_id")


def stream_content_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content engagement over sliding windows from the event stream."""
    out = _feature_job(spark, tables_dir, "stream_content_sliding", user=False, affinity=False)
    return feature_job.written(spark, out, "content_windows", feature_job.CONTENT_WINDOWS).drop("batch_id")


def stream_user_tumbling_native(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly user features with Spark's built-in watermark and append output."""
    use_utc(spark)
    out = run_folder(spark, "stream_user_tumbling_native")
    jobs.native_window_stream(spark, table_path(tables_dir, "event_messages"), f"{out}/windows",
                              f"{out}/_checkpoint", branch="user")
    return spark.read.schema(feature_job.USER_WINDOWS).parquet(f"{out}/windows")


def stream_content_sliding_native(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding content engagement with Spark's built-in watermark and append output."""
    use_utc(spark)
    out = run_folder(spark, "stream_content_sliding_native")
    jobs.native_window_stream(spark, table_path(tables_dir, "event_messages"), f"{out}/windows",
                              f"{out}/_checkpoint", branch="content")
    return spark.read.schema(feature_job.CONTENT_WINDOWS).parquet(f"{out}/windows")


def stream_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category affinity kept up to date from the event and metadata streams."""
    out = _feature_job(spark, tables_dir, "stream_affinity", user=False, content=False)
    return feature_job.final_affinity(spark, out)


def affinity_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every affinity update as emitted: the new count per key and micro-batch."""
    out = _feature_job(spark, tables_dir, "affinity_changelog", user=False, content=False)
    return feature_job.affinity_updates(spark, out)


def job_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final feature rows of a job run: every window once, affinity at its last count."""
    log = feature_job.read_feature_log(spark, out_dir)
    windows = log.filter(F.col("window_start").isNotNull()).select(*JOB_COLUMNS)
    last = F.max_by(F.struct("entity_type", "feature_value", "computed_at"), F.col("batch_id"))
    affinity = (
        log.filter(F.col("window_start").isNull())
        .groupBy("entity_id", "feature_name").agg(last.alias("r"))
        .select(
            "r.entity_type", "entity_id", "feature_name", "r.feature_value",
            F.lit(None).cast("timestamp").alias("window_start"),
            F.lit(None).cast("timestamp").alias("window_end"), "r.computed_at",
        )
    )
    return windows.unionByName(affinity)


def feature_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feature job over both streams; its final feature rows."""
    return job_result(spark, _feature_job(spark, tables_dir, "feature_stream_job"))


def feature_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online store: the feature job's records, compacted by key and read back from their JSON."""
    return store.compacted_topic(feature_job.read_feature_log(spark, _feature_job(spark, tables_dir, "feature_topic_job")))


def feature_job_live_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last health sample that the running feature job took of each of its branches."""
    out = _feature_job(spark, tables_dir, "feature_job_live_health")
    samples = feature_job.health_samples(spark, out, lateness.WATERMARK_DELAY_SECONDS)
    last = F.max_by(F.struct("sample_ts", "watermark_ms", "lag_ms", "late_dropped"), "batch_id")
    return samples.groupBy("branch").agg(last.alias("r")).select("branch", "r.*")


def feature_job_watermark_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature job's own watermark and its lag at every health poll with new messages."""
    use_utc(spark)
    out = run_folder(spark, "feature_job_watermark_lag")
    job = feature_job.FeatureStreamJob(out, user_windows=False, content_windows=False, affinity=False, polls=True)
    job.start(spark, table_path(tables_dir, "event_messages"), None, checkpoint=f"{out}/_checkpoint")
    polls = feature_job.written(spark, out, "polls", "poll_ts timestamp, messages bigint, newest_event timestamp")
    return health.watermark_at_polls(polls, job.delay_seconds)


FEATURE_JOB_WATERMARK_LAG_SQL = f"""WITH {CLASSIFIED_MESSAGES_SQL}, polls AS (
  SELECT to_timestamp(((epoch_us(arrival_ts) + 1999999) // 2000000) * 2) AS poll_ts, count(*) AS messages,
         max(event_time) FILTER (WHERE reason IS NULL) AS newest_event
  FROM classified GROUP BY 1
), marked AS (
  SELECT *, max(newest_event) OVER (ORDER BY poll_ts) - INTERVAL 30 SECOND AS watermark FROM polls)
SELECT poll_ts, messages, watermark,
       coalesce(greatest(epoch_ms(poll_ts) - epoch_ms(watermark), 0), 0)::BIGINT AS lag_ms
FROM marked"""


def stream_restart(spark: SparkSession, tables_dir: str, cut_quantile: float = 0.5) -> DataFrame:
    """Run the feature job, stop it part-way through the log, restart it, finish.

    The logs are landed into source folders in two steps: messages up to the
    cut position in arrival order first, the rest after the first run has
    stopped. The second run resumes from the saved checkpoint and state, so
    the combined output equals a single uninterrupted run.
    """
    use_utc(spark)
    out = run_folder(spark, "stream_restart")
    events_src, updates_src = f"{out}/source/events", f"{out}/source/updates"
    events = tables.event_messages(spark, tables_dir)
    updates = tables.content_updates(spark, tables_dir)
    cut_us = events.select(
        F.percentile_approx(F.unix_micros("arrival_ts"), cut_quantile, 10_000)
    ).first()[0]
    cut = F.timestamp_micros(F.lit(cut_us))
    events.filter(F.col("arrival_ts") <= cut).write.mode("append").parquet(events_src)
    updates.filter(F.col("arrival_ts") <= cut).write.mode("append").parquet(updates_src)
    run_feature_job(spark, events_src, updates_src, out)
    events.filter(F.col("arrival_ts") > cut).write.mode("append").parquet(events_src)
    updates.filter(F.col("arrival_ts") > cut).write.mode("append").parquet(updates_src)
    run_feature_job(spark, events_src, updates_src, out)
    return job_result(spark, out)


def land_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw event stream, unchanged, in arrival-date folders."""
    use_utc(spark)
    out = run_folder(spark, "land_event_stream")
    jobs.land_event_stream(spark, table_path(tables_dir, "event_messages"), f"{out}/landed",
                           f"{out}/_checkpoint")
    return jobs.read_landed(spark, f"{out}/landed")


LAND_EVENT_STREAM_SQL = """
SELECT log_offset, log_partition, arrival_ts, payload, (arrival_ts AT TIME ZONE 'UTC')::DATE AS arrival_date
FROM event_messages"""


def stream_validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events written by the streaming validator (the quarantine is beside it)."""
    use_utc(spark)
    out = run_folder(spark, "stream_validate_events")
    jobs.validate_event_stream(spark, table_path(tables_dir, "event_messages"), out,
                               f"{out}/_checkpoint")
    df = BatchTables(spark, out).read_all("events")
    return spark.createDataFrame([], EVENTS) if df is None else df.select(*EVENTS.fieldNames())


def stream_latest_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest record per content, kept up to date from the metadata stream."""
    use_utc(spark)
    out = run_folder(spark, "stream_latest_metadata")
    jobs.latest_metadata_stream(spark, table_path(tables_dir, "content_updates"), out,
                                f"{out}/_checkpoint")
    return jobs.latest_metadata(spark, out).read().select(*METADATA_COLUMNS)


def feature_dashboard_feed(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Latest value per entity and feature from the feature log stream, with freshness."""
    use_utc(spark)
    out = run_folder(spark, "feature_dashboard_feed")
    jobs.latest_feature_stream(spark, table_path(tables_dir, "feature_records"), out,
                               f"{out}/_checkpoint")
    latest = jobs.latest_features(spark, out).read()
    return latest.select(
        "entity_id", "feature_name", "record_offset", "feature_value", "computed_at",
        freshness_ms(F.col("computed_at"), clock(now)).alias("freshness_ms"),
    )


def batch_stream_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed window features against the batch baseline over the same events.

    The stream side comes from running the feature job's window branches; the
    batch side from the batch feature definitions, where late events count.
    A full outer join on (entity, window) per entity type shows every value
    late data changed or removed.
    """
    out = _feature_job(spark, tables_dir, "batch_stream_skew", affinity=False)
    # Both baselines read the same typed events, so the log is parsed once for them
    events = written(valid_events(spark, tables_dir).select(
        "user_id", "content_id", "event_type", "dwell_time_ms", "event_time"), "skew-events")

    def compared(entity_type: str, streamed: DataFrame, batch: DataFrame, names: list[str]) -> DataFrame:
        """A row per feature of each window that is on either side."""
        entity = f"{entity_type}_id"
        sides = [side.select(entity, "window_start", F.struct(*names).alias(name))
                 for name, side in (("stream", streamed), ("batch", batch))]
        features = F.array(*(F.struct(
            F.lit(name).alias("feature_name"), F.col(f"stream.{name}").alias("stream_value"),
            F.col(f"batch.{name}").alias("batch_value")) for name in names))
        return sides[0].join(sides[1], [entity, "window_start"], "full_outer").select(
            F.lit(entity_type).alias("entity_type"), F.col(entity).alias("entity_id"), "window_start",
            F.inline(features))

    keys = ["entity_type", "entity_id", "feature_name", "window_start"]
    joined = compared(
        "user", feature_job.written(spark, out, "user_windows", feature_job.USER_WINDOWS),
        user_features(events), [CLICK_RATE, AVG_DWELL_TIME],
    ).unionByName(compared(
        "content", feature_job.written(spark, out, "content_windows", feature_job.CONTENT_WINDOWS),
        content_features(events), [ENGAGEMENT_RATE]))
    diff = F.col("batch_value").cast("double") - F.col("stream_value").cast("double")
    status = (
        F.when(F.col("stream_value").isNull(), F.lit("batch_only"))
        .when(F.col("batch_value").isNull(), F.lit("stream_only"))
        .when(F.col("stream_value") == F.col("batch_value"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(*keys, "stream_value", "batch_value", diff.alias("diff"), status.alias("status"))


def feature_job_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch health of the feature job, from its own outputs.

    Runs the job over the stored logs and reports, for each batch: input rows
    and processing time, messages
    quarantined, late (event, window) drops per branch, windows emitted per
    branch, and the watermark after the batch. These are the exact figures a
    health view would otherwise sample from operator metrics.
    """
    use_utc(spark)
    out = run_folder(spark, "feature_job_batch_metrics")
    job = feature_job.FeatureStreamJob(out, affinity=False)
    job.start(spark, table_path(tables_dir, "event_messages"), None, checkpoint=f"{out}/_checkpoint")
    return batch_metrics(spark, out, job.delay_seconds)


def batch_metrics(spark: SparkSession, out_dir: str, delay_seconds: int) -> DataFrame:
    """The figures of every micro-batch of events that a feature job has read.

    A window is counted for the batch whose watermark closed it.
    """
    watermark = F.col("newest_event") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    batches = feature_job.progress(spark, out_dir).select(
        "batch_id", "input_rows", "rejected", watermark.alias("watermark"),
        (F.unix_millis("sampled_at") - F.unix_millis("started_at")).alias("trigger_ms"))
    late = feature_job.written(spark, out_dir, "late_events", "branch string").groupBy("batch_id").agg(
        F.count_if(F.col("branch") == "user_hour").alias("late_user_drops"),
        F.count_if(F.col("branch") == "content_15m").alias("late_content_drops"))
    result = batches.join(late, "batch_id", "left")
    # One row per time at which windows end, and one per batch
    reached = Window.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, 0)
    for table, name in (("user_windows", "user_windows_emitted"), ("content_windows", "content_windows_emitted")):
        ends = feature_job.written(spark, out_dir, table, "window_end timestamp").groupBy("window_end").agg(
            F.count(F.lit(1)).alias("n")).select(F.unix_micros("window_end").alias("at"), "n", F.lit(None).cast("int").alias("own"))
        both = ends.unionByName(batches.select(F.unix_micros("watermark").alias("at"), F.lit(0).alias("n"), F.col("batch_id").alias("own")))
        closed = both.withColumn("batch_id", F.min("own").over(reached)).groupBy("batch_id").agg(F.sum("n").alias(name))
        result = result.join(closed, "batch_id", "left")
    counts = ["rejected", "late_user_drops", "late_content_drops", "user_windows_emitted",
              "content_windows_emitted"]
    return result.select(
        "batch_id", "input_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "watermark", "trigger_ms",
    ).filter(F.col("input_rows") > 0)
