"""Streaming jobs: landing, validation and latest values.

Every job checkpoints its progress under ``checkpointLocation`` and writes
either through Spark's exactly-once file sink or through ``foreachBatch``
into per-batch folders (:mod:`kestrel.streaming.batches`), so a job can be
stopped at any point and restarted without losing or repeating output.
Jobs run with ``availableNow`` by default: they process everything present
and stop, which is how a scheduled incremental run works; pass
``processing_time`` to keep one running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import features as feat
from kestrel.operators import ingest, store
from kestrel.schemas import CONTENT_UPDATES, EVENT_MESSAGES, FEATURE_RECORDS
from kestrel.session import use_utc
from kestrel.sources.snapshots import BucketedSnapshot
from kestrel.streaming.batches import BatchTables
from kestrel.streaming.sources import content_update_stream, event_message_stream, read_stream


#: Most bytes of files in a micro-batch of jobs that take each message by itself. A task's
#: share of a batch, and so its memory, then stays the same however long the log is.
BATCH_BYTES = 256 * 1024 * 1024


def run(writer, processing_time: str | None) -> StreamingQuery:
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    query = writer.start()
    if not processing_time:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------------
# Landing and validation


def land_event_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Write every raw message unchanged to Parquet, partitioned by arrival date.

    Spark's file sink records each batch's files in a log under ``out_dir``,
    so readers of ``out_dir`` see every message exactly once across restarts.
    """
    use_utc(spark)
    landed = event_message_stream(spark, source, max_bytes_per_trigger=BATCH_BYTES).withColumn(
        "arrival_date", F.to_date("arrival_ts")
    )
    writer = (
        landed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("arrival_date")
        .outputMode("append")
    )
    return run(writer.option("path", out_dir), processing_time)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([*EVENT_MESSAGES.fields, T.StructField("arrival_date", T.DateType())])
    return spark.read.schema(schema).parquet(out_dir)


def validate_event_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          processing_time: str | None = None) -> StreamingQuery:
    """Split the raw stream into typed events and a quarantine, exactly once."""
    tables = BatchTables(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        refused = F.when(F.col("reason").isNotNull(), F.col("payload"))  # only the quarantine needs payloads
        classified = ingest.classify_messages(batch).withColumn("payload", refused).persist()
        tables.write("events", ingest.valid_events(classified), batch_id)
        tables.write("quarantine", ingest.rejected_messages(classified), batch_id)
        classified.unpersist()

    messages = event_message_stream(spark, source, max_bytes_per_trigger=BATCH_BYTES)
    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return run(writer, processing_time)


# --------------------------------------------------------------------------
# Latest-value tables (compaction)


def _keep_latest(stream: DataFrame, table: BucketedSnapshot, checkpoint: str,
                 processing_time: str | None) -> StreamingQuery:
    """Merge each micro-batch into ``table``; a replayed batch gives the same rows again."""
    writer = stream.writeStream.foreachBatch(table.merge).option("checkpointLocation", checkpoint)
    return run(writer, processing_time)


def latest_metadata(spark: SparkSession, out_dir: str) -> BucketedSnapshot:
    """The table that :func:`latest_metadata_stream` keeps."""
    return BucketedSnapshot(spark, out_dir, CONTENT_UPDATES, ["content_id"], ["arrival_ts", "update_offset"])


def latest_metadata_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keep the newest record per content id from the metadata stream."""
    use_utc(spark)
    updates = content_update_stream(spark, source).filter(F.col("content_id").isNotNull())
    return _keep_latest(updates, latest_metadata(spark, out_dir), checkpoint, processing_time)


def latest_features(spark: SparkSession, out_dir: str) -> BucketedSnapshot:
    """The table that :func:`latest_feature_stream` keeps."""
    return BucketedSnapshot(spark, out_dir, FEATURE_RECORDS, ["entity_id", "feature_name"],
                            ["arrival_ts", "record_offset"])


def latest_feature_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep the latest value per (entity, feature) from the feature log stream."""
    use_utc(spark)
    return _keep_latest(read_stream(spark, source, FEATURE_RECORDS), latest_features(spark, out_dir), checkpoint,
                        processing_time)


def consume_feature_topic(messages: DataFrame, out_dir: str, checkpoint: str,
                          processing_time: str | None = None) -> StreamingQuery:
    """Append the typed form of feature messages, and their age on receipt, to a table.

    ``messages`` is a stream of record_offset, arrival_ts and value, a JSON object.
    """
    use_utc(messages.sparkSession)
    writer = (store.received_features(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return run(writer, processing_time)


# --------------------------------------------------------------------------
# Windows with Spark's own event-time watermark


def native_window_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         branch: str = "user", delay: str = "30 seconds",
                         max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Window features with ``withWatermark`` and append output, straight from the
    batch definitions.

    The same ``user_window_counters`` / ``content_window_counters`` run on the
    stream; Spark keeps the open windows in its state store, drops windows once
    the watermark passes their end and appends each closed window once to a
    Parquet folder through the exactly-once file sink. Spark advances its
    watermark between micro-batches (the maximum event time of earlier batches
    minus ``delay``), so which late events count depends on batch boundaries; the
    feature job (:mod:`kestrel.streaming.feature_job`) applies it per event instead.
    """
    use_utc(spark)
    messages = event_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    events = ingest.parse_events(messages).withWatermark("event_time", delay)
    if branch == "user":
        windows = feat.with_user_feature_text(feat.user_window_counters(events))
    elif branch == "content":
        windows = feat.with_engagement_text(feat.content_window_counters(events))
    else:
        raise ValueError(f"unknown branch {branch!r}")
    writer = (
        windows.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", out_dir)
    )
    return run(writer, processing_time)
