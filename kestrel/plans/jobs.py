"""Batch jobs that write: feature publishing, backfill, metadata publishing, upserts."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.labels import feature_family
from kestrel.operators import features as feat
from kestrel.operators import ingest, store
from kestrel.operators.enrich import keyed_updates
from kestrel.operators.replay import features_before_and_after
from kestrel.plans.common import classified_messages, clock, updates, written
from kestrel.plans.features import all_features
from kestrel.session import bounded_tasks, run_folder, use_utc
from kestrel.sources import sinks, tables
from kestrel.streaming.jobs import latest_features


def publish_feature_records(spark: SparkSession, tables_dir: str, now=None,
                            out_dir: str | None = None) -> DataFrame:
    """Write every feature row as a keyed record to the feature log; return the records.

    The key is the same for all records of one (entity type, entity, feature),
    so a compacted log keeps only the newest value of each feature. A run
    writes into its own folder and never over an existing one.
    """
    out_dir = out_dir or run_folder(spark, "publish_feature_records")
    encoded = feat.encode_feature_json(all_features(spark, tables_dir), clock(now))
    records = encoded.select(
        feat.feature_key(F.col("entity_type"), F.col("entity_id"), F.col("feature_name")).alias("key"),
        "value",
    )
    sinks.write_records(records, out_dir)
    return sinks.read_records(spark, out_dir).select("key", "value")


def feature_backfill_job(spark: SparkSession, tables_dir: str, run_time=None,
                         out_dir: str | None = None) -> DataFrame:
    """Backfill every feature over the stored history into a feature table.

    Each run writes a new version of the table, partitioned by feature family and
    window date, and then lists it as finished. Readers take the newest finished version
    (:func:`read_backfill`), so rows that a rerun no longer produces are gone, also where
    it produces none, and a failed run changes nothing.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "feature_backfill_job")
    rows = all_features(spark, tables_dir).select(
        *feat.FEATURES_COLUMNS,
        clock(run_time).alias("computed_at"),
        F.coalesce(feature_family(F.col("feature_name")), F.lit("unnamed")).alias("family"),
        F.coalesce(F.to_date("window_start").cast("string"), F.lit("none")).alias("window_date"),
    )
    version = time.time_ns()
    rows.write.partitionBy("family", "window_date").parquet(f"{out_dir}/rows/version={version}")
    spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(f"{out_dir}/finished")
    return read_backfill(spark, out_dir)


BACKFILL = ("entity_type string, entity_id string, feature_name string, feature_value string, "
            "window_start timestamp, window_end timestamp, computed_at timestamp")


def read_backfill(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest finished version of the table of :func:`feature_backfill_job`."""
    newest = spark.read.schema("version bigint").parquet(f"{out_dir}/finished").agg(F.max("version")).first()[0]
    return spark.read.schema(BACKFILL).parquet(f"{out_dir}/rows/version={newest}").select(
        *feat.FEATURES_COLUMNS, "computed_at")


def metadata_publish_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Publish metadata rows as records keyed by content id; return what was written.

    Rows without a content id cannot be keyed and are skipped.
    """
    use_utc(spark)
    out_dir = out_dir or run_folder(spark, "metadata_publish_job")
    ts = F.col("publish_ts")
    whole_second = F.pmod(F.unix_micros(ts), F.lit(1_000_000)) == 0
    published = F.when(whole_second, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    value = F.to_json(
        F.struct("content_id", "category", "creator_id", published.alias("publish_timestamp")),
        {"ignoreNullFields": "false"},
    )
    records = keyed_updates(tables.content_updates(spark, tables_dir)).select(
        F.col("content_id").alias("key"), value.alias("value"), "update_offset"
    )
    sinks.write_records(records, out_dir)
    return sinks.read_records(spark, out_dir).select("update_offset", "key", "value")


def feature_store_upsert(spark: SparkSession, tables_dir: str, batch_seconds: int = 86_400,
                         out_dir: str | None = None) -> DataFrame:
    """Merge the feature log into a snapshot table batch by batch, in log order.

    Batches are consecutive arrival-time ranges of ``batch_seconds``. Each
    merge rewrites the key buckets it touches; the newest
    record in log order wins per (entity, feature), so re-merging a batch
    changes nothing and any batch size gives the same final snapshot.
    """
    use_utc(spark)
    table = latest_features(spark, out_dir or run_folder(spark, "feature_store_upsert"))
    records = tables.feature_records(spark, tables_dir)
    width = int(batch_seconds) * 1_000_000
    batches = records.select(F.expr(f"unix_micros(arrival_ts) div {width}").alias("batch")).distinct()
    for batch in sorted(r.batch for r in batches.collect()):
        since, until = (F.timestamp_micros(F.lit(b * width)) for b in (batch, batch + 1))
        table.merge(records.filter((F.col("arrival_ts") >= since) & (F.col("arrival_ts") < until)), batch)
    return table.read().select(*store.LATEST_COLUMNS)


def quarantine_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay quarantined events whose timestamp names its instant in another form.

    Writes the typed events with the recovered ones added, the messages that stay in
    quarantine, and the updated feature table, which has each value beside the one before.
    Returns the features that a recovered event belongs to. A rerun starts from the log,
    so it gives the same tables.
    """
    refused = F.when(F.col("reason").isNotNull(), F.col("payload"))  # only the quarantine needs payloads
    classified = ingest.with_recovered_times(classified_messages(spark, tables_dir)).withColumn("payload", refused)
    messages = written(classified.select(*ingest.EVENT_COLUMNS, "payload", "reason", "recovered"), "replay-messages")
    written(ingest.rejected_messages(messages), "replay-quarantine")
    events = written(messages.filter(F.col("reason").isNull()).select(*ingest.EVENT_COLUMNS, "recovered"),
                     "replay-events")
    with bounded_tasks(spark, events.count()):
        stored = written(features_before_and_after(events, updates(spark, tables_dir)), "replay-features")
    return stored.filter("touched").select("entity_type", "entity_id", "feature_name", "window_start", "window_end",
                                           "old_value", "new_value")
