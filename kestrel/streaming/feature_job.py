"""The streaming feature job: raw events and metadata in, the feature log out.

Several streaming queries, each with its own checkpoint, pass rows on through folders:

1. ``arrivals`` takes the event messages. Per micro-batch it quarantines unusable ones, gives
   every event the watermark in force when it arrived, and publishes counts of the events
   that each window keeps, so late events are left out exactly as they would be one by one.
2. ``user`` and ``content`` add up these counts per window in Spark's state store, under
   ``withWatermark``. Each window is appended once, when the watermark passes its end.
   A window that begins and closes within one micro-batch of events is complete there: the
   ``arrivals`` query appends it at once, and it takes no state.
3. ``matches`` joins the events with the metadata stream. Spark keeps both sides as state, so
   a metadata record meets the events before it as well as those after it.
4. ``affinity`` counts the matches per user and category and appends the counts that changed.

Counts are published instead of events: a batch gives one row per user and hour, however many
events that user has. A published batch becomes visible at once, and batches are read in order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.labels import CLICK, ENGAGEMENT_TYPES, VIEW, affinity_feature_name
from kestrel.functions.time import format_iso_micros
from kestrel.operators import features as feat
from kestrel.operators import health, ingest, lateness
from kestrel.operators.enrich import with_affinity_labels
from kestrel.schemas import EVENT_MESSAGES
from kestrel.session import use_utc
from kestrel.streaming.batches import BatchTables, make_folder
from kestrel.streaming.jobs import run
from kestrel.streaming.sources import content_update_stream, event_message_stream, read_stream

USER_COUNTS = f"user_id string, slot timestamp, events bigint, clicks bigint, dwell_sum {feat.WIDE}"
CONTENT_COUNTS = "content_id string, slot timestamp, views bigint, engagements bigint"
PAIR_COUNTS = "user_id string, content_id string, n_events bigint"
MATCHES = "user_id string, category string, n_events bigint"
USER_WINDOWS = ("user_id string, window_start timestamp, window_end timestamp, events bigint, "
                "clicks bigint, dwell_sum bigint, click_rate string, avg_dwell_time string")
CONTENT_WINDOWS = ("content_id string, window_start timestamp, window_end timestamp, views bigint, "
                   "engagements bigint, engagement_rate string")
AFFINITY = "user_id string, category string, affinity bigint"
PROGRESS = ("sampled_at timestamp, started_at timestamp, input_rows bigint, rejected bigint, newest_event timestamp, "
            "user_hour bigint, content_15m bigint")
FEATURE_LOG = ["user_features", "content_features", "affinity_features"]


@dataclass
class FeatureStreamJob:
    """The feature job with its output under ``out_dir``.

    ``features`` are three tables of keyed records (see :func:`read_feature_log`). Beside them
    are ``user_windows``, ``content_windows`` and ``affinity`` with the counters, ``quarantine``,
    ``late_events``, and ``progress``: one row per micro-batch of events with what the job has
    read and dropped so far. With ``polls`` the job also writes its messages and newest event
    per health poll.

    ``send`` gets the ``key``/``value`` records of each batch, for example to write them to a
    topic; a replayed batch is sent again.
    """

    out_dir: str
    delay_seconds: int = lateness.WATERMARK_DELAY_SECONDS
    user_windows: bool = True
    content_windows: bool = True
    affinity: bool = True
    polls: bool = False
    max_files_per_trigger: int | None = None
    send: Callable[[DataFrame], None] | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def start(self, spark: SparkSession, events_source: str, updates_source: str | None,
              checkpoint: str, processing_time: str | None = None) -> list[StreamingQuery]:
        """Run the job over folders of event messages and metadata records."""
        limit = {"max_files_per_trigger": self.max_files_per_trigger}
        updates = content_update_stream(spark, updates_source, **limit) if updates_source else None
        return self.start_streams(spark, event_message_stream(spark, events_source, **limit), updates,
                                  checkpoint, processing_time)

    def start_streams(self, spark: SparkSession, events: DataFrame, updates: DataFrame | None,
                      checkpoint: str, processing_time: str | None = None) -> list[StreamingQuery]:
        """Run the job over any streams with the event message and metadata columns.

        For example ``sources.kafka_event_stream`` and ``sources.kafka_metadata_stream``.
        Without ``processing_time`` the queries run one after another and end with the input.
        """
        use_utc(spark)
        tables = BatchTables(spark, self.out_dir)

        def start(name: str, rows: DataFrame, each: Callable[[DataFrame, int], None], mode: str = "append") -> None:
            writer = rows.writeStream.outputMode(mode).foreachBatch(each)
            self.queries.append(run(writer.option("checkpointLocation", f"{checkpoint}/{name}"), processing_time))

        start("arrivals", events.select(*EVENT_MESSAGES.fieldNames()), self.process)
        if self.user_windows:
            start("user", self._user_windows(tables), self._emit_user)
        if self.content_windows:
            start("content", self._content_windows(tables), self._emit_content)
        if self.affinity and updates is not None:
            matches = (self._published(tables, "pair_counts", PAIR_COUNTS)
                       .join(updates.select("content_id", "category"), "content_id")
                       .select("user_id", "category", "n_events"))
            folder = tables.folder("matches")
            writer = matches.writeStream.format("parquet").option("path", folder)
            self.queries.append(run(writer.option("checkpointLocation", f"{checkpoint}/matches"), processing_time))
            counts = read_stream(spark, folder, MATCHES).groupBy("user_id", "category").agg(
                F.sum("n_events").alias("affinity"))
            start("affinity", counts, self._emit("affinity", AFFINITY, "affinity_features", lambda rows:
                                                 feat.affinity_feature_rows(with_affinity_labels(rows))), "update")
        return self.queries

    # -- events -------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch of event messages."""
        spark = batch.sparkSession
        use_utc(spark)
        started = spark.range(1).select(F.current_timestamp()).first()[0]
        tables = BatchTables(spark, self.out_dir)
        before = spark.read.schema(PROGRESS).parquet(tables.folder("progress", batch_id - 1)).select(
            F.unix_micros("newest_event").alias("newest_us"), "user_hour", "content_15m").first() if batch_id else None
        refused = F.when(F.col("reason").isNotNull(), F.col("payload"))  # only the quarantine needs payloads
        classified = ingest.classify_messages(batch).withColumn("payload", refused).persist(StorageLevel.MEMORY_AND_DISK)
        tables.write("quarantine", ingest.rejected_messages(classified), batch_id)
        if self.polls:
            tables.write("polls", health.poll_counts(classified), batch_id)
        valid = ingest.valid_events(classified)

        newest = before["newest_us"] if before else None
        drops = None
        if self.user_windows or self.content_windows:
            marked = lateness.arrival_watermarks(valid, self.delay_seconds, seed_max_us=newest, keep=False)
            tables.write("late_events", lateness.late_drops(marked), batch_id)
            drops = lateness.dropped_events(marked)
            reached = valid.agg(F.max(F.unix_micros("event_time"))).first()[0]
            # Windows that no earlier event is in and no later one can enter
            whole = F.lit(False) if reached is None else (
                (F.unix_micros("window_end") <= max(reached, newest or reached) - self.delay_seconds * 1_000_000)
                & (F.lit(newest is None) | (F.unix_micros("window_start") > F.lit(newest))))
            whole_id = -1 - batch_id  # the queries that close the other windows count from 0
            if self.user_windows:
                kept = lateness.kept_user_events(marked)
                sums = [F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == CLICK).alias("clicks"),
                        feat.exact_sum("dwell_time_ms").alias("dwell_sum")]
                windows = kept.filter(whole).groupBy("user_id", "window_start", "window_end").agg(*sums)
                self._emit_user(feat.with_user_feature_text(windows), whole_id)
                kept = lateness.window_slots(kept.filter(~whole), lateness.USER_WINDOW_SECONDS)
                tables.publish("user_counts", kept.groupBy("user_id", "window_end").agg(
                    F.max("slot").alias("slot"), *sums).drop("window_end"), batch_id)
            if self.content_windows:
                kept = lateness.kept_content_events(marked)
                sums = [F.count_if(F.col("event_type") == VIEW).alias("views"),
                        F.count_if(F.col("event_type").isin(*ENGAGEMENT_TYPES)).alias("engagements")]
                windows = kept.filter(whole).groupBy("content_id", "window_start", "window_end").agg(*sums)
                self._emit_content(feat.with_engagement_text(windows), whole_id)
                kept = lateness.window_slots(kept.filter(~whole), lateness.CONTENT_SLIDE_SECONDS)
                tables.publish("content_counts", kept.groupBy("content_id", "window_end").agg(
                    F.max("slot").alias("slot"), *sums).drop("window_end"), batch_id)
        if self.affinity:
            tables.publish("pair_counts", valid.groupBy("user_id", "content_id").agg(
                F.count(F.lit(1)).alias("n_events")), batch_id)

        read = classified.agg(
            F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.max(F.when(F.col("reason").isNull(), F.col("event_time"))).alias("newest_event"))
        if drops is None:
            drops = spark.range(1).select(F.lit(0).alias("user_hour"), F.lit(0).alias("content_15m"))
        earlier = lambda name: F.lit(before[name] if before else 0)
        tables.write("progress", read.crossJoin(drops).select(
            F.current_timestamp().alias("sampled_at"), F.lit(started).alias("started_at"), "input_rows", "rejected",
            F.greatest("newest_event", F.timestamp_micros(F.lit(newest).cast("bigint"))).alias("newest_event"),
            *((F.col(name) + earlier(name)).alias(name) for name in ("user_hour", "content_15m"))), batch_id)
        classified.unpersist()

    # -- windows and affinity -----------------------------------------------

    def _published(self, tables: BatchTables, table: str, schema: str) -> DataFrame:
        make_folder(tables.spark, tables.folder(table))
        return read_stream(tables.spark, tables.folder(table), schema)

    def _closing(self, counts: DataFrame, key: str, size: int, slide: int, **sums) -> DataFrame:
        """The windows of ``size`` seconds that close, from counts with a slot in their last slide."""
        late = size - slide + self.delay_seconds
        windows = counts.withWatermark("slot", f"{late} seconds").groupBy(key, F.window("slot", f"{slide} seconds").alias("w"))
        start = F.col("w.end") - F.expr(f"INTERVAL {size} SECONDS")
        return windows.agg(*(total.alias(name) for name, total in sums.items())).select(
            key, start.alias("window_start"), F.col("w.end").alias("window_end"), *sums)

    def _user_windows(self, tables: BatchTables) -> DataFrame:
        counts = self._published(tables, "user_counts", USER_COUNTS)
        return feat.with_user_feature_text(self._closing(
            counts, "user_id", lateness.USER_WINDOW_SECONDS, lateness.USER_WINDOW_SECONDS,
            events=F.sum("events"), clicks=F.sum("clicks"), dwell_sum=feat.exact_sum("dwell_sum")))

    def _content_windows(self, tables: BatchTables) -> DataFrame:
        counts = self._published(tables, "content_counts", CONTENT_COUNTS)
        return feat.with_engagement_text(self._closing(
            counts, "content_id", lateness.CONTENT_WINDOW_SECONDS, lateness.CONTENT_SLIDE_SECONDS,
            views=F.sum("views"), engagements=F.sum("engagements")))

    def _emit_user(self, windows: DataFrame, batch_id: int) -> None:
        self._emit("user_windows", USER_WINDOWS, "user_features", feat.user_feature_rows)(windows, batch_id)

    def _emit_content(self, windows: DataFrame, batch_id: int) -> None:
        self._emit("content_windows", CONTENT_WINDOWS, "content_features", feat.content_feature_rows)(windows, batch_id)

    def _emit(self, table: str, schema: str, log: str,
              feature_rows: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """Writes a batch of counters, then the feature records made from them."""
        def emit(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            use_utc(spark)
            tables = BatchTables(spark, self.out_dir)
            tables.write(table, batch, batch_id)
            written = spark.read.schema(schema).parquet(tables.folder(table, batch_id))
            tables.write(log, _feature_log_rows(feature_rows(written)), batch_id)
            if self.send is not None:
                self.send(spark.read.parquet(tables.folder(log, batch_id)).select("key", "value"))

        return emit


def _feature_log_rows(rows: DataFrame) -> DataFrame:
    """Long feature rows as keyed wire records, stamped with the emission time."""
    now = F.current_timestamp()
    record = F.struct(
        "entity_id", "feature_name", "feature_value", format_iso_micros(now).alias("computed_at"),
    )
    return rows.select(
        *feat.FEATURES_COLUMNS, now.alias("computed_at"),
        feat.feature_key(F.col("entity_type"), F.col("entity_id"), F.col("feature_name")).alias("key"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("value"),
    )


# --------------------------------------------------------------------------
# What a job has written


def written(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """All rows of a table with the ``batch_id`` that wrote them; empty if there are none."""
    make_folder(spark, BatchTables(spark, out_dir).folder(table))
    return spark.read.schema(f"{schema}, batch_id int").parquet(BatchTables(spark, out_dir).folder(table))


def progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the job had read and dropped after each micro-batch of events."""
    return written(spark, out_dir, "progress", PROGRESS)


def health_samples(spark: SparkSession, out_dir: str, delay_seconds: int) -> DataFrame:
    """branch, sample_ts, watermark_ms, lag_ms, late_dropped after each micro-batch of events.

    ``source`` stands for the reader, which drops nothing. The other two branches count the
    events that none of their windows took, since the job first started.
    """
    watermark = F.unix_millis("newest_event") - 1000 * delay_seconds
    branches = F.explode(F.array(*(F.struct(F.lit(branch).alias("branch"), count.cast("bigint").alias("late_dropped"))
                                   for branch, count in [("source", F.lit(None)), ("user_hour", F.col("user_hour")),
                                                         ("content_15m", F.col("content_15m"))])))
    lag = F.greatest(F.unix_millis("sampled_at") - F.col("watermark_ms"), F.lit(0))
    return progress(spark, out_dir).withColumn("watermark_ms", watermark).withColumn("b", branches).select(
        "b.branch", F.col("sampled_at").alias("sample_ts"), "watermark_ms",
        F.coalesce(F.when(F.col("watermark_ms").isNotNull(), lag), F.lit(0)).cast("bigint").alias("lag_ms"),
        "b.late_dropped", "batch_id")


def affinity_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every affinity count the job emitted, with the batch that emitted it."""
    return written(spark, out_dir, "affinity", AFFINITY).select(
        "user_id", "category",
        affinity_feature_name(F.col("category")).alias("feature_name"),
        "affinity",
        F.col("affinity").cast("string").alias("feature_value"),
        "batch_id",
    )


def final_affinity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Last written count per (user, category) from the job's affinity updates."""
    keep = F.struct("category", "feature_name", "affinity", "feature_value")
    return (
        affinity_updates(spark, out_dir).groupBy("user_id", F.col("category").alias("k"))
        .agg(F.max_by(keep, F.col("batch_id")).alias("r"))
        .select("user_id", "r.category", "r.feature_name", "r.affinity", "r.feature_value")
    )


def read_feature_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every record the job appended to the feature log (windows and affinity)."""
    schema = ("entity_type string, entity_id string, feature_name string, feature_value string, "
              "window_start timestamp, window_end timestamp, computed_at timestamp, key string, value string")
    return feat.union_features(*(written(spark, out_dir, table, schema) for table in FEATURE_LOG))
