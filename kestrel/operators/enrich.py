"""Joining events with content metadata, and category affinity.

The metadata log has no primary key: a content can have several versions and
exact resends. Three readings are offered:

* plain: every record of the content matches (the streaming job's join; k
  records multiply an event k times);
* latest: only the last record in log order, as a compacted topic keeps it;
* as-of: the version in force at the event time.

The metadata side is small next to the events. Adaptive execution broadcasts it
when its measured size is small; otherwise the join stays shuffled and a skewed
content key is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.labels import affinity_feature_name
from kestrel.operators.ordered import carry_forward, number_in_order

LOG_ORDER = ("arrival_ts", "update_offset")
METADATA_COLUMNS = ["content_id", "update_offset", "category", "creator_id", "publish_ts",
                    "arrival_ts"]
ENRICHED_COLUMNS = [
    "log_offset", "user_id", "content_id", "event_type", "event_time",
    "update_offset", "category",
]


def keyed_updates(updates: DataFrame) -> DataFrame:
    """Records that carry a content id (a null key cannot be joined or kept)."""
    return updates.filter(F.col("content_id").isNotNull())


def last_in_log_order(df: DataFrame, keys: list[str], order: tuple[str, ...]) -> DataFrame:
    """The last row per ``keys`` by ``order``, all columns unchanged.

    A ``max_by`` aggregate: partial per task, so a hot key is reduced map-side
    and never gathered into one group.
    """
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])
    )


def latest_metadata(updates: DataFrame) -> DataFrame:
    """The last record per content id in log order (a compacted topic's view)."""
    return last_in_log_order(keyed_updates(updates), ["content_id"], LOG_ORDER).select(
        *METADATA_COLUMNS
    )


def content_version_ranges(updates: DataFrame) -> DataFrame:
    """Validity ranges [valid_from, valid_to) per content version.

    One version per content and distinct publish_ts; its category and creator
    come from the last such record in log order. valid_to is the next publish
    time of the same content, null for the newest. A content's versions are a
    small group (republishes), so a window over them is cheap.
    """
    versions = last_in_log_order(
        keyed_updates(updates).filter(F.col("publish_ts").isNotNull()),
        ["content_id", "publish_ts"],
        LOG_ORDER,
    )
    following = Window.partitionBy("content_id").orderBy("publish_ts")
    return versions.select(
        "content_id",
        F.col("publish_ts").alias("valid_from"),
        F.lead("publish_ts").over(following).alias("valid_to"),
        "category", "creator_id", "update_offset",
    )


def metadata_conflicts(updates: DataFrame) -> DataFrame:
    """Contents whose records carry two or more distinct categories."""
    keyed = keyed_updates(updates)
    per_category = keyed.groupBy("content_id", "category").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_category.groupBy("content_id")
        .agg(
            F.sum("n").alias("records"),
            F.array_sort(F.collect_list("category")).alias("categories"),
        )
        .filter(F.size("categories") >= 2)
    )


def enrich_events(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each event paired with every metadata record of its content (inner)."""
    meta = (
        keyed_updates(updates).select("content_id", "update_offset", "category")
    )
    return events.join(meta, "content_id", "inner").select(*ENRICHED_COLUMNS)


def enrich_events_latest(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each event with only the newest record of its content."""
    meta = (
        latest_metadata(updates).select("content_id", "update_offset", "category")
    )
    return events.join(meta, "content_id", "inner").select(*ENRICHED_COLUMNS)


def enrich_events_asof(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each event with the version published at or before its event time.

    Events and versions are put in one order by content and time, and each event
    takes the last version before it. No event is paired with other versions, and a
    hot content is split over several tasks.
    """
    versions = last_in_log_order(
        keyed_updates(updates).filter(F.col("publish_ts").isNotNull()),
        ["content_id", "publish_ts"],
        LOG_ORDER,
    ).select(
        "content_id", F.col("publish_ts").alias("event_time"), F.lit(0).alias("side"),
        F.struct("update_offset", "category", "publish_ts").alias("version"),
    )
    rows = events.select(
        "log_offset", "user_id", "content_id", "event_type", "event_time", F.lit(1).alias("side")
    ).unionByName(versions, allowMissingColumns=True)
    carried = carry_forward(rows, ["content_id"], ["event_time", "side", "log_offset"], "version")
    return carried.filter((F.col("side") == 1) & F.col("version").isNotNull()).select(
        "log_offset", "user_id", "content_id", "event_type", "event_time", "version.*"
    ).select(*ENRICHED_COLUMNS, "publish_ts")


def affinity_from_pairs(enriched: DataFrame) -> DataFrame:
    """Affinity per user and category from enriched (event, record) rows."""
    return with_affinity_labels(
        enriched.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("affinity"))
    )


def with_affinity_labels(counts: DataFrame) -> DataFrame:
    return counts.select(
        "user_id", "category",
        affinity_feature_name(F.col("category")).alias("feature_name"),
        F.col("affinity").cast("bigint").alias("affinity"),
        F.col("affinity").cast("string").alias("feature_value"),
    )


def category_affinity(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Count of (event, metadata record) pairs per user and category.

    Computed without materialising the pairs: events are first counted per
    (user, content) and records per (content, category); the affinity is the
    sum of their products. Both pre-aggregates shrink the data before any
    shuffle, and a hot user or content collapses to a handful of rows.
    """
    return with_affinity_labels(affinity_counts(events, updates, {"affinity": F.count(F.lit(1))}))


def affinity_counts(events: DataFrame, updates: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """The named ``counts`` of events, per user and category, once for each metadata record."""
    per_user_content = events.groupBy("user_id", "content_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    per_content_category = keyed_updates(updates).groupBy("content_id", "category").agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return (
        per_user_content.join(per_content_category, "content_id", "inner")
        .groupBy("user_id", "category")
        .agg(*(F.sum(F.col(name) * F.col("n_records")).alias(name) for name in counts))
    )


def category_affinity_latest(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each event once, under the newest category of its content."""
    per_user_content = events.groupBy("user_id", "content_id").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    latest = (latest_metadata(updates).select("content_id", "category"))
    counts = (
        per_user_content.join(latest, "content_id", "inner")
        .groupBy("user_id", "category")
        .agg(F.sum("n_events").alias("affinity"))
    )
    return with_affinity_labels(counts)


def category_affinity_asof(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Each event once, under the category in force at its event time."""
    return affinity_from_pairs(enrich_events_asof(events, updates))


def unmatched_events(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Contents of events that no metadata record describes (exact id text)."""
    known = (keyed_updates(updates).select("content_id").distinct())
    return (
        events.join(known, "content_id", "left_anti")
        .groupBy("content_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_id").alias("users"),
        )
    )


def late_metadata_matches(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Per content: join pairs, and pairs whose record arrived after the event.

    A pair is late when the record's arrival is after the event's arrival; a
    join against a metadata snapshot taken at event arrival would miss it.
    Events are first counted per (content, arrival time), so a burst of events
    arriving together is one row. Records are numbered by arrival and put in one
    order with the events, which gives each event the number of records before it
    without pairing the two.
    """
    records = number_in_order(
        keyed_updates(updates).select(
            "content_id", F.col("arrival_ts").alias("at"), F.col("update_offset").alias("place")),
        ["content_id"], ["at", "place"], name="n_before")
    totals = records.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("at").alias("first_record_arrival")
    )
    arrivals = events.groupBy("content_id", F.col("arrival_ts").alias("at")).agg(
        F.count(F.lit(1)).alias("n_events")
    )
    rows = arrivals.withColumn("side", F.lit(1)).unionByName(
        records.withColumn("side", F.lit(0)), allowMissingColumns=True)
    carried = carry_forward(rows, ["content_id"], ["at", "side", "place"], "n_before")
    counts = carried.filter(F.col("side") == 1).groupBy("content_id").agg(
        F.sum("n_events").alias("n_events"),
        F.sum(F.col("n_events") * F.coalesce("n_before", F.lit(0))).alias("in_time"),
    )
    pairs = F.col("n_events") * F.col("n_records")
    return counts.join(totals, "content_id").select(
        "content_id", pairs.alias("pairs"), (pairs - F.col("in_time")).alias("late_pairs"),
        "first_record_arrival",
    )
