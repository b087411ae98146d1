"""Window features, defined once for batch backfills and streams.

* user hour window: ``click_rate`` = clicks / all events and
  ``avg_dwell_time`` = dwell sum / all events (a missing dwell adds 0 but the
  event still counts);
* content sliding window: ``engagement_rate`` = (likes + shares) / views, 0
  without views;
* category affinity lives in :mod:`kestrel.operators.enrich`.

The counters are plain ``count``/``count_if``/``sum`` aggregates, so Spark runs
them as a partial aggregate before the shuffle and a final one after it; a
user or item holding a large share of all events is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.labels import (
    AVG_DWELL_TIME,
    CLICK,
    CLICK_RATE,
    ENGAGEMENT_RATE,
    ENGAGEMENT_TYPES,
    VIEW,
)
from kestrel.functions.numeric import ratio_text, safe_ratio
from kestrel.functions.time import format_iso_micros

FEATURES_COLUMNS = ["entity_type", "entity_id", "feature_name", "feature_value",
                    "window_start", "window_end"]

USER_WINDOW = "1 hour"
CONTENT_WINDOW = "15 minutes"
CONTENT_SLIDE = "5 minutes"

#: Partial sums of ``bigint`` values.
WIDE = "decimal(38,0)"


def exact_sum(column: str) -> Column:
    """Sum of whole numbers that does not overflow on the way to a total."""
    return F.sum(F.col(column).cast(WIDE)).cast(WIDE)


def user_window_counters(events: DataFrame, window: str = USER_WINDOW,
                         extra_keys: tuple[str, ...] = (), more: dict[str, Column] | None = None) -> DataFrame:
    """events, clicks and dwell_sum per user and tumbling window, and ``more`` aggregates.

    ``dwell_sum`` is a decimal, so that partial sums can be added up in any order.
    :func:`with_user_feature_text` gives its ``bigint`` form.
    """
    more = more or {}
    return (
        events.groupBy(*extra_keys, "user_id", F.window("event_time", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == CLICK).alias("clicks"),
            exact_sum("dwell_time_ms").alias("dwell_sum"),
            *(total.alias(name) for name, total in more.items()),
        )
        .select(
            *extra_keys, "user_id",
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "events", "clicks", "dwell_sum", *more,
        )
    )


def with_user_feature_text(counters: DataFrame) -> DataFrame:
    """Adds the published text of click_rate and avg_dwell_time.

    A dwell sum beyond the ``bigint`` range is null instead of an error, and so is its average.
    """
    return counters.withColumn("dwell_sum", F.col("dwell_sum").try_cast("bigint")).withColumn(
        CLICK_RATE, ratio_text(F.col("clicks"), F.col("events"))
    ).withColumn(AVG_DWELL_TIME, ratio_text(F.col("dwell_sum"), F.col("events")))


def content_window_counters(events: DataFrame, size: str = CONTENT_WINDOW,
                            slide: str = CONTENT_SLIDE, more: dict[str, Column] | None = None) -> DataFrame:
    """views and engagements per content and sliding window, and ``more`` aggregates.

    Every event of any type opens its windows, so a window with only clicks
    still yields a row (with rate 0).
    """
    more = more or {}
    return (
        events.groupBy("content_id", F.window("event_time", size, slide).alias("w"))
        .agg(
            F.count_if(F.col("event_type") == VIEW).alias("views"),
            F.count_if(F.col("event_type").isin(*ENGAGEMENT_TYPES)).alias("engagements"),
            *(total.alias(name) for name, total in more.items()),
        )
        .select(
            "content_id",
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "views", "engagements", *more,
        )
    )


def content_window_totals(events: DataFrame, size: str = CONTENT_WINDOW,
                          slide: str = CONTENT_SLIDE, more: dict[str, Column] | None = None) -> DataFrame:
    """:func:`content_window_counters` of a stored history, counted once per slide.

    ``size`` is a multiple of ``slide``, and ``more`` are counts. The counts of a slide enter the windows over it at
    one window start and leave them at another. A running sum over these changes gives the
    counts of all windows that start between two of them, so only two rows per slide are
    shuffled and no task holds the windows themselves. On a stream this would drop late
    events whose slide has closed though a window over it is still open.
    """
    counts = ["views", "engagements", *(more or {})]
    sums = ["slides", *counts]
    length, step = F.expr(f"INTERVAL {size}"), F.expr(f"INTERVAL {slide}")
    slides = content_window_counters(events, slide, slide, more).withColumn("slides", F.lit(1).cast("bigint"))
    enter = F.struct((F.col("window_end") - length).alias("start"), *sums)
    leave = F.struct(F.col("window_end").alias("start"), *((-F.col(c)).alias(c) for c in sums))
    changes = slides.select("content_id", F.explode(F.array(enter, leave)).alias("c")).select("content_id", "c.*")
    by_start = Window.partitionBy("content_id").orderBy("start")
    so_far = by_start.rowsBetween(Window.unboundedPreceding, 0)
    spans = changes.select("content_id", "start", F.lead("start").over(by_start).alias("until"),
                           *(F.sum(c).over(so_far).alias(c) for c in sums))
    return (
        spans.filter((F.col("slides") > 0) & (F.col("until") > F.col("start")))
        .select("content_id", F.explode(F.sequence("start", F.col("until") - step, step)).alias("window_start"),
                *counts)
        .select("content_id", "window_start", (F.col("window_start") + length).alias("window_end"),
                *counts)
    )


def with_engagement_text(counters: DataFrame) -> DataFrame:
    return counters.withColumn(
        ENGAGEMENT_RATE, ratio_text(F.col("engagements"), F.col("views"))
    )


def merge_user_counters(*partials: DataFrame) -> DataFrame:
    """Adds partial user-window counters and recomputes the ratios from sums.

    Ratios are never averaged: partials of 1 click in 1 event and 0 in 3 give
    0.25. The result is the same for any split of the input.
    """
    union = partials[0]
    for part in partials[1:]:
        union = union.unionByName(part)
    return (
        union.groupBy("user_id", "window_start")
        .agg(
            F.sum("events").alias("events"),
            F.sum("clicks").alias("clicks"),
            exact_sum("dwell_sum").try_cast("bigint").alias("dwell_sum"),
        )
        .withColumn(CLICK_RATE, safe_ratio(F.col("clicks"), F.col("events")))
        .withColumn(AVG_DWELL_TIME, safe_ratio(F.col("dwell_sum"), F.col("events")))
    )


def user_feature_rows(user_features: DataFrame) -> DataFrame:
    """Two long rows (click_rate, avg_dwell_time) per user window."""
    return user_features.select(
        F.lit("user").alias("entity_type"),
        F.col("user_id").alias("entity_id"),
        "window_start", "window_end", CLICK_RATE, AVG_DWELL_TIME,
    ).unpivot(
        ["entity_type", "entity_id", "window_start", "window_end"],
        [CLICK_RATE, AVG_DWELL_TIME],
        "feature_name",
        "feature_value",
    ).select("entity_type", "entity_id", "feature_name", "feature_value",
             "window_start", "window_end")


def content_feature_rows(content_features: DataFrame) -> DataFrame:
    return content_features.select(
        F.lit("content").alias("entity_type"),
        F.col("content_id").alias("entity_id"),
        F.lit(ENGAGEMENT_RATE).alias("feature_name"),
        F.col(ENGAGEMENT_RATE).alias("feature_value"),
        "window_start", "window_end",
    )


def affinity_feature_rows(affinity: DataFrame) -> DataFrame:
    return affinity.select(
        F.lit("user").alias("entity_type"),
        F.col("user_id").alias("entity_id"),
        "feature_name", "feature_value",
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
    )


def union_features(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def encode_feature_json(features: DataFrame, now: Column) -> DataFrame:
    """The wire record of each feature row: a JSON object of four strings.

    A null feature_name stays in the object as JSON null.
    """
    record = F.struct(
        "entity_id", "feature_name", "feature_value",
        format_iso_micros(now).alias("computed_at"),
    )
    return features.select(
        "entity_type", "entity_id", "feature_name", "window_start",
        F.to_json(record, {"ignoreNullFields": "false"}).alias("value"),
    )


def feature_key(entity_type: Column, entity_id: Column, feature_name: Column) -> Column:
    """Log key shared by all records of one entity and feature.

    A JSON array of the three parts: escaping keeps ids that contain ``_`` or
    ``|`` (or quotes) from colliding, and a null name differs from the text
    ``"null"``.
    """
    return F.to_json(F.array(entity_type, entity_id, feature_name))
