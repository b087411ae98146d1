"""Event-time watermarks in arrival order, and what they leave out.

The streaming job's watermark before an event is the greatest event time among
all *earlier* events in arrival order (arrival_ts, then log_offset), minus the
delay (30 s). A window leaves an event out when the window's end is at or
before that watermark.

This is a prefix maximum over a total order, which a global
``Window.orderBy`` would compute in a single task. Here it is distributed:

1. range-partition the events by (arrival_ts, log_offset) -- unique keys, so
   partitions are balanced even when many events share one arrival time --
   and tag each row with its range partition;
2. a running maximum over each range partition (a window partitioned by that
   tag, ordered by arrival), giving each event the maximum before it within
   its partition;
3. write that result, so the tags are fixed, then take a prefix maximum
   over the small table of partition maxima (one row per partition) and
   broadcast it back.

The watermark of an event is the greater of its in-partition maximum and the
maxima of all earlier partitions, minus the delay. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.time import bucket_start
from kestrel.operators.ordered import range_tagged
from kestrel.sources.sinks import written

WATERMARK_DELAY_SECONDS = 30
USER_WINDOW_SECONDS = 3600
CONTENT_WINDOW_SECONDS = 900
CONTENT_SLIDE_SECONDS = 300


def arrival_watermarks(events: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                       seed_max_us: int | None = None, partitions: int | None = None,
                       keep: bool = True) -> DataFrame:
    """Typed events with ``watermark``: the watermark in force before each event.

    ``seed_max_us`` (epoch microseconds) is the greatest event time seen
    before these events, for continuing a stream; ``watermark`` is null for an
    event with nothing before it. ``keep`` is that of :func:`range_tagged`. The result
    is read from a written table, so it is cheap to use several times.
    """
    keyed = events.select(
        "log_offset",
        F.unix_micros("arrival_ts").alias("arrival_us"),
        F.unix_micros("event_time").alias("event_us"),
        "user_id", "content_id", "event_type", "dwell_time_ms",
    )
    ranged = range_tagged(keyed, ["arrival_us", "log_offset"], partitions, keep)
    within = Window.partitionBy("part").orderBy("arrival_us", "log_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_in_part = F.max("event_us").over(within)
    scanned = written(ranged.select(
        *keyed.columns, "part", prior_in_part.alias("prior_us"),
        F.greatest(prior_in_part, F.col("event_us")).alias("upto_us"),
    ), "arrival-watermarks")
    keyed.unpersist()
    part_max = scanned.groupBy("part").agg(F.max("upto_us").alias("part_max_us"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = part_max.select("part", F.max("part_max_us").over(earlier).alias("before_us"))
    seed = F.lit(seed_max_us).cast("bigint")
    prior = F.greatest(F.col("prior_us"), F.col("before_us"), seed)
    delay = int(delay_seconds) * 1_000_000
    return scanned.join(F.broadcast(before), "part", "left").select(
        "log_offset",
        F.timestamp_micros("arrival_us").alias("arrival_ts"),
        "user_id", "content_id", "event_type", "dwell_time_ms",
        F.timestamp_micros("event_us").alias("event_time"),
        F.timestamp_micros(prior - F.lit(delay)).alias("watermark"),
    )


def _closed(window_end, watermark):
    return watermark.isNotNull() & (window_end <= watermark)


def late_drops(marked: DataFrame) -> DataFrame:
    """One row per event and window that leaves it out.

    ``user_hour`` windows are keyed by user, ``content_15m`` windows (three per
    event, sliding by 5 minutes) by content. A window ends after its events, so only
    events behind the watermark can have missed one.
    """
    marked = marked.filter(F.col("event_time") < F.col("watermark"))
    hour = bucket_start(F.col("event_time"), USER_WINDOW_SECONDS)
    user = marked.select(
        F.lit("user_hour").alias("branch"), "log_offset",
        F.col("user_id").alias("entity_id"), "event_time", "watermark",
        hour.alias("window_start"),
        (hour + F.expr(f"INTERVAL {USER_WINDOW_SECONDS} SECONDS")).alias("window_end"),
    )
    content = content_windows(marked).select(
        F.lit("content_15m").alias("branch"), "log_offset",
        F.col("content_id").alias("entity_id"), "event_time", "watermark",
        "window_start", "window_end",
    )
    both = user.unionByName(content)
    return both.filter(_closed(F.col("window_end"), F.col("watermark"))).drop("window_end")


def content_windows(df: DataFrame) -> DataFrame:
    """The three 15-minute windows (sliding by 5) of each event, as rows."""
    slide = bucket_start(F.col("event_time"), CONTENT_SLIDE_SECONDS)
    steps = CONTENT_WINDOW_SECONDS // CONTENT_SLIDE_SECONDS
    starts = F.array(*[
        slide - F.expr(f"INTERVAL {i * CONTENT_SLIDE_SECONDS} SECONDS") for i in range(steps)
    ])
    return df.withColumn("window_start", F.explode(starts)).withColumn(
        "window_end", F.col("window_start") + F.expr(f"INTERVAL {CONTENT_WINDOW_SECONDS} SECONDS")
    )


def kept_user_events(marked: DataFrame) -> DataFrame:
    """Events their hour window keeps, with the window bounds."""
    hour = bucket_start(F.col("event_time"), USER_WINDOW_SECONDS)
    end = hour + F.expr(f"INTERVAL {USER_WINDOW_SECONDS} SECONDS")
    return marked.withColumn("window_start", hour).withColumn("window_end", end).filter(
        ~_closed(F.col("window_end"), F.col("watermark"))
    )


def kept_content_events(marked: DataFrame) -> DataFrame:
    """(event, content window) rows each window keeps."""
    return content_windows(marked).filter(~_closed(F.col("window_end"), F.col("watermark")))


def behind_ms(marked: DataFrame) -> F.Column:
    return F.unix_millis("watermark") - F.unix_millis("event_time")


def dropped_events(marked: DataFrame) -> DataFrame:
    """user_hour, content_15m: the events that every window of a branch leaves out, in one row."""
    count = lambda width, reach: F.count_if(F.coalesce(_closed(
        bucket_start(F.col("event_time"), width) + F.expr(f"INTERVAL {reach} SECONDS"), F.col("watermark")), F.lit(False)))
    return marked.agg(count(USER_WINDOW_SECONDS, USER_WINDOW_SECONDS).alias("user_hour"),
                      count(CONTENT_SLIDE_SECONDS, CONTENT_WINDOW_SECONDS).alias("content_15m"))


def window_slots(kept: DataFrame, slide_seconds: int) -> DataFrame:
    """``kept`` (event, window) rows with ``slot``, a time in the last slide of their window.

    A sliding window becomes a tumbling one of its slide: the slot lies in it and in no other,
    and both end together. The slot of an event's last window is as far ahead of the event as
    the window is longer than its slide, so a watermark on slots that is later by as much is
    a watermark on events.
    """
    first_end = F.unix_micros(bucket_start(F.col("event_time"), slide_seconds)) + slide_seconds * 1_000_000
    ahead = F.unix_micros("window_end") - first_end
    return kept.withColumn("slot", F.timestamp_micros(F.unix_micros("event_time") + ahead))
