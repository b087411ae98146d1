"""Features of a history that events were added to: their values before and after.

Both values come from one aggregate over the whole history, with one set of counters for the
events that were there before and one for all of them. Nothing is joined or counted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.labels import (
    AVG_DWELL_TIME, CLICK, CLICK_RATE, ENGAGEMENT_RATE, ENGAGEMENT_TYPES, VIEW, affinity_feature_name,
)
from kestrel.functions.numeric import ratio_text
from kestrel.operators import features as feat
from kestrel.operators.enrich import affinity_counts


def features_before_and_after(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """All features of ``events``: ``old_value`` without the ``recovered`` ones, ``new_value`` with them.

    ``touched`` tells whether a recovered event contributes. ``old_value`` is null where the
    feature has no other event.
    """
    earlier = ~F.col("recovered")
    users = feat.user_window_counters(events, more={
        "old_events": F.count_if(earlier),
        "old_clicks": F.count_if(earlier & (F.col("event_type") == CLICK)),
        "old_dwell": F.sum(F.when(earlier, F.col("dwell_time_ms")).cast(feat.WIDE)).cast(feat.WIDE),
    })
    contents = feat.content_window_totals(events, more={
        "events": F.count(F.lit(1)),
        "old_events": F.count_if(earlier),
        "old_views": F.count_if(earlier & (F.col("event_type") == VIEW)),
        "old_engagements": F.count_if(earlier & F.col("event_type").isin(*ENGAGEMENT_TYPES)),
    })
    affinity = affinity_counts(events, metadata, {"events": F.count(F.lit(1)), "old_events": F.count_if(earlier)})

    def rows(counters: DataFrame, entity_type: str, values: list[tuple[Column, Column, Column]]) -> DataFrame:
        """A row per feature of the counters, from its name, value before and value after."""
        each = F.array(*(F.struct(
            name.alias("feature_name"), F.when(F.col("old_events") > 0, old).alias("old_value"), new.alias("new_value"),
        ) for name, old, new in values))
        return counters.select(
            F.lit(entity_type).alias("entity_type"), F.col(f"{entity_type}_id").alias("entity_id"),
            "window_start", "window_end", (F.col("events") > F.col("old_events")).alias("touched"), F.inline(each))

    def ratio(part: str, whole: str) -> Column:
        return ratio_text(F.col(part).try_cast("bigint"), F.col(whole))

    none = F.lit(None).cast("timestamp")
    return feat.union_features(
        rows(users, "user", [
            (F.lit(CLICK_RATE), ratio("old_clicks", "old_events"), ratio("clicks", "events")),
            (F.lit(AVG_DWELL_TIME), ratio("old_dwell", "old_events"), ratio("dwell_sum", "events"))]),
        rows(contents, "content", [
            (F.lit(ENGAGEMENT_RATE), ratio("old_engagements", "old_views"), ratio("engagements", "views"))]),
        rows(affinity.withColumns({"window_start": none, "window_end": none}), "user", [
            (affinity_feature_name(F.col("category")), F.col("old_events").cast("string"), F.col("events").cast("string"))]),
    )
