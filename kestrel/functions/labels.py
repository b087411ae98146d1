"""Feature names, families and the entity kind each feature describes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published feature names: two per user window, one per content window, and
# one per user and category for affinity.
CLICK_RATE = "click_rate"
AVG_DWELL_TIME = "avg_dwell_time"
ENGAGEMENT_RATE = "engagement_rate"
AFFINITY_PREFIX = "affinity_"

USER_WINDOW_FEATURES = (CLICK_RATE, AVG_DWELL_TIME)
WINDOW_FEATURES = (CLICK_RATE, AVG_DWELL_TIME, ENGAGEMENT_RATE)

# Event types, compared as exact text: only "click" raises the click rate,
# "view" is the engagement denominator, "like" and "share" its numerator.
CLICK = "click"
VIEW = "view"
ENGAGEMENT_TYPES = ("like", "share")


def affinity_feature_name(category: Column) -> Column:
    """``affinity_<category>``; null when the category is null."""
    return F.concat(F.lit(AFFINITY_PREFIX), category)


def is_affinity_name(name: Column) -> Column:
    return name.startswith(AFFINITY_PREFIX)


def feature_family(name: Column) -> Column:
    """Window features are their own family; every affinity is ``affinity``."""
    return F.when(name.isin(*WINDOW_FEATURES), name).when(
        is_affinity_name(name), F.lit("affinity")
    )


def feature_entity_type(name: Column) -> Column:
    """``content`` for engagement, ``user`` for the user features, else null."""
    return F.when(name == ENGAGEMENT_RATE, F.lit("content")).when(
        name.isin(*USER_WINDOW_FEATURES) | is_affinity_name(name), F.lit("user")
    )


def event_role(event_type: Column) -> Column:
    """Role an event type plays in the features."""
    return (
        F.when(event_type == CLICK, F.lit("click"))
        .when(event_type == VIEW, F.lit("view"))
        .when(event_type.isin(*ENGAGEMENT_TYPES), F.lit("engagement"))
        .otherwise(F.lit("other"))
    )
