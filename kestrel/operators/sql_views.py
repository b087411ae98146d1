"""The affinity feature stated in Spark SQL over registered views.

``user_events`` holds the typed events' user and content ids plus a
processing-time column; ``content_metadata`` holds the metadata records'
content id and category. The SQL is planned by Catalyst like the DataFrame
form in :mod:`kestrel.operators.enrich`, and gives the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Counts per user and item times records per item and category: the same number as
# counting event-record pairs, without building them.
AFFINITY_QUERY = """
WITH seen AS (
  SELECT user_id, content_id, count(*) AS events FROM user_events GROUP BY user_id, content_id
), described AS (
  SELECT content_id, category, count(*) AS records FROM content_metadata GROUP BY content_id, category
), totals AS (
  SELECT user_id, category, sum(events * records) AS affinity
  FROM seen JOIN described USING (content_id)
  GROUP BY user_id, category
)
SELECT user_id, category, concat('affinity_', category) AS feature_name,
       affinity, string(affinity) AS feature_value
FROM totals
"""


def register_feature_views(spark: SparkSession, events: DataFrame, updates: DataFrame) -> None:
    """Register ``user_events`` and ``content_metadata`` as temporary views."""
    events.select("user_id", "content_id", F.current_timestamp().alias("proctime")) \
        .createOrReplaceTempView("user_events")
    updates.select("content_id", "category").createOrReplaceTempView("content_metadata")


def affinity_by_sql(spark: SparkSession, events: DataFrame, updates: DataFrame) -> DataFrame:
    register_feature_views(spark, events, updates)
    return spark.sql(AFFINITY_QUERY)
