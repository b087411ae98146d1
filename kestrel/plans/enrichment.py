"""Metadata queries: compaction, version ranges, joins and category affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import enrich
from kestrel.plans.common import updates, valid_events
from kestrel.plans.sql_snippets import CLASSIFIED_MESSAGES_SQL


def latest_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last record per content id in log order."""
    return enrich.latest_metadata(updates(spark, tables_dir))


LATEST_METADATA_SQL = """
SELECT content_id, update_offset, category, creator_id, publish_ts, arrival_ts
FROM (SELECT *, row_number() OVER (PARTITION BY content_id
                                   ORDER BY arrival_ts DESC, update_offset DESC) AS rn
      FROM content_updates WHERE content_id IS NOT NULL)
WHERE rn = 1"""


def content_version_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-open validity range of each content version."""
    return enrich.content_version_ranges(updates(spark, tables_dir)).drop("update_offset")


CONTENT_VERSION_RANGES_SQL = """
WITH v AS (
  SELECT content_id, publish_ts AS valid_from, category, creator_id
  FROM (SELECT *, row_number() OVER (PARTITION BY content_id, publish_ts
                                     ORDER BY arrival_ts DESC, update_offset DESC) AS rn
        FROM content_updates WHERE content_id IS NOT NULL AND publish_ts IS NOT NULL)
  WHERE rn = 1)
SELECT content_id, valid_from,
       lead(valid_from) OVER (PARTITION BY content_id ORDER BY valid_from) AS valid_to,
       category, creator_id
FROM v"""


def metadata_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents whose records disagree on category."""
    return enrich.metadata_conflicts(updates(spark, tables_dir))


METADATA_CONFLICTS_SQL = """
SELECT content_id, count(*) AS records,
       list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories
FROM content_updates WHERE content_id IS NOT NULL
GROUP BY content_id HAVING count(DISTINCT category) >= 2"""


def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (event, metadata record) pair of the same content."""
    return enrich.enrich_events(valid_events(spark, tables_dir), updates(spark, tables_dir))


ENRICH_EVENTS_SQL = f"""WITH {CLASSIFIED_MESSAGES_SQL}
SELECT v.log_offset, v.user_id, v.content_id, v.event_type, v.event_time, m.update_offset, m.category
FROM valid v JOIN content_updates m ON v.content_id = m.content_id"""


def enrich_events_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the newest record of its content."""
    return enrich.enrich_events_latest(valid_events(spark, tables_dir), updates(spark, tables_dir))


ENRICH_EVENTS_LATEST_SQL = f"""WITH {CLASSIFIED_MESSAGES_SQL}, latest AS ({LATEST_METADATA_SQL})
SELECT v.log_offset, v.user_id, v.content_id, v.event_type, v.event_time, m.update_offset, m.category
FROM valid v JOIN latest m ON v.content_id = m.content_id"""


def enrich_events_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the version in force at its event time."""
    return enrich.enrich_events_asof(valid_events(spark, tables_dir), updates(spark, tables_dir))


ENRICH_EVENTS_ASOF_SQL = f"""WITH {CLASSIFIED_MESSAGES_SQL}, cand AS (
  SELECT v.log_offset, v.user_id, v.content_id, v.event_type, v.event_time, m.update_offset,
         m.category, m.publish_ts,
         row_number() OVER (PARTITION BY v.log_offset
                            ORDER BY m.publish_ts DESC, m.arrival_ts DESC, m.update_offset DESC) AS rn
  FROM valid v JOIN content_updates m
    ON v.content_id = m.content_id AND m.publish_ts IS NOT NULL AND m.publish_ts <= v.event_time)
SELECT log_offset, user_id, content_id, event_type, event_time, update_offset, category, publish_ts
FROM cand WHERE rn = 1"""


def unmatched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents of events that the metadata join drops: no record at all."""
    return enrich.unmatched_events(valid_events(spark, tables_dir), updates(spark, tables_dir))


UNMATCHED_EVENTS_SQL = f"""WITH {CLASSIFIED_MESSAGES_SQL}
SELECT content_id, count(*) AS events, count(DISTINCT user_id) AS users
FROM valid v WHERE NOT EXISTS (SELECT 1 FROM content_updates m WHERE m.content_id = v.content_id)
GROUP BY content_id"""


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running affinity per user and category: count of event-record pairs."""
    return enrich.category_affinity(valid_events(spark, tables_dir), updates(spark, tables_dir))


def _affinity_sql(rows_sql: str) -> str:
    return f"""WITH {CLASSIFIED_MESSAGES_SQL}, pairs AS ({rows_sql})
SELECT user_id, category, 'affinity_' || category AS feature_name, count(*) AS affinity,
       count(*)::VARCHAR AS feature_value
FROM pairs GROUP BY user_id, category"""


CATEGORY_AFFINITY_SQL = _affinity_sql(
    "SELECT v.user_id, m.category FROM valid v JOIN content_updates m ON v.content_id = m.content_id"
)


def category_affinity_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category affinity written as Spark SQL over the two registered views."""
    from kestrel.operators.sql_views import affinity_by_sql

    return affinity_by_sql(spark, valid_events(spark, tables_dir), updates(spark, tables_dir))


CATEGORY_AFFINITY_SQL_SQL = CATEGORY_AFFINITY_SQL


def category_affinity_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affinity counting each event once, under its content's newest category."""
    return enrich.category_affinity_latest(
        valid_events(spark, tables_dir), updates(spark, tables_dir)
    )


CATEGORY_AFFINITY_LATEST_SQL = _affinity_sql(
    f"SELECT v.user_id, m.category FROM valid v JOIN ({LATEST_METADATA_SQL}) m "
    "ON v.content_id = m.content_id"
)


def category_affinity_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affinity counting each event under the category in force at its time."""
    return enrich.category_affinity_asof(
        valid_events(spark, tables_dir), updates(spark, tables_dir)
    )


CATEGORY_AFFINITY_ASOF_SQL = _affinity_sql(
    """SELECT user_id, category FROM (
         SELECT v.log_offset, v.user_id, m.category,
                row_number() OVER (PARTITION BY v.log_offset
                                   ORDER BY m.publish_ts DESC, m.arrival_ts DESC, m.update_offset DESC) AS rn
         FROM valid v JOIN content_updates m
           ON v.content_id = m.content_id AND m.publish_ts IS NOT NULL AND m.publish_ts <= v.event_time)
       WHERE rn = 1"""
)


def late_metadata_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per content: pairs, and pairs whose record arrived after the event."""
    return enrich.late_metadata_matches(
        valid_events(spark, tables_dir), updates(spark, tables_dir)
    )


LATE_METADATA_MATCHES_SQL = f"""WITH {CLASSIFIED_MESSAGES_SQL}
SELECT v.content_id, count(*) AS pairs,
       count(*) FILTER (WHERE m.arrival_ts > v.arrival_ts) AS late_pairs,
       (SELECT min(arrival_ts) FROM content_updates x WHERE x.content_id = v.content_id)
         AS first_record_arrival
FROM valid v JOIN content_updates m ON v.content_id = m.content_id
GROUP BY v.content_id"""
