"""Queries over the published feature log: decoding, serving and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.time import millis_between
from kestrel.operators import store
from kestrel.plans.common import clock
from kestrel.session import use_utc
from kestrel.sources import tables

QUANTILE_ACCURACY = 10_000


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.feature_records(spark, tables_dir)


def feature_log_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record typed: number, emission instant and entity type."""
    return store.decode_feature_log(_records(spark, tables_dir))


_EMISSION_TS_SQL = r"""CASE
  WHEN regexp_full_match(computed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
    THEN try_cast(regexp_replace(computed_at, '(\.[0-9]{1,6})[0-9]*Z$', '\1Z') AS TIMESTAMPTZ)
  WHEN regexp_full_match(computed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
    THEN try_cast(regexp_replace(computed_at, '(\.[0-9]{1,6})[0-9]*$', '\1') || 'Z' AS TIMESTAMPTZ)
END"""
_VALUE_SQL = r"""CASE WHEN regexp_full_match(feature_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  THEN try_cast(feature_value AS DOUBLE) END"""

FEATURE_LOG_DECODE_SQL = f"""
SELECT record_offset, arrival_ts,
       CASE WHEN feature_name = 'engagement_rate' THEN 'content'
            WHEN feature_name IN ('click_rate', 'avg_dwell_time') OR starts_with(feature_name, 'affinity_')
            THEN 'user' END AS entity_type,
       entity_id, feature_name, feature_value, {_VALUE_SQL} AS value, {_EMISSION_TS_SQL} AS computed_at_ts
FROM feature_records"""


def feature_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a consumer cannot use, with the first failed check."""
    return store.invalid_feature_records(_records(spark, tables_dir))


FEATURE_RECORD_VALIDATION_SQL = f"""
SELECT record_offset, reason FROM (
  SELECT record_offset,
         CASE WHEN feature_name IS NULL THEN 'null_name'
              WHEN NOT (feature_name IN ('click_rate', 'avg_dwell_time', 'engagement_rate')
                        OR starts_with(feature_name, 'affinity_')) THEN 'unknown_name'
              WHEN ({_VALUE_SQL}) IS NULL THEN 'bad_value'
              WHEN ({_EMISSION_TS_SQL}) IS NULL THEN 'bad_time' END AS reason
  FROM feature_records)
WHERE reason IS NOT NULL"""


def latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value per entity and feature: the last record received wins."""
    return store.latest_features(_records(spark, tables_dir))


LATEST_FEATURES_SQL = """
SELECT entity_id, feature_name, record_offset, feature_value, computed_at
FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, feature_name
                                   ORDER BY arrival_ts DESC, record_offset DESC) AS rn
      FROM feature_records)
WHERE rn = 1"""


def entity_lookup(spark: SparkSession, tables_dir: str, entity_id: str = "") -> DataFrame:
    """Current features of one entity id, or of every entity when blank."""
    return store.lookup_entity(latest_features(spark, tables_dir), entity_id)


ENTITY_LOOKUP_SQL = LATEST_FEATURES_SQL


def entity_feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entity with a map of all its current feature values."""
    return store.feature_vectors(latest_features(spark, tables_dir))


def busiest_entity(records: DataFrame) -> str | None:
    """The entity with the most records (ties: smallest id)."""
    row = (
        records.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "entity_id").select("entity_id").first()
    )
    return row[0] if row else None


def entity_feature_history(spark: SparkSession, tables_dir: str,
                           entity_id: str | None = None) -> DataFrame:
    """Full history of one entity's records in arrival order.

    Without an id, shows the entity with the most records in the log.
    """
    records = _records(spark, tables_dir)
    if entity_id is None:
        entity_id = busiest_entity(records) or ""
    return store.entity_history(records, entity_id)


def shared_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids carrying both user and content features."""
    return store.shared_entity_ids(_records(spark, tables_dir))


SHARED_ENTITY_IDS_SQL = """
SELECT entity_id,
       count(*) FILTER (WHERE feature_name IN ('click_rate', 'avg_dwell_time')
                        OR starts_with(feature_name, 'affinity_')) AS user_records,
       count(*) FILTER (WHERE feature_name = 'engagement_rate') AS content_records
FROM feature_records GROUP BY entity_id
HAVING user_records > 0 AND content_records > 0"""


def serve_feature_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature values known at each lookup request's time."""
    records = _records(spark, tables_dir)
    return store.serve_lookups(tables.lookup_requests(spark, tables_dir), records)


SERVE_FEATURE_LOOKUP_SQL = """
WITH req AS (
  SELECT DISTINCT ON (request_id) request_id, request_ts,
         regexp_replace(entity_id, '^\\s+|\\s+$', '', 'g') AS entity_id
  FROM lookup_requests
), ok AS (SELECT * FROM req WHERE entity_id IS NOT NULL AND entity_id <> '')
SELECT request_id, entity_id, feature_name, record_offset, feature_value, computed_at FROM (
  SELECT q.request_id, q.entity_id, f.feature_name, f.record_offset, f.feature_value, f.computed_at,
         row_number() OVER (PARTITION BY q.request_id, f.feature_name
                            ORDER BY f.arrival_ts DESC, f.record_offset DESC) AS rn
  FROM ok q JOIN feature_records f ON f.entity_id = q.entity_id AND f.arrival_ts <= q.request_ts)
WHERE rn = 1"""


def feature_freshness(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Age of every record's value at ``now`` (default: the wall clock)."""
    return store.freshness(_records(spark, tables_dir), clock(now))


def freshness_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay (arrival minus emission) per feature family."""
    delays = store.delivery_delays(_records(spark, tables_dir))
    return delays.groupBy("family").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("delay_ms").alias("avg_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.min("delay_ms").alias("min_delay_ms"),
    )


_DELAYS_SQL = f"""WITH d AS (
  SELECT CASE WHEN feature_name IN ('click_rate', 'avg_dwell_time', 'engagement_rate') THEN feature_name
              WHEN starts_with(feature_name, 'affinity_') THEN 'affinity' END AS family,
         (epoch_us(arrival_ts) - epoch_us({_EMISSION_TS_SQL})) / 1000.0 AS delay_ms
  FROM feature_records)"""

FRESHNESS_BY_FEATURE_SQL = f"""{_DELAYS_SQL}
SELECT family, count(*) AS records, avg(delay_ms) AS avg_delay_ms, max(delay_ms) AS max_delay_ms,
       min(delay_ms) AS min_delay_ms
FROM d WHERE family IS NOT NULL AND delay_ms IS NOT NULL GROUP BY family"""


def freshness_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50, p95 and p99 of delivery delay per feature family (sketch-based)."""
    delays = store.delivery_delays(_records(spark, tables_dir))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("family").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "family", "records", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
        F.col("q")[2].alias("p99_ms"),
    )


def feature_freshness_by_entity_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of feature records on receipt, for user and for content features."""
    known = store.decode_feature_log(_records(spark, tables_dir)).filter(
        F.col("entity_type").isNotNull() & F.col("computed_at_ts").isNotNull())
    age = millis_between(F.col("arrival_ts"), F.col("computed_at_ts"))
    return known.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(age).alias("avg_freshness_ms"),
        F.max(age).alias("max_freshness_ms"),
        F.max("computed_at_ts").alias("last_computed_at"),
    )


FEATURE_FRESHNESS_BY_ENTITY_TYPE_SQL = f"""WITH d AS (
  SELECT CASE WHEN feature_name = 'engagement_rate' THEN 'content'
              WHEN feature_name IN ('click_rate', 'avg_dwell_time') OR starts_with(feature_name, 'affinity_')
              THEN 'user' END AS entity_type, arrival_ts, {_EMISSION_TS_SQL} AS computed
  FROM feature_records)
SELECT entity_type, count(*) AS records, avg((epoch_us(arrival_ts) - epoch_us(computed)) / 1000.0) AS avg_freshness_ms,
       max((epoch_us(arrival_ts) - epoch_us(computed)) / 1000.0) AS max_freshness_ms, max(computed) AS last_computed_at
FROM d WHERE entity_type IS NOT NULL AND computed IS NOT NULL GROUP BY entity_type"""
