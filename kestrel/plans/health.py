"""Health queries over polled job metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import health
from kestrel.session import use_utc
from kestrel.sources import tables

QUANTILE_ACCURACY = 10_000


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.health_samples(spark, tables_dir)


def watermark_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark lag at every poll, clamped at zero."""
    return health.watermark_lag(_samples(spark, tables_dir)).select(
        "sample_id", "sample_ts", "job_id", "vertex_name", "lag_ms", "has_watermark"
    )


_LAG_SQL = """
SELECT *, watermark_ms IS NOT NULL AND watermark_ms <> -9223372036854775808 AS has_watermark,
       CASE WHEN watermark_ms IS NULL OR watermark_ms = -9223372036854775808 THEN 0
            ELSE greatest(epoch_ms(sample_ts) - watermark_ms, 0) END AS lag_ms
FROM health_samples"""

WATERMARK_LAG_SQL = f"""
SELECT sample_id, sample_ts, job_id, vertex_name, lag_ms, has_watermark FROM ({_LAG_SQL})"""


def current_job_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest lag and late-drop counter per job run and vertex."""
    return health.current_job_health(_samples(spark, tables_dir))


CURRENT_JOB_HEALTH_SQL = f"""
SELECT job_id, vertex_id, arg_max(vertex_name, (sample_ts, sample_id)) AS vertex_name,
       max(sample_ts) AS sample_ts, arg_max(lag_ms, (sample_ts, sample_id)) AS lag_ms,
       coalesce(arg_max(late_dropped, (sample_ts, sample_id)) FILTER (WHERE late_dropped IS NOT NULL), 0)
         AS late_dropped
FROM ({_LAG_SQL}) GROUP BY job_id, vertex_id"""


def late_dropped_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records dropped per operator, summed over job restarts."""
    return health.late_dropped_total(_samples(spark, tables_dir))


LATE_DROPPED_TOTAL_SQL = """
SELECT vertex_name, count(*) AS runs, sum(m)::BIGINT AS late_dropped_total FROM (
  SELECT vertex_name, job_id, max(late_dropped) AS m FROM health_samples
  WHERE late_dropped IS NOT NULL GROUP BY 1, 2)
GROUP BY vertex_name"""


def lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and p99 of watermark lag per operator, over polls with a watermark."""
    lags = health.watermark_lag(_samples(spark, tables_dir)).filter(F.col("has_watermark"))
    q = F.percentile_approx("lag_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    return lags.groupBy("vertex_name").agg(F.count(F.lit(1)).alias("samples"), q.alias("q")).select(
        "vertex_name", "samples", F.col("q")[0].alias("p50_lag_ms"), F.col("q")[1].alias("p99_lag_ms")
    )
