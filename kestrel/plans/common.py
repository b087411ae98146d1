"""Loading helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ingest
from kestrel.session import use_utc
from kestrel.sources import tables
from kestrel.sources.sinks import written


def classified_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.classify_messages(tables.event_messages(spark, tables_dir))


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.valid_events(classified_messages(spark, tables_dir))


def valid_events_with(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Valid events plus extra message columns (such as log_partition)."""
    classified = classified_messages(spark, tables_dir)
    return classified.filter(F.col("reason").isNull()).select(*ingest.EVENT_COLUMNS, *extra)


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.content_updates(spark, tables_dir)


def clock(now) -> Column:
    """``now`` as a timestamp column; the wall clock when not given."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now.cast("timestamp")
    return F.lit(now).cast("timestamp")
