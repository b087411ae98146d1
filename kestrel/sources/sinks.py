"""Writers for the feature log and the metadata log.

Records are ``key`` / ``value`` text pairs, the shape of a keyed log topic.
The Parquet writers are the tested path; :func:`kafka_write_options` gives
the options for writing the same frame to Kafka with ``format("kafka")``
when the connector is on the classpath (Spark's Kafka sink is
at-least-once, so consumers should compact by key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import run_folder


def written(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a table in a fresh run folder and return what was written."""
    folder = run_folder(df.sparkSession, table)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write key/value records; by default refuse to write over an existing log."""
    records.select("key", "value", *[c for c in records.columns if c not in ("key", "value")]) \
        .write.mode(mode).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def kafka_write_options(bootstrap_servers: str, topic: str) -> dict:
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def write_records_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send key/value records to a Kafka topic (connector needed on the classpath).

    Keys are set on every record, so a compacted topic keeps the newest value
    per key.
    """
    records.select("key", "value").write.format("kafka").options(
        **kafka_write_options(bootstrap_servers, topic)
    ).save()
