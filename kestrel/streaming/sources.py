"""Stream readers with fixed schemas.

File sources read a folder of Parquet files (new files are picked up as they
land). A single stored Parquet file is read through a glob that matches only
that file, since Spark's file stream source needs a folder or a pattern.
Kafka sources map the record metadata onto the same columns: offset,
partition, broker timestamp and the value as text.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.schemas import CONTENT_UPDATES, EVENT_MESSAGES, FEATURE_RECORDS
from kestrel.sources.tables import table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path`` (folder or file)."""
    if not _is_file(spark, path):
        return path
    head, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(head, f"{name[:-1]}[{name[-1]}]")


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files in ``path``; one of the limits can bound a micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def event_message_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return read_stream(spark, path, EVENT_MESSAGES, **kw)


def content_update_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return read_stream(spark, path, CONTENT_UPDATES, **kw)


def feature_record_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return read_stream(spark, path, FEATURE_RECORDS, **kw)


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = {"event_messages": EVENT_MESSAGES, "content_updates": CONTENT_UPDATES,
              "feature_records": FEATURE_RECORDS}[name]
    return read_stream(spark, table_path(tables_dir, name), schema)


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> dict:
    """Reader options for one Kafka topic."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def kafka_metadata_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                          starting_offsets: str = "earliest") -> DataFrame:
    """The metadata topic as content update rows (JSON values, fixed schema).

    Reads from the earliest offset so every record of the compacted topic is
    seen; unknown JSON fields are ignored.
    """
    fields = T.StructType([
        T.StructField("content_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("creator_id", T.StringType()),
        T.StructField("publish_timestamp", T.StringType()),
    ])
    raw = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topic, starting_offsets)
    ).load()
    record = F.from_json(F.col("value").cast("string"), fields)
    return raw.select(
        F.col("offset").alias("update_offset"),
        record["content_id"].alias("content_id"),
        record["category"].alias("category"),
        record["creator_id"].alias("creator_id"),
        record["publish_timestamp"].try_cast(T.TimestampType()).alias("publish_ts"),
        F.col("timestamp").alias("arrival_ts"),
    )


def kafka_event_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """The event topic as event messages (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topic, starting_offsets)
    ).load()
    return raw.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("payload"),
    )
