"""The current row of each key, kept in buckets so that a merge rewrites few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.streaming.batches import make_folder


class BucketedSnapshot:
    """A table with the newest row per key, by ``order``.

    Keys are spread over ``buckets`` by hash. A merge reads and writes only the buckets that
    its rows fall into, as a new version of them, and then lists these as finished. A reader
    takes the newest finished version of each bucket, so a merge that fails changes nothing
    and one that runs again writes the same rows. Choose enough buckets for one to fit a task.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                 order: list[str], buckets: int = 64):
        self.spark, self.root, self.schema = spark, root, schema
        self.keys, self.order, self.buckets = keys, order, buckets

    def versions(self, before: int | None = None) -> dict[int, int]:
        """The newest finished version of each bucket, or the newest under ``before``."""
        folder = f"{self.root}/finished"
        make_folder(self.spark, folder)
        finished = self.spark.read.schema("bucket int, version bigint").parquet(folder)
        if before is not None:
            finished = finished.where(F.col("version") < before)
        return {r.bucket: r.version for r in finished.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def read(self, before: int | None = None, buckets: set[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets as they were before a version."""
        paths = [f"{self.root}/rows/version={version}/bucket={bucket}" for bucket, version in
                 self.versions(before).items() if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _newest(self, rows: DataFrame) -> DataFrame:
        names = self.schema.fieldNames()
        rest = F.struct(*[c for c in names if c not in self.keys])
        newest = rows.groupBy(*self.keys).agg(F.max_by(rest, F.struct(*self.order)).alias("r"))
        return newest.select(*self.keys, "r.*").select(*names)

    def merge(self, rows: DataFrame, version: int) -> None:
        """Bring in the newest of ``rows``; versions grow from merge to merge."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        arrived = self._newest(rows).persist()
        touched = {r.bucket for r in arrived.select(bucket.alias("bucket")).distinct().collect()}
        if touched:
            merged = self._newest(self.read(version, touched).unionByName(arrived)).withColumn("bucket", bucket)
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
                f"{self.root}/rows/version={version}")
            done = self.spark.createDataFrame([(b,) for b in sorted(touched)], "bucket int")
            done.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/finished/version={version}")
        arrived.unpersist()
