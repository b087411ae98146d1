"""Per-micro-batch folders: exactly-once output for ``foreachBatch``.

Every table a job writes from a micro-batch goes to
``<root>/<table>/batch_id=<n>`` and is overwritten as a whole. When Spark
replays a batch after a failure it rewrites the same folder with the same
rows, so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an (output) folder if it is missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class BatchTables:
    """Tables written once per micro-batch under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.folder(table, batch_id))

    def read(self, table: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
        """One batch's rows of ``table``; empty when that batch wrote none."""
        if batch_id is not None:
            path = self.folder(table, batch_id)
            if path_exists(self.spark, path):
                return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def publish(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Make one batch's rows visible to a downstream stream in one step.

        Rows are written under a hidden ``_pending`` folder, which file stream
        sources skip, then the finished folder is renamed into place. This needs
        a file system that renames folders at once, as Spark's checkpoints do. A replay
        of a batch that was already published leaves it as it is (its rows are
        the same), so a reader never sees a batch twice or half-written.
        """
        final = self.folder(table, batch_id)
        if path_exists(self.spark, final):
            if not path_exists(self.spark, f"{final}/_SUCCESS"):
                raise IOError(f"{final} is incomplete: the file system does not rename folders at once")
            return
        pending = f"{self.root}/{table}/_pending/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(pending)
        jvm = self.spark.sparkContext._jvm
        src, dst = jvm.org.apache.hadoop.fs.Path(pending), jvm.org.apache.hadoop.fs.Path(final)
        fs = src.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.rename(src, dst):
            raise IOError(f"could not publish {pending} as {final}")

    def read_all(self, table: str) -> DataFrame | None:
        """Rows of every batch, with the ``batch_id`` column."""
        path = self.folder(table)
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.option("basePath", path).parquet(path)
