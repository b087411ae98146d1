"""Readers and intermediate tables shared by the training-data operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_folder

#: Bytes of texts that a Python worker gets at once.
BATCH_BYTES = 4 << 20

#: The folder of each table that :func:`stored` has written in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, which this session now hands to Python workers a few megabytes at a time.

    Spark counts rows otherwise: 10,000 texts are held several times over, by the executor and its worker.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor rereads the files instead of repeating
    the work, and several consumers share one computation.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_key(column: str) -> Column:
    """128-bit key of a text; equal texts (null counts as empty) share it."""
    text = F.coalesce(column, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))
