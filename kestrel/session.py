"""Session settings the library relies on.

All feature logic is written against UTC event time. Queries call
:func:`use_utc` so calendar functions (dates, hours, text formatting) agree
with the epoch-aligned windows whatever zone the caller's session uses.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (plans are resolved with it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Rows of input per shuffle partition, and bytes that small partitions are merged up to.
TASK_ROWS, TASK_BYTES = 500_000, 16 * 1024 * 1024


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it lasts, shuffles have enough partitions for an input of ``rows``.

    With a fixed number of them, the memory of a task grows with the input. The session's
    own settings are back afterwards, so a job has to write its result inside.
    """
    partitions, merged = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name) for name in (partitions, merged)}
    spark.conf.set(partitions, str(max(int(before[partitions]), -(-rows // TASK_ROWS))))
    spark.conf.set(merged, str(TASK_BYTES))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and job output.

    Uses the cluster's ``spark.checkpoint.dir`` (or a directory already set on
    the SparkContext). Only a local-mode session without either gets a fresh
    folder of its own; on a cluster an unset directory is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared, durable folder"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark)
    return os.path.join(root, "kestrel-runs", job, uuid.uuid4().hex)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kestrel", driver_memory: str = "4g") -> SparkSession:
    """A session with the settings the library is tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns joins into broadcasts once a side's measured size is
    known to be small.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
