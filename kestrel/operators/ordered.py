"""Scans over a total order without gathering it into one task.

Both the arrival-order watermark and per-entity record numbering need "what
came before this row" over a long ordered log. A window ordered over the whole
log (or over one huge group) runs in a single task. Instead:

* :func:`range_tagged` range-partitions the rows on their (unique) order key
  and tags each row with its range; ranges are balanced even when one group
  or one timestamp holds a large share of the rows, because the key is unique;
* work inside a range is a window partitioned by the range tag;
* what earlier ranges contribute comes from a small table with one row per
  range (and group), whose prefix is broadcast back.

The tagged rows are checkpointed, so the tags cannot change between the two
uses of the same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


#: Rows of a range, about. A task's memory follows the rows of its range, and ranges are dealt
#: to tasks by hash, so many short ones give all tasks about the same number of rows.
RANGE_ROWS = 100_000


def range_count(df: DataFrame, partitions: int | None) -> int:
    """``partitions``, or the session's number, and more for a long ``df``."""
    return partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                             -(-df.count() // RANGE_ROWS))


def range_tagged(df: DataFrame, order_cols: list[str], partitions: int | None = None,
                 keep: bool = True) -> DataFrame:
    """``df`` range-partitioned on ``order_cols`` with ``part``, the range index.

    The input is kept (memory, then disk) while the range bounds are sampled,
    so an expensive input is not computed twice. ``keep=False`` spares this for one
    that is cheap to read again.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK) if keep else df
    return kept.repartitionByRange(range_count(kept, partitions), *order_cols).withColumn(
        "part", F.spark_partition_id()
    )


def number_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                    partitions: int | None = None, name: str = "seq") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in its group, in order.

    ``order_cols`` must be unique within a group. Rows are numbered inside
    their range; each range adds the number of rows its group has in all
    earlier ranges.
    """
    ranged = range_tagged(df, [*group_cols, *order_cols], partitions)
    local_order = Window.partitionBy("part", *group_cols).orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(local_order)).checkpoint(eager=True)
    df.unpersist()
    counts = local.groupBy("part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    keys = ["part", *group_cols]
    before = counts.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys], F.sum("_n").over(earlier).alias("_before")
    )
    # Ranges follow each other by group, so only the first group of a range can have begun
    # in an earlier one: at most one row per range is left to broadcast.
    before = before.filter(F.col("_before").isNotNull())
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_b_{k}"))
        cond = c if cond is None else cond & c
    joined = local.join(F.broadcast(before), cond, "left")
    return joined.select(
        *df.columns,
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("bigint").alias(name),
    )


def carry_forward(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str,
                  partitions: int | None = None) -> DataFrame:
    """``df`` with nulls of ``value`` filled by the last value before them in their group.

    An as-of join is such a scan over both sides in one frame: each row is read
    once, whatever the number of rows on the other side with its key. A group can
    lie in several ranges, so each range starts from what the one before it ended
    with, if that was the same group: one small row per range.
    """
    ranged = range_tagged(df, [*group_cols, *order_cols], partitions)
    so_far = Window.partitionBy("part", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = ranged.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).checkpoint(eager=True)
    df.unpersist()
    group = F.struct(*group_cols)
    ends = local.groupBy("part").agg(
        F.max(group).alias("_group"),
        F.max_by(value, F.struct(*group_cols, *order_cols)).alias("_end"),
    )
    same_group = Window.partitionBy("_group").orderBy("part")
    ends = ends.withColumn("_end", F.last("_end", ignorenulls=True).over(same_group))
    previous = Window.orderBy("part")
    before = ends.select(
        F.col("part").alias("_part"),
        F.lag("_group").over(previous).alias("_group"), F.lag("_end").over(previous).alias("_before"),
    )
    continues = (F.col("part") == F.col("_part")) & group.eqNullSafe(F.col("_group"))
    return local.join(F.broadcast(before), continues, "left").select(
        *[F.coalesce(value, "_before").alias(value) if c == value else F.col(c) for c in df.columns]
    )
