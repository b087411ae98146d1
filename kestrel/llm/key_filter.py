"""A filter of fixed size that drops rows without a partner before they are shuffled.

Keys are 64-bit hashes. The leading bits of each key name a bit in a table of 8 MB, which is
sent to all tasks. A row whose bit is not set has no partner among the keys. Others may have
one: a full table only lets more rows through, so it never costs a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import stored

#: Bits of the table, and of one bitmap that Spark aggregates, as powers of two.
TABLE, BITMAP = 26, 15


def seen_keys(keys: DataFrame) -> DataFrame:
    """The table (seen_at, seen_bits) of the ``key`` column of ``keys``: words of 64 bits, without empty ones."""
    place = F.shiftrightunsigned("key", 64 - TABLE)
    bitmaps = keys.groupBy(F.shiftright(place, BITMAP).alias("bucket")).agg(
        F.bitmap_construct_agg(place % (1 << BITMAP)).alias("bitmap"))
    words = bitmaps.withColumn("at", F.explode(F.expr(f"sequence(0, {(1 << BITMAP) // 64 - 1})")))
    return stored(words.select(
        F.expr(f"bucket * {(1 << BITMAP) // 64} + at").alias("seen_at"),
        F.expr("bigint(conv(hex(substr(bitmap, 8 * at + 1, 8)), 16, -10))").alias("seen_bits")).where("seen_bits != 0"), "seen-keys")


def _looked_up(rows: DataFrame, seen: DataFrame, column: str, how: str, found: str) -> DataFrame:
    """``rows`` with ``found``: whether the bit of their key is set (null without a word that has it)."""
    place = F.shiftrightunsigned(column, 64 - TABLE)
    # A bitmap fills its bytes from the lowest bit on, a word holds its bytes from the highest on
    bit = F.lit(56) - place.bitwiseAND(F.lit(56)) + place.bitwiseAND(F.lit(7))
    return (rows.withColumn("seen_at", F.shiftright(place, 6)).join(F.broadcast(seen), "seen_at", how)
            .select(*rows.columns, (F.getbit("seen_bits", bit.cast("int")) == 1).alias(found)))


def with_partner(rows: DataFrame, seen: DataFrame, column: str = "key") -> DataFrame:
    """``rows`` without those whose key is not in the table ``seen``."""
    return _looked_up(rows, seen, column, "inner", "found").where("found").select(*rows.columns)


def marked(rows: DataFrame, seen: DataFrame, column: str, mark: str) -> DataFrame:
    """All ``rows``, with ``mark`` true for those that :func:`with_partner` keeps."""
    return _looked_up(rows, seen, column, "left", mark).fillna(False, [mark])
