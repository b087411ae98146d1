"""Near-duplicate vectors, found with one-bit codes and confirmed exactly.

All vectors are turned by the same random rotation; the signs of the result are the code.
Stored beside it is the correction factor, the cosine between the vector and its code.
A product of a whole vector with another's code, divided by that factor, estimates their
cosine without bias, and the factor also bounds how far off it can be. Only pairs whose
upper bound reaches the threshold are computed again in double precision, so the result
is exact.

Vectors are compared in blocks within a label. Equal vectors are compared once and count
as many times as they occur. Each task sees two blocks and returns counts and a few links
that hold its groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.tables import stored

#: Vectors of a block; a task holds two blocks.
BLOCK = 2048
#: Single-precision products may be off by this much.
ROUNDING = 1e-4
PARTIAL = "a bigint, b bigint, n_links bigint"


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def codes(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rotated vectors, their signs scaled to length 1, correction factors)."""
    turned = unit @ turn
    sign = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(unit.shape[1])
    return turned.astype(np.float32), sign.astype(np.float32), (turned * sign).sum(1)


def estimate(turned: np.ndarray, sign: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the cosines between whole vectors and coded ones."""
    return (turned @ sign.T) / factor


def least_product(factor: np.ndarray, threshold: float) -> np.ndarray:
    """The product with a code below which the cosine can't reach ``threshold``.

    The vector and its code are arccos(factor) apart, so a vector within
    arccos(threshold) of the first is at most the sum of both angles from the second.
    """
    return np.cos(np.minimum(np.arccos(np.clip(factor, -1, 1)) + np.arccos(threshold), np.pi)) - ROUNDING


def close_pairs(x: np.ndarray, y: np.ndarray, turn: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i of x, j of y) with a cosine of ``threshold`` or more; both have unit rows."""
    turned, _, _ = codes(x, turn)
    _, sign, factor = codes(y, turn)
    i, j = np.nonzero(turned @ sign.T >= least_product(factor, threshold).astype(np.float32))
    exact = np.concatenate([np.einsum("ij,ij->i", x[i[k: k + 65536]], y[j[k: k + 65536]])
                            for k in range(0, len(i), 65536)] or [np.empty(0)])
    return i[exact >= threshold], j[exact >= threshold]


def _forest(i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, int]]:
    """Enough of the links to connect what all of them connect."""
    parent: dict[int, int] = {}

    def root(k: int) -> int:
        while parent.setdefault(k, k) != k:
            parent[k] = k = parent[parent[k]]
        return k

    for a, b in zip(i.tolist(), j.tolist(), strict=True):
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[rb] = ra
            yield a, b


def link_vectors(vectors: DataFrame, threshold: float = 0.93, seed: int = 7) -> DataFrame:
    """vec_id, n_links, component_id, kept for each row of ``vectors`` (vec_id, embedding, label).

    Links are pairs with equal labels and a cosine of ``threshold`` or more. Vectors that
    are null, empty, zero or hold null, infinite or NaN parts, and those without a label,
    link with nothing. Vectors of different lengths are not compared. Rows that share a
    vec_id, or have none, count as vectors of their own; a group without any id has none.
    """
    value = F.col("embedding")
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    usable = (F.col("label").isNotNull() & (F.size(value) > 0) & ~F.exists(value, bad)
              & F.exists(value, lambda v: v != 0))
    same = vectors.where(usable).select("vec_id", "label", value.alias("embedding"), F.to_json(
        F.struct(value.alias("v"))).alias("text")).withColumn("same", F.struct(
            "label", F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b")))
    members = stored(same.select("vec_id", "same"), "vector-members")
    distinct = same.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
                                        F.first("embedding").alias("embedding"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vector-classes")

    # Blocks of each (label, length) are numbered; block i meets block j >= i in one task.
    kind = [F.col("same.label").alias("label"), F.size("embedding").alias("size")]
    counts = distinct.groupBy(*kind).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (distinct.select("node", "copies", "embedding", *kind).join(counts, ["label", "size"])
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))
    pairs = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))))
    tasks = placed.select("*", pairs.alias("meets"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key[2], key[3]
        ids, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        unit = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        turn = rotation(unit.shape[1], seed)
        first = np.flatnonzero(rows["block"].to_numpy() == low)
        second = first if low == high else np.flatnonzero(rows["block"].to_numpy() == high)
        count, links = np.zeros(len(rows), np.int64), []
        for at in range(0, len(first), 512):
            part = first[at: at + 512]
            i, j = close_pairs(unit[part], unit[second], turn, threshold)
            i, j = part[i], second[j]
            if low == high:
                i, j = i[i != j], j[i != j]
            else:
                np.add.at(count, j, copies[i])
            np.add.at(count, i, copies[j])
            links += _forest(i, j)
        a, b = np.array(list(_forest(*np.array(links, int).reshape(-1, 2).T)), int).reshape(-1, 2).T
        linked = np.flatnonzero(count)
        return pd.DataFrame({"a": np.concatenate([ids[linked], ids[a]]), "b": np.concatenate([ids[linked], ids[b]]),
                             "n_links": np.concatenate([count[linked], np.zeros(len(a), np.int64)])})

    found = stored(tasks.groupBy("label", "size", "meets.low", "meets.high").applyInPandas(compare, PARTIAL),
                   "vector-links")
    groups = connected_components(found.where("a != b").select("a", "b"), "vector-components")
    others = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    classes = stored(distinct.select("same", "copies", "vec_id", "node")
                     .join(groups, "node", "left").join(others, "node", "left")
                     .select("same", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                             F.coalesce("component", "node").alias("component"), "vec_id"), "vector-groups")
    least = classes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    classes = classes.drop("vec_id").join(least, "component")
    linked = members.join(classes, "same").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
