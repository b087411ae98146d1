"""Connected components of links, without a group ever meeting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import discard, stored


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """node, component: the smallest node reachable over ``links`` (a, b).

    Large-star and small-star steps alternate until nothing changes: each node's larger
    neighbours, then its smaller ones, are linked to the smallest node it knows. Links
    never outgrow the input, and paths shorten fast. Each round is written to shared
    storage, which cuts the lineage, and replaces the one before. Nodes without a link to another are not listed.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, job)
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        joined = (smaller.select("a", F.col("least").alias("b"))
                  .union(smaller.where("b != least").select("b", "least")).distinct())
        done, edges = edges, stored(joined, job)
        discard(done)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
