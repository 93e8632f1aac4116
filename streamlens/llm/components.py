"""Connected components of a table of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node of its component (`component`) for every node (`node`) that has a link.

    Each step points the neighbours of a node to the smallest one it knows; steps go on until nothing changes. Only
    two figures about the links reach the driver. Null ends and links of a node to itself are ignored; without links
    the result is empty.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    before, now = None, _fingerprint(edges)
    while now != before:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        large = both.where("low > high").join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        edges = (
            large.join(smallest, "high")
            .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("edge"))
            .select("edge.*")
            .where("high != low")
            .distinct()
            .checkpoint()
        )
        before, now = now, _fingerprint(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
