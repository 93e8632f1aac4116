"""Connected components of a table of links, of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node of its component (``component``) for every node (``node``) that has a link.

    Links have no direction and may form loops; a node linked only to itself is a component of its own. Links with a
    null end are ignored. Each step points the neighbours of every node to the smallest node it knows (first the larger
    neighbours, then all) until nothing changes; the number of steps grows with the logarithm of the longest chain. The
    links of a node with very many are pre-aggregated before the shuffle, and adaptive joins split them. Only two figures
    about the links reach Spark's driver, and each step is checkpointed, so that lost executors cost one step at most.
    """
    checkpoint_root(links.sparkSession)
    named = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).where(F.col(left).isNotNull() & F.col(right).isNotNull())
    edges = named.distinct().checkpoint()
    alone = edges.where("high = low").select("high", "low")
    edges = edges.where("high != low")
    before, now = None, _fingerprint(edges)
    while now != before:
        both = edges.union(edges.select("low", "high"))
        smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        large = both.where("low > high").join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
        edges = large.join(smallest, "high").select(small.alias("_edge")).select("_edge.*").where("high != low").distinct().checkpoint()
        before, now = now, _fingerprint(edges)
    pointed = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return pointed.union(edges.union(alone).select("low", "low")).groupBy("node").agg(F.min("component").alias("component"))
