"""Reposts and the posts they quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.frames import running_aggregate

CUT = "…"  # ends a quote that was cut


def first_versions(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the earliest received one with a text, the smallest kind first among equal times."""
    rows = posts.where("text is not null")
    return rows.groupBy("post_id").agg(F.min_by(F.struct(*rows.columns), F.struct("received_at", "kind")).alias("_row")).select("_row.*")


def repost_sources(posts: DataFrame, ids_at_once: int = 1_000_000) -> DataFrame:
    """``post_id, author_id, source_post_id, source_author_id`` for every repost; the source is null where none is found.

    A repost reads ``RT @handle: quote``. Its source is the latest earlier post of that handle whose text is the quote or,
    where the quote was cut, begins with it. Text compares exactly.

    Quotes meet texts by equality only: each post is looked up whole and cut to the lengths at which its author's quotes
    were cut. Digests stand for the texts, so that long ones don't travel. The latest earlier post is a running maximum
    over ids in stretches of ``ids_at_once``, so a post that is quoted very often is split and never paired with itself.
    """
    firsts = first_versions(posts.select("post_id", "received_at", "kind", "author_id", F.col("author.handle").alias("handle"), "text"))
    rest = F.substring("text", 5, 2**31 - 1)
    reads = F.col("text").startswith("RT @") & F.col("rest").contains(": ")
    reposts = firsts.where("kind = 'repost'").withColumn("rest", rest).withColumn("handle", F.when(reads, F.substring_index("rest", ": ", 1)))
    reposts = reposts.withColumn("quote", F.substring(F.col("rest"), F.length("handle") + 3, F.length("rest")))
    reposts = reposts.withColumn("cut_at", F.when(F.col("quote").endswith(CUT), F.length("quote") - 1))

    def lookup(text: str, length: str):
        """Digests of a text as a whole (length -1) and cut to a length."""
        return F.struct(F.lit(-1).alias("length"), F.sha2(text, 256).alias("digest")), F.struct(F.col(length).alias("length"), F.sha2(F.substring(F.col(text), F.lit(1), F.col(length)), 256).alias("digest"))

    whole, cut = lookup("quote", "cut_at")
    wanted = reposts.where("handle is not null").select("handle", "post_id", F.explode(F.array_compact(F.array(whole, F.when(F.col("cut_at").isNotNull(), cut)))).alias("find"))
    lengths = reposts.where("handle is not null").groupBy("handle").agg(F.array_append(F.collect_set("cut_at"), F.lit(-1)).alias("lengths"))
    whole, cut = lookup("text", "cut_to")
    offered = firsts.join(lengths, "handle").select("handle", "post_id", "author_id", "text", F.explode("lengths").alias("cut_to")).where(F.col("cut_to") <= F.length("text"))
    offered = offered.select("handle", "post_id", F.when(F.col("cut_to") < 0, whole).otherwise(cut).alias("find"), F.struct("post_id", "author_id").alias("source"))

    # A post counts for later ids only, so it comes after a repost of its own id.
    both = wanted.select("handle", "find.*", (F.col("post_id") * 2).alias("place"), F.lit(None).cast("struct<post_id:bigint,author_id:bigint>").alias("source"), F.col("post_id").alias("repost")).unionByName(
        offered.select("handle", "find.*", (F.col("post_id") * 2 + 1).alias("place"), "source", F.lit(None).cast("bigint").alias("repost"))
    )
    latest = running_aggregate(both, "place", {"latest": ("source", "max")}, ["handle", "length", "digest"], 2 * ids_at_once)
    found = latest.where("repost is not null").groupBy(F.col("repost").alias("post_id")).agg(F.max("latest").alias("found"))
    return reposts.select("post_id", "author_id").join(found, "post_id", "left").select(
        "post_id", "author_id", F.col("found.post_id").alias("source_post_id"), F.col("found.author_id").alias("source_author_id")
    )
