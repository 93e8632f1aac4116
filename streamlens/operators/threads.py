"""Discussions: posts joined by replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.components import connected_components


def reply_threads(posts: DataFrame) -> DataFrame:
    """One row per thread: ``thread_id, posts, authors, first_received_at, last_received_at``.

    A reply belongs to the thread of the post it answers, through any number of steps and whatever the order of arrival. A
    post that never arrived still joins its replies, and ``thread_id`` is the smallest id, such posts included. Posts
    that neither answer nor are answered have no thread. Repeated posts count once.
    """
    threads = connected_components(posts.select("post_id", "reply_to_post_id"), "post_id", "reply_to_post_id")
    # One row per post and author first, so that repeats of a post don't travel.
    rows = posts.groupBy("post_id", "author_id").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    found = rows.join(threads.withColumnRenamed("node", "post_id"), "post_id")
    return found.groupBy(F.col("component").alias("thread_id")).agg(
        F.countDistinct("post_id").alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )
