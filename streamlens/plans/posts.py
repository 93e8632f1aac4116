"""Queries over post records: projections, tokens, hashtags, rankings and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import utf16_length
from streamlens.functions.ticks import hour_start
from streamlens.operators import reports, reposts
from streamlens.operators import text as ops
from streamlens.operators import threads
from streamlens.operators.windows import batch_counts, running_totals, sliding_counts, sliding_top_k
from streamlens.plans.common import feed_posts, stop_words

WINDOW, SLIDE, K = 300, 10, 10


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.posts_only(feed_posts(spark, data_dir))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tokenize(posts(spark, data_dir))


def post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival time and text of every post, delete notices dropped."""
    return posts(spark, data_dir).select("post_id", F.col("received_at").alias("ts"), "text")


def post_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each post in UTF-16 code units."""
    return ops.post_lengths(posts(spark, data_dir)).select("post_id", "received_at", "length")


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens of each post with their positions."""
    return tokens(spark, data_dir).select("post_id", "received_at", "position", "token")


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences in posts."""
    return ops.hashtags(tokens(spark, data_dir)).select("post_id", "received_at", F.col("token").alias("hashtag"))


def post_long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long words in posts: non-hashtag tokens longer than four UTF-16 units."""
    return ops.long_words(tokens(spark, data_dir)).select("post_id", "received_at", F.col("token").alias("word"))


def post_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in each non-empty one-second arrival batch."""
    return batch_counts(posts(spark, data_dir), "received_at", 1)


def running_post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts seen since the start, after each non-empty one-second batch."""
    return running_totals(posts(spark, data_dir), "received_at", 1)


def post_length_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of posts and the longest post so far, after each non-empty one-second batch."""
    lengths = ops.post_lengths(posts(spark, data_dir))
    out = running_totals(lengths, "received_at", 1, max_of="length")
    return out.select("batch_end", "total", F.col("max_length").cast("int").alias("max_length"))


def hashtag_totals_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag per lower-cased language tag."""
    tags = ops.hashtags(tokens(spark, data_dir))
    return tags.groupBy(F.lower("lang").alias("lang"), F.col("token").alias("hashtag")).agg(
        F.count(F.lit(1)).alias("n")
    )


def hashtag_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every hashtag per sliding five-minute window, ticking every ten seconds."""
    tags = ops.hashtags(tokens(spark, data_dir)).withColumnRenamed("token", "hashtag")
    return sliding_counts(tags, "hashtag", window=WINDOW, slide=SLIDE)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent hashtags per sliding five-minute window, every ten seconds."""
    tags = ops.hashtags(tokens(spark, data_dir)).withColumnRenamed("token", "hashtag")
    return sliding_top_k(tags, "hashtag", K, window=WINDOW, slide=SLIDE)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent long words per sliding five-minute window, every ten seconds."""
    words = ops.long_words(tokens(spark, data_dir)).withColumnRenamed("token", "word")
    return sliding_top_k(words, "word", K, window=WINDOW, slide=SLIDE)


def trending_tags_and_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rankings in one table: ``window_end, kind, rank, token, n``."""
    hashtag = F.col("token").startswith("#")
    kinded = tokens(spark, data_dir).where(hashtag | (utf16_length("token") >= 5)).withColumn("kind", F.when(hashtag, "hashtag").otherwise("word"))
    return sliding_top_k(kinded, "token", K, window=WINDOW, slide=SLIDE, by=["kind"]).select(
        "window_end", "kind", "rank", "token", "n"
    )


def top_words_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten long words per window, every ten seconds, ignoring words on the stop-word list."""
    words = ops.long_words(tokens(spark, data_dir)).withColumnRenamed("token", "word")
    kept = ops.without_stop_words(words, stop_words(spark, data_dir))
    return sliding_top_k(kept, "word", K, window=WINDOW, slide=SLIDE)


def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post length per arrival hour."""
    lengths = ops.post_lengths(posts(spark, data_dir)).withColumn("hour_start", hour_start("received_at"))
    out = reports.approx_quantiles(lengths, "length", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], ["hour_start"], "posts")
    return out.select("hour_start", "posts", *[F.col(c).cast("int").alias(c) for c in ("p50", "p90", "p99")])


def approx_hashtag_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags above a 0.1% share of all occurrences, with bounded count error."""
    tags = ops.hashtags(tokens(spark, data_dir))
    return reports.heavy_hitters(tags, "token", share=0.001, max_error=0.0005).select(
        F.col("item").alias("hashtag"), "approx_n"
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discussions: posts joined by replies through any number of steps."""
    return threads.reply_threads(posts(spark, data_dir))


def repost_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post that each repost quotes, to credit its author."""
    return reposts.repost_sources(feed_posts(spark, data_dir))
