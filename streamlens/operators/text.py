"""Operators over post records: projection, lengths, tokens, hashtags and long words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import split_tokens, utf16_length
from streamlens.operators.frames import broadcast_if_small


def posts_only(records: DataFrame) -> DataFrame:
    """Rows that carry a text; delete notices have none."""
    return records.filter(F.col("text").isNotNull())


def post_lengths(posts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``length``: UTF-16 code units of the text."""
    return posts.withColumn("length", utf16_length(text))


def tokenize(posts: DataFrame, text: str = "text") -> DataFrame:
    """One row per non-empty space-separated token, with its 1-based ``position``."""
    return posts.select("*", F.posexplode(split_tokens(text)).alias("_pos", "token")).withColumn(
        "position", (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def hashtags(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Tokens that start with ``#`` (U+0023), a bare ``#`` included."""
    return tokens.filter(F.col(token).startswith("#"))


def long_words(tokens: DataFrame, min_length: int = 5, token: str = "token") -> DataFrame:
    """Tokens that are not hashtags and have at least ``min_length`` UTF-16 units."""
    return tokens.filter(~F.col(token).startswith("#") & (utf16_length(token) >= min_length))


def without_stop_words(words: DataFrame, stop_words: DataFrame, word: str = "word", max_list: int = 100_000) -> DataFrame:
    """Drop words whose lower-case form is on the list (trimmed, lower-cased, any language).

    The list is deduplicated and broadcast once its size is checked.
    """
    stops = stop_words.select(F.lower(F.trim(F.col("word"))).alias("_stop")).distinct()
    stops = broadcast_if_small(stops, max_list)
    return words.join(stops, F.lower(F.col(word)) == F.col("_stop"), "left_anti")
