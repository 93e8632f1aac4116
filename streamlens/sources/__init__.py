"""Readers with declared schemas and the file sinks."""

from streamlens.sources.tables import (
    FEED_POSTS_SCHEMA,
    LOG_LINES_SCHEMA,
    STOP_WORDS_SCHEMA,
    read_log_lines,
    read_posts,
    read_stop_words,
    read_table,
    table_path,
)

__all__ = [
    "FEED_POSTS_SCHEMA",
    "LOG_LINES_SCHEMA",
    "STOP_WORDS_SCHEMA",
    "read_log_lines",
    "read_posts",
    "read_stop_words",
    "read_table",
    "table_path",
]
