"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation."""

from streamlens.functions.logformat import (
    LOG_PATTERN,
    LOG_TIME_FORMAT,
    log_group,
    log_is_valid,
    request_split,
    request_url,
    status_class,
)
from streamlens.functions.text import split_tokens, utf16_length
from streamlens.functions.ticks import bucket_end_ts, bucket_index, epoch_seconds, hour_start, tick_ts, utc_date

__all__ = [
    "LOG_PATTERN",
    "LOG_TIME_FORMAT",
    "log_group",
    "log_is_valid",
    "request_split",
    "request_url",
    "status_class",
    "split_tokens",
    "utf16_length",
    "bucket_end_ts",
    "bucket_index",
    "epoch_seconds",
    "hour_start",
    "tick_ts",
    "utc_date",
]
