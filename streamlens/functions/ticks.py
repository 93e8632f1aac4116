"""Epoch-aligned time buckets that do not depend on the session time zone.

A bucket of width ``w`` seconds with index ``i`` covers ``[i*w, (i+1)*w)``; its end
``(i+1)*w`` is the tick at which the bucket is complete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch (floor)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))


def bucket_index(ts: str | Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide bucket holding ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(seconds * 1_000_000))


def tick_ts(index: str | Column, seconds: int) -> Column:
    """Timestamp of tick ``index`` on a grid of ``seconds``."""
    return F.timestamp_seconds(_col(index) * F.lit(seconds))


def bucket_end_ts(ts: str | Column, seconds: int) -> Column:
    """End of the ``seconds``-wide bucket holding ``ts``."""
    return tick_ts(bucket_index(ts, seconds) + 1, seconds)


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return tick_ts(bucket_index(ts, 3600), 3600)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(bucket_index(ts, 86400).cast("int"))
