"""Hand-built access lines and posts for edge-case tests (all values are made up)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from streamlens.sources.tables import FEED_POSTS_SCHEMA, LOG_LINES_SCHEMA

T0 = datetime(2026, 3, 2, 0, 0, 0, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def line(ip="10.0.0.1", request="GET /a HTTP/1.1", status=200, referrer="-", agent="agent/1", when=None,
         size="100") -> str:
    stamp = (when or T0).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{ip} - - [{stamp}] "{request}" {status} {size} "{referrer}" "{agent}"'


def log_frame(spark, rows):
    """rows: (line_id, seconds after T0, value[, site])."""
    data = [(r[0], "web-01.test", r[3] if len(r) > 3 else "shop", at(r[1]), r[2]) for r in rows]
    return spark.createDataFrame(data, LOG_LINES_SCHEMA)


def post_frame(spark, rows):
    """rows: (post_id, seconds after T0, text)."""
    data = [(r[0], at(r[1]), at(r[1]), "post", 1, ("h", "H", 1, False), "en", None, r[2]) for r in rows]
    return spark.createDataFrame(data, FEED_POSTS_SCHEMA)
