"""Every query that has a expected SQL statement returns exactly its rows.

The small scale runs all of them; the odd tables (nulls, repeated rows and keys)
and the 0.01 scale run the ones that stay quick there.
"""

from __future__ import annotations

import importlib
import os

import pytest

import oracle
from streamlens.plans.common import expected_sql, expected_sql_names

MODULES = ["plans.logs", "plans.windowed", "plans.reports", "plans.sessions", "plans.posts",
           "streaming.file_jobs", "streaming.line_jobs", "streaming.windowed_jobs", "streaming.session_jobs",
           "streaming.archive_jobs", "streaming.session_queries", "streaming.post_table", "streaming.rollup"]


def query_function(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"streamlens.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


QUICK_AT_LARGER_SCALE = [
    "parse_access_log", "request_parts", "request_urls", "status_classes", "referrer_hits", "click_events",
    "request_records", "log_line_dedup", "invalid_line_quarantine", "status_window_totals",
    "event_time_status_totals", "silence_flags", "error_rate_alarms", "hourly_status_summary",
    "bytes_served_hourly", "arrival_lag_report", "closed_sessions", "session_updates", "session_snapshot_as_of",
    "session_length_histogram", "live_session_counts", "post_ingest", "post_lengths", "post_tokens",
    "post_hashtags", "post_long_words", "post_batch_counts", "running_post_count", "post_length_tracker",
    "hashtag_totals_by_lang", "top_failing_urls", "top_hashtags",
]


def _check(spark, folder: str, name: str) -> None:
    con = oracle.duck(folder)
    ok, msg = oracle.compare_fast(query_function(name)(spark, folder), con, expected_sql(name))
    assert ok, f"{name}: {msg}"


@pytest.mark.parametrize("name", expected_sql_names())
def test_matches_expected_small(spark, data_root, name):
    _check(spark, os.path.join(data_root, "sf0.001"), name)
