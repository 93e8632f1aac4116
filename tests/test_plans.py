"""Physical plans: batch queries stay on the JVM, push filters and prune columns."""

from __future__ import annotations

import os

import pytest

from builders import line, log_frame
from streamlens.plans import logs, posts, reports, sessions, windowed
from streamlens.streaming import windowed_jobs
from streamlens.streaming.runner import JobFolders, run_until_caught_up

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    logs.parse_access_log, logs.log_line_dedup, windowed.top_referrers, windowed.site_error_alarms,
    windowed.site_stall_flags, reports.hourly_status_summary, sessions.closed_sessions, sessions.session_updates,
    sessions.live_session_counts, posts.trending_tags_and_words, posts.top_words_without_stop_words,
    posts.post_length_tracker,
])
def test_batch_plans_have_no_python(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_snapshot_filter_reaches_the_scan(spark, data_root):
    plan = _plan(sessions.session_snapshot_as_of(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(received_at), LessThan(received_at," in plan


def test_referrer_counts_read_two_columns(spark, data_root):
    plan = _plan(windowed.referrer_window_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<received_at:timestamp,value:string>" in plan


def test_top_k_is_cut_before_the_shuffle(spark, data_root):
    plan = windowed.top_request_paths(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan


def test_published_windows_are_read_without_a_shuffle_of_their_rows(spark, scratch_dir):
    source, folders = os.path.join(scratch_dir, "lines"), JobFolders(os.path.join(scratch_dir, "job"))
    counts = []
    for seconds in (5, 2):  # the second line arrives late and changes ticks that were published
        log_frame(spark, [(seconds, seconds, line(referrer="http://a.test/")), (10 + seconds, 8, line())]).write.mode("append").parquet(source)
        query, job = windowed_jobs.start_referrer_window_counts(spark, source, folders)
        run_until_caught_up(query)
        result = job.result(windowed_jobs.WINDOW_COUNTS_SCHEMA)
        counts.append([r.n for r in result.orderBy("window_end").collect()])
    assert counts == [[1, 1, 1], [1, 1, 1, 2, 2, 2]]
    assert "Window" not in _plan(result) and "BroadcastHashJoin" in _plan(result)
