"""Streaming jobs fed in several steps, restarting from their checkpoint between steps.

The input table is cut by arrival time into files that are dropped into the
watched folder one at a time, as a shipper would. After the last step the job's
output must equal the batch query over the whole table.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from streamlens.plans import posts as post_plans
from streamlens.plans import sessions as session_plans
from streamlens.plans import windowed
from streamlens.plans.common import expected_sql
from streamlens.streaming import file_jobs, line_jobs, session_jobs, windowed_jobs
from streamlens.streaming.runner import JobFolders, run_until_caught_up


def _cuts(table_file: str, parts: int):
    table = pq.read_table(table_file)
    ts = pc.cast(table["received_at"], "int64").to_numpy()
    edges = [int(x) for x in sorted(ts)[:: max(1, len(ts) // parts)]][1:parts] + [int(ts.max()) + 1]
    lo = int(ts.min())
    for hi in edges:
        mask = pc.and_(pc.greater_equal(pc.cast(table["received_at"], "int64"), lo),
                       pc.less(pc.cast(table["received_at"], "int64"), hi))
        yield table.filter(mask)
        lo = hi


def _run_in_steps(spark, data_dir, table, scratch, start_fn, parts=3, **options):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    folders = JobFolders(os.path.join(scratch, "job"))
    handle = None
    for i, piece in enumerate(_cuts(os.path.join(data_dir, f"{table}.parquet"), parts)):
        pq.write_table(piece, os.path.join(source, f"part-{i:03d}.parquet"))
        started = start_fn(spark, source, folders, trigger=None, **options)
        query, handle = started if isinstance(started, tuple) else (started, None)
        run_until_caught_up(query)
    return folders, handle


def _same(a, b):
    ra, rb = oracle.spark_rows(a), oracle.spark_rows(b)
    assert sorted(ra, key=oracle.sort_key) == sorted(rb, key=oracle.sort_key)


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_referrer_ranking_in_steps(spark, small, scratch_dir):
    _, job = _run_in_steps(spark, small, "log_lines", scratch_dir, windowed_jobs.start_referrer_ranking)
    job.flush()
    _same(job.result(windowed_jobs.RANKING_SCHEMA), windowed.top_referrers(spark, small))


def test_status_totals_in_steps(spark, small, scratch_dir):
    _, job = _run_in_steps(spark, small, "log_lines", scratch_dir, windowed_jobs.start_status_totals)
    last = spark.read.parquet(os.path.join(small, "log_lines.parquet")).agg(F.max("received_at")).first()[0]
    expected = windowed.status_window_totals(spark, small).filter(F.col("window_end") <= F.lit(last))
    _same(job.result(windowed_jobs.TOTALS_SCHEMA), expected)


def test_error_rate_alarms_in_steps(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.01")
    _, job = _run_in_steps(spark, data, "log_lines", scratch_dir, windowed_jobs.start_error_rate_alarms, parts=4)
    job.flush()
    _same(job.result(windowed_jobs.ALARM_SCHEMA), windowed.error_rate_alarms(spark, data))


def test_trending_in_steps(spark, small, scratch_dir):
    _, job = _run_in_steps(spark, small, "feed_posts", scratch_dir, windowed_jobs.start_trending_tags_and_words)
    job.flush()
    _same(job.result(windowed_jobs.TRENDING_SCHEMA), post_plans.trending_tags_and_words(spark, small))


def test_length_tracker_in_steps(spark, small, scratch_dir):
    _, job = _run_in_steps(spark, small, "feed_posts", scratch_dir, windowed_jobs.start_post_length_tracker)
    job.flush()
    _same(job.result(windowed_jobs.TRACKER_SCHEMA), post_plans.post_length_tracker(spark, small))


def test_session_table_in_steps(spark, small, scratch_dir):
    _, table = _run_in_steps(spark, small, "log_lines", scratch_dir, session_jobs.start_session_table, parts=4,
                             compact_every=2)
    assert table._bases(), "a compacted base was written"
    latest = session_plans.closed_sessions(spark, small).groupBy("ip").agg(
        F.max_by(F.struct("session_start", "session_end", "session_length", "clickstream", "statuses"),
                 "session_start").alias("s")).select("ip", "s.*")
    _same(table.table(), latest)


def test_dedup_in_steps(spark, small, scratch_dir):
    _, dedup = _run_in_steps(spark, small, "log_lines", scratch_dir, line_jobs.start_log_dedup)
    got = dedup.result().select("line_id", "host", "site", "received_at", "value")
    ok, msg = oracle.compare_fast(got, oracle.duck(small), expected_sql("streaming_log_dedup"))
    assert ok, msg


def test_landing_in_steps_lands_each_row_once(spark, small, scratch_dir):
    folders, _ = _run_in_steps(spark, small, "log_lines", scratch_dir, file_jobs.start_log_landing)
    landed = spark.read.parquet(folders.table("landed")).drop("received_date")
    _same(landed, spark.read.parquet(os.path.join(small, "log_lines.parquet")))


def test_landing_rejects_files_of_another_schema(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    # A made-up file whose columns do not match the access-line schema.
    spark.createDataFrame([(1, "x")], "other long, thing string").toPandas().to_parquet(os.path.join(source, "bad.parquet"))
    query = file_jobs.start_log_landing(spark, source, JobFolders(os.path.join(scratch_dir, "job")))
    with pytest.raises(Exception):
        run_until_caught_up(query)


def _by_row_position(table_file: str, parts: int):
    """Pieces of a table whose rows alternate, so that rows of one second come in several of them."""
    table = pq.read_table(table_file)
    return [table.take(list(range(k, len(table), parts))) for k in range(parts)]


def test_late_rows_and_flushes_leave_the_batch_result(spark, small, scratch_dir, monkeypatch):
    source, folders = os.path.join(scratch_dir, "posts"), JobFolders(os.path.join(scratch_dir, "tracker"))
    os.makedirs(source)
    for k, piece in enumerate(_by_row_position(os.path.join(small, "feed_posts.parquet"), 2)):
        pq.write_table(piece, os.path.join(source, f"{k}.parquet"))
        query, job = windowed_jobs.start_post_length_tracker(spark, source, folders)
        run_until_caught_up(query)
        job.flush()
    _same(job.result(windowed_jobs.TRACKER_SCHEMA), post_plans.post_length_tracker(spark, small))
    monkeypatch.setitem(globals(), "_cuts", _by_row_position)
    _, job = _run_in_steps(spark, small, "log_lines", scratch_dir, windowed_jobs.start_referrer_ranking, parts=2)
    job.flush()
    _same(job.result(windowed_jobs.RANKING_SCHEMA), windowed.top_referrers(spark, small))


def test_dedup_keeps_every_late_line(spark, small, scratch_dir, monkeypatch):
    monkeypatch.setitem(globals(), "_cuts", _by_row_position)
    _, dedup = _run_in_steps(spark, small, "log_lines", scratch_dir, line_jobs.start_log_dedup, parts=2)
    lines = spark.read.parquet(os.path.join(small, "log_lines.parquet"))
    assert dedup.result().select("line_id").distinct().count() == lines.select("line_id").distinct().count()
