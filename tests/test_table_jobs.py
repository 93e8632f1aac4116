"""Streaming jobs that keep tables up to date: fed in steps, in any order, with restarts. All rows are made up."""

from __future__ import annotations

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import oracle
from builders import T0, at, line, log_frame
from streamlens.plans.common import expected_sql
from streamlens.sources.tables import FEED_POSTS_SCHEMA
from streamlens.streaming import post_table, rollup, session_queries
from streamlens.streaming.runner import JobFolders, run_until_caught_up


class Feed:
    """A watched folder that gets one more file at a time; the job starts anew for each."""

    def __init__(self, spark, scratch, start, **options):
        self.spark, self.start, self.options = spark, start, options
        self.source, self.folders, self.files = os.path.join(scratch, "source"), JobFolders(os.path.join(scratch, "job")), 0
        os.makedirs(self.source)

    def add(self, table):
        table = table.toArrow() if hasattr(table, "toArrow") else table
        pq.write_table(table, f"{self.source}/{self.files:03d}.parquet")
        self.files += 1
        query, handle = self.start(self.spark, self.source, self.folders, **self.options)
        run_until_caught_up(query)
        return handle


@pytest.mark.parametrize(("table", "start", "name"), [("feed_posts", post_table.start_current_posts, "current_posts_job"), ("log_lines", rollup.start_traffic_rollup, "traffic_rollup_job")])
def test_rows_in_any_order_and_cut(spark, data_root, scratch_dir, table, start, name):
    rows = pq.read_table(os.path.join(data_root, "sf0.001", f"{table}.parquet"))
    order = random.Random(1).sample(range(len(rows)), len(rows))
    feed = Feed(spark, scratch_dir, start)
    for k in range(4):
        handle = feed.add(rows.take(order[k::4]))
    same, message = oracle.compare(handle.table(), oracle.duck(os.path.join(data_root, "sf0.001")), expected_sql(name))
    assert same, message


def _posts(spark, rows):
    """rows: (post_id, seconds after T0, kind, text)."""
    return spark.createDataFrame([(p, at(s), None, kind, 1, ("h", "H", 1, False), "en", None, text) for p, s, kind, text in rows], FEED_POSTS_SCHEMA)


def _texts_in(folder: str) -> set[str]:
    return {text for file in Path(folder).rglob("*.parquet") for text in pq.ParquetFile(file).read().column("text").to_pylist() if text}


def test_no_file_holds_the_text_of_a_deleted_post(spark, scratch_dir):
    feed = Feed(spark, scratch_dir, post_table.start_current_posts, block_ids=10)
    feed.add(_posts(spark, [(1, 0, "post", "one"), (2, 1, "post", "two"), (3, 2, "post", "three"), (25, 3, "reply", " kept  as it is\n")]))
    feed.add(_posts(spark, [(1, 9, "delete", None), (30, 9, "delete", None), (2, 9, "post", "two again"), (2, 9, "reply", "no"), (4, 9, "post", None)]))
    untouched = {p for p in Path(feed.folders.table("posts")).rglob("*.parquet") if "block=2" in str(p)}
    posts = feed.add(_posts(spark, [(1, 20, "post", "one"), (30, 4, "post", "thirty"), (3, 21, "delete", None)]))
    assert {(r.post_id, r.text) for r in posts.table().collect()} == {(2, "two again"), (25, " kept  as it is\n")}
    assert _texts_in(feed.folders.root) == {"two", "two again", " kept  as it is\n"}
    assert all(p.exists() for p in untouched)


def test_a_stop_before_files_are_replaced_loses_nothing(spark, scratch_dir, monkeypatch):
    feed = Feed(spark, scratch_dir, post_table.start_current_posts)
    feed.add(_posts(spark, [(1, 0, "post", "one"), (2, 1, "post", "two")]))
    with monkeypatch.context() as patch:
        calls = []

        def stop(self):
            calls.append(1)
            if len(calls) == 3:
                raise RuntimeError("stopped")

        patch.setattr(post_table.CurrentPosts, "replace_files", stop)
        with pytest.raises(Exception, match="stopped"):
            feed.add(_posts(spark, [(1, 9, "delete", None)]))
    posts = feed.add(_posts(spark, [(5, 9, "post", "five")]))
    assert {r.text for r in posts.table().collect()} == {"two", "five"} == _texts_in(feed.folders.root)


def test_an_earlier_copy_moves_its_line_to_the_right_hour(spark, scratch_dir):
    feed = Feed(spark, scratch_dir, rollup.start_traffic_rollup, whole_every=2)
    hour = lambda h: T0 + timedelta(hours=h)
    feed.add(log_frame(spark, [(1, 50, line(ip="a", when=hour(1), status=503)), (2, 60, line(ip="b", when=hour(1), size="-")), (2, 70, line(ip="c", when=hour(4)))]))
    feed.add(log_frame(spark, [(1, 40, line(ip="a", when=hour(2))), (1, 45, line(ip="d", when=hour(3))), (3, 10, "no line")]))
    for second in (90, 80):
        traffic = feed.add(log_frame(spark, [(4, second, line(ip="a", when=hour(2) + timedelta(minutes=59), size="7"))]))
    seconds = lambda t, of: (t - of.replace(tzinfo=None)).total_seconds()
    found = {seconds(r.hour_start, T0) / 3600: (r.requests, r.failures, r.bytes_sent, r.clients, seconds(r.last_received_at, T0)) for r in traffic.table().collect()}
    assert found == {1: (1, 0, 0, 1, 60), 2: (2, 0, 107, 1, 80)}
    # The only line of an hour leaves it.
    traffic = feed.add(log_frame(spark, [(2, 5, "no line")]))
    assert {seconds(r.hour_start, T0) / 3600 for r in traffic.table().collect()} == {2}


def test_sql_over_live_sessions_at_every_tick(spark, scratch_dir):
    sql = "SELECT count(*) AS live, max(session_length) AS longest FROM sessionData;"
    feed = Feed(spark, scratch_dir, session_queries.start_session_query, sql=sql, gap=30)
    feed.add(log_frame(spark, [(1, 1, line(ip="a")), (2, 12, line(ip="a")), (3, 13, "broken")]))
    feed.add(log_frame(spark, [(4, 14, line(ip="b")), (5, 95, line(ip="a"))]))
    job = feed.add(log_frame(spark, []))
    job.flush()
    job.flush()
    rows = sorted((int((r.batch_end - T0.replace(tzinfo=None)).total_seconds()), r.live, r.longest) for r in job.result().collect())
    assert rows == [(10, 1, 1), (20, 3, 2), (30, 3, 2), (40, 3, 2), (50, 0, None), (60, 0, None), (70, 0, None), (80, 0, None), (90, 0, None), (100, 1, 1)]


def test_sql_that_must_run_tick_by_tick(spark, scratch_dir):
    sql = "SELECT ip, clickstream FROM sessionData WHERE session_length = (SELECT max(session_length) FROM sessionData)"
    feed = Feed(spark, scratch_dir, session_queries.start_session_query, sql=sql, max_clicks=2)
    urls = ["/1", "/2", "/3"]
    job = feed.add(log_frame(spark, [(k, k, line(ip="a", request=f"GET {url} HTTP/1.1")) for k, url in enumerate(urls)] + [(9, 2, line(ip="b")), (10, 25, line(ip="b"))]))
    assert [(r.ip, r.clickstream) for r in job.result().collect()] == [("a", ["/1", "/2"])] * 2


def test_published_sessions_do_not_depend_on_the_cut(spark, data_root, scratch_dir):
    rows = pq.read_table(os.path.join(data_root, "sf0.001", "log_lines.parquet")).sort_by("received_at")
    feed = Feed(spark, scratch_dir, session_queries.start_session_query, sql=session_queries.FAILED_SESSIONS)
    for low, high in ((0, 301), (301, 302), (302, len(rows))):
        job = feed.add(rows.slice(low, high - low))
    job.flush()
    same, message = oracle.compare(job.result(), oracle.duck(os.path.join(data_root, "sf0.001")), expected_sql("live_session_query_job"))
    assert same, message
