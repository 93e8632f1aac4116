"""When streaming jobs end, and what late lines change. All rows are made up."""

from __future__ import annotations

import os
from itertools import permutations

from builders import line, log_frame
from streamlens.sources.sinks import write_split
from streamlens.streaming import line_jobs
from streamlens.streaming.runner import JobFolders, run_until_caught_up


def _notices(spark, rows, scratch, **options):
    log_frame(spark, rows).coalesce(1).write.parquet(f"{scratch}/source")
    folders = JobFolders(f"{scratch}/job")
    return line_jobs.start_silence_monitor(spark, f"{scratch}/source", folders, **options), folders


def test_silence_monitor_ends_on_an_empty_table(spark, scratch_dir):
    query, _ = _notices(spark, [], scratch_dir)
    line_jobs.stop_when_drained(query)
    assert not query.isActive
    os.makedirs(f"{scratch_dir}/nothing")
    query = line_jobs.start_silence_monitor(spark, f"{scratch_dir}/nothing", JobFolders(f"{scratch_dir}/other"))
    line_jobs.stop_when_drained(query)
    assert not query.isActive


def test_silence_is_noticed(spark, scratch_dir):
    query, folders = _notices(spark, [(1, 0, line())], scratch_dir, after=2)
    notices = []
    for _ in range(60):
        query.awaitTermination(1)
        if os.path.isdir(f"{folders.table('notices')}/_spark_metadata"):
            notices = [r.kind for r in spark.read.schema("kind string").parquet(folders.table("notices")).collect()]
        if "silence" in notices:
            break
    query.stop()
    assert sorted(notices) == ["arrival", "silence"]


def test_copies_are_dropped_by_arrival_whatever_the_order(spark, scratch_dir):
    arrivals = [(1, 0, "a"), (1, 5000, "b"), (1, 9000, "c"), (2, 30, "d"), (2, 30, "d")]
    for number, order in enumerate(permutations(range(3))):
        source, folders = f"{scratch_dir}/{number}/source", JobFolders(f"{scratch_dir}/{number}/job")
        for k in order:
            log_frame(spark, [arrivals[k], *arrivals[3:]]).coalesce(1).write.mode("append").parquet(source)
            query, dedup = line_jobs.start_log_dedup(spark, source, folders)
            run_until_caught_up(query)
        assert sorted(r.value for r in dedup.result().collect()) == ["a", "c", "d"], order


def test_each_line_is_in_one_table_with_its_own_columns(spark, scratch_dir):
    lines = log_frame(spark, [(1, 0, line()), (2, 0, " " + line()), (2, 0, " " + line()), (3, 0, "")])
    main, quarantine = (spark.read.parquet(path) for path in write_split(lines, f"{scratch_dir}/split"))
    assert [r.line_id for r in main.collect()] == [1] and {"ip", "log_time", "agent"} < set(main.columns)
    assert quarantine.columns == lines.columns and sorted(r.line_id for r in quarantine.collect()) == [2, 2, 3]
