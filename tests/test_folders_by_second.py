"""Archives with a folder for each second, from posts that several tasks read."""

from __future__ import annotations

import os

import pytest

from builders import post_frame
from streamlens.streaming import file_jobs
from streamlens.streaming.runner import JobFolders, run_until_caught_up

# Made up for the test: two seconds with posts and an empty one between them.
POSTS = [(k, 0.1 * (k % 5) + 2 * (k % 2), f"post {k}\r\nsecond line   \U0001f600") for k in range(12)]


@pytest.fixture()
def source(spark, scratch_dir):
    path = os.path.join(scratch_dir, "posts")
    post_frame(spark, POSTS).repartition(4).write.parquet(path)
    return path


def files(folder: str) -> list[int]:
    """Number of data files in each folder that has any."""
    found = ([name for name in names if name.startswith("part-")] for _, _, names in os.walk(folder))
    return [len(names) for names in found if names]


def test_json_archive_has_one_file_for_each_second(spark, source, scratch_dir):
    folders = JobFolders(os.path.join(scratch_dir, "job"))
    run_until_caught_up(file_jobs.start_post_archive_json(spark, source, folders))
    assert files(folders.table("archive")) == [1, 1]
    assert len(os.listdir(folders.table("archive"))) == 2
    back = file_jobs.read_post_archive(spark, folders).collect()
    assert sorted((r.post_id, r.text) for r in back) == [(k, text) for k, _, text in POSTS]
    assert all(r.batch_ms == (int(r.received_at.timestamp()) + 1) * 1000 for r in back)
