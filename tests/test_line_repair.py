"""The repair job on lines made up or broken on purpose for the test, fed in two steps with a restart between."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from builders import at, line
from streamlens.sources.tables import LOG_LINES_SCHEMA
from streamlens.streaming.line_jobs import invalid_lines, start_line_repair
from streamlens.streaming.runner import JobFolders, run_until_caught_up


def test_each_line_lands_in_one_table_and_only_safe_repairs_are_made(spark, scratch_dir):
    short = line().removesuffix(' "-" "agent/1"')
    rows = [
        (1, "web", line()), (2, "web", f" \t{line()}\r\n"), (3, "old", short), (4, "old", f"{short}\r"), (5, "web", short),
        (6, "web", ""), (7, "old", " cut [off "), (7, "old", " cut [off "), (8, None, short), (9, "old", line()), (10, "web", "\x0b" + line()),
    ]
    source, folders = os.path.join(scratch_dir, "source"), JobFolders(os.path.join(scratch_dir, "job"))
    os.makedirs(source)
    assert invalid_lines(spark, folders).count() == 0
    for step in range(2):
        frame = spark.createDataFrame([(i, host, "shop", at(i), value) for i, host, value in rows[step::2]], LOG_LINES_SCHEMA)
        pq.write_table(frame.toArrow(), f"{source}/{step}.parquet")
        run_until_caught_up(start_line_repair(spark, source, folders, ["old"]))

    found = sorted((r.line_id, r.repair, r.value) for r in invalid_lines(spark, folders).collect())
    assert found == [
        (2, "trimmed", line()), (3, "extended", f'{short} "-" "-"'), (4, "extended", f'{short} "-" "-"'), (5, "none", short), (6, "none", ""),
        (7, "none", " cut [off "), (7, "none", " cut [off "), (8, "none", short), (10, "none", "\x0b" + line()),
    ]
    main, quarantine = (spark.read.parquet(folders.table(name)) for name in ("main", "quarantine"))
    assert sorted(r.line_id for r in main.where("is_valid and status = 200").collect()) == [1, 2, 3, 4, 9] and main.count() == 5
    assert quarantine.drop("batch").columns == LOG_LINES_SCHEMA.fieldNames() and quarantine.count() == 6
