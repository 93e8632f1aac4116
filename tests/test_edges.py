"""Edge cases of the parsing, window, monitor, session and quota rules on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import at, line, log_frame, post_frame
from streamlens.operators import logs as log_ops
from streamlens.operators import monitor, sessions
from streamlens.operators import text as text_ops
from streamlens.operators.windows import (
    Measure, prune_panes_for_top_k, sliding_counts, sliding_steps, sliding_top_k, top_k,
)


def _parsed(spark, values, single_pass=False):
    return log_ops.parse_access_log(log_frame(spark, [(i, i, v) for i, v in enumerate(values)]), single_pass=single_pass)


def test_request_parts_and_urls(spark):
    requests = ["GET /a HTTP/1.1 ", "get /a HTTP/1.1", "GET /a", "-", "GET  /a HTTP/1.1", "GET "]
    parsed = _parsed(spark, [line(request=r) for r in requests])
    parts = {r.line_id: (r.method, r.path, r.protocol) for r in log_ops.request_parts(parsed).collect()}
    err = ("[error]",) * 3
    assert parts == {0: ("GET", "/a", "HTTP/1.1"), 1: ("get", "/a", "HTTP/1.1"), 2: err, 3: err, 4: err, 5: err}
    urls = {r.line_id: r.url for r in log_ops.request_urls(parsed).collect()}
    assert urls == {0: "/a", 1: "/a", 2: "/a", 3: "[error]", 4: "", 5: "[error]"}


def test_validity_is_whole_line(spark):
    good = line()
    values = [good, good + "\r", " " + good, "garbled", "", '10.0.0.1 - - [02/Mar/2026:00:00:00 +0000] "GET / HTTP/1.0" 200 5',
              line(request='GET /q?x=\\"y\\" HTTP/1.1')]
    flags = [r.is_valid for r in _parsed(spark, values).orderBy("line_id").collect()]
    assert flags == [True, False, False, False, False, False, True]


def test_thousands_of_escaped_quotes(spark):
    request = 'GET /' + '\\"' * 9000 + ' HTTP/1.1'
    for single_pass in (False, True):
        row = _parsed(spark, [line(request=request)], single_pass).first()
        assert row.is_valid and row.request == request and row.status == 200


def test_status_classes_and_records(spark):
    codes = [199, 200, 299, 300, 404, 499, 500, 599, 600]
    parsed = _parsed(spark, [line(status=c) for c in codes] + ["garbled"])
    classes = [r.status_class for r in log_ops.status_classes(parsed).orderBy("line_id").collect()]
    assert classes == ["Other", "Success", "Success", "Other", "Other", "Other", "Failure", "Failure", "Other", "Other"]
    bad = log_ops.request_records(parsed).filter(~F.col("is_valid")).select("url", "status", "agent").first()
    assert tuple(bad) == ("error", 0, "error")


def test_referrers_dropped_when_empty_or_dash(spark):
    parsed = _parsed(spark, [line(referrer="-"), line(referrer=""), line(referrer=" -"), "garbled", line(referrer="https://r.example/")])
    assert sorted(r.referrer for r in log_ops.referrer_hits(parsed).collect()) == [" -", "https://r.example/"]


def test_bytes_and_log_time(spark):
    parsed = _parsed(spark, [line(size="-"), line(size="123"), line(when=at(0)).replace("+0000", "-0500")])
    rows = parsed.orderBy("line_id").collect()
    assert rows[0].bytes is None and rows[1].bytes == 123
    assert (rows[2].log_time - rows[1].log_time).total_seconds() == 5 * 3600


def test_post_lengths_tokens_hashtags_words(spark):
    posts = post_frame(spark, [(1, 0, "a\U0001F600"), (2, 0, ""), (3, 0, "é"), (4, 0, " a  b\nc "),
                               (5, 0, "#A #a #a, # x#y ＃no"), (6, 0, "four fives #longer")])
    lengths = {r.post_id: r.length for r in text_ops.post_lengths(posts).collect()}
    assert lengths[1] == 3 and lengths[2] == 0 and lengths[3] == 2
    toks = text_ops.tokenize(posts)
    assert [(r.token, r.position) for r in toks.filter("post_id = 4").orderBy("position").collect()] == [("a", 1), ("b\nc", 2)]
    assert sorted(r.token for r in text_ops.hashtags(toks.filter("post_id = 5")).collect()) == ["#", "#A", "#a", "#a,"]
    assert [r.token for r in text_ops.long_words(toks.filter("post_id = 6")).collect()] == ["fives"]


def test_window_counts_one_row(spark):
    df = log_frame(spark, [(1, 0.5, line())])
    counts = sliding_counts(df, "host", window=300, slide=1).collect()
    ticks = sorted(int(r.window_end.timestamp() - at(0).timestamp()) for r in counts)
    assert ticks == list(range(1, 301)) and all(r.n == 1 for r in counts)


def test_window_counts_stay_in_separate_partitions(spark):
    """Few bytes in the shuffle are much memory in a task, so small partitions aren't joined into one."""
    panes = spark.range(2000).select(F.col("id").cast("string").alias("key"), F.lit(0).alias("pane"), F.lit(1).alias("_n"))
    steps = sliding_steps(panes, ["key"], [Measure("n", "_n")])
    assert steps.groupBy(F.spark_partition_id().alias("part")).count().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rare_words_leave_before_windows_are_counted(spark):
    """Window counts take memory for each word, so only words that can rank get there."""
    panes = spark.range(3).selectExpr("concat('common', id) AS word", "explode(sequence(0L, 99L)) AS pane", "5L AS _n").union(
        spark.range(2000).selectExpr("concat('rare', id) AS word", "id % 100 AS pane", "1L AS _n"))
    kept = prune_panes_for_top_k(panes, "word", 3, span=30).where("pane BETWEEN 30 AND 59")
    assert {(r.word, r["count"]) for r in kept.groupBy("word").count().collect()} == {(f"common{i}", 30) for i in range(3)}


@pytest.mark.parametrize("window", [10, 70, 300])
def test_ranking_equals_the_cut_of_all_counts(spark, window):
    """Bursts, ties, gaps and a null word, with windows that five parts divide evenly or not."""
    word = "CASE WHEN id % 41 = 0 THEN NULL ELSE concat('w', cast(sqrt(hash(id) & 1023) AS int)) END AS word"
    when = "timestamp_seconds(1772409600 + (id DIV 400) * 900 + (hash(id, 1) & 511)) AS received_at"
    words = spark.range(2400).selectExpr(word, when)
    ranked = sliding_top_k(words, "word", 3, window=window, slide=10)
    expected = top_k(sliding_counts(words, "word", window=window, slide=10), "word", 3)
    rows = sorted(map(str, ranked.collect()))
    assert rows and rows == sorted(map(str, expected.collect()))


def test_health_thresholds(spark):
    totals = spark.createDataFrame([(0, 100), (0, 101), (68, 34), (67, 34)], "success long, failure long")
    health = [r.health for r in monitor.error_health(totals).collect()]
    assert health == ["insufficient", "breach", "ok", "breach"]


def test_alarm_cooldown(spark):
    base = int(at(0).timestamp())
    rows = [(base + s, "breach") for s in (0, 1800, 1801, 3601, 3602)] + [(base + 5, "ok")]
    health = spark.createDataFrame(rows, "k long, health string").withColumn("window_end", F.timestamp_seconds("k"))
    out = monitor.throttle_alarms(health, 1800).collect()
    alarms = sorted(r.k - base for r in out if r.action == "alarm")
    assert alarms == [0, 1801, 3602]
    assert {r.k - base: r.action for r in out}[5] is None


def test_stall_after_last_change(spark):
    base = int(at(0).timestamp())
    rows = []
    for k in range(1, 60):
        total = min(k, 10)
        rows.append((base + k, total, 0, min(k - 1, 10)))
    totals = spark.createDataFrame(rows, "k long, success long, failure long, prev_total long").withColumn(
        "window_end", F.timestamp_seconds("k"))
    out = {r.k - base: r for r in monitor.detect_stalls(totals, after=30).collect()}
    assert not out[40].stalled and out[41].stalled and out[41].idle_seconds == 31


def _clicks(spark, times, statuses=None, ip="10.9.9.9"):
    statuses = statuses or [200] * len(times)
    values = [line(ip=ip, request=f"GET /p{i} HTTP/1.1", status=s) for i, s in enumerate(statuses)]
    lines = log_frame(spark, [(i, t, v) for i, (t, v) in enumerate(zip(times, values))])
    return sessions.session_clicks(log_ops.click_events(log_ops.parse_access_log(lines)))


def test_session_keeps_first_ten_urls(spark):
    out = sessions.closed_sessions(_clicks(spark, [i * 10 for i in range(12)])).collect()
    assert len(out) == 1 and out[0].session_length == 12
    assert out[0].clickstream == [f"/p{i}" for i in range(10)]
    updates = sessions.session_updates(_clicks(spark, [i * 10 for i in range(12)])).orderBy("line_id").collect()
    assert [len(u.clickstream) for u in updates] == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10, 10]


def test_session_tallies_count_failures_as_errors(spark):
    out = sessions.closed_sessions(_clicks(spark, [0, 1, 2], [200, 500, 404])).first()
    assert tuple(out.statuses) == (1, 1, 1)


def test_session_gap_is_strict(spark):
    out = sessions.closed_sessions(_clicks(spark, [0, 1800, 3601])).orderBy("session_start").collect()
    assert [r.session_length for r in out] == [2, 1]


def test_hot_key_sessions_match_brute_force(spark):
    # One key with many requests spread over several gap-wide buckets and two sessions.
    times = [i * 7.5 for i in range(2000)] + [20000 + i for i in range(50)]
    out = sessions.closed_sessions(_clicks(spark, times)).orderBy("session_start").collect()
    assert [r.session_length for r in out] == [2000, 50]
    assert out[1].clickstream == [f"/p{2000 + i}" for i in range(10)]


def test_invalid_lines_share_one_key(spark):
    lines = log_frame(spark, [(1, 0, "garbled"), (2, 5, "also garbled"), (3, 6, line())])
    clicks = sessions.session_clicks(log_ops.click_events(log_ops.parse_access_log(lines)))
    out = {r.ip: r for r in sessions.closed_sessions(clicks).collect()}
    assert out["error"].session_length == 2 and tuple(out["error"].statuses) == (0, 0, 0)
    assert out["error"].clickstream == ["error", "error"]


def test_quota_keeps_batches_through_the_first_above(spark):
    from streamlens.operators.windows import take_until_quota

    rows, pid = [], 0
    for second, count in enumerate([600, 400, 5, 7]):
        for _ in range(count):
            rows.append((pid, second * 2 + 0.5, "p"))
            pid += 1
    kept = take_until_quota(text_ops.posts_only(post_frame(spark, rows)), quota=1000)
    assert kept.count() == 1005


def test_json_and_text_sinks_skip_empty_batches(spark, scratch_dir):
    import os

    from streamlens.sources.sinks import append_json, archive_text

    posts = post_frame(spark, [(1, 0.5, "a\nb"), (2, 3.2, "c")])
    append_json(posts.limit(0), os.path.join(scratch_dir, "json"))
    assert not os.path.exists(os.path.join(scratch_dir, "json"))
    append_json(posts, os.path.join(scratch_dir, "json"))
    assert spark.read.json(os.path.join(scratch_dir, "json")).count() == 2
    archive_text(posts, os.path.join(scratch_dir, "text"))
    folders = sorted(n for n in os.listdir(os.path.join(scratch_dir, "text")) if n.startswith("batch_ms="))
    assert len(folders) == 2


def test_text_dump_names_every_batch(spark, scratch_dir):
    import os

    from streamlens.sources.sinks import dump_text

    posts = post_frame(spark, [(1, 0.5, "a"), (2, 3.2, "b")])
    dump_text(posts, os.path.join(scratch_dir, "dump"), "posts", "txt")
    names = sorted(n for n in os.listdir(os.path.join(scratch_dir, "dump")) if n.startswith("posts-"))
    base = int(at(0).timestamp()) * 1000
    assert names == [f"posts-{base + ms}.txt" for ms in (1000, 2000, 3000, 4000)]


def test_line_holding_the_separator_parses_the_same(spark):
    # A made-up line whose agent holds U+0001, the character the fast parse joins groups with.
    odd_agent = "bot\u0001x"
    values = [line(agent=odd_agent, referrer="r"), line(agent="plain", referrer="r"), "garbled\u0001"]
    one = [tuple(r) for r in _parsed(spark, values, single_pass=True).orderBy("line_id").collect()]
    each = [tuple(r) for r in _parsed(spark, values).orderBy("line_id").collect()]
    assert one == each
    assert one[0][-1] == odd_agent and [r[5] for r in one] == [True, True, False]


def test_host_of_a_url(spark):
    from streamlens.functions.logformat import url_host

    urls = {
        "HTTPS://me@News.Example.org:443/a": "news.example.org", "http://www.x.example?q": "www.x.example", "http://a@b@c.example:": "c.example",
        "x.example/a": "[error]", "http:///a": "[error]", "1a://x": "[error]", "http://É.example": "É.example", "ftp+x://h:80a": "h:80a",
    }
    rows = spark.createDataFrame([(url,) for url in urls], "url string").select("url", url_host("url").alias("host")).collect()
    assert {r.url: r.host for r in rows} == urls
