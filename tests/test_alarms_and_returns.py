"""Alarms, retention, funnels and repost sources on small rows made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from builders import at, line, log_frame
from streamlens.operators import monitor
from streamlens.operators.cohorts import funnel, retention
from streamlens.operators.logs import parse_access_log, request_urls
from streamlens.operators.reposts import repost_sources
from streamlens.sources.tables import FEED_POSTS_SCHEMA


def _alarms_by_hand(ticks, cooldown):
    alarms = []
    for tick in sorted(ticks):
        if not alarms or tick - alarms[-1] > cooldown:
            alarms.append(tick)
    return alarms


def test_alarms_jump_over_runs_like_the_rule_for_each_second(spark):
    chance = random.Random(5)
    groups = {g: {s for _ in range(chance.randint(1, 6)) for start in [chance.randint(0, 9000)] for s in range(start, start + chance.randint(1, 2500))} for g in range(20)}
    rows = [(g, 1_772_400_000 + s, "breach" if s in ticks else "ok") for g, ticks in groups.items() for s in range(0, 12_000)]
    health = spark.createDataFrame(rows, "g int, k long, health string").withColumn("window_end", F.timestamp_seconds("k"))
    out = monitor.throttle_alarms(health, 700, by=["g"]).groupBy("g").agg(F.count("action").alias("breaches"), F.array_sort(F.collect_list(F.when(F.col("action") == "alarm", F.col("k")))).alias("alarms"))
    found = {r.g: (r.breaches, [k - 1_772_400_000 for k in r.alarms]) for r in out.collect()}
    assert found == {g: (len(ticks), _alarms_by_hand(ticks, 700)) for g, ticks in groups.items()}


def test_alarms_of_one_long_breach_on_a_coarse_grid(spark):
    runs = spark.createDataFrame([(0, 100_000), (100_010, 100_010)], "_a long, _b long")
    found = sorted(r._k for r in monitor.alarm_ticks(runs, 1800, slide=10).collect())
    assert found == _alarms_by_hand([*range(0, 100_001, 10), 100_010], 1800)


def test_clients_come_back_in_later_hours(spark):
    visits = [("a", 0, "shop"), ("a", 0, "shop"), ("a", 7300, "shop"), ("b", 10, "shop"), ("b", 3700, "api"), ("c", 3700, "shop"), ("d", 5, None), ("d", 3605, None)]
    lines = log_frame(spark, [(i, 20_000, line(ip=ip, when=at(s)), site) for i, (ip, s, site) in enumerate(visits)])
    first = at(0).replace(tzinfo=None)
    found = {(r.site, (r.cohort_hour - first).seconds // 3600, r.hours_later): (r.clients, r.cohort_clients) for r in retention(parse_access_log(lines).where("is_valid")).collect()}
    assert found == {("shop", 0, 0): (2, 2), ("shop", 0, 2): (1, 2), ("shop", 1, 0): (1, 1), ("api", 1, 0): (1, 1), (None, 0, 0): (1, 1), (None, 0, 1): (1, 1)}


def _reached_by_hand(urls, prefixes):
    reached = 0
    for url in urls:
        reached += reached < len(prefixes) and url.startswith(prefixes[reached])
    return reached


def test_funnel_of_busy_and_calm_clients(spark):
    chance = random.Random(3)
    prefixes = ["/p", "/c", "/o"]
    clients = {f"10.0.0.{n}": sorted((chance.randint(0, 1500), chance.choice(["/p1", "/c", "/o", "/x", "/x"])) for _ in range(chance.randint(1, 6))) for n in range(60)}
    clients["busy"] = [(k * 3, "/o" if k < 900 else "/c" if k % 2 else "/p") for k in range(1000)]
    rows = [(ip, second, url) for ip, requests in clients.items() for second, url in requests]
    lines = log_frame(spark, [(i, s, line(ip=ip, request=f"GET {url} HTTP/1.1", when=at(s))) for i, (ip, s, url) in enumerate(rows)])
    url = F.col("url")
    out = funnel(request_urls(parse_access_log(lines)), {"viewed": url.startswith("/p"), "carted": url.startswith("/c"), "paid": url.startswith("/o")}).collect()
    reached = [_reached_by_hand([url for _, url in requests], prefixes) for requests in clients.values()]
    assert [tuple(r)[1:] for r in out] == [(len(clients), *[sum(n >= step for n in reached) for step in (1, 2, 3)])]


def test_a_pause_starts_the_funnel_anew(spark):
    visits = [(0, "/p"), (1801, "/c"), (1802, "/p"), (3602, "/c")]
    lines = log_frame(spark, [(i, s, line(request=f"GET {url} HTTP/1.1", when=at(s))) for i, (s, url) in enumerate(visits)])
    url = F.col("url")
    out = funnel(request_urls(parse_access_log(lines)), {"viewed": url.startswith("/p"), "carted": url.startswith("/c")}).collect()
    assert [tuple(r)[1:] for r in out] == [(2, 2, 1)]


def test_reposts_find_whole_and_cut_quotes(spark):
    def post(post_id, text, handle="ann", kind="post", author=1, second=0):
        return (post_id, at(second), None, kind, author, (handle, "N", 1, False), "en", None, text)

    rows = [
        post(1, "same text"), post(2, "same text"), post(3, "same text and more"), post(4, "same text", "bob", author=2),
        post(10, "RT @ann: same text", "cy", "repost", 3), post(11, "RT @ann: same te…", "cy", "repost", 3), post(12, "RT @ann: Same text", "cy", "repost", 3),
        post(13, "no quote", "cy", "repost", 3), post(14, "RT @cy: RT @ann: same text", "dee", "repost", 4), post(15, "RT @bob: …", "dee", "repost", 4),
        post(16, "ends so…"), post(17, "RT @ann: ends so…", "dee", "repost", 4), post(18, "RT @zoe: gone", "dee", "repost", 4), post(19, "ends so…"),
        post(20, "RT @eve: later", "eve", "repost", 5), post(21, "later", "eve", author=5), post(10, "RT @bob: same text", "cy", "repost", 3, second=9), post(30, None, kind="delete"),
        post(40, "RT @ann: same text", "cy", "repost", 3), post(41, "RT @ann: ", "cy", "repost", 3),
    ]
    rows += [post(100 + k, "again" if k % 2 else "RT @bot: again", "bot", "post" if k % 2 else "repost", 17) for k in range(400)]
    out = {r.post_id: (r.source_post_id, r.source_author_id) for r in repost_sources(spark.createDataFrame(rows, FEED_POSTS_SCHEMA), ids_at_once=50).collect()}
    nothing = (None, None)
    assert {k: v for k, v in out.items() if k < 100} == {
        10: (2, 1), 11: (3, 1), 12: nothing, 13: nothing, 14: (10, 3), 15: (4, 2), 17: (16, 1), 18: nothing, 20: nothing, 40: (2, 1), 41: nothing,
    }
    assert {k: v for k, v in out.items() if k >= 100} == {100 + k: (99 + k, 17) if k else nothing for k in range(0, 400, 2)}
