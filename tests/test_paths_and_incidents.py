"""Threads, page flows and incidents on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

from builders import T0, at, line, log_frame
from streamlens.operators.flows import transitions
from streamlens.operators.incidents import incident_report
from streamlens.operators.logs import parse_access_log, request_urls
from streamlens.operators.threads import reply_threads
from streamlens.sources.tables import FEED_POSTS_SCHEMA


def _posts(spark, rows):
    """rows: (post_id, reply_to_post_id, author_id, seconds after T0)."""
    return spark.createDataFrame([(p, at(s), None, "post", a, ("h", "H", 1, False), "en", r, "text") for p, r, a, s in rows], FEED_POSTS_SCHEMA)


def test_threads_follow_loops_absent_posts_and_repeats(spark):
    rows = [(10, 11, 1, 5), (11, 10, 2, 3), (20, 5, 1, 0), (21, 5, 1, 9), (21, 5, 1, 20), (30, 30, 3, 1), (40, None, 4, 0), (50, None, 5, 0), (51, 50, 5, 1)]
    found = {r.thread_id: (r.posts, r.authors, r.first_received_at, r.last_received_at) for r in reply_threads(_posts(spark, rows)).collect()}
    naive = lambda s: at(s).replace(tzinfo=None)
    assert {k: v[:2] for k, v in found.items()} == {10: (2, 2), 5: (2, 1), 30: (1, 1), 50: (2, 1)}
    assert found[5][2:] == (naive(0), naive(20)) and found[10][2:] == (naive(3), naive(5))
    assert reply_threads(_posts(spark, rows[6:7])).count() == 0


def test_one_very_long_chain_and_one_post_with_very_many_replies(spark):
    """Ids of the chain jump about, so that neighbours are not close in number."""
    chain = [k * 7919 % 5003 for k in range(5000)]
    rows = [(b, a, b, 0) for a, b in zip(chain, chain[1:])] + [(10_000 + k, 9_999, 1, k) for k in range(3000)]
    found = {r.thread_id: (r.posts, r.authors) for r in reply_threads(_posts(spark, rows)).collect()}
    assert found == {0: (4999, 4999), 9_999: (3000, 1)}


def _by_hand(rows, gap):
    """Steps of (key, second, id, url) rows, one client after another."""
    steps = Counter()
    for key in {r[0] for r in rows}:
        before = None
        for _, second, _, url in sorted(r for r in rows if r[0] == key):
            if before is None or second - before[0] > gap:
                steps[before and before[1], None] += before is not None
                steps[None, url] += 1
            else:
                steps[before[1], url] += 1
            before = second, url
        steps[before[1], None] += 1
    return {k: n for k, n in steps.items() if n}


def test_transitions_of_a_busy_client_over_many_blocks(spark):
    rows = [("busy", k * 7 % 9000 + (5000 if k % 3 else 0), k, f"/{k % 5}") for k in range(2000)]
    rows += [("calm", 0, 5000, "/a"), ("calm", 1800, 5001, "/a"), ("calm", 3601, 5002, "/b"), ("once", 7, 5003, "/c")]
    lines = log_frame(spark, [(i, s, line(ip=key, request=f"GET {url} HTTP/1.1")) for key, s, i, url in rows] + [(9000, 3, "not a line")])
    found = {(r.from_url, r.to_url): r.n for r in transitions(request_urls(parse_access_log(lines))).collect()}
    assert found == _by_hand(rows, 1800)
    assert found["/a", "/a"] == 1 and found["/a", None] == 1 and found[None, "/b"] == 1
    for url in {u for pair in found for u in pair if u}:
        assert sum(n for (a, _), n in found.items() if a == url) == sum(n for (_, b), n in found.items() if b == url)


def test_incidents_of_two_sites_overlap(spark):
    rows = []
    for site, start, bad in (("shop", 1000, "/pay"), ("api", 1100, "/v1"), (None, 5000, "/x")):
        rows += [(len(rows) + k, start + k, line(ip=f"10.0.0.{k % 4}", request=f"GET {bad if k % 3 else '/other'} HTTP/1.1", status=503), site) for k in range(150)]
    rows += [(9000, 1050, line(status=200), "shop"), (9001, 1050, "broken", "shop"), (9002, 4200, line(), "shop")]
    rows += [(9100 + k, 3300 + k % 10, line(status=500, request="GET"), "shop") for k in range(101)]
    found = {(r.site, int((r.first_breach - T0.replace(tzinfo=None)).total_seconds())): r for r in incident_report(parse_access_log(log_frame(spark, rows))).collect()}
    # The windows of shop are in breach up to second 1350, then again from 3310 on, more than half an hour later.
    assert set(found) == {("shop", 1100), ("shop", 3310), ("api", 1201), (None, 5101)}
    shop = found["shop", 1100]
    assert (shop.requests, shop.failures, shop.clients_hit, shop.top_url) == (151, 150, 4, "/pay")
    assert (found["shop", 3310].failures, found["shop", 3310].top_url, found["api", 1201].requests) == (101, "[error]", 150)
