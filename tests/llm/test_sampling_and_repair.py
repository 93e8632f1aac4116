"""Importance resampling, cosine search and conversation repair against brute force, on small rows made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamlens.llm import conversations, importance, vantage


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return len(words), words + [" ".join(x) for x in itertools.pairwise(words)]


def test_checksums_of_any_length():
    data = np.frombuffer(random.Random(1).randbytes(2000), np.uint8)
    starts, lengths = np.array([0, 5, 7, 100, 9, 1990]), np.array([5, 1, 300, 5, 0, 10])[[0, 1, 2, 3, 5, 5]]
    assert importance.checksums(data, starts, lengths).tolist() == [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]


def test_importance_equals_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["Data", "é", "x1", "日本", "the", "THE", "a-b", "y" * 300], k=rng.randrange(60))) for _ in range(60)]
    rows = [*enumerate(texts), (60, None), (61, ""), (62, "..."), (63, texts[5]), (64, "long " * 20_000), (65, "z" * 50_000)]
    target = [("the data",), (None,), ("x1 日本 x1",)]
    docs = spark.createDataFrame([(k, t, "s") for k, t in rows], "doc_id long, text string, score string")
    ours, theirs = (Counter(zlib.crc32(f.encode()) % 10_000 for t in x for f in runs(t)[1]) for x in ([t for _, t in rows], [t for t, in target]))
    S, T = ours.total(), theirs.total()
    expected = {}
    for k, t in rows:
        n, found = runs(t)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * (S + 10_000) / ((ours[b] + 1) * (T + 10_000)))) for b in (zlib.crc32(f.encode()) % 10_000 for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n]
    long = sorted((-x[2], k) for k, x in expected.items() if x[4] >= 20)
    for place, (_, k) in enumerate(long[: 25 * len(long) // 100]):
        expected[k][3] = place + 1
    found = importance.importance_ranks(docs, spark.createDataFrame(target, "text string"))
    assert {r[0]: list(r[1:]) for r in found.collect()} == {k: x[:4] for k, x in expected.items()}
    drawn = importance.resample(docs, spark.createDataFrame(target, "text string"))
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {k for k, x in expected.items() if x[3]}


def test_importance_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert importance.importance_ranks(docs.limit(0), docs).count() == 0
    found = importance.importance_ranks(docs, docs.limit(0), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]


def test_cosine_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    rows = {k: (centres[k % 20] + rng.normal(size=8) * 0.3).astype(np.float32).tolist() for k in range(900)}
    rows |= {k: rows[7] for k in range(900, 1100)} | {1100: None, 1101: [0.0] * 8, 1102: [float("nan")] + [1.0] * 7, 1103: [1.0, None], 1104: [1.0, 2.0], 1105: [2.0, 1.0], 1106: [1e30] * 8, 1107: []}
    table = spark.createDataFrame([(k, v, 0) for k, v in rows.items()], "vec_id long, embedding array<float>, rank int")
    wanted = (F.col("vec_id") % 50 == 0) | (F.col("vec_id") == 1104)
    sound = {k: np.array(v, float) for k, v in rows.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    expected = {}
    for q in (k for k in sound if k % 50 == 0 or k == 1104):
        cosine = {k: (v / np.abs(v).max()) @ sound[q] / np.linalg.norm(v / np.abs(v).max()) / np.linalg.norm(sound[q]) for k, v in sound.items() if k != q and len(v) == len(sound[q])}
        expected[q] = sorted((-round(s, 12), k) for k, s in cosine.items())[:5]
    found = vantage.nearest_by_cosine(table, wanted, 5, factor=1, query_rows=10, row_rows=300).collect()
    assert {(r.query_id, r["rank"]): (-round(r.score, 12), r.id) for r in found} == {(q, n + 1): x for q, best in expected.items() for n, x in enumerate(best)}
    near = {(r.query_id, r.id) for r in vantage.nearest_by_cosine(table, wanted, 5, row_rows=300).collect()}
    assert len(near & {(q, k) for q, best in expected.items() for _, k in best}) >= 0.9 * len(near)
    assert vantage.nearest_by_cosine(table.limit(0), wanted, 5).count() == 0


def every_repair(kinds):
    """Cost and edits of the best repair, from a search over all of them."""
    best = {conversations.NOTHING: (0, "")}
    for kind in kinds:
        now = {}
        for start, (cost, made) in best.items():
            for inserted in range(4):
                state = start
                for _ in range(inserted):
                    state = conversations.FOLLOWS[state, conversations.NEXT[state]]
                role, fault = conversations.KINDS[kind][0], conversations.KINDS[kind][1:]
                ways = [(4, "D", state)]
                if fault != "!":
                    ways += [(3 * (x != role) + 3 * (fault == ">"), "K" if x == role else "R", conversations.FOLLOWS[state, x]) for x in "sua" if (state, x) in conversations.FOLLOWS and (x == role or x != "s")]
                for more, edit, end in ways:
                    way = (cost + 3 * inserted + more, made + "I" * inserted + edit)
                    now[end] = min(way, now.get(end, way))
        best = now
    to_end = {conversations.NOTHING: 0, conversations.ASSISTANT: 0, conversations.USER: 1, conversations.SYSTEM: 2}
    return min((cost + 3 * to_end[state], made + "I" * to_end[state]) for state, (cost, made) in best.items())


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(5)
    price = {"K": 0, "R": 3, "D": 4, "I": 3}
    for size in [*range(8)] * 60 + [50, 300]:
        kinds = bytes(rng.choices(range(len(conversations.KINDS)), k=size))
        made = conversations.edits(kinds + bytes([conversations.END]))
        stays = sum(3 for kind, edit in zip(kinds, made.replace("I", ""), strict=True) if edit != "D" and conversations.KINDS[kind][1:] == ">")
        assert (sum(price[x] for x in made) + stays, made) == every_repair(kinds)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_conversations_in_one_or_many_parts(spark, partitions):
    """Chat turns here are made up for the test."""
    rng = random.Random(6)
    rows = [(1, k, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "Why?", "and so", f"Turn {k}.", " "])) for k in range(400)]
    rows += [(2, 0, "system", "Be kind."), (2, 1, "user", "Hi!"), (2, 3, "assistant", "Hello."), (3, None, None, None), (3, None, "user", "So?"), (4, 5, "user", "Same."), (4, 5, "user", "Same."), (None, 1, "user", "Who?")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        repaired = conversations.repair_conversations(turns)
        found = {r.conv_id: r for r in conversations.repair_report(repaired).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert (found[2].audit, found[2].gaps, found[2].cost, found[4].audit, found[4].duplicate, found[3].blank) == ("KKK", 1, 0, "KDI", 1, 1)
    assert found[2].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:Hello.").hexdigest()
    assert set(found) == {None, 1, 2, 3, 4}
    seen, kinds = set(), []
    for _, _, role, text in rows[:400]:
        fault = 1 if not text.strip() or (role, text) in seen else 2 * (text.strip()[-1] not in ".!?")
        seen.add((role, text))
        kinds.append("suax".index(role[0] if role[0] in "sua" else "x") * 3 + fault)
    assert (found[1].cost, found[1].audit) == every_repair(kinds)
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
