"""Sessions of client requests with an inactivity gap.

A key's requests, ordered by ``(ts, seq)``, form one session until the gap to the
next request exceeds ``gap`` seconds (a gap of exactly ``gap`` continues it).

A session never breaks inside a block of ``BLOCK`` seconds, as that is shorter than the gap. Requests are therefore
numbered and reduced inside blocks of one key, and sessions are found on one row per ``(key, block)``. The lines are
parsed once, and a key that sends a third of all requests is split by time: no task sorts more of it than a block.

Inputs are click events with ``ip, ts, seq, url`` and ``success, error, other``
flags (0/1); invalid lines carry the key ``error`` and no flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.ticks import bucket_index, tick_ts
from streamlens.operators.frames import join_on, running_aggregate

TALLIES = ["success", "error", "other"]
US = 1_000_000
BLOCK = 60


def session_clicks(clicks: DataFrame, key: str = "ip", ts: str = "received_at", seq: str = "line_id") -> DataFrame:
    """Normalize click events to ``key, ts, seq, url, success, error, other``."""
    cls = F.col("status_class")
    return clicks.select(
        F.col(key).alias("key"),
        F.col(ts).alias("ts"),
        F.col(seq).alias("seq"),
        F.col("url"),
        (cls == "Success").cast("long").alias("success"),
        (cls == "Failure").cast("long").alias("error"),
        (cls == "Other").cast("long").alias("other"),
    )


def _in_blocks(clicks: DataFrame, gap: int) -> DataFrame:
    """Clicks with their ``block``, numbered from 1 inside it (``place``)."""
    blocks = clicks.withColumn("block", bucket_index("ts", min(BLOCK, gap)))
    return blocks.withColumn("place", F.row_number().over(Window.partitionBy("key", "block").orderBy("ts", "seq")))


def with_session_start(blocks: DataFrame, gap: int) -> DataFrame:
    """Add ``start_us``, the start of the session that each row ``key, block, min_us, max_us`` belongs to."""
    order = Window.partitionBy("key").orderBy("block")
    pause = F.col("min_us") - F.lag("max_us").over(order)
    blocks = blocks.withColumn("start_us", F.when(F.coalesce(pause > gap * US, F.lit(True)), F.col("min_us")))
    return blocks.withColumn("start_us", F.max("start_us").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _session_blocks(placed: DataFrame, gap: int, max_clicks: int) -> DataFrame:
    """One row per ``(key, block)`` with its counts, its session's start and the session's counts before it (``before_``).

    ``early`` holds the block's first urls where they can be among the session's first ``max_clicks``, else null.
    """
    counted = ["n", *TALLIES]
    first = F.when(F.col("place") <= max_clicks, F.struct("place", "url"))
    blocks = placed.groupBy("key", "block").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(t).alias(t) for t in TALLIES],
        F.min(F.unix_micros("ts")).alias("min_us"), F.max(F.unix_micros("ts")).alias("max_us"), F.collect_list(first).alias("urls"),
    )
    blocks = with_session_start(blocks, gap)
    earlier = Window.partitionBy("key", "start_us").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in counted])
    return blocks.withColumn("early", F.when(F.col("before_n") < max_clicks, F.struct("block", "urls"))).drop("urls")


def _clickstream(early: Column, max_clicks: int) -> Column:
    """The first ``max_clicks`` urls of a session from the collected ``early`` urls of its blocks."""
    urls = F.flatten(F.transform(F.array_sort(early), lambda block: F.array_sort(block["urls"])))
    return F.slice(F.transform(urls, lambda click: click["url"]), 1, max_clicks)


def _statuses() -> Column:
    return F.struct(*TALLIES)


def closed_sessions(clicks: DataFrame, gap: int = 1800, max_clicks: int = 10) -> DataFrame:
    """One row per session: ``ip, session_start, session_end, session_length, clickstream, statuses``."""
    sessions = _session_blocks(_in_blocks(clicks, gap), gap, max_clicks).groupBy("key", "start_us").agg(
        F.sum("n").alias("session_length"), F.max("max_us").alias("end_us"), *[F.sum(t).alias(t) for t in TALLIES],
        _clickstream(F.collect_list("early"), max_clicks).alias("clickstream"),
    )
    return sessions.select(
        F.col("key").alias("ip"),
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        "session_length",
        "clickstream",
        _statuses().alias("statuses"),
    )


def session_updates(clicks: DataFrame, gap: int = 1800, max_clicks: int = 10) -> DataFrame:
    """The key's session state after each request.

    ``ip, received_at, line_id, session_length, clickstream, statuses``: requests so
    far in the session (itself included), the session's first
    ``min(max_clicks, session_length)`` urls, and the tallies so far.
    """
    placed = _in_blocks(clicks, gap)
    session = Window.partitionBy("key", "start_us")
    blocks = _session_blocks(placed, gap, max_clicks).withColumn("clickstream", _clickstream(F.collect_list("early").over(session), max_clicks))
    blocks = blocks.select("key", "block", "clickstream", "before_n", *[f"before_{t}" for t in TALLIES])
    so_far = Window.partitionBy("key", "block").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = placed.select("key", "block", "ts", "seq", "place", *[F.sum(t).over(so_far).alias(f"in_{t}") for t in TALLIES])
    rows = join_on(rows, blocks, ["key", "block"])
    length = F.col("before_n") + F.col("place")
    return rows.select(
        F.col("key").alias("ip"),
        F.col("ts").alias("received_at"),
        F.col("seq").alias("line_id"),
        length.alias("session_length"),
        F.slice("clickstream", 1, F.least(length, F.lit(max_clicks)).cast("int")).alias("clickstream"),
        F.struct(*[(F.col(f"before_{t}") + F.col(f"in_{t}")).alias(t) for t in TALLIES]).alias("statuses"),
    )


def session_snapshot(clicks: DataFrame, as_of, gap: int = 1800, max_clicks: int = 10) -> DataFrame:
    """Sessions live at ``as_of``: from requests before it, each key's session whose
    last request is at or after ``as_of - gap``."""
    before = clicks.filter(F.col("ts") < F.lit(as_of).cast("timestamp"))
    sessions = closed_sessions(before, gap, max_clicks)
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {gap} SECONDS")
    return sessions.filter(F.col("session_end") >= cutoff)


def query_sessions(snapshot: DataFrame, sql: str, view: str = "sessionData") -> DataFrame:
    """Run ``sql`` over a session snapshot registered as temporary view ``view``."""
    snapshot.createOrReplaceTempView(view)
    return snapshot.sparkSession.sql(sql)


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """``session_length, sessions``: how many sessions have each length."""
    return sessions.groupBy("session_length").agg(F.count(F.lit(1)).alias("sessions"))


def live_session_counts(clicks: DataFrame, gap: int = 1800, tick: int = 10, max_clicks: int = 10) -> DataFrame:
    """Live sessions at every ``tick``-second tick, zeros included: ``window_end, live_sessions``.

    A key is live at ``T`` when its latest request before ``T`` is at or after
    ``T - gap``; that holds exactly for ``start < T <= end + gap`` of one of its
    sessions. Each session adds +1 and -1 change points, and a chunked running sum
    over the dense ticks counts them.
    """
    sessions = closed_sessions(clicks, gap, max_clicks)
    start_k = bucket_index("session_start", tick) + 1
    end_k = F.floor((F.unix_micros("session_end") + F.lit(gap * US)) / F.lit(tick * US)) + 1
    deltas = sessions.select(F.explode(F.array(
        F.struct(start_k.alias("k"), F.lit(1).alias("d")), F.struct(end_k.alias("k"), F.lit(-1).alias("d"))
    )).alias("_p")).select("_p.*")
    bounds = clicks.agg((F.min(bucket_index("ts", tick)) + 1).alias("lo"), (F.max(bucket_index("ts", tick)) + 1).alias("hi"))
    chunk = 3600
    ticks = (
        bounds.withColumn("_c", F.explode(F.sequence(F.floor(F.col("lo") / chunk), F.floor(F.col("hi") / chunk))))
        .repartition("_c")
        .select(F.explode(F.sequence(F.greatest(F.col("_c") * chunk, F.col("lo")),
                                     F.least(F.col("_c") * chunk + chunk - 1, F.col("hi")))).alias("k"))
        .withColumn("d", F.lit(0))
    )
    per_tick = ticks.unionByName(deltas).groupBy("k").agg(F.sum("d").alias("d"))
    run = running_aggregate(per_tick, "k", {"live": ("d", "sum")}, chunk_width=chunk)
    in_range = ticks.select("k")
    return run.join(in_range, "k", "left_semi").select(
        tick_ts("k", tick).alias("window_end"), F.col("live").cast("long").alias("live_sessions")
    )
