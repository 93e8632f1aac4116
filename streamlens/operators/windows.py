"""Sliding and tumbling windows over an event-time column.

Time model: a *pane* is an epoch-aligned bucket ``[i*slide, (i+1)*slide)``; its end
is a *tick*. The window at tick ``T`` is ``[T - window, T)``, so pane ``i`` feeds the
ticks ``i+1 .. i+window/slide``.

Sliding counts are computed without copying rows once per window. Rows are first
counted per pane (a partial-plus-final hash aggregate). Each pane count then
becomes two change points, ``+n`` where it enters the window and ``-n`` where it
leaves. A running sum of the change points gives the count as a step function,
and each step is expanded into its ticks. The running sum is partitioned by key
and by fixed chunks of ticks, so a key that holds a third of all rows is split
by time like every other key, and the shuffle carries two rows per pane count
rather than one per window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.ticks import bucket_index, tick_ts
from streamlens.operators.frames import join_on, running_aggregate


@dataclass(frozen=True)
class Measure:
    """A pane column summed over a run of panes ending ``lag`` ticks before the tick.

    ``width`` is the number of panes summed (``None``: the whole window). At tick
    ``k`` the measure sums panes ``k - lag - width .. k - lag - 1``.
    """

    name: str
    source: str
    width: int | None = None
    lag: int = 0


def pane_index(ts: str | Column, slide: int) -> Column:
    return bucket_index(ts, slide)


def sliding_steps(
    panes: DataFrame,
    by: Sequence[str],
    measures: Sequence[Measure],
    window: int = 300,
    slide: int = 1,
    dense: bool = False,
    pane: str = "pane",
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Window sums as a step function: ``by..., _a, _b, <measures>``.

    Each row says the measures hold their values at every tick index ``_a .. _b``
    (inclusive). See ``sliding_sums`` for ``dense``.
    """
    if window % slide:
        raise ValueError("window must be a multiple of slide")
    by = list(by)
    span = window // slide
    chunk = max(span + 1, chunk_seconds // slide)
    specs = [(m.name, m.source, m.width or span, m.lag) for m in measures]
    specs.append(("_panes", "_one", span, 0))
    reach = max(lag + width for _, _, width, lag in specs)
    chunk = max(chunk, reach)
    names = [s[0] for s in specs]

    p = panes.withColumn("_one", F.lit(1)).withColumn("_i", F.col(pane).cast("long"))
    i = F.col("_i")
    # Every chunk of ticks that some measure of this pane reaches (at most two).
    p = p.withColumn("_j", F.explode(F.sequence(F.floor((i + 1) / chunk), F.floor((i + reach) / chunk))))
    lo_j, hi_j = F.col("_j") * chunk, (F.col("_j") + 1) * chunk - 1
    # Measures of equal width and lag enter and leave the window at the same ticks,
    # so they share one pair of change points.
    groups: dict[tuple[int, int], list[int]] = {}
    for idx, (_name, _source, width, lag) in enumerate(specs):
        groups.setdefault((width, lag), []).append(idx)
    points = []
    for (width, lag), members in groups.items():
        start = F.greatest(i + 1 + lag, lo_j)
        end = F.least(i + lag + width, hi_j)
        inside = start <= end
        # A group that does not reach this chunk adds zero at the chunk's start.
        for t, sign in ((F.when(inside, start).otherwise(lo_j), 1), (F.when(inside, end + 1).otherwise(lo_j), -1)):
            deltas = []
            for k, (_n, source, _w, _l) in enumerate(specs):
                if k in members:
                    value = F.when(inside, F.col(source).cast("long")).otherwise(F.lit(0).cast("long"))
                    deltas.append(value * sign)
                else:
                    deltas.append(F.lit(0).cast("long"))
            points.append(F.struct(t.alias("t"), *[d.alias(f"d_{n}") for d, n in zip(deltas, names)]))
    cp = p.select(*by, "_j", F.explode(F.array(*points)).alias("_cp")).select(*by, "_j", "_cp.*")
    cp = cp.withColumn("lo", F.lit(None).cast("long")).withColumn("hi", F.lit(None).cast("long"))

    if dense:
        # Zero-valued change points at the edges of every chunk between a group's
        # first and last tick, so that ticks with empty windows get rows too.
        bounds = panes.groupBy(*by).agg((F.min(pane) + 1).alias("lo"), (F.max(pane) + 1).alias("hi"))
        bounds = bounds.withColumn("_j", F.explode(F.sequence(F.floor(F.col("lo") / chunk), F.floor(F.col("hi") / chunk))))
        zero = [F.lit(0).cast("long").alias(f"d_{n}") for n in names]
        first = bounds.select(*by, "_j", F.greatest(F.col("_j") * chunk, F.col("lo")).alias("t"), *zero, "lo", "hi")
        last = bounds.select(
            *by, "_j", (F.least((F.col("_j") + 1) * chunk - 1, F.col("hi")) + 1).alias("t"), *zero, "lo", "hi"
        )
        cp = cp.unionByName(first).unionByName(last)

    # One shuffle of change points, by (key, chunk); the merge and the running sum
    # below reuse that partitioning. Change points compress so well that partitions
    # joined by their size in the shuffle would take gigabytes of a task's memory, so
    # their number is given, and Spark leaves them apart.
    partitions = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = (
        cp.repartition(partitions, *by, "_j")
        .groupBy(*by, "_j", "t")
        .agg(*[F.sum(f"d_{n}").alias(f"d_{n}") for n in names], F.max("lo").alias("lo"), F.max("hi").alias("hi"))
    )
    w = Window.partitionBy(*by, "_j").orderBy("t")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by, "_j")
    steps = merged.select(
        *by,
        "_j",
        "t",
        F.lead("t").over(w).alias("t_next"),
        *[F.sum(f"d_{n}").over(run).alias(n) for n in names],
        F.max("lo").over(whole).alias("lo"),
        F.max("hi").over(whole).alias("hi"),
    ).filter(F.col("t_next").isNotNull())
    if dense:
        # Chunks without edge rows lie wholly after the group's last tick.
        steps = steps.filter(F.col("hi").isNotNull())
        a, b = F.greatest(F.col("t"), F.col("lo")), F.least(F.col("t_next") - 1, F.col("hi"))
    else:
        steps = steps.filter(F.col("_panes") > 0)
        a, b = F.col("t"), F.col("t_next") - 1
    a = F.greatest(a, F.col("_j") * chunk)
    b = F.least(b, (F.col("_j") + 1) * chunk - 1)
    steps = steps.select(*by, a.alias("_a"), b.alias("_b"), *[F.col(m.name) for m in measures])
    return steps.filter(F.col("_a") <= F.col("_b"))


def expand_steps(steps: DataFrame, by: Sequence[str], columns: Sequence[str], slide: int = 1,
                 tick: str = "window_end") -> DataFrame:
    """One row per tick of every step: ``by..., <tick>, columns...``."""
    out = steps.select(*by, F.explode(F.sequence("_a", "_b")).alias("_k"), *columns)
    return out.select(*by, tick_ts("_k", slide).alias(tick), *columns)


def sliding_sums(
    panes: DataFrame,
    by: Sequence[str],
    measures: Sequence[Measure],
    window: int = 300,
    slide: int = 1,
    dense: bool = False,
    pane: str = "pane",
    chunk_seconds: int = 3600,
    tick: str = "window_end",
) -> DataFrame:
    """Window sums of pane measures at every tick.

    ``panes`` holds one row per ``(by..., pane)`` with the measure source columns.

    * ``dense=False``: one row per ``(by..., tick)`` whose window holds a pane row,
      so ticks continue after the last row until the window empties.
    * ``dense=True``: one row per tick from the first pane's end to the last pane's
      end of each ``by`` group, zeros included.

    Output: ``by..., <tick> TIMESTAMP, <measures> BIGINT``.
    """
    steps = sliding_steps(panes, by, measures, window, slide, dense, pane, chunk_seconds)
    return expand_steps(steps, by, [m.name for m in measures], slide, tick)


def _count_panes(events: DataFrame, groups: Sequence[str], ts: str, slide: int) -> DataFrame:
    return events.groupBy(*groups, pane_index(ts, slide).alias("pane")).agg(F.count(F.lit(1)).alias("_n"))


def sliding_counts(
    events: DataFrame,
    key: str | Sequence[str],
    ts: str = "received_at",
    window: int = 300,
    slide: int = 1,
    by: Sequence[str] = (),
    n: str = "n",
) -> DataFrame:
    """Rows per key in every sliding window: ``by..., window_end, key..., n``.

    One row per (tick, key) with ``n >= 1``; no zero rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    groups = list(by) + keys
    sums = sliding_sums(_count_panes(events, groups, ts, slide), groups, [Measure(n, "_n")], window, slide)
    return sums.select(*by, "window_end", *keys, n)


def top_k(
    counts: DataFrame,
    key: str,
    k: int | None = 10,
    by: Sequence[str] = (),
    n: str = "n",
    tick: str = "window_end",
) -> DataFrame:
    """Rank keys per tick by ``n`` descending, ties by key ascending (code-point order).

    Output adds ``rank`` (1, 2, ... without gaps); ``k=None`` keeps the full ranking.
    A ``rank <= k`` filter lets Spark cut each group to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(*by, tick).orderBy(F.desc(n), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select(*by, tick, "rank", key, n)


def _keys_that_can_rank(stats: DataFrame, key: str, k: int, by: Sequence[str]) -> DataFrame:
    """``by..., _g, key`` of the keys that can reach the top ``k`` at some tick of group ``_g``.

    ``stats`` holds, for each key and group of ticks, a value that its count never
    exceeds (``_vmax``) and one that it never falls below (``_vmin``).
    """
    # The k keys with the best guaranteed minimums, ties by key (cut to k rows before
    # the shuffle). The k-th of them gives theta and, among keys whose minimum is
    # exactly theta, the largest chosen key.
    w = Window.partitionBy(*by, "_g").orderBy(F.desc("_vmin"), F.asc(key))
    best = stats.select(*by, "_g", key, "_vmin", F.row_number().over(w).alias("_r")).filter(F.col("_r") <= k)
    theta = best.filter(F.col("_r") == k).select(
        *by, "_g", F.col("_vmin").alias("_theta"), F.col(key).alias("_kmax")
    )
    # Ties break by key, so a key whose largest value equals theta also trails all k
    # chosen keys when it sorts after the last of them. A null key sorts first.
    vmax, th = F.col("_vmax"), F.col("_theta")
    first = F.coalesce(F.col(key) <= F.col("_kmax"), F.col(key).isNull())
    return join_on(stats, theta, [*by, "_g"], "left").filter(
        th.isNull() | (vmax > th) | ((vmax == th) & first)
    ).select(*by, "_g", key)


def prune_panes_for_top_k(panes: DataFrame, key: str, k: int, span: int, by: Sequence[str] = (),
                          source: str = "_n") -> DataFrame:
    """Cut pane counts down to the keys that can reach the top ``k`` of some window of ``span`` panes.

    Most keys are far too rare to rank, and they are told apart by sums alone, before
    any running count. Time is cut into blocks of five parts, a block at least as long
    as a window. A window that begins in a part holds the next parts whole and touches
    at most five parts after its own, which bounds a key's count from below and above
    for all windows that begin in the block. Keys are then dropped as in
    ``prune_steps_for_top_k``. The others keep all panes that these windows reach, so
    every ranked count stays exact.
    """
    by = list(by)
    parts = 5
    width = -(-span // parts)
    block = F.floor(F.col("pane") / (width * parts))
    # A pane counts for windows that begin in its own block and in the one before.
    part = F.floor(F.col("pane") / width) - F.col("_g") * parts
    # A group has few panes, so sums before the shuffle would take memory and save no
    # rows. The number of partitions is given for the reason named in sliding_steps.
    partitions = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = (
        panes.select(*by, key, "pane", source, F.explode(F.array(block - 1, block)).alias("_g"))
        .repartition(partitions, *by, "_g", key)
        .groupBy(*by, "_g", key)
        .agg(*[F.sum(F.when(part == i, F.col(source)).otherwise(0)).alias(f"_s{i}") for i in range(2 * parts)])
    )

    def total(first: int, end: int) -> Column:
        return sum((F.col(f"_s{i}") for i in range(first, end)), F.lit(0))

    most = F.greatest(*[total(i, i + parts + 1) for i in range(parts)])
    least = F.least(*[total(i + 1, i + span // width) for i in range(parts)])
    # The minimum names the maximum too, so that both uses of the sums read the same
    # columns and share one shuffle.
    stats = sums.select(*by, "_g", key, most.alias("_vmax"), F.least(least, most).alias("_vmin"))
    keep = _keys_that_can_rank(stats, key, k, by)
    reached = keep.select(*by, key, F.explode(F.array(F.col("_g"), F.col("_g") + 1)).alias("_g"))
    return join_on(panes.withColumn("_g", block), reached, by + ["_g", key], "left_semi").drop("_g")


def prune_steps_for_top_k(steps: DataFrame, key: str, k: int, by: Sequence[str] = (), n: str = "n",
                          chunk_ticks: int = 60) -> DataFrame:
    """Cut count steps down to the keys that can reach the top ``k`` of some tick.

    Ticks are grouped in chunks of ``chunk_ticks``. Within a chunk, a key's count is
    at most its largest step value and, if its steps cover the whole chunk, at
    least its smallest. Let ``theta`` be the ``k``-th largest such guaranteed
    minimum: a key whose largest value is below ``theta`` trails ``k`` other keys at
    every tick of the chunk, so it cannot be ranked ``<= k`` there. Dropping it is
    exact, and the expansion to ticks then handles a handful of keys per chunk.
    Because ties break by key, a key whose largest value equals ``theta`` is
    dropped too when it sorts after the last of the ``k`` keys that set ``theta``.

    Returns steps clipped to chunks: ``by..., _a, _b, key, n``.
    """
    by = list(by)
    g = F.col("_g")
    pieces = (
        steps.withColumn("_g", F.explode(F.sequence(F.floor(F.col("_a") / chunk_ticks), F.floor(F.col("_b") / chunk_ticks))))
        .withColumn("_a", F.greatest(F.col("_a"), g * chunk_ticks))
        .withColumn("_b", F.least(F.col("_b"), g * chunk_ticks + chunk_ticks - 1))
    )
    stats = pieces.groupBy(*by, "_g", key).agg(
        F.max(n).alias("_vmax"), F.min(n).alias("_vmin"), F.sum(F.col("_b") - F.col("_a") + 1).alias("_cov")
    )
    stats = stats.withColumn("_vmin", F.when(F.col("_cov") == chunk_ticks, F.col("_vmin")).otherwise(F.lit(0)))
    keep = _keys_that_can_rank(stats, key, k, by)
    return join_on(pieces, keep, by + ["_g", key], "left_semi").select(*by, "_a", "_b", key, n)


def top_k_from_panes(panes: DataFrame, key: str, k: int | None = 10, window: int = 300, slide: int = 1,
                     by: Sequence[str] = (), n: str = "n", source: str = "_n") -> DataFrame:
    """Top ``k`` keys per tick from pane counts (``by..., key, pane, <source>``)."""
    by = list(by)
    if k is not None:
        panes = prune_panes_for_top_k(panes, key, k, window // slide, by, source)
    steps = sliding_steps(panes, by + [key], [Measure(n, source)], window, slide)
    if k is not None:
        steps = prune_steps_for_top_k(steps, key, k, by, n)
    return top_k(expand_steps(steps, by, [key, n], slide), key, k, by, n)


def sliding_top_k(
    events: DataFrame,
    key: str,
    k: int | None = 10,
    ts: str = "received_at",
    window: int = 300,
    slide: int = 1,
    by: Sequence[str] = (),
    n: str = "n",
) -> DataFrame:
    """Top ``k`` keys per sliding window: ``by..., window_end, rank, key, n``."""
    by = list(by)
    return top_k_from_panes(_count_panes(events, by + [key], ts, slide), key, k, window, slide, by, n)


def batch_counts(df: DataFrame, ts: str = "received_at", interval: int = 1, name: str = "n") -> DataFrame:
    """Rows of each non-empty tumbling batch: ``batch_end, n``."""
    b = bucket_index(ts, interval)
    return df.groupBy(b.alias("_b")).agg(F.count(F.lit(1)).alias(name)).select(
        tick_ts(F.col("_b") + 1, interval).alias("batch_end"), name
    )


def running_totals(
    df: DataFrame,
    ts: str = "received_at",
    interval: int = 1,
    max_of: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows seen since the start, after each non-empty batch: ``batch_end, total``.

    With ``max_of``, also the running maximum of that column as ``max_<column>``.
    Batches are aggregated first; the running scan then works on one row per batch.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    if max_of:
        aggs.append(F.max(max_of).alias("_m"))
    batches = df.groupBy(*by, (bucket_index(ts, interval) + 1).alias("_end")).agg(*aggs)
    spec = {"total": ("_n", "sum")}
    if max_of:
        spec[f"max_{max_of}"] = ("_m", "max")
    run = running_aggregate(batches, "_end", spec, by, chunk_width=max(1, 3600 // interval))
    cols = [*by, tick_ts("_end", interval).alias("batch_end"), "total"]
    if max_of:
        cols.append(f"max_{max_of}")
    return run.select(*cols)


def with_batch_time(df: DataFrame, interval: int = 1, ts: str = "received_at", name: str = "batch_end") -> DataFrame:
    """Add the end of the epoch-aligned ``interval``-second batch each row belongs to."""
    return df.withColumn(name, tick_ts(bucket_index(ts, interval) + 1, interval))


def take_until_quota(df: DataFrame, quota: int = 1000, interval: int = 1, ts: str = "received_at") -> DataFrame:
    """Rows of whole batches, in time order, while the total before each batch is at most ``quota``.

    The batch that takes the total above the quota is kept; later ones are not.
    Batches are counted first, the running total runs over one row per batch, and
    the kept batches select their rows with a semi join.
    """
    b = bucket_index(ts, interval)
    batches = df.groupBy(b.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    run = running_aggregate(batches, "_b", {"_total": ("_n", "sum")}, chunk_width=max(1, 3600 // interval))
    kept = run.filter(F.col("_total") - F.col("_n") <= quota).select("_b")
    return df.withColumn("_b", b).join(kept, "_b", "left_semi").drop("_b")
