"""Error-rate and traffic monitors over access lines.

The series here are dense: one row per tick from a group's first pane end to its
last, zeros included. Their size follows the time span, not the data volume; the
raw rows are reduced to one row per pane before anything else happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions import logformat as lf
from streamlens.functions.ticks import bucket_index, epoch_seconds
from streamlens.operators.frames import join_on, running_aggregate
from streamlens.operators.windows import Measure, expand_steps, sliding_steps, sliding_sums


def status_panes(parsed: DataFrame, by: Sequence[str] = (), ts: str = "received_at", slide: int = 1,
                 valid_only: bool = False) -> DataFrame:
    """Per pane: ``success`` (valid, 2xx), ``failure`` (valid, 5xx) and ``rows`` (all lines)."""
    cls = lf.status_class("status", "is_valid")
    rows = parsed.filter(F.col("is_valid")) if valid_only else parsed
    return rows.groupBy(*by, bucket_index(ts, slide).alias("pane")).agg(
        F.count_if(cls == "Success").alias("_s"),
        F.count_if(cls == "Failure").alias("_f"),
        F.count(F.lit(1)).alias("_rows"),
    )


def status_totals(parsed: DataFrame, window: int = 300, slide: int = 1, by: Sequence[str] = (),
                  ts: str = "received_at", with_previous: bool = False, with_rows: bool = True) -> DataFrame:
    """Dense ``by..., window_end, success, failure, pane_rows``.

    ``success`` and ``failure`` count over ``[T - window, T)``; ``pane_rows`` counts
    every line, valid or not, in the newest pane ``[T - slide, T)``; without ``with_rows``
    it is left out, which is faster, as it changes from tick to tick. With
    ``with_previous``, ``prev_total`` is ``success + failure`` one tick earlier.
    """
    panes = status_panes(parsed, by, ts, slide)
    measures = [Measure("success", "_s"), Measure("failure", "_f")]
    if with_rows:
        measures.append(Measure("pane_rows", "_rows", width=1))
    if with_previous:
        measures += [Measure("_ps", "_s", lag=1), Measure("_pf", "_f", lag=1)]
    out = sliding_sums(panes, by, measures, window, slide, dense=True)
    if with_previous:
        out = out.withColumn("prev_total", F.col("_ps") + F.col("_pf")).drop("_ps", "_pf")
    return out


def status_counts(parsed: DataFrame, window: int = 300, slide: int = 1, by: Sequence[str] = (),
                  ts: str = "received_at") -> DataFrame:
    """Sparse ``by..., window_end, status_class, n``; classes with no rows are omitted."""
    from streamlens.operators.windows import sliding_counts

    classed = parsed.withColumn("status_class", lf.status_class("status", "is_valid"))
    return sliding_counts(classed, "status_class", ts, window, slide, by)


def error_health(totals: DataFrame, min_requests: int = 100, threshold: float = 0.5) -> DataFrame:
    """Add ``ratio`` (failure / success, null when no success) and ``health``.

    ``insufficient`` unless ``success + failure > min_requests``; otherwise ``breach``
    when ``failure > threshold * success``, else ``ok``. Both tests are strict.
    """
    s, f = F.col("success"), F.col("failure")
    return totals.withColumn("ratio", F.try_divide(f.cast("double"), s.cast("double"))).withColumn(
        "health",
        F.when(s + f <= min_requests, F.lit("insufficient"))
        .when(f > F.lit(threshold) * s, F.lit("breach"))
        .otherwise(F.lit("ok")),
    )


def alarm_ticks(runs: DataFrame, cooldown: int = 1800, by: Sequence[str] = (), slide: int = 1) -> DataFrame:
    """``by..., _k``: the ticks that raise an alarm, from runs of breaches ``by..., _a, _b`` in epoch seconds.

    A run is in breach at ``_a``, at ``_b`` and every ``slide`` seconds between. The first breach raises an alarm, and
    so does each one more than ``cooldown`` seconds after the last alarm. Runs split into clusters wherever two are
    more than ``cooldown`` apart, as the next breach then always raises an alarm. Inside a cluster the rule jumps from
    alarm to alarm, so that its cost follows the number of runs and alarms and not the time spent in breach.
    """
    by = list(by)
    order = Window.partitionBy(*by).orderBy("_a", "_b")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("_a") - F.max("_b").over(earlier) > cooldown, F.lit(True))
    clusters = runs.withColumn("_new", apart.cast("int")).withColumn(
        "_cluster", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    every = F.lit((cooldown // slide + 1) * slide).cast("long")

    def add_run(alarms: Column, run: Column) -> Column:
        wait = F.coalesce(F.try_element_at(alarms, F.lit(-1)) + cooldown + 1 - run["_a"], F.lit(0))
        first = run["_a"] + F.greatest(F.ceil(wait / slide), F.lit(0)) * slide
        return F.when(first <= run["_b"], F.concat(alarms, F.sequence(first, F.greatest(first, run["_b"]), every))).otherwise(alarms)

    ordered = F.array_sort(F.collect_list(F.struct(F.col("_a").cast("long").alias("_a"), F.col("_b").cast("long").alias("_b"))))
    alarms = F.aggregate(ordered, F.array().cast("array<bigint>"), add_run)
    return clusters.groupBy(*by, "_cluster").agg(alarms.alias("_alarms")).select(*by, F.explode("_alarms").alias("_k"))


def throttle_alarms(health: DataFrame, cooldown: int = 1800, by: Sequence[str] = (), tick: str = "window_end",
                    prior_alarms: DataFrame | None = None, slide: int = 1) -> DataFrame:
    """Add ``action``: ``alarm`` or ``suppressed`` on breaches, null elsewhere, by the rule of ``alarm_ticks``.

    ``health`` has one row per tick, ``slide`` seconds apart. Breaches are joined to runs inside each hour first.
    ``prior_alarms`` (``by..., _k`` in epoch seconds) are alarms raised before the
    first tick of ``health``, so that a series can be continued piece by piece.
    """
    by = list(by)
    keyed = health.withColumn("_k", epoch_seconds(tick))
    breaches = keyed.where("health = 'breach'").select(*by, "_k", F.floor(F.col("_k") / 3600).alias("_hour"))
    number = F.row_number().over(Window.partitionBy(*by, "_hour").orderBy("_k"))
    runs = breaches.withColumn("_run", F.col("_k") - number * slide).groupBy(*by, "_hour", "_run").agg(F.min("_k").alias("_a"), F.max("_k").alias("_b"))
    runs = runs.select(*by, "_a", "_b")
    if prior_alarms is not None:
        runs = runs.unionByName(prior_alarms.select(*by, F.col("_k").alias("_a"), F.col("_k").alias("_b")))
    return _with_action(keyed, alarm_ticks(runs, cooldown, by, slide), by)


def _with_action(keyed: DataFrame, alarms: DataFrame, by: list[str]) -> DataFrame:
    out = join_on(keyed, alarms.withColumn("_alarm", F.lit(True)), by + ["_k"], "left")
    action = F.when(F.col("health") == "breach", F.when(F.col("_alarm"), F.lit("alarm")).otherwise(F.lit("suppressed")))
    return out.withColumn("action", action).drop("_k", "_alarm")


def error_alarms(parsed: DataFrame, window: int = 300, slide: int = 1, by: Sequence[str] = (), ts: str = "received_at",
                 min_requests: int = 100, threshold: float = 0.5, cooldown: int = 1800) -> DataFrame:
    """Dense ``by..., window_end, success, failure, ratio, health, action``: totals, health and throttled alarms in one.

    Totals stay the same for runs of ticks, so alarms are found on those runs, before the series gets a row for each tick.
    """
    by = list(by)
    steps = sliding_steps(status_panes(parsed, by, ts, slide), by, [Measure("success", "_s"), Measure("failure", "_f")], window, slide, dense=True)
    steps = error_health(steps, min_requests, threshold)
    runs = steps.where("health = 'breach'").select(*by, (F.col("_a") * slide).alias("_a"), (F.col("_b") * slide).alias("_b"))
    series = expand_steps(steps, by, ["success", "failure", "ratio", "health"], slide)
    return _with_action(series.withColumn("_k", epoch_seconds("window_end")), alarm_ticks(runs, cooldown, by, slide), by)


def detect_stalls(totals: DataFrame, after: int = 30, by: Sequence[str] = (), tick: str = "window_end",
                  slide: int = 1, prior_change: int | None = None) -> DataFrame:
    """Add ``idle_seconds`` and ``stalled`` from a dense series with ``prev_total``.

    ``idle_seconds`` is the time since the latest tick whose ``success + failure``
    differs from the tick before (the total before the first tick is 0); when it
    never changed, it counts from one slide before the first tick. ``stalled`` is
    ``idle_seconds > after``. ``prior_change`` continues a series: the latest
    change tick (epoch seconds) before the first tick of ``totals``.
    """
    k = epoch_seconds(tick)
    total = F.col("success") + F.col("failure")
    d = totals.withColumn("_k", k).withColumn("_chg", F.when(total != F.col("prev_total"), F.col("_k")))
    run = running_aggregate(d, "_k", {"_last": ("_chg", "max"), "_first": ("_k", "min")}, by)
    last = F.col("_last") if prior_change is None else F.greatest(F.col("_last"), F.lit(prior_change))
    idle = F.col("_k") - F.coalesce(last, F.col("_first") - slide)
    return run.withColumn("idle_seconds", idle.cast("long")).withColumn(
        "stalled", F.col("idle_seconds") > after
    ).drop("_k", "_chg", "_last", "_first")


def silence_flags(lines: DataFrame, after: int = 30, slide: int = 1, by: Sequence[str] = (),
                  ts: str = "received_at") -> DataFrame:
    """Dense ``by..., window_end, idle_seconds, stalled`` over panes of any line.

    ``idle_seconds`` is the tick minus the end of the latest non-empty pane ending at
    or before it (0 when the newest pane holds a line).
    """
    panes = lines.groupBy(*by, bucket_index(ts, slide).alias("pane")).agg(F.count(F.lit(1)).alias("_rows"))
    series = sliding_sums(panes, by, [Measure("_rows", "_rows", width=1)], slide, slide, dense=True)
    d = series.withColumn("_k", epoch_seconds("window_end")).withColumn(
        "_busy", F.when(F.col("_rows") > 0, F.col("_k"))
    )
    run = running_aggregate(d, "_k", {"_last": ("_busy", "max")}, by)
    idle = ((F.col("_k") - F.col("_last"))).cast("long")
    return run.select(*by, "window_end", idle.alias("idle_seconds"), (idle > after).alias("stalled"))


def silence_by_group(lines: DataFrame, by: Sequence[str], after: int = 30, ts: str = "received_at") -> DataFrame:
    """``by..., window_end, idle_seconds, stalled, collector_stalled`` for each second from a group's first line to the last line of any.

    ``idle_seconds`` counts from the group's latest second with a line, so a group that never returns stays in the
    series. ``collector_stalled`` is the same test over all lines. Lines are first reduced to the seconds that hold any.
    """
    by = list(by)
    busy = lines.where(F.col(ts).isNotNull()).select(*by, (epoch_seconds(ts) + 1).alias("_k")).distinct()
    end = busy.agg(F.max("_k").alias("_end"))

    def series(seconds: DataFrame, keys: list[str]) -> DataFrame:
        until = F.coalesce(F.lead("_k").over(Window.partitionBy(*keys).orderBy("_k")) - 1, F.col("_end"))
        runs = seconds.join(F.broadcast(end)).select(*keys, "_k", until.alias("_until"))
        return runs.select(*keys, F.explode(F.sequence("_k", "_until")).alias("_t"), "_k").select(*keys, "_t", (F.col("_t") - F.col("_k")).alias("idle_seconds"))

    collector = series(busy.select("_k").distinct(), []).select("_t", (F.col("idle_seconds") > after).alias("collector_stalled"))
    return series(busy, by).join(collector, "_t").select(
        *by, F.timestamp_seconds("_t").alias("window_end"), "idle_seconds", (F.col("idle_seconds") > after).alias("stalled"), "collector_stalled"
    )
