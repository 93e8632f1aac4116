"""Clients over time: how many come back, and how far they get."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.ticks import bucket_index, tick_ts
from streamlens.operators.sessions import BLOCK, with_session_start


def retention(visits: DataFrame, by: Sequence[str] = ("site",), client: str = "ip", ts: str = "log_time") -> DataFrame:
    """``by..., cohort_hour, hours_later, clients, cohort_clients``: how many clients of a cohort were back in each later hour.

    A client's cohort at a group is the first UTC hour with a visit there. Repeated visits change nothing, and a null group
    is its own. Visits are reduced to the set of hours of each client before the shuffle, so a busy client costs no more
    than the hours of the whole period.
    """
    by = list(by)
    hours = visits.groupBy(*by, client).agg(F.collect_set(bucket_index(ts, 3600)).alias("hours"))
    active = hours.select(*by, F.array_min("hours").alias("first"), F.explode("hours").alias("hour"))
    counts = active.groupBy(*by, "first", "hour").agg(F.count("*").alias("clients"))
    everyone = F.max(F.when(F.col("hour") == F.col("first"), F.col("clients"))).over(Window.partitionBy(*by, "first"))
    return counts.select(
        *by, tick_ts("first", 3600).alias("cohort_hour"), (F.col("hour") - F.col("first")).cast("int").alias("hours_later"),
        "clients", everyone.alias("cohort_clients"),
    )


def funnel(requests: DataFrame, steps: dict[str, Column], client: str = "ip", ts: str = "log_time", seq: str = "line_id",
           gap: int = 1800) -> DataFrame:
    """``hour_start, sessions`` and a column for each step: the sessions begun in each UTC hour, and how many reached the step.

    ``steps`` maps the name of each step, in order, to the condition of a request that takes it; a request takes the first
    step that fits. A session reaches a step once it has taken all steps up to it in this order, whatever lies between.
    Sessions are a client's requests by ``(ts, seq)`` without a pause of more than ``gap`` seconds.

    Requests are reduced to one row per client and minute, which says how far that minute takes a session from each step
    it may have reached before. Sessions chain these rows, so that no task holds all requests of a busy client.
    """
    taken = F.coalesce(*[F.when(fits, F.lit(number)) for number, fits in enumerate(steps.values(), 1)], F.lit(0))
    rows = requests.select(
        F.col(client).alias("key"), bucket_index(ts, min(BLOCK, gap)).alias("block"), F.unix_micros(ts).alias("us"), F.col(seq).alias("seq"), taken.alias("step")
    )
    ends = rows.groupBy("key", "block").agg(F.min("us").alias("min_us"), F.max("us").alias("max_us"))

    # Of equal steps in a row only the first matters.
    order = Window.partitionBy("key", "block").orderBy("us", "seq")
    taking = rows.where("step > 0").withColumn("before", F.lag("step", 1, 0).over(order)).where("step != before")
    path = F.transform(F.array_sort(F.collect_list(F.struct("us", "seq", "step"))), lambda row: row["step"])

    def after(reached: int) -> Column:
        return F.aggregate("path", F.lit(reached), lambda now, step: F.when(step == now + 1, step).otherwise(now))

    paths = taking.groupBy("key", "block").agg(path.alias("path")).select("key", "block", F.array(*[after(n) for n in range(len(steps) + 1)]).alias("moves"))
    blocks = with_session_start(ends.join(paths, ["key", "block"], "left"), gap)
    moves = F.array_sort(F.collect_list(F.when(F.col("moves").isNotNull(), F.struct("block", "moves"))))
    reached = F.aggregate(moves, F.lit(0), lambda now, block: F.get(block["moves"], now))
    sessions = blocks.groupBy("key", "start_us").agg(reached.alias("reached"))
    hour = tick_ts(bucket_index(F.timestamp_micros("start_us"), 3600), 3600).alias("hour_start")
    return sessions.groupBy(hour).agg(F.count("*").alias("sessions"), *[F.count_if(F.col("reached") >= number).alias(name) for number, name in enumerate(steps, 1)])
