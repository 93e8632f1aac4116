"""Incidents: stretches of time in which a group's error ratio was in breach, with what happened in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions import logformat as lf
from streamlens.functions.ticks import epoch_seconds
from streamlens.operators.frames import join_on
from streamlens.operators.monitor import error_health, status_panes
from streamlens.operators.windows import Measure, sliding_steps


def breach_incidents(parsed: DataFrame, by: Sequence[str] = (), window: int = 300, quiet: int = 1800, min_requests: int = 100,
                     threshold: float = 0.5, ts: str = "received_at") -> DataFrame:
    """``by..., first_breach, last_breach`` in epoch seconds: breaches at most ``quiet`` seconds apart are one incident.

    Totals stay the same for runs of seconds, so runs in breach are joined, not single seconds.
    """
    measures = [Measure("success", "_s"), Measure("failure", "_f")]
    steps = sliding_steps(status_panes(parsed, by, ts), by, measures, window, dense=True)
    runs = error_health(steps, min_requests, threshold).where("health = 'breach'")
    order = Window.partitionBy(*by).orderBy("_a")
    new = F.coalesce(F.col("_a") - F.lag("_b").over(order) > quiet, F.lit(True)).cast("int")
    runs = runs.withColumn("_new", new).withColumn("_incident", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*by, "_incident").agg(F.min("_a").alias("first_breach"), F.max("_b").alias("last_breach")).drop("_incident")


def incident_report(parsed: DataFrame, by: Sequence[str] = ("site",), window: int = 300, quiet: int = 1800, ts: str = "received_at",
                    **limits) -> DataFrame:
    """``by..., first_breach, last_breach, requests, failures, clients_hit, top_url``, one row per incident.

    The figures cover the group's valid lines from the first window in breach to the last. ``clients_hit`` are the
    addresses that met a failure and ``top_url`` the url with most failures, the first in order of equal ones.

    Lines meet incidents through blocks of time of the width of the window, which both sides name, so that a line is
    compared with the incidents of its own group and block only.
    """
    by = list(by)
    incidents = breach_incidents(parsed, by, window, quiet, ts=ts, **limits)
    blocks = F.explode(F.sequence(F.floor((F.col("first_breach") - window) / window), F.floor((F.col("last_breach") - 1) / window)))
    lines = parsed.where("is_valid").select(*by, epoch_seconds(ts).alias("_second"), "ip", lf.request_url("request").alias("url"), F.col("status").between(500, 599).alias("failed"))
    hits = join_on(lines.withColumn("_block", F.floor(F.col("_second") / window)), incidents.withColumn("_block", blocks), [*by, "_block"])
    hits = hits.where((F.col("_second") >= F.col("first_breach") - window) & (F.col("_second") < F.col("last_breach")))

    incident = [*by, "first_breach"]
    urls = hits.groupBy(*incident, "last_breach", "url").agg(F.count("*").alias("n"), F.count_if("failed").alias("failed"))
    totals = urls.groupBy(*incident, "last_breach").agg(F.sum("n").alias("requests"), F.sum("failed").alias("failures"), F.min_by("url", F.struct(-F.col("failed"), "url")).alias("top_url"))
    clients = hits.where("failed").select(*incident, "ip").distinct().groupBy(*incident).agg(F.count("*").alias("clients_hit"))
    report = join_on(totals, clients, incident, "left")
    return report.select(
        *by, F.timestamp_seconds("first_breach").alias("first_breach"), F.timestamp_seconds("last_breach").alias("last_breach"),
        "requests", "failures", F.coalesce("clients_hit", F.lit(0)).alias("clients_hit"), "top_url",
    )
