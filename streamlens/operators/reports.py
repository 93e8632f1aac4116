"""Hourly reports and approximate summaries of access lines and posts.

Groups here are (site or host, hour), whose number follows the time span rather
than the data volume. Every aggregate is a partial-plus-final hash aggregate or
a mergeable sketch, so no raw row crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamlens.functions import logformat as lf
from streamlens.functions.ticks import hour_start


def hourly_status_summary(parsed: DataFrame, by: Sequence[str] = ("site",), ts: str = "received_at") -> DataFrame:
    """Per group and UTC hour: valid and unparseable lines, and success/failure/other among valid ones."""
    cls = lf.status_class("status")
    valid = F.col("is_valid")
    return parsed.groupBy(*by, hour_start(ts).alias("hour_start")).agg(
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("invalid_lines"),
        F.count_if(valid & (cls == "Success")).alias("success"),
        F.count_if(valid & (cls == "Failure")).alias("failure"),
        F.count_if(valid & (cls == "Other")).alias("other"),
    )


def bytes_served_hourly(parsed: DataFrame, by: Sequence[str] = ("site",), ts: str = "received_at") -> DataFrame:
    """Per group and UTC hour: valid requests and the bytes of those with a numeric size."""
    return parsed.filter(F.col("is_valid")).groupBy(*by, hour_start(ts).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes_sent"),
    )


def arrival_lag_report(parsed: DataFrame, late_after: int = 60) -> DataFrame:
    """Per host and UTC hour of the logged time: lines, lines later than ``late_after`` s, worst lag."""
    timed = parsed.filter(F.col("is_valid") & F.col("log_time").isNotNull())
    lag_us = F.unix_micros("received_at") - F.unix_micros("log_time")
    return timed.groupBy("host", hour_start("log_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag_us > late_after * 1_000_000).alias("late_lines"),
        (F.max(lag_us) / F.lit(1_000_000.0)).alias("max_lag_seconds"),
    )


def approx_distinct_hourly(parsed: DataFrame, column: str = "ip", by: Sequence[str] = ("site",),
                           ts: str = "received_at", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group and UTC hour (valid lines)."""
    return parsed.filter(F.col("is_valid")).groupBy(*by, hour_start(ts).alias("hour_start")).agg(
        F.approx_count_distinct(column, rsd).cast("long").alias("approx_clients")
    )


def approx_quantiles(df: DataFrame, value: str, quantiles: Sequence[float], names: Sequence[str],
                     by: Sequence[str], count_name: str, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles (rank error about 1/accuracy) per group."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return out.select(*by, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(column: str, counters: int):
    """Per-partition Misra-Gries summary over Arrow batches, at most ``counters`` entries kept."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts()
            summary = summary.add(counts, fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"item": summary.index.astype(object), "weight": summary.values.astype("int64")})

    return summarize


def heavy_hitters(df: DataFrame, column: str, share: float = 0.001, max_error: float = 0.0005) -> DataFrame:
    """Items whose frequency share is at least ``share``, with counts off by less than ``max_error * N``.

    Each partition keeps a Misra-Gries summary with ``k`` counters, which
    undercounts any item by at most ``N_p / (k + 1)``; summaries merge by adding
    counters, so the merged undercount is at most ``N / (k + 1)``. With
    ``k + 1 >= 2 / max_error`` the error stays below ``max_error * N / 2``, and
    reporting estimates of at least ``(share - max_error / 2) * N`` keeps every
    item of share ``share`` and no item below ``share - max_error``.

    Output: ``item, approx_n``.
    """
    counters = int(2 / max_error)
    schema = StructType([StructField("item", StringType()), StructField("weight", LongType())])
    items = df.select(F.col(column).alias(column)).filter(F.col(column).isNotNull())
    partial = items.mapInPandas(_misra_gries(column, counters), schema)
    merged = partial.groupBy("item").agg(F.sum("weight").alias("approx_n"))
    # The total is a single row, so it is broadcast and joined on a constant key.
    total = items.agg(F.count(F.lit(1)).alias("_N")).withColumn("_g", F.lit(0))
    threshold = (F.lit(share) - F.lit(max_error / 2)) * F.col("_N")
    joined = merged.withColumn("_g", F.lit(0)).join(F.broadcast(total), "_g")
    return joined.filter(F.col("approx_n") >= threshold).select("item", "approx_n")
