"""Hourly reports and approximate summaries over access lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.ticks import hour_start
from streamlens.operators import reports
from streamlens.plans.common import parsed_logs


def hourly_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and hour: valid and unparseable lines, and success, failure and other statuses."""
    return reports.hourly_status_summary(parsed_logs(spark, data_dir))


def bytes_served_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and response bytes served per site and hour."""
    return reports.bytes_served_hourly(parsed_logs(spark, data_dir))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping delay per host and hour of the logged time."""
    return reports.arrival_lag_report(parsed_logs(spark, data_dir))


def approx_distinct_clients_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct client addresses per site and hour."""
    return reports.approx_distinct_hourly(parsed_logs(spark, data_dir))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response size per site and hour."""
    sized = parsed_logs(spark, data_dir).filter(F.col("is_valid") & F.col("bytes").isNotNull())
    sized = sized.withColumn("hour_start", hour_start("received_at"))
    return reports.approx_quantiles(sized, "bytes", [0.5, 0.95, 0.99], ["p50", "p95", "p99"],
                                    ["site", "hour_start"], "responses")
