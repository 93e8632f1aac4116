"""Queries over access lines: parsing, projections and per-line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import logs as ops
from streamlens.plans.common import log_lines, parsed_logs


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line as typed columns; lines that do not match are flagged with null fields."""
    return ops.parse_access_log(log_lines(spark, data_dir), single_pass=True).select(
        "line_id", "received_at", "is_valid", "ip", "ident", "user", "log_time",
        "request", "status", "bytes", "referrer", "agent",
    )


def request_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method, path and protocol of each valid line's request."""
    return ops.request_parts(parsed_logs(spark, data_dir)).select(
        "line_id", "received_at", "method", "path", "protocol"
    )


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested URL of each valid line."""
    return ops.request_urls(parsed_logs(spark, data_dir)).select("line_id", "received_at", "url")


def status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTTP status and its class (Success, Failure, Other) for every line."""
    return ops.status_classes(parsed_logs(spark, data_dir)).select("line_id", "received_at", "status", "status_class")


def referrer_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrer of every valid line that has one."""
    return ops.referrer_hits(parsed_logs(spark, data_dir)).select("line_id", "received_at", "referrer")


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line keyed by client address, with URL and status class, for sessionization."""
    return ops.click_events(parsed_logs(spark, data_dir)).select(
        "line_id", "received_at", "ip", "url", "status_class"
    )


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (url, status, agent) record per line."""
    return ops.request_records(parsed_logs(spark, data_dir)).select("line_id", "received_at", "url", "status", "agent")


def log_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access line once, at its first arrival."""
    return ops.first_arrivals(log_lines(spark, data_dir)).select("line_id", "host", "site", "received_at", "value")


def invalid_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write parsed valid lines to a main table and invalid lines unchanged to a quarantine table.

    Returns the quarantine table read back. ``out_dir`` defaults to a new folder
    under the session's checkpoint folder.
    """
    from streamlens.session import job_folder
    from streamlens.sources.sinks import write_split

    out = out_dir or job_folder(spark, "quarantine")
    main_path, quarantine_path = write_split(log_lines(spark, data_dir), out)
    return spark.read.parquet(quarantine_path).select("line_id", "host", "site", "received_at", "value")
