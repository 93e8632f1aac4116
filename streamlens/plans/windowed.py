"""Sliding five-minute window queries over access lines, ticking each second."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import logformat as lf
from streamlens.operators import logs as ops
from streamlens.operators import monitor
from streamlens.operators.incidents import incident_report
from streamlens.operators.windows import sliding_counts, sliding_top_k
from streamlens.plans.common import parsed_logs

WINDOW, SLIDE, K = 300, 1, 10


def referrer_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each referrer in every sliding five-minute window, without a top-k cut."""
    hits = ops.referrer_hits(parsed_logs(spark, data_dir))
    return sliding_counts(hits, "referrer", window=WINDOW, slide=SLIDE)


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent referrers per sliding five-minute window."""
    hits = ops.referrer_hits(parsed_logs(spark, data_dir))
    return sliding_top_k(hits, "referrer", K, window=WINDOW, slide=SLIDE)


def _top_request_part(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    parts = ops.request_parts(parsed_logs(spark, data_dir))
    return sliding_top_k(parts, part, K, window=WINDOW, slide=SLIDE)


def top_request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested paths per sliding five-minute window."""
    return _top_request_part(spark, data_dir, "path")


def top_request_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent request methods per sliding five-minute window."""
    return _top_request_part(spark, data_dir, "method")


def top_request_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent request protocols per sliding five-minute window."""
    return _top_request_part(spark, data_dir, "protocol")


def top_failing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten URLs with the most 5xx responses per sliding five-minute window."""
    urls = ops.request_urls(parsed_logs(spark, data_dir)).filter(F.col("status").between(500, 599))
    return sliding_top_k(urls, "url", K, window=WINDOW, slide=SLIDE)


def top_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest client addresses per sliding five-minute window."""
    valid = ops.valid_lines(parsed_logs(spark, data_dir))
    return sliding_top_k(valid, "ip", K, window=WINDOW, slide=SLIDE)


def top_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent user agents per sliding five-minute window."""
    valid = ops.valid_lines(parsed_logs(spark, data_dir))
    return sliding_top_k(valid, "agent", K, window=WINDOW, slide=SLIDE)


def site_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested URLs of each site per sliding five-minute window."""
    urls = ops.request_urls(parsed_logs(spark, data_dir))
    return sliding_top_k(urls, "url", K, window=WINDOW, slide=SLIDE, by=["site"]).select(
        "site", "window_end", "rank", "url", "n"
    )


def status_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each status class in every sliding five-minute window."""
    return monitor.status_counts(parsed_logs(spark, data_dir), WINDOW, SLIDE)


def status_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-second success and failure totals over five minutes, with the newest second's rows."""
    return monitor.status_totals(parsed_logs(spark, data_dir), WINDOW, SLIDE)


def event_time_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense success and failure totals over five-minute windows of the logged time."""
    timed = parsed_logs(spark, data_dir).filter(F.col("is_valid") & F.col("log_time").isNotNull())
    return monitor.status_totals(timed, WINDOW, SLIDE, ts="log_time", with_rows=False).select("window_end", "success", "failure")


def silence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the last second that received any line, flagged above 30 seconds."""
    from streamlens.plans.common import log_lines

    return monitor.silence_flags(log_lines(spark, data_dir), after=30, slide=SLIDE)


def site_error_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site five-minute totals, health and alarms throttled to one per 30 minutes."""
    alarms = monitor.error_alarms(parsed_logs(spark, data_dir), WINDOW, SLIDE, by=["site"], cooldown=1800)
    return alarms.select("site", "window_end", "success", "failure", "ratio", "health", "action")


def site_stall_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site seconds since the five-minute success-plus-failure total last changed."""
    totals = monitor.status_totals(parsed_logs(spark, data_dir), WINDOW, SLIDE, by=["site"], with_previous=True, with_rows=False)
    stalls = monitor.detect_stalls(totals, after=30, by=["site"])
    return stalls.select(
        "site", "window_end", (F.col("success") + F.col("failure")).alias("total"), "idle_seconds", "stalled"
    )


def error_rate_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the error-rate monitor: totals, health, throttled alarms and stall notices."""
    totals = monitor.status_totals(parsed_logs(spark, data_dir), WINDOW, SLIDE, with_previous=True)
    health = monitor.error_health(totals, min_requests=100, threshold=0.5)
    alarms = monitor.throttle_alarms(health, cooldown=1800)
    stalls = monitor.detect_stalls(alarms, after=30)
    return stalls.select(
        "window_end", "success", "failure", "pane_rows", "ratio", "health", "action", "idle_seconds", "stalled"
    )


def site_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's incidents: when its error ratio was in breach, how much failed, who was hit and which URL failed most."""
    return incident_report(parsed_logs(spark, data_dir), ["site"], WINDOW)


def site_silence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since each site's last line, and whether the whole collector was silent, to tell a dead site from a dead collector."""
    from streamlens.plans.common import log_lines

    return monitor.silence_by_group(log_lines(spark, data_dir), ["site"], after=30)


def top_referrer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent referring hosts per sliding five-minute window."""
    hits = ops.referrer_hits(parsed_logs(spark, data_dir)).withColumn("domain", lf.url_host("referrer"))
    return sliding_top_k(hits, "domain", K, window=WINDOW, slide=SLIDE)


def status_window_counts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each status class of each site in every sliding five-minute window."""
    return monitor.status_counts(parsed_logs(spark, data_dir), WINDOW, SLIDE, by=["site"])
