"""Session queries over access lines, keyed by client address with a 30-minute gap."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.logformat import request_url
from streamlens.operators import logs as ops
from streamlens.operators import cohorts, sessions
from streamlens.operators.flows import transitions
from streamlens.plans.common import parsed_logs

GAP, MAX_CLICKS = 1800, 10
SNAPSHOT_AS_OF = datetime(2026, 3, 3, 12, 0, 0, tzinfo=timezone.utc)

# A query over the snapshot view that reads its array and struct columns.
DEFAULT_SESSION_SQL = (
    "SELECT ip, session_length, size(clickstream) AS urls_kept, clickstream[0] AS first_url, "
    "statuses.success AS success, statuses.error AS error, statuses.other AS other FROM sessionData"
)


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_clicks(ops.click_events(parsed_logs(spark, data_dir)))


def closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client session with its span, length, first ten URLs and status tallies."""
    return sessions.closed_sessions(clicks(spark, data_dir), GAP, MAX_CLICKS)


def session_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session state of a client after each of its requests."""
    return sessions.session_updates(clicks(spark, data_dir), GAP, MAX_CLICKS)


def session_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """All sessions still live at ``as_of``."""
    snap = sessions.session_snapshot(clicks(spark, data_dir), as_of, GAP, MAX_CLICKS)
    return snap.select("ip", "session_start", "session_length", "clickstream", "statuses")


def session_sql_query(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SESSION_SQL,
                      as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Caller-supplied SQL over the session snapshot, exposed as view ``sessionData``."""
    snap = session_snapshot_as_of(spark, data_dir, as_of).drop("session_start")
    return sessions.query_sessions(snap, sql, "sessionData")


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions have each length."""
    return sessions.session_length_histogram(closed_sessions(spark, data_dir))


def live_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live client sessions at every ten-second tick."""
    return sessions.live_session_counts(clicks(spark, data_dir), GAP, 10, MAX_CLICKS)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often clients went from one URL straight to the next within a session."""
    return transitions(ops.request_urls(parsed_logs(spark, data_dir)), "url", gap=GAP)


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the clients that first visited a site in a given hour were back in each later hour."""
    return cohorts.retention(parsed_logs(spark, data_dir).where("is_valid and log_time is not null"), ["site"])


def checkout_funnel(spark: SparkSession, data_dir: str, site: str = "shop") -> DataFrame:
    """Of a shop's sessions begun in each hour, how many viewed a product, went on to the cart and then to the checkout."""
    requests = parsed_logs(spark, data_dir).select("line_id", "received_at", "site", "is_valid", "ip", "log_time", request_url("request").alias("url"))
    used = ops.first_arrivals(requests).where((F.col("site") == site) & F.col("is_valid") & F.col("log_time").isNotNull())
    url = F.col("url")
    steps = {"viewed": url.startswith("/product/"), "carted": url.startswith("/cart"), "checked_out": url.startswith("/checkout")}
    return cohorts.funnel(used, steps, gap=GAP)
