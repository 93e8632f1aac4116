"""A streaming job that answers any SQL query over the live sessions at every ten-second tick.

The job keeps one row per client whose session may still go on, and the requests of the
batch of ten seconds that is not over yet. From these and new requests it derives how each
client's session changes; a state holds until the client's next request or until the session
ends, so quiet ticks cost nothing to keep. The query then runs once for all new ticks, as a
lateral subquery of each.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.ticks import tick_ts
from streamlens.operators import logs as log_ops
from streamlens.operators.sessions import TALLIES, US, session_clicks
from streamlens.session import job_folder
from streamlens.sources.tables import read_log_lines, table_path
from streamlens.streaming.runner import JobFolders, list_names, path_exists, remove, run_until_caught_up, start

TALLY_TYPES = ", ".join(f"{t} long" for t in TALLIES)
CLICKS = f"key string, us long, seq long, url string, {TALLY_TYPES}"
SESSIONS = f"key string, first_us long, last_us long, n long, urls array<string>, {TALLY_TYPES}"
#: Sessions that met server errors.
FAILED_SESSIONS = "SELECT ip, session_length, statuses.error AS errors, clickstream[0] AS first_url FROM sessionData WHERE statuses.error > 0"


def session_states(clicks: DataFrame, carried: DataFrame, since: int, until: int, gap: int = 1800, interval: int = 10, max_clicks: int = 10) -> DataFrame:
    """How the sessions of ``carried`` and new requests look over time: the columns of ``SESSIONS`` with ``low`` and ``high``.

    A row holds at the ticks ``low .. high`` (of ``since + 1 .. until``, in units of ``interval`` seconds). ``latest`` marks the
    last state of a client, which holds one row per client and batch at most, however many requests came.
    """
    span = interval * US
    rows = clicks.withColumn("b", F.greatest(F.floor(F.col("us") / span), F.lit(since)))
    first = F.row_number().over(Window.partitionBy("key", "b").orderBy("us", "seq"))
    urls = rows.withColumn("place", first).where(F.col("place") <= max_clicks).groupBy("key", "b").agg(F.array_sort(F.collect_list(F.struct("place", "url")))["url"].alias("urls"))
    batches = rows.groupBy("key", "b").agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count("*").alias("n"), *[F.sum(t).alias(t) for t in TALLIES])
    rows = batches.join(urls, ["key", "b"]).unionByName(carried.withColumn("b", F.lit(since - 1).cast("long")))

    order = Window.partitionBy("key").orderBy("b")
    idle = F.col("first_us") - F.max("last_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({"new": F.coalesce(idle > gap * US, F.lit(True)).cast("int"), "next": F.lead("b").over(order)})
    rows = rows.withColumn("session", F.sum("new").over(order))
    upto = Window.partitionBy("key", "session").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    # Only the first requests' urls are gathered, so that no array grows with a session.
    rows = rows.withColumn("early", F.when(F.sum("n").over(upto) - F.col("n") < max_clicks, F.col("urls")))
    states = rows.select(
        "key", "b", "next", F.min("first_us").over(upto).alias("first_us"), F.max("last_us").over(upto).alias("last_us"), F.sum("n").over(upto).alias("n"),
        F.slice(F.flatten(F.collect_list("early").over(upto)), 1, max_clicks).alias("urls"), *[F.sum(t).over(upto).alias(t) for t in TALLIES],
    )
    last = F.least(F.coalesce("next", F.lit(until)), F.floor((F.col("last_us") + gap * US) / span), F.lit(until))
    return states.withColumns({"low": F.greatest(F.col("b") + 1, F.lit(since + 1)), "high": last, "latest": F.col("next").isNull()}).drop("b", "next")


def _at_ticks(states: DataFrame, since: int, until: int, interval: int, view: str) -> tuple[str, str]:
    """Names of a view of the ticks and of the subquery ``view`` with the sessions live at tick ``t.id``."""
    name = f"_states_{uuid.uuid4().hex}"
    live = states.where("low <= high").select(
        F.explode(F.sequence("low", "high")).alias("tick"), F.col("key").alias("ip"), F.col("n").alias("session_length"),
        F.col("urls").alias("clickstream"), F.struct(*TALLIES).alias("statuses"),
    )
    live.createOrReplaceTempView(name)
    states.sparkSession.range(since + 1, until + 1).createOrReplaceTempView(f"{name}_ticks")
    return f"{name}_ticks", f"WITH {view} AS (SELECT ip, session_length, clickstream, statuses FROM {name} AS s WHERE s.tick = t.id)"


def publish_each_tick(states: DataFrame, sql: str, since: int, until: int, path: str, interval: int = 10, view: str = "sessionData") -> None:
    """Write the rows of ``sql`` over the sessions live at each tick, with ``batch_end``; the query sees one tick at a time as ``view``.

    One job answers all ticks. The few queries that Spark can't run as a lateral subquery, such as those that name the
    view again inside an expression, run tick by tick.
    """
    spark = states.sparkSession
    ticks, now = _at_ticks(states, since, until, interval, view)
    select = f"SELECT timestamp_seconds(t.id * {interval}) AS batch_end, q.* FROM {ticks} AS t, LATERAL ({now} SELECT * FROM ({sql.strip().rstrip(';')})) AS q"
    try:
        spark.sql(select).write.mode("overwrite").parquet(path)
    except (PySparkException, Py4JJavaError):
        for tick in range(since + 1, until + 1):
            states.where(F.lit(tick).between(F.col("low"), F.col("high"))).select(
                F.col("key").alias("ip"), F.col("n").alias("session_length"), F.col("urls").alias("clickstream"), F.struct(*TALLIES).alias("statuses")
            ).createOrReplaceTempView(view)
            rows = spark.sql(sql)
            rows.select(tick_ts(F.lit(tick), interval).alias("batch_end"), "*").write.mode("overwrite" if tick == since + 1 else "append").parquet(path)


class SessionQueryJob:
    """``foreachBatch`` handler that publishes the rows of ``sql`` for every tick once, when the tick is over.

    A tick is over when a request from after it (and ``lateness``) has arrived, or at ``flush``. Requests that come later
    than that count from the next tick on. What a batch writes depends on the batches before it only, so running
    it again after a failure writes the same files.
    """

    def __init__(self, spark: SparkSession, folders: JobFolders, sql: str = "SELECT * FROM sessionData", gap: int = 1800, interval: int = 10,
                 max_clicks: int = 10, lateness: int = 0):
        self.spark, self.sql, self.gap, self.interval, self.max_clicks, self.lateness = spark, sql, gap, interval, max_clicks, lateness
        self.state, self.published = folders.table("state"), folders.table("published")
        self.made: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        clicks = session_clicks(log_ops.click_events(log_ops.parse_access_log(batch))).where("ts is not null")
        clicks = clicks.select("key", F.unix_micros("ts").alias("us"), "seq", "url", *TALLIES)
        # Even versions are batches; an odd one is a flush after the batch before it.
        known = (v for v in (2 * batch_id - 1, 2 * batch_id - 2) if v >= 0 and path_exists(self.spark, f"{self.state}/{v}/progress/_SUCCESS"))
        self._advance(clicks, next(known, None), 2 * batch_id)

    def flush(self) -> None:
        """Publish the ticks up to the end of the batch that holds the latest request."""
        versions = [int(name) for name in list_names(self.spark, self.state)]
        if versions and max(versions) % 2 == 0:
            self._advance(self.spark.createDataFrame([], CLICKS), max(versions), max(versions) + 1)

    def _advance(self, clicks: DataFrame, before: int | None, version: int) -> None:
        spark, span = clicks.sparkSession, self.interval * US
        stored = lambda part, schema: spark.createDataFrame([], schema) if before is None else spark.read.schema(schema).parquet(f"{self.state}/{before}/{part}")
        since = None if before is None else stored("progress", "until long").first()[0]
        clicks = clicks.unionByName(stored("waiting", CLICKS)).persist()
        first, latest = clicks.agg(F.min("us"), F.max("us")).first()
        if latest is not None:
            since = first // span if since is None else since
            until = latest // span + 1 if version % 2 else (latest - self.lateness * US) // span
            until = max(since, until)
            over = F.col("us") < until * span
            states = session_states(clicks.where(over), stored("sessions", SESSIONS), since, until, self.gap, self.interval, self.max_clicks).persist()
            if until > since:
                publish_each_tick(states, self.sql, since, until, f"{self.published}/version={version}", self.interval)
            going_on = F.col("latest") & (F.col("last_us") + self.gap * US >= until * span)
            self._store(states.where(going_on).drop("low", "high", "latest"), version, "sessions")
            self._store(clicks.where(~over), version, "waiting")
            states.unpersist()
            since = until
        else:
            self._store(stored("sessions", SESSIONS), version, "sessions")
            self._store(clicks, version, "waiting")
        clicks.unpersist()
        self._store(spark.createDataFrame([(since,)], "until long").coalesce(1), version, "progress")
        # The state before the last one can't be needed again; what an earlier run left stays.
        self.made.append(f"{self.state}/{version}")
        while len(self.made) > 2:
            remove(self.spark, self.made.pop(0))

    def _store(self, rows: DataFrame, version: int, part: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.state}/{version}/{part}")

    def result(self) -> DataFrame:
        """All rows published so far."""
        return self.spark.read.parquet(self.published).drop("version")


def start_session_query(spark: SparkSession, source: str, folders: JobFolders, sql: str = "SELECT * FROM sessionData", gap: int = 1800,
                        interval: int = 10, max_clicks: int = 10, lateness: int = 0, trigger: dict | None = None):
    """Publish the rows of any SQL query on view ``sessionData`` after each batch of ``interval`` seconds."""
    job = SessionQueryJob(spark, folders, sql, gap, interval, max_clicks, lateness)
    stream = read_log_lines(spark, source, streaming=True)
    return start(stream.writeStream.foreachBatch(job).option("checkpointLocation", folders.checkpoint), trigger), job


def live_session_query_job(spark: SparkSession, data_dir: str, sql: str = FAILED_SESSIONS) -> DataFrame:
    """Replay access lines and return what the query published: by default, the live sessions that met server errors."""
    folders = JobFolders(job_folder(spark, "session-query"))
    query, job = start_session_query(spark, table_path(data_dir, "log_lines"), folders, sql)
    run_until_caught_up(query)
    job.flush()
    return job.result()
