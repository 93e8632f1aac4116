"""Streaming deduplication and repair of access lines, and the live silence monitor."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from streamlens.operators.logs import parse_access_log, repair_lines
from streamlens.session import job_folder
from streamlens.sources.tables import LOG_LINES_SCHEMA, read_log_lines, table_path
from streamlens.streaming.panes import read_blocks, write_blocks
from streamlens.streaming.runner import JobFolders, read_parquet_or_empty, run_until_caught_up, start


#: Every distinct arrival, and whether it was kept when it came in.
ARRIVALS_SCHEMA = StructType([*LOG_LINES_SCHEMA.fields, StructField("kept", BooleanType())])
#: Arrivals that late lines have changed from kept to dropped or back.
REVISED_SCHEMA = StructType([StructField("line_id", LongType()), StructField("us", LongType()), StructField("kept", BooleanType())])


class LineDedup:
    """``foreachBatch`` handler that keeps a line unless a copy with its ``line_id`` was kept at most ``horizon`` seconds before.

    What counts is the time of arrival, whatever the order in which files come: a late line can take the place of a
    copy that was kept. All distinct arrivals are stored, in a table partitioned by arrival time, with what was decided;
    decisions that change later stand in a second table. A batch reads the arrivals of its own ids from ``horizon``
    before its first row on. The arrival times of one id are compared in one array.
    """

    def __init__(self, spark: SparkSession, folders: JobFolders, horizon: int = 7200):
        self.spark, self.horizon = spark, horizon
        self.path, self.revised = folders.table("arrivals"), folders.table("revised")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        horizon, us = self.horizon * 1_000_000, F.unix_micros("received_at")
        first = batch.agg(F.min(us)).first()[0]
        if first is None:
            return
        stored = self._decided(batch_id - 1, (first - horizon) // horizon).select("line_id", us.alias("us"), "kept")
        new = batch.where("received_at is not null").select("line_id", us.alias("us"), F.lit(None).cast("boolean").alias("kept"))
        # Of an arrival that is stored already, the decision is taken over (true and false come before null).
        arrived = new.union(stored.join(new.select("line_id").distinct(), "line_id", "left_semi")).groupBy("line_id", "us").agg(F.max("kept").alias("kept"))
        times = arrived.groupBy("line_id").agg(F.array_sort(F.collect_list(F.struct("us", "kept"))).alias("all"), F.min(F.when(F.col("kept").isNull(), F.col("us"))).alias("since"))

        def decide(taken, x):
            keeps = F.when(x["us"] < F.col("since"), x["kept"]).otherwise(F.coalesce(x["us"] - taken["last"] > horizon, F.lit(True)))
            return F.struct(F.when(keeps, x["us"]).otherwise(taken["last"]).alias("last"), F.when(keeps, F.array_append(taken["kept"], x["us"])).otherwise(taken["kept"]).alias("kept"))

        nothing = F.struct(F.lit(None).cast("long").alias("last"), F.array().cast("array<bigint>").alias("kept"))
        chosen = times.where("since is not null").withColumn("taken", F.aggregate("all", nothing, decide)["kept"])
        decided = chosen.select("line_id", "taken", F.explode("all").alias("_x")).select("line_id", "_x.us", F.col("_x.kept").alias("was"), F.array_contains("taken", F.col("_x.us")).alias("kept")).persist()
        fresh = decided.where("was is null").select("line_id", F.col("us").alias("_us"), "kept")
        rows = batch.dropDuplicates(["line_id", "received_at"]).withColumn("_us", us).join(fresh, ["line_id", "_us"])
        write_blocks(rows.select(*ARRIVALS_SCHEMA.fieldNames()), self.path, F.floor(us / horizon), batch_id)
        write_blocks(decided.where("was <> kept").select(*REVISED_SCHEMA.fieldNames()), self.revised, F.floor(F.col("us") / horizon), batch_id)
        decided.unpersist()

    def _decided(self, upto_batch: int | None = None, low: int | None = None) -> DataFrame:
        """All arrivals with the latest decision on each."""
        rows, revised = (read_blocks(self.spark, path, schema, low) for path, schema in ((self.path, ARRIVALS_SCHEMA), (self.revised, REVISED_SCHEMA)))
        if upto_batch is not None:
            rows, revised = (x.where(F.col("version") <= upto_batch) for x in (rows, revised))
        latest = revised.groupBy("line_id", F.timestamp_micros("us").alias("received_at")).agg(F.max_by("kept", "version").alias("_kept"))
        return rows.join(latest, ["line_id", "received_at"], "left").withColumn("kept", F.coalesce("_kept", "kept")).select(*ARRIVALS_SCHEMA.fieldNames())

    def result(self) -> DataFrame:
        return self._decided().where("kept").drop("kept")


def start_log_dedup(spark: SparkSession, source: str, folders: JobFolders, horizon: int = 7200,
                    trigger: dict | None = None):
    """Land kept access lines in a Parquet table, dropping re-sends within ``horizon`` seconds."""
    dedup = LineDedup(spark, folders, horizon)
    stream = read_log_lines(spark, source, streaming=True)
    return start(stream.writeStream.foreachBatch(dedup).option("checkpointLocation", folders.checkpoint), trigger), dedup


def streaming_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through the streaming dedup and read the kept rows back."""
    folders = JobFolders(job_folder(spark, "log-dedup"))
    query, dedup = start_log_dedup(spark, table_path(data_dir, "log_lines"), folders)
    run_until_caught_up(query)
    return dedup.result().select("line_id", "host", "site", "received_at", "value")


NOTICE_SCHEMA = StructType(
    [StructField("kind", StringType()), StructField("noticed_at_ms", LongType()), StructField("lines", LongType()),
     StructField("latest_received_us", LongType()), StructField("silent_seconds", LongType())]
)


def _silence_function(after: int):
    def update(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        now_ms = int(time.time() * 1000)
        if state.hasTimedOut:
            last_ms, latest_us = state.get
            state.remove()
            yield pd.DataFrame([{"kind": "silence", "noticed_at_ms": now_ms, "lines": 0,
                                 "latest_received_us": latest_us, "silent_seconds": (now_ms - last_ms) // 1000}])
            return
        rows = pd.concat(list(frames), ignore_index=True)
        latest = int(rows["latest_us"].max())
        if state.exists:
            latest = max(latest, int(state.get[1]))
        state.update((now_ms, latest))
        state.setTimeoutDuration(after * 1000)
        yield pd.DataFrame([{"kind": "arrival", "noticed_at_ms": now_ms, "lines": int(rows["lines"].sum()),
                             "latest_received_us": latest, "silent_seconds": 0}])

    return update


def _count_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for all lines of a task: their number and latest arrival."""
    lines, latest = 0, None
    for frame in frames:
        if len(frame):
            lines += len(frame)
            latest = max(frame["ts_us"].max(), latest or frame["ts_us"].max())
    if lines:
        yield pd.DataFrame({"lines": [lines], "latest_us": [latest]})


def silence_notices(lines: DataFrame, after: int = 30) -> DataFrame:
    """An ``arrival`` row per micro-batch with lines, and a ``silence`` row once nothing has
    arrived for more than ``after`` seconds of wall-clock time (a processing-time timeout)."""
    counted = lines.where("received_at is not null").select(F.unix_micros("received_at").alias("ts_us")).mapInPandas(_count_lines, "lines long, latest_us long")
    keyed = counted.withColumn("_k", F.lit("all"))
    out = keyed.groupBy("_k").applyInPandasWithState(
        _silence_function(after), NOTICE_SCHEMA,
        StructType([StructField("last_ms", LongType()), StructField("latest_us", LongType())]),
        "append", GroupStateTimeout.ProcessingTimeTimeout,
    )
    return out.select(
        "kind", F.timestamp_millis("noticed_at_ms").alias("noticed_at"), "lines",
        F.timestamp_micros("latest_received_us").alias("latest_received_at"), "silent_seconds",
    )


def stop_when_drained(query) -> None:
    """Stop a processing-time query once it has listed its source and nothing new is there, even if nothing ever was."""
    while query.isActive:
        progress = query.recentProgress
        drained = progress and all(source["startOffset"] == source["endOffset"] for source in progress[-1]["sources"])
        if drained or (not progress and query.status["message"] == "Waiting for data to arrive"):
            break
        time.sleep(0.5)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def start_silence_monitor(spark: SparkSession, source: str, folders: JobFolders, after: int = 30,
                          trigger: dict | None = None):
    """Append arrival and silence notices to a Parquet table; runs on a processing-time trigger."""
    notices = silence_notices(read_log_lines(spark, source, streaming=True), after)
    writer = notices.writeStream.format("parquet").option("checkpointLocation", folders.checkpoint).option(
        "path", folders.table("notices")
    )
    return start(writer, trigger or {"processingTime": "1 second"})


def streaming_silence_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the stored access lines to the silence monitor and return its notices.

    A replay delivers everything at once, so it normally yields arrival rows only;
    silence notices appear when a live source stops sending.
    """
    folders = JobFolders(job_folder(spark, "silence"))
    query = start_silence_monitor(spark, table_path(data_dir, "log_lines"), folders)
    stop_when_drained(query)
    schema = StructType([StructField("kind", StringType()), StructField("noticed_at", TimestampType()),
                         StructField("lines", LongType()), StructField("latest_received_at", TimestampType()),
                         StructField("silent_seconds", LongType())])
    return spark.read.schema(schema).parquet(folders.table("notices"))


#: Repaired lines as both tables hold them; the main table adds the parsed fields.
REPAIRED_SCHEMA = StructType([*LOG_LINES_SCHEMA.fields, StructField("repair", StringType())])


def start_line_repair(spark: SparkSession, source: str, folders: JobFolders, common_format_hosts: Sequence[str] = ("legacy-01.cms.invalid",),
                      trigger: dict | None = None):
    """Put valid and repaired lines, parsed, in table ``main``, and lines beyond repair, unchanged, in table ``quarantine``.

    Each micro-batch writes a folder of its own in both tables. After a stop the unfinished batch is written anew in place of
    its folders, so that every line stands in exactly one table, once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = repair_lines(batch, common_format_hosts)
        hopeless = F.coalesce(F.col("repair") == "none", F.lit(False))
        parse_access_log(lines.where(~hopeless), single_pass=True).write.mode("overwrite").parquet(f"{folders.table('main')}/batch={batch_id}")
        lines.where(hopeless).drop("repair").write.mode("overwrite").parquet(f"{folders.table('quarantine')}/batch={batch_id}")

    writer = read_log_lines(spark, source, streaming=True).writeStream.foreachBatch(write).option("checkpointLocation", folders.checkpoint)
    return start(writer, trigger)


def invalid_lines(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """The lines that came in another form than the log format, with their ``repair``, from both tables of the repair job."""
    repaired = read_parquet_or_empty(spark, folders.table("main"), REPAIRED_SCHEMA).where("repair is not null")
    hopeless = read_parquet_or_empty(spark, folders.table("quarantine"), LOG_LINES_SCHEMA).withColumn("repair", F.lit("none"))
    columns = ["line_id", "host", "site", "received_at", "repair", "value"]
    return repaired.select(columns).unionByName(hopeless.select(columns))


def line_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through the repair job and return those that weren't valid, repaired where possible."""
    folders = JobFolders(job_folder(spark, "line-repair"))
    run_until_caught_up(start_line_repair(spark, table_path(data_dir, "log_lines"), folders))
    return invalid_lines(spark, folders)
