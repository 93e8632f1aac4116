"""Streaming sessions: closed-session output, a latest-session table and a live snapshot.

Every micro-batch is reduced to sessions of its own by the batch operator. These are
merged with the stored sessions of the same clients that they touch, so a late
request extends, joins or begins a session just as if it had come in time. The
merged sessions are stored under the batch id; of the stored rows of a session the
newest covers all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from streamlens.functions.ticks import bucket_index, tick_ts
from streamlens.operators import logs as log_ops
from streamlens.operators.sessions import TALLIES, US, closed_sessions, session_clicks
from streamlens.session import job_folder
from streamlens.sources.tables import read_log_lines, table_path
from streamlens.streaming.panes import read_blocks, write_blocks
from streamlens.streaming.runner import JobFolders, list_names, path_exists, run_until_caught_up, start


def _session_schema(click) -> StructType:
    return StructType(
        [StructField("ip", StringType()), StructField("session_start", TimestampType()),
         StructField("session_end", TimestampType()), StructField("session_length", LongType()),
         StructField("clickstream", ArrayType(click)),
         StructField("statuses", StructType([StructField(t, LongType()) for t in TALLIES]))]
    )


SESSION_SCHEMA = _session_schema(StringType())
#: Stored clicks keep their place in time, so that late ones can be put between them.
STORED_SCHEMA = _session_schema(
    StructType([StructField("ts", TimestampType()), StructField("seq", LongType()), StructField("url", StringType())])
)
BLOCK_US = 86_400 * US


def as_sessions(rows: DataFrame) -> DataFrame:
    """Stored sessions in the public shape of ``SESSION_SCHEMA``."""
    return rows.withColumn("clickstream", F.col("clickstream.url")).select(*SESSION_SCHEMA.fieldNames())


class SessionStore:
    """All sessions of a stream of access lines, in a table partitioned by the day of their end and by batch.

    A batch reads the days from its earliest request on. Running it again after a
    failure writes the same files.
    """

    def __init__(self, spark: SparkSession, path: str, gap: int = 1800, max_clicks: int = 10, lateness: int = 0):
        self.spark = spark
        self.path = path
        self.gap = gap
        self.max_clicks = max_clicks
        self.lateness = lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        clicks = session_clicks(log_ops.click_events(log_ops.parse_access_log(batch))).where("ts is not null")
        new = closed_sessions(clicks.withColumn("url", F.struct("ts", "seq", "url")), self.gap, self.max_clicks).persist()
        first = new.agg(F.min(F.unix_micros("session_start"))).first()[0]
        if first is not None:
            stored = self._current(batch_id - 1, (first - self.gap * US) // BLOCK_US).join(new.select("ip").distinct(), "ip", "left_semi")
            merged = self._merged(new.withColumn("new", F.lit(True)).unionByName(stored.withColumn("new", F.lit(False))))
            write_blocks(merged, self.path, F.floor(F.unix_micros("session_end") / BLOCK_US), batch_id)
        new.unpersist()

    def _merged(self, rows: DataFrame) -> DataFrame:
        """Join sessions of a client that are at most ``gap`` apart; only those with a new part are returned."""
        earlier = Window.partitionBy("ip").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, -1)
        upto = Window.partitionBy("ip").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, 0)
        idle = F.unix_micros("session_start") - F.unix_micros(F.max("session_end").over(earlier))
        rows = rows.withColumn("_begins", F.coalesce(idle > self.gap * US, F.lit(True)).cast("int"))
        clicks = F.array_sort(F.flatten(F.collect_list("clickstream")))
        merged = rows.withColumn("_session", F.sum("_begins").over(upto)).groupBy("ip", "_session").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("session_length").alias("session_length"), F.slice(clicks, 1, self.max_clicks).alias("clickstream"),
            F.struct(*[F.sum(f"statuses.{t}").alias(t) for t in TALLIES]).alias("statuses"), F.max("new").alias("new"),
        )
        return merged.where("new").select(*STORED_SCHEMA.fieldNames())

    def _current(self, upto_batch: int | None = None, low: int | None = None) -> DataFrame:
        """The newest row of every session that ended in block ``low`` or later."""
        rows = read_blocks(self.spark, self.path, STORED_SCHEMA, low)
        if upto_batch is not None:
            rows = rows.where(F.col("version") <= upto_batch)
        order = Window.partitionBy("ip").orderBy("session_start", F.desc("session_end"), F.desc("version"))
        covered = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("session_end")
        return rows.withColumn("_covered", F.coalesce(covered, F.lit(False))).where("not _covered").drop("_covered", "version")

    def changed(self, batch_id: int) -> DataFrame:
        """The sessions that a batch began or changed."""
        return as_sessions(read_blocks(self.spark, self.path, STORED_SCHEMA).where(F.col("version") == batch_id))

    def closed(self) -> DataFrame:
        """Sessions that have been idle for more than ``gap`` (and ``lateness``) at the latest request."""
        latest = read_blocks(self.spark, self.path, STORED_SCHEMA).agg(F.max(F.unix_micros("session_end")).alias("_latest"))
        idle = F.unix_micros("session_end") + (self.gap + self.lateness) * US < F.col("_latest")
        return as_sessions(self._current().join(F.broadcast(latest), idle))


def start_closed_sessions(spark: SparkSession, source: str, folders: JobFolders, gap: int = 1800,
                          max_clicks: int = 10, trigger: dict | None = None, lateness: int = 0):
    """Keep a table of all sessions, whose ``closed`` gives those that have been idle for more than ``gap``."""
    store = SessionStore(spark, folders.table("sessions"), gap, max_clicks, lateness)
    stream = read_log_lines(spark, source, streaming=True)
    return start(stream.writeStream.foreachBatch(store).option("checkpointLocation", folders.checkpoint), trigger), store


def streaming_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through streaming sessionization and read the closed sessions back."""
    folders = JobFolders(job_folder(spark, "closed-sessions"))
    query, store = start_closed_sessions(spark, table_path(data_dir, "log_lines"), folders)
    run_until_caught_up(query)
    return store.closed()


class SessionTable:
    """A table with one row per key holding its latest session, merged after every batch.

    Each batch's changed sessions are written under the batch id (rewritten as a
    whole if the batch is replayed). Every ``compact_every`` batches the latest row
    per key is written as a new base, so reading the table touches one base and at
    most ``compact_every`` update folders, not the whole history. Reading keeps,
    per key, the session that ends last, as its latest batch has it, so a key is never
    duplicated or lost and late requests of earlier sessions leave the latest one.
    """

    def __init__(self, spark: SparkSession, path: str, store: SessionStore, view: str | None = None, gap: int = 1800,
                 interval: int = 10, compact_every: int = 20):
        self.spark = spark
        self.store = store
        self.path = path
        self.view = view
        self.gap = gap
        self.interval = interval
        self.compact_every = compact_every

    @property
    def updates_path(self) -> str:
        return f"{self.path}/updates"

    @property
    def base_path(self) -> str:
        return f"{self.path}/base"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)
        session = F.struct(*SESSION_SCHEMA.fieldNames()[1:])
        latest = self.store.changed(batch_id).groupBy("ip").agg(F.max_by(session, "session_end").alias("_s")).select("ip", "_s.*")
        latest.write.mode("overwrite").parquet(f"{self.updates_path}/batch_id={batch_id}")
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self._latest(upto_batch=batch_id).write.mode("overwrite").parquet(f"{self.base_path}/upto={batch_id}")
        if self.view:
            self.snapshot().createOrReplaceTempView(self.view)

    def _bases(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_names(self.spark, self.base_path) if n.startswith("upto="))

    def _latest(self, upto_batch: int | None = None) -> DataFrame:
        with_id = StructType(SESSION_SCHEMA.fields + [StructField("batch_id", LongType())])
        bases = [b for b in self._bases() if upto_batch is None or b < upto_batch]
        frames = []
        since = -1
        if bases:
            since = bases[-1]
            frames.append(self.spark.read.schema(with_id).parquet(f"{self.base_path}/upto={since}"))
        if path_exists(self.spark, self.updates_path):
            updates = self.spark.read.schema(with_id).parquet(self.updates_path).filter(F.col("batch_id") > since)
            if upto_batch is not None:
                updates = updates.filter(F.col("batch_id") <= upto_batch)
            frames.append(updates)
        if not frames:
            return self.spark.createDataFrame([], with_id)
        rows = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
        latest = F.max_by(F.struct(*[F.col(f.name) for f in SESSION_SCHEMA.fields[1:]] + [F.col("batch_id")]),
                          F.struct("session_end", "batch_id"))
        return rows.groupBy("ip").agg(latest.alias("_s")).select("ip", "_s.*")

    def table(self) -> DataFrame:
        return self._latest().drop("batch_id")

    def snapshot(self) -> DataFrame:
        """Sessions live at the end of the latest ten-second batch: last request at or after end - gap."""
        table = self.table()
        end = table.agg(F.max("session_end").alias("_e")).select(
            tick_ts(bucket_index("_e", self.interval) + 1, self.interval).alias("_end")
        )
        live = table.join(F.broadcast(end), F.col("session_end") >= F.col("_end") - F.expr(f"INTERVAL {self.gap} SECONDS"))
        return live.select("ip", "session_length", "clickstream", "statuses")


def start_session_table(spark: SparkSession, source: str, folders: JobFolders, gap: int = 1800, max_clicks: int = 10,
                        view: str | None = None, trigger: dict | None = None, lateness: int = 0,
                        compact_every: int = 20):
    """Merge each key's latest session into a table after every batch; optionally expose the live snapshot as ``view``."""
    store = SessionStore(spark, folders.table("all_sessions"), gap, max_clicks, lateness)
    table = SessionTable(spark, folders.table("sessions"), store, view, gap, compact_every=compact_every)
    stream = read_log_lines(spark, source, streaming=True)
    writer = stream.writeStream.foreachBatch(table).option("checkpointLocation", folders.checkpoint)
    return start(writer, trigger), table


def session_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through the latest-session table and read the table."""
    folders = JobFolders(job_folder(spark, "session-table"))
    query, table = start_session_table(spark, table_path(data_dir, "log_lines"), folders)
    run_until_caught_up(query)
    return table.table()


def session_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through session tracking; the live snapshot is view ``sessionData``."""
    folders = JobFolders(job_folder(spark, "session-tracking"))
    query, table = start_session_table(spark, table_path(data_dir, "log_lines"), folders, view="sessionData")
    run_until_caught_up(query)
    return table.snapshot()
