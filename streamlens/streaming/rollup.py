"""A streaming job that keeps an hourly traffic table right, however late and however often lines arrive.

Three tables grow with the input, each partitioned by blocks and by the batch that wrote a file:
the first arrival of every line, the hourly sums of every client, and the traffic table. A batch
reads the first arrivals of the blocks of ids that it meets and the sums of the hours that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from streamlens.functions.ticks import bucket_index, tick_ts
from streamlens.operators.frames import join_on
from streamlens.operators.logs import parse_access_log
from streamlens.session import job_folder
from streamlens.sources.tables import read_log_lines, table_path
from streamlens.streaming.panes import read_blocks, write_blocks
from streamlens.streaming.runner import JobFolders, run_until_caught_up, start

_LONGS = lambda *names: [StructField(name, LongType()) for name in names]
_SITE_AND_CLIENT = [StructField("site", StringType()), StructField("ip", StringType())]
#: A line as it first arrived; ``hour`` is null for lines that don't count.
ARRIVAL_SCHEMA = StructType([*_LONGS("line_id", "us", "hour", "failures", "bytes_sent"), *_SITE_AND_CLIENT])
#: Sums of one client; those with ``whole`` stand for all earlier ones of their hour.
CLIENT_SCHEMA = StructType([*_SITE_AND_CLIENT, *_LONGS("hour", "requests", "failures", "bytes_sent", "last_us", "whole")])
TRAFFIC_SCHEMA = StructType(
    [StructField("site", StringType()), StructField("hour_start", TimestampType()), *_LONGS("requests", "failures", "bytes_sent", "clients"), StructField("last_received_at", TimestampType())]
)


def arrivals(lines: DataFrame) -> DataFrame:
    """The earliest arrival of each line, with what it counts for in the hour it was logged."""
    parsed = parse_access_log(lines).where("line_id is not null and received_at is not null")
    hour = F.when(F.col("is_valid"), bucket_index("log_time", 3600))
    rows = parsed.select(
        "line_id", F.unix_micros("received_at").alias("us"), hour.alias("hour"), F.col("status").between(500, 599).cast("long").alias("failures"),
        F.coalesce("bytes", F.lit(0)).alias("bytes_sent"), "site", "ip",
    )
    first = F.min_by(F.struct(*[c for c in rows.columns if c != "line_id"]), "us")
    return rows.groupBy("line_id").agg(first.alias("_first")).select("line_id", "_first.*")


class TrafficRollup:
    """``foreachBatch`` handler of the hourly table; ``table`` returns it.

    If a copy of a line turns up that arrived earlier than the one that was counted, the line moves to that copy's hour, and
    the hours that lose a line are summed up again from the first arrivals. Every ``whole_every`` batches the sums
    of an hour are replaced by one set, so that few files have to be read for it. What a batch writes depends on the batches
    before it only. ``block_ids`` is the number of line ids in a block.
    """

    def __init__(self, spark: SparkSession, folders: JobFolders, block_ids: int = 1 << 20, whole_every: int = 20):
        self.spark, self.block_ids, self.whole_every = spark, block_ids, whole_every
        self.lines, self.clients, self.traffic = map(folders.table, ("first_arrivals", "clients", "traffic"))

    def _before(self, batch_id: int, path: str, schema: StructType, blocks: list[int]) -> DataFrame:
        return read_blocks(self.spark, path, schema, only=blocks).where(F.col("version") < batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = arrivals(batch).persist()
        block = F.floor(F.col("line_id") / self.block_ids)
        blocks = [r[0] for r in new.select(block).distinct().collect()]
        known = self._first(self._before(batch_id, self.lines, ARRIVAL_SCHEMA, blocks))
        known = known.select("line_id", F.col("us").alias("known_us"), F.col("hour").alias("known_hour"))
        changed = new.join(known, "line_id", "left").where("known_us is null or us < known_us").persist()
        write_blocks(changed.select(*ARRIVAL_SCHEMA.fieldNames()), self.lines, block, batch_id)

        lost = [r[0] for r in changed.where("known_hour is not null").select("known_hour").distinct().collect()]
        gained = [r[0] for r in changed.where("hour is not null").select("hour").distinct().collect()]
        if lost:
            # An earlier copy took over: sum the hours that it leaves from the lines themselves.
            lines = self._first(read_blocks(self.spark, self.lines, ARRIVAL_SCHEMA).where(F.col("version") <= batch_id))
            again = self._sums(lines.where(F.col("hour").isin(lost)), whole=1)
            # An hour that lost its only lines keeps one empty row, which hides the earlier sums.
            empty = self.spark.createDataFrame([(None, None, hour, 0, 0, 0, None, 1) for hour in lost], CLIENT_SCHEMA)
            sums = again.unionByName(empty).unionByName(self._sums(changed.where(~F.col("hour").isin(lost)), whole=0))
        else:
            sums = self._sums(changed.where("hour is not null"), whole=0)
        hours = sorted({*lost, *gained})
        if hours:
            sums = sums.persist()
            stored = self._before(batch_id, self.clients, CLIENT_SCHEMA, hours)
            now = self._valid(stored.unionByName(sums.withColumn("version", F.lit(batch_id).cast("long"))))
            if batch_id and batch_id % self.whole_every == 0:
                sums = self._added(now).withColumn("whole", F.lit(1).cast("long"))
            write_blocks(sums.select(*CLIENT_SCHEMA.fieldNames()), self.clients, F.col("hour"), batch_id)
            write_blocks(self._traffic(now), self.traffic, bucket_index("hour_start", 3600), batch_id)
        for frame in (new, changed, sums):
            frame.unpersist()

    @staticmethod
    def _first(rows: DataFrame) -> DataFrame:
        """The earliest of the stored arrivals of each line."""
        names = [name for name in ARRIVAL_SCHEMA.fieldNames() if name != "line_id"]
        return rows.groupBy("line_id").agg(F.min_by(F.struct(*names), "us").alias("_first")).select("line_id", "_first.*")

    @staticmethod
    def _sums(lines: DataFrame, whole: int) -> DataFrame:
        sums = lines.where("hour is not null").groupBy("site", "ip", "hour").agg(
            F.count("*").alias("requests"), F.sum("failures").alias("failures"), F.sum("bytes_sent").alias("bytes_sent"), F.max("us").alias("last_us")
        )
        return sums.withColumn("whole", F.lit(whole).cast("long"))

    @staticmethod
    def _valid(sums: DataFrame) -> DataFrame:
        """The sums that count: of each hour, those since the last whole ones."""
        since = sums.where("whole = 1").groupBy(F.col("hour").alias("_hour")).agg(F.max("version").alias("_since"))
        rows = sums.join(since, F.col("hour") == F.col("_hour"), "left")
        return rows.where("_since is null or version > _since or (version = _since and whole = 1)").drop("_hour", "_since")

    @staticmethod
    def _added(sums: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("requests", "failures", "bytes_sent")]
        return sums.groupBy("site", "ip", "hour").agg(*totals, F.max("last_us").alias("last_us"))

    def _traffic(self, sums: DataFrame) -> DataFrame:
        """The traffic rows of the hours; an hour without any line left gives one with no requests."""
        rows = self._added(sums).groupBy("site", "hour").agg(
            *[F.sum(name).alias(name) for name in ("requests", "failures", "bytes_sent")], F.count_if(F.col("requests") > 0).alias("clients"), F.max("last_us").alias("last_us")
        )
        return rows.withColumns({"hour_start": tick_ts("hour", 3600), "last_received_at": F.timestamp_micros("last_us")}).select(*TRAFFIC_SCHEMA.fieldNames())

    def table(self) -> DataFrame:
        """``site, hour_start, requests, failures, bytes_sent, clients, last_received_at`` for every hour with traffic."""
        rows = read_blocks(self.spark, self.traffic, TRAFFIC_SCHEMA)
        newest = rows.groupBy("hour_start").agg(F.max("version").alias("version"))
        return join_on(rows, newest, ["hour_start", "version"], "left_semi").where("requests > 0").drop("version")


def start_traffic_rollup(spark: SparkSession, source: str, folders: JobFolders, block_ids: int = 1 << 20, whole_every: int = 20, trigger: dict | None = None):
    """Keep an hourly traffic table per site by the time requests were logged."""
    rollup = TrafficRollup(spark, folders, block_ids, whole_every)
    stream = read_log_lines(spark, source, streaming=True)
    return start(stream.writeStream.foreachBatch(rollup).option("checkpointLocation", folders.checkpoint), trigger), rollup


def traffic_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through the hourly traffic table and return it."""
    folders = JobFolders(job_folder(spark, "traffic-rollup"))
    query, rollup = start_traffic_rollup(spark, table_path(data_dir, "log_lines"), folders)
    run_until_caught_up(query)
    return rollup.table()
