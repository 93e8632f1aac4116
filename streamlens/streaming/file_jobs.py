"""Streaming jobs that land or archive records with Spark's file sinks.

The file sink records every committed file in its own log next to the output,
and readers of the folder see only committed files, so each input row is
written exactly once across restarts from the checkpoint. The archive of posts, with
a folder for each second, is written without that sink where tasks can open the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from streamlens.functions.ticks import bucket_index, tick_ts, utc_date
from streamlens.operators import logs as log_ops
from streamlens.operators import text as text_ops
from streamlens.session import is_local_path, job_folder
from streamlens.sources.sinks import JSON_TIMESTAMP_FORMAT, read_folders, write_folders
from streamlens.sources.tables import LOG_LINES_SCHEMA, read_log_lines, read_posts, require_filled, table_path
from streamlens.streaming.runner import JobFolders, run_until_caught_up, start

LANDED_SCHEMA = StructType(LOG_LINES_SCHEMA.fields + [StructField("received_date", StringType())])
RECORD_SCHEMA = StructType(
    [StructField("batch_end", TimestampType()), StructField("line_id", LongType()), StructField("url", StringType()),
     StructField("status", IntegerType()), StructField("agent", StringType())]
)
POST_JSON_SCHEMA = StructType(
    [StructField("post_id", LongType()), StructField("received_at", TimestampType()), StructField("text", StringType())]
)


def start_log_landing(spark: SparkSession, source: str, folders: JobFolders, trigger: dict | None = None):
    """Land access lines unchanged into a Parquet table partitioned by UTC arrival date.

    Rows whose filled columns come back null (a file of another schema) stop the
    query with an error instead of landing as nulls.
    """
    lines = require_filled(read_log_lines(spark, source, streaming=True), ["line_id", "host", "received_at", "value"])
    landed = lines.withColumn("received_date", utc_date("received_at"))
    writer = (
        landed.writeStream.format("parquet")
        .option("checkpointLocation", folders.checkpoint)
        .option("path", folders.table("landed"))
        .partitionBy("received_date")
    )
    return start(writer, trigger)


def log_lines_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines into the landed table and read it back."""
    folders = JobFolders(job_folder(spark, "landing"))
    run_until_caught_up(start_log_landing(spark, table_path(data_dir, "log_lines"), folders))
    landed = spark.read.parquet(folders.table("landed"))
    return landed.select("line_id", "host", "site", "received_at", "value", F.col("received_date").cast("date"))


def start_request_record_export(spark: SparkSession, source: str, folders: JobFolders, interval: int = 10,
                                trigger: dict | None = None):
    """Append every line's ``(url, status, agent)`` record, with its batch end, as JSON lines to one folder."""
    records = log_ops.request_records(log_ops.parse_access_log(read_log_lines(spark, source, streaming=True)))
    out = records.select(
        tick_ts(bucket_index("received_at", interval) + 1, interval).alias("batch_end"),
        "line_id", "url", "status", "agent",
    )
    writer = (
        out.writeStream.format("json")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("checkpointLocation", folders.checkpoint)
        .option("path", folders.table("records"))
    )
    return start(writer, trigger)


def request_record_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through the JSON record export and read the folder back."""
    folders = JobFolders(job_folder(spark, "record-export"))
    run_until_caught_up(start_request_record_export(spark, table_path(data_dir, "log_lines"), folders))
    return spark.read.schema(RECORD_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(
        folders.table("records")
    )


def start_post_archive_json(spark: SparkSession, source: str, folders: JobFolders, interval: int = 1,
                            trigger: dict | None = None):
    """Archive posts losslessly as JSON, one folder per non-empty ``interval`` bucket named by its end in ms.

    On a local or mounted file system each micro-batch adds a file of its own name to the folders of its buckets, so
    running it again after a failure adds nothing twice. Elsewhere Spark's file sink writes them.
    """
    posts = text_ops.posts_only(read_posts(spark, source, streaming=True))
    out = posts.select(
        (F.unix_millis(tick_ts(bucket_index("received_at", interval) + 1, interval))).alias("batch_ms"),
        "post_id", "received_at", "text",
    )
    archive = folders.table("archive")
    if is_local_path(archive):

        def add(batch: DataFrame, batch_id: int) -> None:
            record = F.to_json(F.struct(*POST_JSON_SCHEMA.fieldNames()), {"timestampFormat": JSON_TIMESTAMP_FORMAT})
            folder = F.concat(F.lit("batch_ms="), F.coalesce(F.col("batch_ms").cast("string"), F.lit("none")))
            write_folders(batch.select(folder.alias("folder"), record.alias("line")), archive, f"part-{batch_id:05d}.json")

        return start(out.writeStream.foreachBatch(add).option("checkpointLocation", folders.checkpoint), trigger)
    writer = (
        out.writeStream.format("json")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("checkpointLocation", folders.checkpoint)
        .option("path", archive)
        .partitionBy("batch_ms")
    )
    return start(writer, trigger)


def read_post_archive(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """The archived posts: ``batch_ms, post_id, received_at, text``."""
    archive, options = folders.table("archive"), {"timestampFormat": JSON_TIMESTAMP_FORMAT}
    if is_local_path(archive):
        posts = read_folders(spark, archive).select(
            F.substring_index("folder", "=", -1).try_cast("long").alias("batch_ms"), F.from_json("line", POST_JSON_SCHEMA, options).alias("post")
        )
        return posts.select("batch_ms", "post.*")
    schema = StructType(POST_JSON_SCHEMA.fields + [StructField("batch_ms", LongType())])
    return spark.read.schema(schema).options(**options).json(archive).select("batch_ms", *POST_JSON_SCHEMA.fieldNames())


def post_archive_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay post records into the JSON archive and read it back."""
    folders = JobFolders(job_folder(spark, "post-archive-json"))
    run_until_caught_up(start_post_archive_json(spark, table_path(data_dir, "feed_posts"), folders))
    return read_post_archive(spark, folders)
