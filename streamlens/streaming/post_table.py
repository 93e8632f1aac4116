"""A streaming job that keeps the posts that still exist and erases deleted ones from the table's files.

The table is partitioned by blocks of post ids, which grow with time, and by the batch that
wrote a file. New posts are added as new files. A delete notice leaves a mark for good, and only
the files that hold the post are written again, with the mark in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamlens.session import job_folder
from streamlens.sources.tables import FEED_POSTS_SCHEMA, read_posts, table_path
from streamlens.streaming.panes import read_blocks, write_blocks
from streamlens.streaming.runner import JobFolders, path_exists, run_until_caught_up, start

DELETED, KEPT = "kind = 'delete'", "kind <> 'delete'"
STORED_SCHEMA = StructType([*FEED_POSTS_SCHEMA.fields, StructField("block", LongType()), StructField("version", LongType())])


class CurrentPosts:
    """``foreachBatch`` handler of the table; ``table`` returns the posts that exist.

    Files that lose a post are first written to a folder of their own and then replace the old ones. A run that ended
    in between is completed by the next, so neither a post nor a notice is lost, and repeating a batch changes nothing.
    ``block_ids`` is the number of ids in a block: an hour or so of posts.
    """

    def __init__(self, spark: SparkSession, folders: JobFolders, block_ids: int = 1 << 44):
        self.spark, self.posts, self.rewritten, self.block_ids = spark, folders.table("posts"), folders.table("rewritten"), block_ids
        self.block = F.floor(F.col("post_id") / block_ids)
        self.replace_files()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.replace_files()
        notices = batch.where(DELETED).select("post_id").distinct().persist()
        posts = batch.where(f"{KEPT} and text is not null")
        blocks = [r[0] for r in posts.select("post_id").union(notices).where("post_id is not null").select(self.block).distinct().collect()]
        if not blocks:
            return
        stored = read_blocks(self.spark, self.posts, FEED_POSTS_SCHEMA, only=blocks).where(F.col("version") < batch_id)
        known = stored.where(DELETED).select("post_id")
        # A post whose notice came first never reaches the table.
        newest = self._newest(posts.join(notices.union(known).distinct(), "post_id", "left_anti"))
        marks = notices.join(known, "post_id", "left_anti").select(*self._mark("post_id"))
        write_blocks(newest.unionByName(marks), self.posts, self.block, batch_id)

        held = stored.where(KEPT).join(notices, "post_id", "left_semi").select(self.block.alias("block"), "version").distinct().collect()
        if held:
            paths = [f"{self.posts}/block={r.block}/version={r.version}" for r in held]
            rows = self.spark.read.schema(STORED_SCHEMA).option("basePath", self.posts).parquet(*paths)
            gone = F.broadcast(notices) if notices.count() < 100_000 else notices
            rows = rows.join(gone.withColumn("gone", F.lit(True)), "post_id", "left")
            kept = [F.when(F.col("gone").isNull(), F.col(f.name)).otherwise(mark).alias(f.name) for f, mark in zip(FEED_POSTS_SCHEMA.fields, self._mark("post_id"))]
            rows.select(*kept, "block", "version").write.mode("overwrite").partitionBy("block", "version").parquet(self.rewritten)
            self.replace_files()
        notices.unpersist()

    @staticmethod
    def _mark(post_id: str) -> list:
        """The columns of a delete mark: nothing of the post but its id."""
        values = {"post_id": F.col(post_id), "kind": F.lit("delete")}
        return [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_POSTS_SCHEMA.fields]

    def replace_files(self) -> None:
        """Put rewritten files in the place of the old ones, if all of them had been written."""
        if not path_exists(self.spark, f"{self.rewritten}/_SUCCESS"):
            return
        rows = self.spark.read.schema(STORED_SCHEMA).parquet(self.rewritten)
        if rows.isEmpty():
            return
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "version").parquet(self.posts)
        # These may hold posts that are deleted later, so nothing of them stays.
        self.spark.createDataFrame([], STORED_SCHEMA).write.mode("overwrite").partitionBy("block", "version").parquet(self.rewritten)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        """Of the rows of a post the one received last, or its delete mark."""
        place = F.row_number().over(Window.partitionBy("post_id").orderBy(F.expr(DELETED).desc(), F.desc("received_at"), "kind"))
        return rows.withColumn("_place", place).where("_place = 1").select(*FEED_POSTS_SCHEMA.fieldNames())

    def table(self) -> DataFrame:
        """One row for each post that exists, as it was received last."""
        return self._newest(read_blocks(self.spark, self.posts, FEED_POSTS_SCHEMA)).where(KEPT)


def start_current_posts(spark: SparkSession, source: str, folders: JobFolders, block_ids: int = 1 << 44, trigger: dict | None = None):
    """Keep a table of the posts that still exist."""
    posts = CurrentPosts(spark, folders, block_ids)
    stream = read_posts(spark, source, streaming=True)
    return start(stream.writeStream.foreachBatch(posts).option("checkpointLocation", folders.checkpoint), trigger), posts


def current_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay post records and delete notices and return the posts that still exist."""
    folders = JobFolders(job_folder(spark, "current-posts"))
    query, posts = start_current_posts(spark, table_path(data_dir, "feed_posts"), folders)
    run_until_caught_up(query)
    return posts.table()
