"""Readers for the raw inputs: access lines, post records and the stop-word list.

Every reader declares its schema, so nothing is inferred from data, and works as a
batch read or as a file stream. ``path`` may be a folder of Parquet files or a
single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Access lines as received by the collector.
LOG_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("host", StringType()),
        StructField("site", StringType()),
        StructField("received_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

AUTHOR_SCHEMA = StructType(
    [
        StructField("handle", StringType()),
        StructField("display_name", StringType()),
        StructField("followers", LongType()),
        StructField("verified", BooleanType()),
    ]
)

# Post records as landed from the feed. Delete notices have a null text.
FEED_POSTS_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("created_at", TimestampType()),
        StructField("kind", StringType()),
        StructField("author_id", LongType()),
        StructField("author", AUTHOR_SCHEMA),
        StructField("lang", StringType()),
        StructField("reply_to_post_id", LongType()),
        StructField("text", StringType()),
    ]
)

STOP_WORDS_SCHEMA = StructType([StructField("word", StringType()), StructField("lang", StringType())])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_table(spark: SparkSession, path: str, schema: StructType, streaming: bool = False,
               max_files_per_trigger: int | None = None, format: str = "parquet") -> DataFrame:
    """Read ``format`` files (Parquet or JSON lines) at ``path`` with a declared schema, as a batch or a file stream."""
    if not streaming:
        return spark.read.schema(schema).format(format).load(path)
    reader = spark.readStream.schema(schema).format(format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # A file stream watches a folder; a single file is watched through a name filter.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_log_lines(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Access lines: ``line_id, host, site, received_at, value``."""
    return read_table(spark, path, LOG_LINES_SCHEMA, streaming, **options)


def read_posts(spark: SparkSession, path: str, streaming: bool = False, format: str = "parquet", **options) -> DataFrame:
    """Post records with their full declared schema, from Parquet or JSON-lines files."""
    return read_table(spark, path, FEED_POSTS_SCHEMA, streaming, format=format, **options)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """The stop-word list: ``word, lang``."""
    return spark.read.schema(STOP_WORDS_SCHEMA).parquet(path)


def require_filled(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job when a column that is never null holds a null.

    A Parquet file written with another schema reads as nulls for the columns it
    lacks; this turns that into an error instead of silent null rows.
    """
    bad = F.lit(False)
    for c in columns:
        bad = bad | F.col(c).isNull()
    message = f"input row has a null in one of {columns}: wrong input schema"
    return df.filter(F.when(bad, F.raise_error(F.lit(message))).isNull())
