"""File sinks: validated tables, JSON folders, text archives and published results.

Batch frames are written directly; streaming frames are written through
``foreachBatch`` with the micro-batch id in the output names, so a replayed batch
overwrites its own output instead of adding a second copy.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.ticks import bucket_index
from streamlens.operators.logs import split_valid
from streamlens.session import mounted_dir

# Microsecond timestamps keep JSON output lossless (Spark's default stops at milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_split(lines: DataFrame, out_dir: str, value: str = "value") -> tuple[str, str]:
    """Write valid lines, parsed, to the main table and invalid lines unchanged to the quarantine.

    Each row lands in exactly one of the two, and each table has just its own columns.

    Returns ``(main table path, quarantine table path)``.
    """
    valid, invalid = split_valid(lines, value)
    valid.write.mode("errorifexists").parquet(f"{out_dir}/main")
    invalid.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return f"{out_dir}/main", f"{out_dir}/quarantine"


def append_json(df: DataFrame, path: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Append records as JSON lines to one folder; an empty batch writes nothing.

    A batch frame is appended once. A streaming frame uses the file sink, whose
    commit log makes each micro-batch land exactly once; ``checkpoint`` is required.
    """
    if not df.isStreaming:
        if not df.isEmpty():
            df.write.mode("append").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
        return None
    writer = (
        df.writeStream.format("json").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("checkpointLocation", checkpoint).option("path", path)
    )
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def archive_text(df: DataFrame, path: str, interval: int = 1, ts: str = "received_at", text: str = "text") -> None:
    """Write texts to one folder per non-empty ``interval`` batch, named ``batch_ms=<batch end in ms>``.

    Texts are written raw, so a text with newlines spans several lines; use
    ``archive_json`` for a lossless archive. Larger intervals mean fewer, larger files.
    """
    batch_ms = (bucket_index(ts, interval) + 1) * interval * 1000
    df.select(batch_ms.alias("batch_ms"), F.col(text)).write.mode("append").partitionBy("batch_ms").text(path)


def archive_json(df: DataFrame, path: str, interval: int = 1, ts: str = "received_at") -> None:
    """Lossless archive: all columns as JSON, one folder per non-empty ``interval`` batch."""
    batch_ms = (bucket_index(ts, interval) + 1) * interval * 1000
    df.withColumn("batch_ms", batch_ms).write.mode("append").option(
        "timestampFormat", JSON_TIMESTAMP_FORMAT
    ).partitionBy("batch_ms").json(path)


def publish(df: DataFrame, sink: str, checkpoint: str, interval: str = "1 second", table: str | None = None,
            output_mode: str = "append"):
    """Emit a streaming result on every trigger and checkpoint its progress.

    ``sink`` is ``console`` (the first rows of each trigger), ``table`` (a managed
    table named ``table``) or ``parquet``/``json`` (a folder named ``table``).
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(
        processingTime=interval
    )
    if sink == "console":
        return writer.format("console").option("truncate", "false").start()
    if sink == "table":
        return writer.toTable(table)
    return writer.format(sink).option("path", table).start()


def write_folders(rows: DataFrame, path: str, name: str) -> None:
    """Write each ``line`` of ``rows`` to the file ``name`` in the folder of ``path`` that its ``folder`` names.

    For very many small folders on a file system that is local or mounted on every machine: Spark's own writer starts
    a process for each local file and folder, to set its permissions. A file appears once it is complete. A file
    that exists is left as it is, so a repeated call writes nothing twice.
    """
    out_dir = mounted_dir(path)

    def write(lines: Iterator[Row]) -> None:
        for folder, group in groupby(lines, key=lambda row: row.folder):
            target = os.path.join(out_dir, folder, name)
            if os.path.exists(target):
                continue
            os.makedirs(os.path.dirname(target), exist_ok=True)
            unfinished = os.path.join(os.path.dirname(target), f".{uuid.uuid4().hex}")
            with open(unfinished, "w", encoding="utf-8", newline="\n") as file:
                file.writelines(f"{row.line}\n" for row in group)
            os.replace(unfinished, target)

    os.makedirs(out_dir, exist_ok=True)
    rows.select("folder", "line").repartition("folder").sortWithinPartitions("folder").foreachPartition(write)


def read_folders(spark: SparkSession, path: str) -> DataFrame:
    """The ``folder`` and ``line`` of everything that ``write_folders`` has written to ``path``."""
    out_dir = mounted_dir(path)

    def read(folders: Iterator[str]) -> Iterator[tuple[str, str]]:
        for folder in folders:
            for name in os.listdir(os.path.join(out_dir, folder)):
                if not name.startswith("."):
                    with open(os.path.join(out_dir, folder, name), encoding="utf-8", newline="\n") as file:
                        yield from ((folder, line.removesuffix("\n")) for line in file)

    folders = os.listdir(out_dir) if os.path.isdir(out_dir) else []
    parts = max(1, min(len(folders), max(spark.sparkContext.defaultParallelism, len(folders) // 2000)))
    return spark.createDataFrame(spark.sparkContext.parallelize(folders, parts).mapPartitions(read), "folder string, line string")


def write_named_outputs(rows: DataFrame, out: str, first_ms: int, last_ms: int, step_ms: int, prefix: str, suffix: str, part: str = "") -> None:
    """Write each ``text`` to the output folder ``prefix-<batch_ms>.suffix`` of its batch.

    Every batch from ``first_ms`` to ``last_ms`` gets an output; those without any get an empty one. With ``part``
    texts go to that folder inside, so that later calls with another part add to an output. What already exists is
    left as it is. Tasks share the work, on a file system that is local or mounted on every machine.
    """
    out_dir, file = mounted_dir(out), os.path.join(part, "part-00000")
    write_folders(rows.select(F.format_string(f"{prefix.replace('%', '%%')}-%d.{suffix.replace('%', '%%')}", "batch_ms").alias("folder"), F.col("text").alias("line")), out, file)

    def fill(batches: Iterator[Row]) -> None:
        for (ms,) in batches:
            output = os.path.join(out_dir, f"{prefix}-{ms}.{suffix}")
            if not os.path.exists(output):
                os.makedirs(os.path.join(output, part))
                open(os.path.join(output, file), "w").close()

    rows.sparkSession.range(first_ms, last_ms + 1, step_ms).foreachPartition(fill)


def dump_text(df: DataFrame, path: str, prefix: str, suffix: str, interval: int = 1, ts: str = "received_at",
              text: str = "text") -> None:
    """Write each ``interval`` batch's texts to ``<path>/prefix-<batch end ms>.suffix``, empty batches included.

    Every batch from the first row's to the last row's gets an output.
    """
    batch_ms = (bucket_index(ts, interval) + 1) * interval * 1000
    rows = df.select(batch_ms.alias("batch_ms"), F.col(text).alias("text"))
    bounds = rows.agg(F.min("batch_ms"), F.max("batch_ms")).first()
    if bounds[0] is None:
        return
    write_named_outputs(rows, path, bounds[0], bounds[1], interval * 1000, prefix, suffix)
