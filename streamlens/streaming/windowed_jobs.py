"""Streaming rankings, window counts, status totals, alarms and running post totals.

Each ``start_*`` function starts a query over a file stream and returns it with
its ``PaneTableJob``; each ``*_job(spark, data_dir)`` function replays the stored
table through the job and returns what the job published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from streamlens.functions.text import utf16_length
from streamlens.functions.ticks import bucket_index, epoch_seconds, tick_ts
from streamlens.operators import logs as log_ops
from streamlens.operators import monitor
from streamlens.operators import text as text_ops
from streamlens.operators.frames import running_aggregate
from streamlens.operators.windows import Measure, sliding_sums, top_k_from_panes
from streamlens.session import job_folder
from streamlens.sources.tables import read_log_lines, read_posts, table_path
from streamlens.streaming.panes import PaneTableJob
from streamlens.streaming.runner import JobFolders, run_until_caught_up, start


def _in_ticks(df: DataFrame, lo: int, hi: int, slide: int, tick: str = "window_end") -> DataFrame:
    k = F.floor(F.unix_micros(tick) / F.lit(slide * 1_000_000))
    return df.filter(k.between(lo, hi))


def _anchor_panes(spark: SparkSession, lo: int, hi: int, zeros: list[str]) -> DataFrame:
    """Two empty panes so that a dense series spans ticks ``lo .. hi``."""
    schema = StructType([StructField("pane", LongType())] + [StructField(z, LongType()) for z in zeros])
    return spark.createDataFrame([(lo - 1, *[0] * len(zeros)), (hi - 1, *[0] * len(zeros))], schema)


def _launch(spark: SparkSession, stream: DataFrame, job: PaneTableJob, trigger: dict | None, name: str):
    writer = stream.writeStream.foreachBatch(job).option("checkpointLocation", job.folders.checkpoint)
    return start(writer, trigger, name)


def _replay(spark: SparkSession, start_fn, data_dir: str, table: str, name: str, schema: StructType,
            flush: bool) -> DataFrame:
    folders = JobFolders(job_folder(spark, name))
    query, job = start_fn(spark, table_path(data_dir, table), folders, trigger=None)
    run_until_caught_up(query)
    if flush:
        job.flush()
    return job.result(schema)


# ---------------------------------------------------------------- referrer counts and ranking

WINDOW_COUNTS_SCHEMA = StructType(
    [StructField("window_end", TimestampType()), StructField("referrer", StringType()), StructField("n", LongType())]
)
RANKING_SCHEMA = StructType(
    [StructField("window_end", TimestampType()), StructField("rank", IntegerType()),
     StructField("referrer", StringType()), StructField("n", LongType())]
)


def _referrer_panes(slide: int):
    def to_panes(batch: DataFrame) -> DataFrame:
        hits = log_ops.referrer_hits(log_ops.parse_access_log(batch))
        return hits.groupBy("referrer", bucket_index("received_at", slide).alias("pane")).agg(
            F.count(F.lit(1)).alias("_n")
        )

    return to_panes


def start_referrer_window_counts(spark: SparkSession, source: str, folders: JobFolders, window: int = 300,
                                 slide: int = 1, trigger: dict | None = None, lateness: int = 0):
    """Publish each complete window's referrer counts; windows still open stay unpublished."""
    span = window // slide

    def publish(panes: DataFrame, lo: int, hi: int) -> DataFrame:
        counts = sliding_sums(panes, ["referrer"], [Measure("n", "_n")], window, slide)
        return _in_ticks(counts, lo, hi, slide).select("window_end", "referrer", "n")

    job = PaneTableJob(spark, folders, slide, span + 1, _referrer_panes(slide), publish,
                       end_tick=lambda last_pane, final: final, tick=bucket_index("window_end", slide), lateness=lateness)
    stream = read_log_lines(spark, source, streaming=True)
    return _launch(spark, stream, job, trigger, None), job


def streaming_referrer_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through the streaming referrer window counts."""
    return _replay(spark, start_referrer_window_counts, data_dir, "log_lines", "referrer-window-counts",
                   WINDOW_COUNTS_SCHEMA, flush=False)


def start_referrer_ranking(spark: SparkSession, source: str, folders: JobFolders, window: int = 300, slide: int = 1,
                           k: int = 10, trigger: dict | None = None, lateness: int = 0):
    """Publish each tick's top ``k`` referrers once the tick is final."""
    span = window // slide

    def publish(panes: DataFrame, lo: int, hi: int) -> DataFrame:
        ranked = top_k_from_panes(panes, "referrer", k, window, slide)
        return _in_ticks(ranked, lo, hi, slide).select("window_end", "rank", "referrer", "n")

    job = PaneTableJob(spark, folders, slide, span + 1, _referrer_panes(slide), publish,
                       end_tick=lambda last_pane, final: last_pane + span, tick=bucket_index("window_end", slide), lateness=lateness)
    stream = read_log_lines(spark, source, streaming=True)
    return _launch(spark, stream, job, trigger, None), job


def referrer_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through the streaming referrer ranking, then close the open windows."""
    return _replay(spark, start_referrer_ranking, data_dir, "log_lines", "referrer-ranking", RANKING_SCHEMA,
                   flush=True)


# ---------------------------------------------------------------- status totals and the alarm monitor

TOTALS_SCHEMA = StructType(
    [StructField("window_end", TimestampType()), StructField("success", LongType()),
     StructField("failure", LongType()), StructField("pane_rows", LongType())]
)
ALARM_SCHEMA = StructType(
    TOTALS_SCHEMA.fields
    + [StructField("ratio", DoubleType()), StructField("health", StringType()), StructField("action", StringType()),
       StructField("idle_seconds", LongType()), StructField("stalled", BooleanType())]
)


def _status_panes(slide: int):
    def to_panes(batch: DataFrame) -> DataFrame:
        return monitor.status_panes(log_ops.parse_access_log(batch), (), "received_at", slide)

    return to_panes


def _dense_totals(spark: SparkSession, panes: DataFrame, lo: int, hi: int, window: int, slide: int,
                  with_previous: bool = False) -> DataFrame:
    p = panes.select("pane", "_s", "_f", "_rows").unionByName(_anchor_panes(spark, lo, hi, ["_s", "_f", "_rows"]))
    measures = [Measure("success", "_s"), Measure("failure", "_f"), Measure("pane_rows", "_rows", width=1)]
    if with_previous:
        measures += [Measure("_ps", "_s", lag=1), Measure("_pf", "_f", lag=1)]
    out = _in_ticks(sliding_sums(p, [], measures, window, slide, dense=True), lo, hi, slide)
    if with_previous:
        out = out.withColumn("prev_total", F.col("_ps") + F.col("_pf")).drop("_ps", "_pf")
    return out


def start_status_totals(spark: SparkSession, source: str, folders: JobFolders, window: int = 300, slide: int = 1,
                        trigger: dict | None = None, lateness: int = 0):
    """Publish each complete tick's dense success/failure totals."""
    span = window // slide

    def publish(panes: DataFrame, lo: int, hi: int) -> DataFrame:
        return _dense_totals(spark, panes, lo, hi, window, slide).select("window_end", "success", "failure", "pane_rows")

    job = PaneTableJob(spark, folders, slide, span + 1, _status_panes(slide), publish,
                       end_tick=lambda last_pane, final: final, tick=bucket_index("window_end", slide), lateness=lateness)
    stream = read_log_lines(spark, source, streaming=True)
    return _launch(spark, stream, job, trigger, None), job


def streaming_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through the streaming dense status totals."""
    return _replay(spark, start_status_totals, data_dir, "log_lines", "status-totals", TOTALS_SCHEMA, flush=False)


def start_error_rate_alarms(spark: SparkSession, source: str, folders: JobFolders, window: int = 300, slide: int = 1,
                            min_requests: int = 100, threshold: float = 0.5, cooldown: int = 1800,
                            stall_after: int = 30, trigger: dict | None = None, lateness: int = 0):
    """Per-tick totals, health, throttled alarms and stall notices.

    The last alarm and the last change of the total carry over between batches
    through the published rows, which live in the job's folder next to its
    checkpoint, so a restarted query continues the same timers.
    """
    span = window // slide
    jobs: list[PaneTableJob] = []

    def prior(lo: int):
        last = jobs[0].before(ALARM_SCHEMA, lo, cooldown // slide + 1).agg(
            F.max(F.when(F.col("action") == "alarm", epoch_seconds("window_end"))).alias("alarm"),
            F.max_by(epoch_seconds("window_end") - F.col("idle_seconds"), F.col("window_end")).alias("change"),
        ).first()
        return last["alarm"], last["change"]

    def publish(panes: DataFrame, lo: int, hi: int) -> DataFrame:
        totals = _dense_totals(spark, panes, lo, hi, window, slide, with_previous=True)
        health = monitor.error_health(totals, min_requests, threshold)
        last_alarm, last_change = prior(lo)
        priors = None
        if last_alarm is not None:
            priors = spark.createDataFrame([(int(last_alarm),)], "_k long")
        alarms = monitor.throttle_alarms(health, cooldown, prior_alarms=priors, slide=slide)
        stalls = monitor.detect_stalls(alarms, stall_after, slide=slide,
                                       prior_change=None if last_change is None else int(last_change))
        return stalls.select(*[f.name for f in ALARM_SCHEMA.fields])

    job = PaneTableJob(spark, folders, slide, span + 2, _status_panes(slide), publish,
                       end_tick=lambda last_pane, final: last_pane + 1, tick=bucket_index("window_end", slide), lateness=lateness)
    jobs.append(job)
    stream = read_log_lines(spark, source, streaming=True)
    return _launch(spark, stream, job, trigger, None), job


def error_rate_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay access lines through the streaming error-rate monitor."""
    return _replay(spark, start_error_rate_alarms, data_dir, "log_lines", "error-rate-alarms", ALARM_SCHEMA,
                   flush=True)


# ---------------------------------------------------------------- posts: trending tokens and running lengths

TRENDING_SCHEMA = StructType(
    [StructField("window_end", TimestampType()), StructField("kind", StringType()), StructField("rank", IntegerType()),
     StructField("token", StringType()), StructField("n", LongType())]
)
TRACKER_SCHEMA = StructType(
    [StructField("batch_end", TimestampType()), StructField("total", LongType()), StructField("max_length", IntegerType())]
)


def start_trending_tags_and_words(spark: SparkSession, source: str, folders: JobFolders, window: int = 300,
                                  slide: int = 10, k: int = 10, trigger: dict | None = None, lateness: int = 0):
    """Top ``k`` hashtags and long words per tick, published once each tick is final."""
    span = window // slide

    def to_panes(batch: DataFrame) -> DataFrame:
        toks = text_ops.tokenize(text_ops.posts_only(batch))
        kinded = text_ops.long_words(toks).unionByName(text_ops.hashtags(toks)).withColumn(
            "kind", F.when(F.col("token").startswith("#"), F.lit("hashtag")).otherwise(F.lit("word"))
        )
        return kinded.groupBy("kind", "token", bucket_index("received_at", slide).alias("pane")).agg(
            F.count(F.lit(1)).alias("_n")
        )

    def publish(panes: DataFrame, lo: int, hi: int) -> DataFrame:
        ranked = top_k_from_panes(panes, "token", k, window, slide, by=["kind"])
        return _in_ticks(ranked, lo, hi, slide).select("window_end", "kind", "rank", "token", "n")

    job = PaneTableJob(spark, folders, slide, span + 1, to_panes, publish,
                       end_tick=lambda last_pane, final: last_pane + span, tick=bucket_index("window_end", slide), lateness=lateness)
    stream = read_posts(spark, source, streaming=True)
    return _launch(spark, stream, job, trigger, None), job


def trending_tags_and_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay post records through the streaming trending hashtags and words."""
    return _replay(spark, start_trending_tags_and_words, data_dir, "feed_posts", "trending", TRENDING_SCHEMA,
                   flush=True)


def start_post_length_tracker(spark: SparkSession, source: str, folders: JobFolders, interval: int = 1,
                              trigger: dict | None = None, lateness: int = 0):
    """Running post count and longest post after each non-empty batch, carried across batches."""
    jobs: list[PaneTableJob] = []

    def to_panes(batch: DataFrame) -> DataFrame:
        posts = text_ops.posts_only(batch)
        return posts.groupBy(bucket_index("received_at", interval).alias("pane")).agg(
            F.count(F.lit(1)).alias("_n"), F.max(utf16_length("text")).alias("_m")
        )

    def publish(panes: DataFrame, lo: int, hi: int) -> DataFrame:
        last = jobs[0].last_before(TRACKER_SCHEMA, lo)
        total0, max0 = (last["total"], last["max_length"]) if last else (0, None)
        buckets = panes.groupBy("pane").agg(F.sum("_n").alias("_n"), F.max("_m").alias("_m")).filter(
            (F.col("pane") + 1).between(lo, hi)
        )
        run = running_aggregate(buckets, "pane", {"total": ("_n", "sum"), "max_length": ("_m", "max")})
        max_length = F.col("max_length") if max0 is None else F.greatest(F.col("max_length"), F.lit(max0))
        return run.select(
            tick_ts(F.col("pane") + 1, interval).alias("batch_end"),
            (F.col("total") + F.lit(total0)).cast("long").alias("total"),
            max_length.cast("int").alias("max_length"),
        )

    job = PaneTableJob(spark, folders, interval, 1, to_panes, publish,
                       end_tick=lambda last_pane, final: last_pane + 1, tick=bucket_index("batch_end", interval), lateness=lateness)
    jobs.append(job)
    stream = read_posts(spark, source, streaming=True)
    return _launch(spark, stream, job, trigger, None), job


def post_length_tracker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay post records through the streaming running count and maximum length."""
    return _replay(spark, start_post_length_tracker, data_dir, "feed_posts", "length-tracker", TRACKER_SCHEMA,
                   flush=True)
