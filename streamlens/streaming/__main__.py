"""Run a streaming job as its own process.

    python -m streamlens.streaming <job> --source PATH --folder PATH [options]

``--source`` is the folder (or single file) of Parquet input the job watches;
``--folder`` holds the job's checkpoint and output tables, and a restarted job
given the same folder resumes where it stopped. Without ``--once`` the job runs
with a processing-time trigger until stopped; with it, it processes what is there
and exits; windows that later input may still fill stay open, unless ``--close`` says
that the input is complete.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from streamlens.streaming import archive_jobs, file_jobs, line_jobs, post_table, rollup, session_jobs, session_queries, windowed_jobs
from streamlens.streaming.runner import JobFolders, run_until_caught_up


def _names(text: str) -> list[str]:
    return text.split(",")


JOBS = {
    "landing": (file_jobs.start_log_landing, "10 seconds", {}),
    "record-export": (file_jobs.start_request_record_export, "10 seconds", {"interval": int}),
    "post-archive-json": (file_jobs.start_post_archive_json, "1 second", {"interval": int}),
    "log-dedup": (line_jobs.start_log_dedup, "10 seconds", {"horizon": int}),
    "line-repair": (line_jobs.start_line_repair, "10 seconds", {"common_format_hosts": _names}),
    "silence-monitor": (line_jobs.start_silence_monitor, "1 second", {"after": int}),
    "referrer-window-counts": (windowed_jobs.start_referrer_window_counts, "1 second",
                               {"window": int, "slide": int, "lateness": int}),
    "referrer-ranking": (windowed_jobs.start_referrer_ranking, "1 second",
                         {"window": int, "slide": int, "k": int, "lateness": int}),
    "status-totals": (windowed_jobs.start_status_totals, "1 second", {"window": int, "slide": int, "lateness": int}),
    "error-rate-alarms": (windowed_jobs.start_error_rate_alarms, "1 second",
                          {"window": int, "slide": int, "min_requests": int, "threshold": float,
                           "cooldown": int, "stall_after": int, "lateness": int}),
    "trending": (windowed_jobs.start_trending_tags_and_words, "10 seconds",
                 {"window": int, "slide": int, "k": int, "lateness": int}),
    "length-tracker": (windowed_jobs.start_post_length_tracker, "1 second", {"interval": int, "lateness": int}),
    "closed-sessions": (session_jobs.start_closed_sessions, "10 seconds",
                        {"gap": int, "max_clicks": int, "lateness": int}),
    "session-table": (session_jobs.start_session_table, "10 seconds",
                      {"gap": int, "max_clicks": int, "lateness": int, "compact_every": int}),
    "session-query": (session_queries.start_session_query, "10 seconds",
                      {"sql": str, "gap": int, "max_clicks": int, "lateness": int}),
    "traffic-rollup": (rollup.start_traffic_rollup, "10 seconds", {"block_ids": int}),
    "current-posts": (post_table.start_current_posts, "10 seconds", {"block_ids": int}),
    "post-archive": (archive_jobs.start_post_archive, "1 second", {"quota": int, "interval": int}),
    "text-dump": (archive_jobs.start_post_text_dump, "1 second", {"prefix": str, "suffix": str, "interval": int}),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m streamlens.streaming")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True)
    parser.add_argument("--folder", required=True)
    parser.add_argument("--once", action="store_true", help="process the available input, then exit")
    parser.add_argument("--close", action="store_true", help="with --once: publish the windows still open as well")
    known = {}
    for _, _, params in JOBS.values():
        known.update(params)
    for name, kind in sorted(known.items()):
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, dest=name)
    args = parser.parse_args(argv)
    start_fn, every, params = JOBS[args.job]
    options = {k: getattr(args, k) for k in params if getattr(args, k) is not None}
    spark = SparkSession.builder.appName(f"streamlens-{args.job}").getOrCreate()
    trigger = None if args.once else {"processingTime": every}
    if args.job == "post-archive":
        options["stop"] = True
    started = start_fn(spark, args.source, JobFolders(args.folder), trigger=trigger, **options)
    query, handle = started if isinstance(started, tuple) else (started, None)
    if args.job == "post-archive":
        archive_jobs.run_until_quota(query)
    elif args.once:
        run_until_caught_up(query)
    else:
        query.awaitTermination()
    flusher = getattr(handle, "job", handle)
    if args.once and args.close and hasattr(flusher, "flush") and not getattr(handle, "quota_passed", False):
        flusher.flush()


if __name__ == "__main__":
    main()
