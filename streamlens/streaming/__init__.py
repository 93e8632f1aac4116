"""Structured Streaming jobs.

Every job reads a file stream with a declared schema, keeps its progress in its
own checkpoint folder and writes its results so that a restarted query neither
repeats nor loses output. ``run_until_caught_up`` drives a job over the files that
are already there (``availableNow``), which is how the jobs are replayed and tested.
"""
