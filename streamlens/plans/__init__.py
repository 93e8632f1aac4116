"""Batch queries over a folder of ``<table>.parquet`` tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the tables
it needs and composes operators; its expected SQL, where one states the result,
sits beside it in ``plans/sql/<query>.sql``.
"""
