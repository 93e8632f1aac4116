"""Table access shared by the query modules."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from streamlens.functions.logformat import LOG_PATTERN
from streamlens.operators.logs import parse_access_log
from streamlens.sources.tables import read_log_lines, read_posts, read_stop_words, table_path

SQL_DIR = Path(__file__).parent / "sql"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(data_dir, "log_lines"))


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(log_lines(spark, data_dir))


def feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts(spark, table_path(data_dir, "feed_posts"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def expected_sql(name: str) -> str:
    """The DuckDB statement of what query ``name`` returns.

    ``{LOG_PATTERN}`` in the file stands for the log-line pattern as a string literal, without the possessive
    quantifiers, which DuckDB does not know.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    return text.replace("{LOG_PATTERN}", "'" + LOG_PATTERN.replace("*+", "*").replace("'", "''") + "'")


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
