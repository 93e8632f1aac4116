"""Operators that turn raw access lines into typed rows.

All are narrow projections and filters over column expressions, so they run in
the scan's code-generated stage; Catalyst drops the field extractions a query does
not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions import logformat as lf

PARSED_FIELDS = ["ip", "ident", "user", "log_time", "request", "status", "bytes", "referrer", "agent"]


def parse_access_log(lines: DataFrame, value: str = "value", single_pass: bool = False) -> DataFrame:
    """Add ``is_valid`` and the typed fields of the combined log format.

    Lines that do not match are kept, flagged, with null fields. Text fields are
    kept exactly as written; ``bytes`` is null unless all digits; ``log_time`` is the
    logged instant in UTC, null when unreadable.

    By default each field is its own extraction, and Catalyst drops the ones a query
    does not read, which is cheapest when a query reads a few fields. With
    ``single_pass`` the pattern runs once per line: one replacement rewrites a
    matching line as its nine groups joined by a separator character, which is then
    split (a line that already holds the separator falls back to one extraction per
    group); that is cheaper when most fields are read.
    """
    v = F.col(value)
    if not single_pass:
        return lines.select(
            "*",
            lf.log_is_valid(v).alias("is_valid"),
            lf.log_group("ip", v).alias("ip"),
            lf.log_group("ident", v).alias("ident"),
            lf.log_group("user", v).alias("user"),
            lf.log_time(v).alias("log_time"),
            lf.log_group("request", v).alias("request"),
            lf.log_status(v).alias("status"),
            lf.log_bytes(v).alias("bytes"),
            lf.log_group("referrer", v).alias("referrer"),
            lf.log_group("agent", v).alias("agent"),
        )
    sep_free = F.coalesce(F.instr(v, lf.SEPARATOR) == 0, F.lit(False))
    staged = lines.select("*", sep_free.alias("_sep_free"), F.when(sep_free, lf.joined_groups(v)).alias("_joined"))
    valid = F.when(F.col("_sep_free"), F.instr(F.col("_joined"), lf.SEPARATOR) > 0).otherwise(lf.log_is_valid(v))
    staged = staged.select("*", valid.alias("is_valid"), F.split(F.col("_joined"), lf.SEPARATOR).alias("_parts"))

    def field(name: str):
        index = lf.GROUPS[name]
        fast = F.element_at(F.col("_parts"), index)
        return F.when(F.col("is_valid"), F.when(F.col("_sep_free"), fast).otherwise(F.regexp_extract(v, lf.LOG_PATTERN, index)))

    bytes_text = field("bytes")
    return staged.select(
        *[F.col(c) for c in lines.columns],
        "is_valid",
        field("ip").alias("ip"),
        field("ident").alias("ident"),
        field("user").alias("user"),
        F.try_to_timestamp(field("time"), F.lit(lf.LOG_TIME_FORMAT)).alias("log_time"),
        field("request").alias("request"),
        field("status").cast("int").alias("status"),
        F.when(bytes_text.rlike(r"\A[0-9]+\z"), bytes_text.try_cast("bigint")).alias("bytes"),
        field("referrer").alias("referrer"),
        field("agent").alias("agent"),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("is_valid"))


def request_parts(parsed: DataFrame) -> DataFrame:
    """Valid lines with ``method, path, protocol``; all ``[error]`` unless exactly three parts."""
    return valid_lines(parsed).select(
        "*",
        lf.request_part("request", 0).alias("method"),
        lf.request_part("request", 1).alias("path"),
        lf.request_part("request", 2).alias("protocol"),
    )


def request_urls(parsed: DataFrame) -> DataFrame:
    """Valid lines with ``url``: the second request part, or ``[error]``."""
    return valid_lines(parsed).withColumn("url", lf.request_url("request"))


def status_classes(parsed: DataFrame) -> DataFrame:
    """Every line with ``status`` (0 when not valid) and ``status_class``."""
    status = F.when(F.col("is_valid"), F.col("status")).otherwise(F.lit(0))
    return parsed.withColumn("status", status).withColumn(
        "status_class", lf.status_class("status", "is_valid")
    )


def referrer_hits(parsed: DataFrame) -> DataFrame:
    """Valid lines whose referrer is neither empty nor exactly ``-``."""
    return valid_lines(parsed).filter(~F.col("referrer").isin("", "-"))


def click_events(parsed: DataFrame) -> DataFrame:
    """Every line keyed by client: ``ip, url, status_class``.

    Lines that do not match get ``error`` in all three, so they share one key.
    """
    valid = F.col("is_valid")
    return parsed.select(
        "*",
        F.when(valid, F.col("ip")).otherwise(F.lit("error")).alias("_ip"),
        F.when(valid, lf.request_url("request")).otherwise(F.lit("error")).alias("url"),
        F.when(valid, lf.status_class("status")).otherwise(F.lit("error")).alias("status_class"),
    ).drop("ip").withColumnRenamed("_ip", "ip")


def request_records(parsed: DataFrame) -> DataFrame:
    """One ``(url, status, agent)`` record per line; ``("error", 0, "error")`` when not valid."""
    valid = F.col("is_valid")
    return parsed.select(
        "*",
        F.when(valid, lf.request_url("request")).otherwise(F.lit("error")).alias("url"),
        F.when(valid, F.col("status")).otherwise(F.lit(0)).alias("_status"),
        F.when(valid, F.col("agent")).otherwise(F.lit("error")).alias("_agent"),
    ).drop("status", "agent").withColumnRenamed("_status", "status").withColumnRenamed("_agent", "agent")


def split_valid(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(parsed valid lines, invalid lines unchanged)``; every input row lands in exactly one."""
    parsed = parse_access_log(lines, value)
    good = parsed.filter(F.col("is_valid"))
    bad = lines.filter(~lf.log_is_valid(value))
    return good, bad


def repair_lines(lines: DataFrame, common_format_hosts: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Add ``repair``, and put the text that matches the log format in ``value``.

    ``repair`` is null for lines that match as they are, ``trimmed`` for those that match without the white space at
    their ends, and ``extended`` for lines of ``common_format_hosts`` that match once the referrer and agent they never
    write are added as ``-``. Other lines keep their text, with ``none``. Lines of other hosts are not extended: one that
    was cut off would pass for a whole one.
    """
    v = F.col(value)
    rest = F.btrim(v, F.lit(" \t\r\n"))
    whole = F.concat(rest, F.lit(' "-" "-"'))
    extends = F.coalesce(F.col("host").isin(*common_format_hosts), F.lit(False)) & lf.log_is_valid(whole)
    repair = F.when(lf.log_is_valid(v), F.lit(None)).when(lf.log_is_valid(rest), F.lit("trimmed")).when(extends, F.lit("extended")).otherwise(F.lit("none"))
    text = F.when(F.col("repair") == "trimmed", rest).when(F.col("repair") == "extended", whole).otherwise(v)
    return lines.withColumn("repair", repair).withColumn(value, text)


def first_arrivals(lines: DataFrame, key: str = "line_id", ts: str = "received_at") -> DataFrame:
    """One row per ``key``: its earliest arrival, all columns unchanged.

    A hash aggregate keeps, per key, the row with the smallest ``ts``; each map task
    reduces its copies before the shuffle.
    """
    cols = lines.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(ts)).alias("_row")
    return lines.groupBy(key).agg(best).select("_row.*")
