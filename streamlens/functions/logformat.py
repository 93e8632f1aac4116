"""The access-log line grammar as Spark column expressions.

A line is valid when the whole value matches ``LOG_PATTERN``: the combined log
format ``ip ident user [time] "request" status bytes "referrer" "agent"``, where the
quoted fields may hold backslash escapes such as ``\\"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The combined log format, anchored at both ends. Groups 1-9: ip, ident, user,
# time, request, status, bytes, referrer, agent.
# The possessive quantifiers keep matching free of recursion: a client may send thousands of escaped quotes.
LOG_PATTERN = (
    r'\A(\S+) (\S+) (\S+) \[([^\]]+)\] "([^"\\]*+(?:\\.[^"\\]*+)*+)" (\d{3}) (\S+) '
    r'"([^"\\]*+(?:\\.[^"\\]*+)*+)" "([^"\\]*+(?:\\.[^"\\]*+)*+)"\z'
)

# Group numbers of the fields in LOG_PATTERN.
GROUPS = {"ip": 1, "ident": 2, "user": 3, "time": 4, "request": 5, "status": 6, "bytes": 7, "referrer": 8, "agent": 9}

# The time field: day/month/year:hour:minute:second and a +hhmm or -hhmm offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

ERROR_PART = "[error]"

# Joins the nine groups of a matching line in one replacement pass (U+0001 between groups).
SEPARATOR = "\u0001"
JOIN_TEMPLATE = SEPARATOR.join(f"${i}" for i in range(1, 10))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_is_valid(value: str | Column = "value") -> Column:
    """True when the whole line matches the log format; false for null lines."""
    return F.coalesce(_col(value).rlike(LOG_PATTERN), F.lit(False))


def joined_groups(value: str | Column = "value") -> Column:
    """A matching line rewritten as its nine groups joined by ``SEPARATOR``; other lines unchanged."""
    return F.regexp_replace(_col(value), LOG_PATTERN, JOIN_TEMPLATE)


def log_group(name: str, value: str | Column = "value") -> Column:
    """One field of the line as written, or null when the line is not valid."""
    v = _col(value)
    return F.when(log_is_valid(v), F.regexp_extract(v, LOG_PATTERN, GROUPS[name]))


def log_status(value: str | Column = "value") -> Column:
    """The three-digit status as INT, null for lines that are not valid."""
    return log_group("status", value).cast("int")


def log_bytes(value: str | Column = "value") -> Column:
    """Response size as BIGINT; null unless the field is all decimal digits."""
    b = log_group("bytes", value)
    return F.when(b.rlike(r"\A[0-9]+\z"), b.try_cast("bigint"))


def log_time(value: str | Column = "value") -> Column:
    """The logged instant, converted to UTC; null when the field does not parse."""
    return F.try_to_timestamp(log_group("time", value), F.lit(LOG_TIME_FORMAT))


def request_split(request: str | Column) -> Column:
    """The request without trailing spaces, split at every single space."""
    return F.split(F.rtrim(_col(request)), " ")


def request_url(request: str | Column) -> Column:
    """Second part of the request, or ``[error]`` when there is none."""
    return F.coalesce(F.get(request_split(request), 1), F.lit(ERROR_PART))


def url_host(url: str | Column) -> Column:
    """Host of an absolute URL with A-Z as a-z, without user and port; ``[error]`` when there is none."""
    authority = F.regexp_extract(_col(url), r"\A[A-Za-z][A-Za-z0-9+.-]*+://([^/?#]*+)", 1)
    host = F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]*+\z", "")
    return F.when(host != "", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lit(ERROR_PART))


def request_part(request: str | Column, index: int) -> Column:
    """Part ``index`` (0 method, 1 path, 2 protocol) when the request has exactly three parts."""
    parts = request_split(request)
    return F.when(F.size(parts) == 3, F.get(parts, index)).otherwise(F.lit(ERROR_PART))


def status_class(status: str | Column, valid: str | Column | None = None) -> Column:
    """``Success`` for 200-299, ``Failure`` for 500-599, ``Other`` for all else.

    When ``valid`` is given, rows where it is false are ``Other`` as well.
    """
    s = _col(status)
    ok = F.lit(True) if valid is None else _col(valid)
    return (
        F.when(ok & s.between(200, 299), F.lit("Success"))
        .when(ok & s.between(500, 599), F.lit("Failure"))
        .otherwise(F.lit("Other"))
    )
