"""Text expressions for posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units, as the posting platform counts it.

    A character outside the Basic Multilingual Plane counts 2; nothing is trimmed
    or normalized. Big-endian UTF-16 has no byte-order mark, so bytes / 2 is exact.
    """
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def split_tokens(text: str | Column) -> Column:
    """Tokens of the text split at the space character U+0020, empty ones dropped.

    Tabs, newlines, no-break spaces, punctuation and case stay inside tokens.
    """
    return F.filter(F.split(_col(text), " "), lambda t: t != F.lit(""))
