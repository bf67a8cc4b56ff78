"""Text forms of a call record and helpers for nullable text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALL_FIELDS = ("sid", "call_out", "call_in", "call_type", "call_time", "duration")


def text_or_null(c: Column | str) -> Column:
    """The value as text (numbers in decimal), or the word ``null`` when missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("null"))


def record_line(name: str = "StationLog", fields=CALL_FIELDS) -> Column:
    """``Name(f1,f2,...)``: the record's own text form, nulls written as null."""
    parts = []
    for i, field in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(text_or_null(field))
    return F.concat(F.lit(f"{name}("), *parts, F.lit(")"))

