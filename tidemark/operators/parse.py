"""Parsing raw comma-separated call lines into typed call records.

Two dialects are supported:

* :func:`parse_call_fields` is the lenient ingest rule: split at every comma,
  drop trailing empty fields, need at least six fields (extra ones are
  ignored), trim each of the first six of characters at or below U+0020, and
  require whole decimal numbers (optional sign, bigint range) in fields five
  and six. Quotes are ordinary characters.
* :func:`strict_csv_fields` is the declared-table rule: exactly six fields,
  strings kept exactly, fields five and six whole numbers with nothing around
  them.

Both add a ``reason`` column that is null for an accepted line, so one pass
yields the typed table and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.records import CALL_FIELDS
from tidemark.functions.text import trim_control

# A whole decimal number with an optional sign, matched to the very end.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

TOO_FEW_FIELDS = "too_few_fields"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_CALL_TIME = "bad_call_time"
BAD_DURATION = "bad_duration"


def _to_long(text: Column) -> Column:
    """The bigint value of ``text`` if it is a whole number in range, else null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def parse_call_fields(df: DataFrame, line_col: str = "line", names=CALL_FIELDS) -> DataFrame:
    """Add the six typed call fields and ``reason`` (null when the line is accepted)."""
    stripped = F.regexp_replace(F.col(line_col), r",+\z", "")
    parts = F.split(stripped, ",", -1)
    enough = F.size(parts) >= 6
    fields = [trim_control(F.get(parts, i)) for i in range(6)]
    t5, t6 = _to_long(fields[4]), _to_long(fields[5])
    out = df.select(
        "*",
        *[fields[i].alias(names[i]) for i in range(4)],
        t5.alias(names[4]), t6.alias(names[5]),
    )
    reason = (
        F.when(F.col(line_col).isNull() | ~enough, F.lit(TOO_FEW_FIELDS))
        .when(F.col(names[4]).isNull(), F.lit(BAD_CALL_TIME))
        .when(F.col(names[5]).isNull(), F.lit(BAD_DURATION))
    )
    return out.withColumn("reason", reason)


def strict_csv_fields(df: DataFrame, line_col: str = "line", names=("f1", "f2", "f3", "f4", "f5", "f6")) -> DataFrame:
    """Add ``f1``..``f6`` (four strings, two bigints) and ``reason`` for the strict rule."""
    parts = F.split(F.col(line_col), ",", -1)
    exact = F.size(parts) == 6
    out = df.select(
        "*",
        *[F.get(parts, i).alias(names[i]) for i in range(4)],
        _to_long(F.get(parts, 4)).alias(names[4]),
        _to_long(F.get(parts, 5)).alias(names[5]),
    )
    reason = (
        F.when(F.col(line_col).isNull() | ~exact, F.lit(WRONG_FIELD_COUNT))
        .when(F.col(names[4]).isNull(), F.lit(BAD_CALL_TIME))
        .when(F.col(names[5]).isNull(), F.lit(BAD_DURATION))
    )
    return out.withColumn("reason", reason)


def accepted(parsed: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Accepted rows without ``reason``; with ``on_error="fail"`` a bad line raises."""
    if on_error == "fail":
        parsed = parsed.withColumn(
            "reason", F.when(F.col("reason").isNotNull(),
                             F.raise_error(F.concat(F.lit("bad call line: "), F.col("reason")))))
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame, keep=("seq",), line_col: str = "line") -> DataFrame:
    """The quarantine: kept columns, the raw line and the reason it was rejected."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, line_col, "reason")
