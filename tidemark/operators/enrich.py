"""Lookup enrichment against a directory table (number -> name).

The directory may list a number several times. :func:`resolve_directory`
reduces it to one row per number (the smallest non-null name), so joining it
can never multiply the fact rows. The join is a plain left join: with adaptive
execution Spark broadcasts the directory when its measured size is under the
broadcast threshold and falls back to a sort-merge join (with skew splitting for
hot numbers) when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_directory(directory: DataFrame, key: str = "phone_num", value: str = "name") -> DataFrame:
    """One row per key: the smallest non-null value by code-point order, else null."""
    return directory.groupBy(key).agg(F.min(value).alias(value))


def replace_with_lookup(facts: DataFrame, columns: Sequence[str], resolved: DataFrame,
                        key: str = "phone_num", value: str = "name") -> DataFrame:
    """Replace each of ``columns`` with the looked-up value when the key is listed.

    A listed key with a null value becomes null; an unlisted key keeps its value;
    a null column stays null. Row count and other columns are unchanged.
    """
    out = facts
    for i, c in enumerate(columns):
        look = resolved.select(F.col(key).alias(f"__k{i}"), F.col(value).alias(f"__v{i}"),
                               F.lit(True).alias(f"__hit{i}"))
        out = (out.join(look, out[c] == look[f"__k{i}"], "left")
               .withColumn(c, F.when(F.col(f"__hit{i}"), F.col(f"__v{i}")).otherwise(F.col(c)))
               .drop(f"__k{i}", f"__v{i}", f"__hit{i}"))
    return out


def unlisted_numbers(facts: DataFrame, columns: Sequence[str], directory: DataFrame,
                     key: str = "phone_num", out_col: str = "number", count_col: str = "calls") -> DataFrame:
    """Values of ``columns`` the directory does not list, with the rows they appear in.

    A row counts once per distinct value (a call to itself counts once). Counts
    are aggregated before the anti join, so hot numbers are combined on each
    task and the join sees one row per number.
    """
    values = F.array_distinct(F.filter(F.array(*[F.col(c) for c in columns]), lambda v: v.isNotNull()))
    counts = (facts.select(F.explode(values).alias(out_col))
              .groupBy(out_col).agg(F.count(F.lit(1)).alias(count_col)))
    listed = directory.select(F.col(key).alias(out_col)).distinct()
    return counts.join(listed, out_col, "left_anti")
