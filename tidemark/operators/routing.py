"""Routing one stream into named branches and outputs.

* :func:`tag_branches` gives each row the list of branch tags whose predicate
  holds; :func:`select_branch` keeps one branch.
* :func:`route_outputs` copies each row to every output whose predicate holds
  (the main output typically takes every row and a side output a copy of some).
* :func:`write_routed` writes each output of one routed DataFrame to its own
  sink from a single pass over the input, on a batch or inside ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_branches(df: DataFrame, tags: Mapping[str, Column], out_col: str = "tags") -> DataFrame:
    """Add ``out_col``: the tags whose predicate is true (null predicates count as false)."""
    items = [F.when(F.coalesce(pred, F.lit(False)), F.lit(tag)) for tag, pred in tags.items()]
    return df.withColumn(out_col, F.filter(F.array(*items), lambda t: t.isNotNull()))


def select_branch(tagged: DataFrame, tag: str, tags_col: str = "tags") -> DataFrame:
    """The rows carrying ``tag``."""
    return tagged.where(F.array_contains(F.col(tags_col), tag))


def route_outputs(df: DataFrame, outputs: Mapping[str, Column], out_col: str = "output") -> DataFrame:
    """One row per (row, output whose predicate is true), with the output name first."""
    tagged = tag_branches(df, outputs, "__outs")
    return tagged.select(F.explode("__outs").alias(out_col), *df.columns)


def write_routed(routed: DataFrame, sinks: Mapping[str, Callable[[DataFrame], None]],
                 out_col: str = "output") -> None:
    """Write each output to its sink; the routed rows are computed once and reused."""
    routed = routed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, sink in sinks.items():
            sink(routed.where(F.col(out_col) == F.lit(name)).drop(out_col))
    finally:
        routed.unpersist()
