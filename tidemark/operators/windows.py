"""Tumbling and sliding time windows on epoch-millisecond columns.

A row is assigned to each window ``[start, start + size)`` that holds its time,
with starts at multiples of the slide. The assignment is an ``explode`` of a
short array (one or two elements here), after which every windowed result is a
plain ``groupBy`` with partial aggregation before the shuffle, so a hot key
costs one partial row per task rather than a skewed partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timecols import window_starts


def assign_windows(df: DataFrame, time_col: str, size_ms: int, slide_ms: int | None = None,
                   start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """One row per (row, window holding its time); rows with a null time are dropped."""
    return (
        df.where(F.col(time_col).isNotNull())
        .withColumn(start_col, F.explode(window_starts(time_col, size_ms, slide_ms)))
        .withColumn(end_col, F.col(start_col) + F.lit(size_ms))
    )


def window_count(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                 slide_ms: int | None = None, out_col: str = "cnt") -> DataFrame:
    """Rows per key and window, for windows with at least one row."""
    return (
        assign_windows(df.select(*keys, time_col), time_col, size_ms, slide_ms)
        .groupBy(*keys, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias(out_col))
    )


def window_groups(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                  slide_ms: int | None = None) -> DataFrame:
    """Distinct (window, key) pairs that have rows, with no aggregate."""
    return (
        assign_windows(df.select(*keys, time_col), time_col, size_ms, slide_ms)
        .select("window_start", "window_end", *keys)
        .distinct()
    )


def window_max_record(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                      slide_ms: int | None, rank_cols: Sequence[str], record_cols: Sequence[str]) -> DataFrame:
    """The whole record with the largest ``rank_cols`` per key and window.

    ``rank_cols`` are compared left to right (for example duration, then the
    ingest offset so the later arrival wins a tie); a null rank loses. The
    reduction is a struct ``max``, which Spark combines partially on each task
    before the shuffle.
    """
    payload = [c for c in record_cols if c not in rank_cols and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in rank_cols], *[F.col(c) for c in payload])).alias("__best")
    out = (
        assign_windows(df, time_col, size_ms, slide_ms)
        .groupBy(*keys, "window_start", "window_end")
        .agg(best)
    )
    return out.select(*keys, "window_start", "window_end", *[F.col(f"__best.{c}").alias(c) for c in record_cols
                                                             if c not in keys])


def process_windows(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                    slide_ms: int | None, fn: Callable[[pd.DataFrame], pd.DataFrame],
                    result_schema: T.StructType | str) -> DataFrame:
    """Hand all rows of each key's window to ``fn`` as one pandas DataFrame.

    ``fn`` gets the window's rows (with ``window_start`` and ``window_end``) and
    returns the result rows, whose columns follow ``result_schema``. The rows
    of one window are held in memory together, so prefer :func:`window_count`
    or :mod:`tidemark.operators.aggregates` when the function is mergeable.
    """
    windowed = assign_windows(df, time_col, size_ms, slide_ms)
    return windowed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, result_schema)


def count_rows(keys: Sequence[str], out_col: str = "n") -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A window function for :func:`process_windows` that returns the number of rows."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[:1]
        out = first[[*keys, "window_start", "window_end"]].copy()
        out[out_col] = len(pdf)
        return out
    return fn


def array_windows(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                  slide_ms: int | None, row: Column, fn: Callable[[Column], Column],
                  out_col: str) -> DataFrame:
    """Collect each window's rows as an array and apply a Column function to it."""
    windowed = assign_windows(df, time_col, size_ms, slide_ms)
    return (
        windowed.groupBy(*keys, "window_start", "window_end")
        .agg(F.collect_list(row).alias("__rows"))
        .select(*keys, "window_start", "window_end", fn(F.col("__rows")).alias(out_col))
    )
