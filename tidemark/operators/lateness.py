"""Watermarks and late data for batch replays of a stream.

A stream's watermark trails the highest event time seen so far. Replayed in
ingest order, the watermark of a row is therefore

    wm = max(event time of all rows with a smaller ingest offset) - delay

(null for the first row). A row is late when its time is at or below ``wm``.
For windows with allowed lateness, a (row, window ending at ``e``) pair is

* ``expired`` when ``e - 1 + lateness <= wm``: the window was already purged,
* ``refire`` when it is not expired but ``e - 1 <= wm``: the window fired and
  fires again with this row,
* ``on_time`` otherwise.

The running maximum is global, so it is computed blockwise
(:func:`tidemark.operators.ordered.prefix_max_before`) instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to
from tidemark.operators.ordered import DEFAULT_BLOCK_ROWS, prefix_max_before
from tidemark.operators.windows import assign_windows

ON_TIME, REFIRE, EXPIRED = "on_time", "refire", "expired"


def with_watermark_column(df: DataFrame, order_col: str, time_col: str, delay_ms: int,
                          out_col: str = "watermark", block_rows: int = DEFAULT_BLOCK_ROWS,
                          dedup: bool = False) -> DataFrame:
    """Add the replayed watermark: the highest earlier event time minus ``delay_ms``.

    With ``dedup=True`` identical copies of rows are dropped first (see
    :mod:`tidemark.operators.ordered`).
    """
    return (prefix_max_before(df, order_col, time_col, "__max_before", block_rows, dedup)
            .withColumn(out_col, F.col("__max_before") - F.lit(delay_ms))
            .drop("__max_before"))


def is_late(time: Column, watermark: Column) -> Column:
    """True at or below the watermark, false above it or without one, null without a time."""
    return F.when(time.isNull(), F.lit(None).cast("boolean")).when(watermark.isNull(), F.lit(False)) \
        .otherwise(time <= watermark)


def lateness_audit(df: DataFrame, order_col: str, time_col: str, delay_ms: int,
                   block_rows: int = DEFAULT_BLOCK_ROWS, dedup: bool = False) -> DataFrame:
    """Every row with its watermark and late flag: order, time, watermark, is_late."""
    audited = with_watermark_column(df.select(order_col, time_col), order_col, time_col, delay_ms,
                                    block_rows=block_rows, dedup=dedup)
    return audited.select(order_col, time_col, "watermark",
                          is_late(F.col(time_col), F.col("watermark")).alias("is_late"))


def pair_class(window_end: Column, watermark: Column, lateness_ms: int) -> Column:
    """``on_time``, ``refire`` or ``expired`` for a row in the window ending at ``window_end``."""
    last = window_end - F.lit(1)
    return (
        F.when(watermark.isNull(), F.lit(ON_TIME))
        .when(last + F.lit(lateness_ms) <= watermark, F.lit(EXPIRED))
        .when(last <= watermark, F.lit(REFIRE))
        .otherwise(F.lit(ON_TIME))
    )


def classified_pairs(df: DataFrame, order_col: str, time_col: str, delay_ms: int, size_ms: int,
                     slide_ms: int | None, lateness_ms: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                     dedup: bool = False) -> DataFrame:
    """One row per (row, window) with ``watermark`` and ``pair_class``; null times are dropped."""
    timed = df.where(F.col(time_col).isNotNull())
    marked = with_watermark_column(timed, order_col, time_col, delay_ms, block_rows=block_rows, dedup=dedup)
    return (assign_windows(marked, time_col, size_ms, slide_ms)
            .withColumn("pair_class", pair_class(F.col("window_end"), F.col("watermark"), lateness_ms)))


def late_window_counts(df: DataFrame, keys: list[str], order_col: str, time_col: str, delay_ms: int,
                       size_ms: int, slide_ms: int | None, lateness_ms: int,
                       block_rows: int = DEFAULT_BLOCK_ROWS, dedup: bool = False) -> DataFrame:
    """Final count per key and window of the pairs that were not expired."""
    pairs = classified_pairs(df.select(order_col, time_col, *keys), order_col, time_col, delay_ms,
                             size_ms, slide_ms, lateness_ms, block_rows, dedup)
    return (pairs.where(F.col("pair_class") != F.lit(EXPIRED))
            .groupBy(*keys, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt")))


def fully_expired_rows(df: DataFrame, order_col: str, time_col: str, delay_ms: int, size_ms: int,
                       slide_ms: int | None, lateness_ms: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                       dedup: bool = False) -> DataFrame:
    """Rows all of whose windows had expired when they arrived (the late side output).

    Expiry only gets easier as a window ends earlier, so a row is fully expired
    exactly when its last-ending window is; no per-window rows are needed.
    """
    slide_ms = slide_ms or size_ms
    timed = df.where(F.col(time_col).isNotNull())
    marked = with_watermark_column(timed, order_col, time_col, delay_ms, "__wm", block_rows, dedup)
    last_end = floor_to(time_col, slide_ms) + F.lit(size_ms)
    expired = pair_class(last_end, F.col("__wm"), lateness_ms) == F.lit(EXPIRED)
    return marked.where(expired).drop("__wm")


def drop_closed_windows(windowed: DataFrame, watermark_col: str) -> DataFrame:
    """Keep (row, window) pairs whose window had not closed (``end - 1 > wm``)."""
    wm = F.col(watermark_col)
    return windowed.where(wm.isNull() | (F.col("window_end") - F.lit(1) > wm))
