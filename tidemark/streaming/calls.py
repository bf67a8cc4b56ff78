"""Streaming forms of the call-log window jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms
from tidemark.operators.dedup import one_per_key
from tidemark.streaming.stateful import event_time

LONGEST_CALL_RECORD = ["seq", "call_out", "call_in", "call_type", "call_time", "duration"]


def longest_call_stream(calls: DataFrame, delay_ms: int, size_ms: int, slide_ms: int,
                        success: str = "success") -> DataFrame:
    """Longest successful call per station and sliding window, for append mode.

    Every call moves the watermark, failures included, because the filter is
    applied inside the aggregate rather than before the watermark; a window is
    emitted once, when the watermark passes its end, and later rows for it are
    dropped. A call behind the watermark still counts while one of its windows
    is open. Stored copies of a call cannot change a maximum, so they stay.
    """
    timed = event_time(calls, "call_time", delay_ms)
    won = (F.col("call_type") == F.lit(success)) & F.col("duration").isNotNull()
    best = F.max(F.when(won, F.struct("duration", "seq", "call_out", "call_in", "call_type", "call_time")))
    return (timed.groupBy(F.window("event_time", f"{size_ms} milliseconds", f"{slide_ms} milliseconds"), "sid")
            .agg(best.alias("b"))
            .where(F.col("b").isNotNull())
            .select("sid", epoch_ms("window.start").alias("window_start"),
                    epoch_ms("window.end").alias("window_end"),
                    *[F.col(f"b.{c}").alias(c) for c in LONGEST_CALL_RECORD]))


def hourly_talk_time_stream(calls: DataFrame, delay_ms: int, size_ms: int = 3_600_000,
                            success: str = "success", dedup_key: str | None = "seq") -> DataFrame:
    """Successful calls and talk time per station and event-time window, for append mode.

    Every call moves the watermark; only successes are counted. A window is
    emitted once, when the watermark passes its end; copies sharing
    ``dedup_key`` count once. They are removed before the watermark is set, so
    a call behind it still counts while its window is open.
    """
    timed = event_time(one_per_key(calls, dedup_key) if dedup_key else calls, "call_time", delay_ms)
    won = F.col("call_type") == F.lit(success)
    return (timed.groupBy(F.window("event_time", f"{size_ms} milliseconds"), "sid")
            .agg(F.count(F.when(won, F.lit(1))).alias("calls"),
                 F.coalesce(F.sum(F.when(won, F.col("duration"))), F.lit(0)).cast("long").alias("talk_seconds"))
            .where(F.col("calls") > 0)
            .select("sid", epoch_ms("window.start").alias("window_start"),
                    epoch_ms("window.end").alias("window_end"), "calls", "talk_seconds"))


def window_count_stream(calls: DataFrame, time_col: str, size_ms: int, slide_ms: int,
                        key: str = "sid", dedup_key: str = "seq") -> DataFrame:
    """Rows per ``key`` and window of ``time_col`` (epoch ms), for update mode.

    The input arrives in order of ``time_col``, so the watermark follows it
    without delay and the state holds open windows only. Copies count once.
    """
    timed = event_time(one_per_key(calls, dedup_key), time_col, 0)
    return (timed.groupBy(F.window("event_time", f"{size_ms} milliseconds", f"{slide_ms} milliseconds"), key)
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(key, epoch_ms("window.start").alias("window_start"),
                    epoch_ms("window.end").alias("window_end"), "cnt"))


def window_function_stream(calls: DataFrame, time_col: str, size_ms: int, row: Column, fn: Callable[[Column], Column],
                           out_col: str, delay_ms: int = 0, key: str = "sid", dedup_key: str = "seq") -> DataFrame:
    """``fn`` of all rows of each ``key`` and tumbling window, for append mode.

    The state buffers a window's rows until the watermark, ``delay_ms`` behind the
    latest ``time_col`` (epoch ms), passes its end; then ``fn`` gets them as one
    array of ``row`` structs. Copies count once.
    """
    timed = event_time(one_per_key(calls, dedup_key), time_col, delay_ms)
    return (timed.groupBy(F.window("event_time", f"{size_ms} milliseconds"), key).agg(F.collect_list(row).alias("rows"))
            .select(key, epoch_ms("window.start").alias("window_start"), epoch_ms("window.end").alias("window_end"),
                    fn(F.col("rows")).alias(out_col)))
