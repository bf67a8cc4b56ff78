"""Live jobs whose rows depend on the order in which calls, logins and lines arrive.

Each job replays its stored table in ingest order, in several parts, and is
stopped and started again between them
(:func:`tidemark.streaming.replay.replay_in_parts`); it returns what its sink
then holds. A live deployment runs the same operators from
:mod:`tidemark.streaming` on its own input stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.text import trimmed_space_tokens
from tidemark.functions.timecols import MS_PER_DAY, epoch_ms, utc_day
from tidemark.operators import enrich, words
from tidemark.operators.dedup import one_per_key
from tidemark.plans import sensors
from tidemark.plans.calls import CALL_COLUMNS, FAIL, SUCCESS, window_size
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table
from tidemark.streaming import stateful
from tidemark.streaming.accumulated import AccumulatedWindows
from tidemark.streaming.calls import (hourly_talk_time_stream, longest_call_stream, window_count_stream,
                                      window_function_stream)
from tidemark.streaming.carried import FailureTimers, GapsToPrevious, RunningTotals
from tidemark.streaming.replay import replay_in_parts
from tidemark.streaming.sinks import AppendLog, UpsertLog, run_draining


def _each_batch(rows: DataFrame, work: str, write: Callable[[DataFrame, int], None],
                mode: str = "append") -> DataStreamWriter:
    return (rows.writeStream.outputMode(mode).option("checkpointLocation", f"{work}/checkpoint")
            .foreachBatch(lambda batch, batch_id: write(batch, batch_id)))


def streaming_call_name_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls with names for listed numbers; the directory is read again for every batch."""
    work = new_work_dir(spark, "live_names")
    named = AppendLog(f"{work}/calls")

    def write(batch: DataFrame, batch_id: int) -> None:
        directory = enrich.resolve_directory(read_table(batch.sparkSession, data_dir, "phone_book"))
        named.write_batch(enrich.replace_with_lookup(batch, ["call_out", "call_in"], directory)
                          .select(*CALL_COLUMNS), batch_id)

    def job(log: DataFrame) -> DataStreamWriter:
        won = log.where(F.col("call_type") == F.lit(SUCCESS))
        return _each_batch(one_per_key(won.select(*CALL_COLUMNS), "seq"), work, write)

    replay_in_parts(read_table(spark, data_dir, "station_log"), "seq", f"{work}/landing", job)
    return named.rows(spark)


def streaming_caller_call_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the caller's previous call, however many batches ago that was."""
    work = new_work_dir(spark, "live_gaps")
    gaps = GapsToPrevious(work, "call_out", "seq", "call_time")
    log = read_table(spark, data_dir, "station_log").select("seq", "call_out", "call_time")
    replay_in_parts(log, "seq", f"{work}/landing", lambda calls: _each_batch(one_per_key(calls, "seq"), work, gaps))
    return gaps.out.rows(spark)


def streaming_station_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful call with its station's total talk time up to and including it."""
    work = new_work_dir(spark, "live_talk_time")
    totals = RunningTotals(work, "sid", ["seq"], "duration", "total_duration")
    log = read_table(spark, data_dir, "station_log").select("seq", "sid", "call_type", "duration")

    def job(calls: DataFrame) -> DataStreamWriter:
        return _each_batch(one_per_key(calls.where(F.col("call_type") == F.lit(SUCCESS)), "seq"), work, totals)

    replay_in_parts(log, "seq", f"{work}/landing", job)
    return totals.out.rows(spark)


def streaming_retract_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog of a live word count: each occurrence withdraws the old total and adds the new one."""
    work = new_work_dir(spark, "live_changelog")
    totals = RunningTotals(work, "word", ["seq", "pos"], F.lit(1), "tot")

    def job(lines: DataFrame) -> DataStreamWriter:
        return _each_batch(words.tokens(lines, keep=("seq",), tokenizer=trimmed_space_tokens, with_pos=True),
                           work, totals)

    replay_in_parts(read_table(spark, data_dir, "text_lines").select("seq", "line"), "seq", f"{work}/landing", job)
    return words.total_changes(totals.out.rows(spark), ["seq", "pos"], "word", "tot")


def _arrival_counts(spark: SparkSession, data_dir: str, name: str, size_ms: int, slide_ms: int) -> DataFrame:
    work = new_work_dir(spark, name)
    counts = UpsertLog(f"{work}/counts", ["sid", "window_start"])
    log = read_table(spark, data_dir, "station_log").select("seq", "sid", epoch_ms("arrival_time").alias("arrived"))

    def job(calls: DataFrame) -> DataStreamWriter:
        return _each_batch(window_count_stream(calls, "arrived", size_ms, slide_ms), work, counts.write_batch, "update")

    replay_in_parts(log, "arrived", f"{work}/landing", job)
    return counts.latest(spark).select("sid", "window_start", "window_end", "cnt")


def streaming_tumbling_count(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Calls per station and window of arrival time, open windows included."""
    return _arrival_counts(spark, data_dir, "live_tumbling", size_ms, size_ms)


def streaming_sliding_count(spark: SparkSession, data_dir: str, size_ms: int = 5_000,
                            slide_ms: int = 3_000) -> DataFrame:
    """Calls per station over the last ``size_ms``, every ``slide_ms`` of arrival time."""
    return _arrival_counts(spark, data_dir, "live_sliding", size_ms, slide_ms)


def streaming_process_window(spark: SparkSession, data_dir: str, size_ms: int = 5_000,
                             window_function: Callable[[Column], Column] = window_size) -> DataFrame:
    """A user function over all calls of a station's arrival-time window, once the window is closed."""
    work = new_work_dir(spark, "live_process_window")
    results = AppendLog(f"{work}/windows")
    log = read_table(spark, data_dir, "station_log").select(*CALL_COLUMNS, epoch_ms("arrival_time").alias("arrived"))

    def job(calls: DataFrame) -> DataStreamWriter:
        windows = window_function_stream(calls, "arrived", size_ms, F.struct(*CALL_COLUMNS), window_function, "n")
        return _each_batch(windows, work, results.write_batch)

    replay_in_parts(log, "arrived", f"{work}/landing", job)
    return results.rows(spark)


def _readings(spark: SparkSession, data_dir: str, name: str, windows: Callable[[str], AccumulatedWindows],
              readings: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``windows`` holds after all sensor readings came in as a stream."""
    work = new_work_dir(spark, name)
    held = windows(f"{work}/windows")
    replay_in_parts(read_table(spark, data_dir, "sensor_readings"), "timestamp", f"{work}/landing",
                    lambda rows: _each_batch(readings(rows), work, held))
    return held.results(spark)


def streaming_sensor_window_aggregate(spark: SparkSession, data_dir: str, size_ms: int = 60_000) -> DataFrame:
    """The user-written mean of each sensor and minute, merged across batches and restarts."""
    return _readings(spark, data_dir, "live_sensor_windows",
                     lambda path: AccumulatedWindows(path, ["id"], "timestamp", size_ms, sensors.MEAN_TEMPERATURE),
                     sensors.measured).select("id", "window_start", "window_end", "cnt", "total", "mean")


def streaming_sensor_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: valid and faulty readings, mean and median, whenever the readings come."""
    rows = _readings(spark, data_dir, "live_sensor_days",
                     lambda path: AccumulatedWindows(path, ["id"], "timestamp", MS_PER_DAY, sensors.daily_readings()),
                     lambda rows: rows)
    return rows.select("id", utc_day("window_start").alias("day"), "readings", "faults", "mean", "median")


def streaming_failure_timer_alert(spark: SparkSession, data_dir: str, timeout_ms: int = 5_000) -> DataFrame:
    """Callees that stay unreachable after a failed call, timed by when the calls arrived."""
    work = new_work_dir(spark, "live_timers")
    timers = FailureTimers(work, "call_in", "arrived", "seq", "failed", timeout_ms)
    failed = F.coalesce(F.col("call_type") == F.lit(FAIL), F.lit(False)).alias("failed")
    log = read_table(spark, data_dir, "station_log").select(
        "seq", "call_in", epoch_ms("arrival_time").alias("arrived"), failed)
    replay_in_parts(log, "arrived", f"{work}/landing",
                    lambda calls: _each_batch(one_per_key(calls, "seq"), work, timers))
    return timers.alerts(spark)


def _late_windows(spark: SparkSession, data_dir: str, name: str, parts: int) -> tuple[UpsertLog, AppendLog]:
    """Run the one-pass allowed-lateness stream; returns its count and side-output sinks."""
    work = new_work_dir(spark, name)
    counts, side = UpsertLog(f"{work}/counts", ["sid", "window_start"]), AppendLog(f"{work}/side")

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts.write_batch(batch.where(F.col("kind") == "count")
                           .select("sid", "window_start", "window_end", "cnt"), batch_id)
        side.write_batch(batch.where(F.col("kind") == "late").select(*CALL_COLUMNS), batch_id)
        batch.unpersist()

    def job(calls: DataFrame) -> DataStreamWriter:
        return _each_batch(stateful.late_windows_stream(calls, "sid", "call_time", 2_000, 5_000, 10_000, 5_000,
                                                        CALL_COLUMNS), work, split)

    log = read_table(spark, data_dir, "station_log").select(*CALL_COLUMNS)
    replay_in_parts(log, "seq", f"{work}/landing", job, parts)
    return counts, side


def streaming_late_window_counts(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Calls per station and sliding window, late calls within the allowed lateness included."""
    return _late_windows(spark, data_dir, "late_window_counts", parts)[0].latest(spark)


def streaming_late_side_output(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Calls whose windows had all expired when they arrived."""
    return _late_windows(spark, data_dir, "late_side_output", parts)[1].rows(spark)


def streaming_longest_call_append(spark: SparkSession, data_dir: str, part_rows: int = 2_500_000) -> DataFrame:
    """Longest successful call per station and sliding window, once the watermark closes the window."""
    work = new_work_dir(spark, "longest_call_append")
    longest = AppendLog(f"{work}/windows")
    replay_in_parts(read_table(spark, data_dir, "station_log").select(*CALL_COLUMNS), "seq", f"{work}/landing",
                    lambda calls: _each_batch(longest_call_stream(calls, 3_000, 10_000, 5_000), work,
                                              longest.write_batch), part_rows=part_rows)
    return longest.rows(spark)


def streaming_station_hourly_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful talk time per station and hour, once the watermark closes the hour."""
    work = new_work_dir(spark, "hourly_talk_time")
    hours = AppendLog(f"{work}/hours")
    replay_in_parts(read_table(spark, data_dir, "station_log").select(*CALL_COLUMNS), "seq", f"{work}/landing",
                    lambda calls: _each_batch(hourly_talk_time_stream(calls, 3_000), work, hours.write_batch))
    return hours.rows(spark)


def streaming_login_triple_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three adjacent failed logins of a user within 20 seconds."""
    work = new_work_dir(spark, "login_triples")
    matches = AppendLog(f"{work}/matches")
    replay_in_parts(read_table(spark, data_dir, "login_events"), "seq", f"{work}/landing",
                    lambda logins: _each_batch(stateful.triple_failure_stream(logins, 20_000, 3_000), work,
                                               matches.write_batch))
    return matches.rows(spark)


def live_failure_alert(spark: SparkSession, data_dir: str, timeout_ms: int = 5_000) -> DataFrame:
    """Alerts per callee on the wall clock, also when no further calls arrive."""
    work = new_work_dir(spark, "live_alerts")
    alerts = AppendLog(f"{work}/alerts")

    def job(calls: DataFrame) -> DataStreamWriter:
        once = one_per_key(calls, "seq", as_ranges=False)
        return _each_batch(stateful.live_failure_alerts(once, timeout_ms), work, alerts.write_batch)

    replay_in_parts(read_table(spark, data_dir, "station_log").select(*CALL_COLUMNS), "seq", f"{work}/landing", job,
                    parts=2, run=lambda writer: run_draining(writer, "1 second", settle_s=timeout_ms / 1000 + 3))
    return alerts.rows(spark)
