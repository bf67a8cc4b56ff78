"""Live jobs, stopped and started between parts of their input, equal their batch forms."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import calls, live, sensors, streams, words
from tidemark.operators.timers import timer_alerts
from tidemark.functions.timecols import epoch_ms
from tidemark.streaming.carried import FailureTimers, GapsToPrevious, RunningTotals
from tidemark.streaming.keyed_state import KeyedState

from .duck import assert_same_rows

SAME_AS_BATCH = [
    (live.streaming_call_name_enrichment, calls.CALL_NAME_ENRICHMENT_SQL),
    (live.streaming_caller_call_interval, calls.CALLER_CALL_INTERVAL_SQL),
    (live.streaming_station_talk_time, calls.STATION_TALK_TIME_RUNNING_SQL),
    (live.streaming_tumbling_count, calls.TUMBLING_COUNT_SQL),
    (live.streaming_sliding_count, calls.SLIDING_COUNT_SQL),
    (live.streaming_retract_changelog, words.RETRACT_CHANGELOG_SQL),
    (live.streaming_sensor_window_aggregate, sensors.SENSOR_WINDOW_AGGREGATE_SQL),
    (live.streaming_sensor_daily_report, sensors.SENSOR_DAILY_REPORT_SQL),
    (streams.checkpointed_word_count, words.CHECKPOINTED_WORD_COUNT_SQL),
    (streams.station_log_dedup_merge, calls.STATION_LOG_DEDUP_MERGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SAME_AS_BATCH, ids=[c[0].__name__ for c in SAME_AS_BATCH])
def test_live_job_equals_batch(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_timers_equal_batch_in_arrival_order(spark, data_root, folder):
    log = calls.station_log(spark, f"{data_root}/{folder}").select(
        "seq", "call_in", "call_type", epoch_ms("arrival_time").alias("t")).distinct()
    want = timer_alerts(log, "call_in", ["t", "seq"], "t", F.col("call_type") == "fail", 5_000)
    got = live.streaming_failure_timer_alert(spark, f"{data_root}/{folder}")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_repeated_batch_changes_nothing(spark, scratch):
    totals = RunningTotals(f"{scratch}/totals", "k", ["seq"], "v", "total", block_rows=2, buckets=3)
    gaps = GapsToPrevious(f"{scratch}/gaps", "k", "seq", "t", block_rows=2, buckets=3)
    batches = [[("a", 1, 5, 10), (None, 2, 1, 10), ("a", 3, None, None)], [("b", 4, 7, 11), ("a", 5, -2, 40)],
               [("a", 6, 1, 35), (None, 7, 1, 10)]]
    for batch_id in (0, 1, 1, 2, 2):
        batch = spark.createDataFrame(batches[batch_id], "k string, seq long, v long, t long")
        totals(batch, batch_id)
        gaps(batch, batch_id)
    assert {r.seq: r.total for r in totals.out.rows(spark).collect()} == {1: 5, 2: 1, 3: 5, 4: 7, 5: 3, 6: 4, 7: 2}
    assert {r.seq: r.gap_ms for r in gaps.out.rows(spark).collect()} == {5: 30, 6: -5, 7: 0}


def test_timer_fires_when_other_keys_move_time_on(spark, scratch):
    timers = FailureTimers(scratch, "k", "t", "seq", "failed", 5)
    batches = [[("a", 0, 1, True), ("b", 3, 2, True)], [("c", 6, 3, False)], [("b", 7, 4, False)], []]
    for batch_id in (0, 1, 1, 2, 3):
        timers(spark.createDataFrame(batches[batch_id], "k string, t long, seq long, failed boolean"), batch_id)
        if batch_id == 1:
            assert [tuple(r) for r in timers.fired.rows(spark).collect()] == [("a", 5)]
    assert [tuple(r) for r in timers.alerts(spark).collect()] == [("a", 5)]


def test_clock_windows_count_every_call_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    counts = streams.processing_time_window_count_live(spark, folder, parts=3)
    assert counts.agg(F.sum("cnt")).first()[0] == calls.station_log(spark, folder).select("seq").distinct().count()
    assert counts.where("window_end - window_start <> 5000 OR window_start % 5000 <> 0").isEmpty()


def test_a_batch_reads_the_buckets_of_its_keys(spark, scratch):
    state = KeyedState(f"{scratch}/state", ["k"], buckets=50)

    def write(batch_id, values):
        rows = spark.createDataFrame(list(values.items()), "k string, v long")
        touched = state.touched(rows)
        state.write_batch(rows, batch_id, touched)
        return touched

    everything = {f"k{n}": n for n in range(500)} | {None: -1}
    assert len(write(0, everything)) == 50
    touched = write(1, {"k7": 70, None: -2})
    assert len(touched) <= 2
    for latest in (state, KeyedState(f"{scratch}/state", ["k"], buckets=50)):
        small = latest.before(spark, 2, touched)
        assert {f.split("bucket=")[1].split("/")[0] for f in small.inputFiles()} == set(map(str, touched))
        assert small.count() < 60 and {r.k: r.v for r in small.where("k = 'k7' OR k IS NULL").collect()} == {"k7": 70, None: -2}
        assert {r.k: r.v for r in latest.before(spark, 2, range(50)).collect()} == everything | {"k7": 70, None: -2}
        assert {r.k: r.v for r in latest.before(spark, 1, range(50)).collect()} == everything


def test_process_window_equals_batch_for_closed_windows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = {tuple(r) for r in calls.tumbling_process_window(spark, folder).collect()}
    got = live.streaming_process_window(spark, folder).collect()
    last = max(end for _, _, end, _ in want)
    assert {tuple(r) for r in got} == {r for r in want if r[2] < last} and len(got) > 0.9 * len(want)
