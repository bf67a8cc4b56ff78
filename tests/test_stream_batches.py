"""Stream jobs give the same rows however the input is cut into batches, also across a restart."""

import json
import time
import tracemalloc

import pandas as pd
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tidemark.operators.dedup import one_per_key
from tidemark.plans import streams, words
from tidemark.sources.kafka import ConsumedOffsets
from tidemark.streaming.calls import hourly_talk_time_stream
from tidemark.streaming.replay import replay_in_parts
from tidemark.streaming.sinks import AppendLog, UpsertLog, run_draining, run_until_done
from tidemark.streaming.stateful import late_windows_stream, live_failure_alerts, triple_failure_stream

from .duck import assert_same_rows

SCHEMA = "seq long, sid string, call_in string, call_type string, call_time long, duration long"
HOUR = 3_600_000


def _call(seq, call_time, call_type="success"):
    return seq, "000011", "18500000000", call_type, call_time, 5


def _land(spark, folder, *files):
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_copies_go_and_late_calls_stay(spark, scratch):
    folder, log = f"{scratch}/calls", UpsertLog(f"{scratch}/counts", ["sid"])
    # Ever older calls, and in each file a copy of one from the file before.
    files = [[_call(10 * k + j, (10 - k) * HOUR) for j in range(3)] + [_call(10 * (k - 1), 0)] * (k > 0) for k in range(6)]
    for part in (files[:3], files[3:]):
        _land(spark, folder, *part)
        counts = one_per_key(_stream(spark, folder), "seq").groupBy("sid").agg(F.count(F.lit(1)).alias("cnt"))
        run_until_done(counts.writeStream.outputMode("update").option("checkpointLocation", f"{scratch}/checkpoint")
                       .foreachBatch(log.write_batch))
    assert [r.cnt for r in log.latest(spark).collect()] == [18]


def test_calls_behind_the_watermark_count_while_their_hour_is_open(spark, scratch):
    folder, log = f"{scratch}/calls", AppendLog(f"{scratch}/hours")
    times = [60_000 * k for k in range(1, 7)] + [10_000, 20_000, 5 * HOUR, 6 * HOUR]
    _land(spark, folder, *[[_call(k, t)] for k, t in enumerate(times)])
    hours = hourly_talk_time_stream(_stream(spark, folder), delay_ms=3_000)
    run_until_done(hours.writeStream.outputMode("append").option("checkpointLocation", f"{scratch}/checkpoint")
                   .foreachBatch(log.write_batch))
    assert [(r.calls, r.talk_seconds) for r in log.rows(spark).where("window_start = 0").collect()] == [(8, 40)]


def test_expired_timer_fires_before_a_later_call_cancels_it(spark, scratch):
    folder, log = f"{scratch}/calls", AppendLog(f"{scratch}/alerts")
    for call_type in ("fail", "success"):
        _land(spark, folder, [_call(len(call_type), 0, call_type)])
        alerts = live_failure_alerts(_stream(spark, folder), timeout_ms=5_000)
        run_draining(alerts.writeStream.outputMode("append").option("checkpointLocation", f"{scratch}/checkpoint")
                     .foreachBatch(log.write_batch), timeout_s=60)
        time.sleep(5)
    assert log.rows(spark).count() == 1


def test_many_callees_share_state_and_get_their_own_alerts(spark, scratch):
    folder, log = f"{scratch}/calls", AppendLog(f"{scratch}/alerts")
    # Every third callee answers after the failure.
    calls = [(k, "s", f"c{k}", "fail", 0, 0) for k in range(3000)]
    calls += [(3000 + k, "s", f"c{k}", "success", 0, 5) for k in range(0, 3000, 3)]
    _land(spark, folder, calls)
    query = run_draining(live_failure_alerts(_stream(spark, folder), timeout_ms=3_000).writeStream.outputMode("append")
                         .option("checkpointLocation", f"{scratch}/checkpoint").foreachBatch(log.write_batch),
                         "1 second", settle_s=6, timeout_s=90)
    assert sorted(r.call_in for r in log.rows(spark).collect()) == sorted(f"c{k}" for k in range(3000) if k % 3)
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 1024


def test_many_users_share_state_and_match_alone(spark, scratch):
    folder, log = f"{scratch}/logins", AppendLog(f"{scratch}/matches")
    schema = "user_name string, seq long, event_time long, event_type string"
    # Two failures of each user come in the first file and one in the second; only even users fail there.
    first = [(f"u{k}", 2 * k + j, 100_000 + j, "type_1") for k in range(3000) for j in range(2)]
    second = [(f"u{k}", 6000 + k, 110_000, f"type_{1 - k % 2}") for k in range(3000)]
    for rows in (first, second, [("last", 9000, 900_000, "type_0")]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        query = run_until_done(triple_failure_stream(stream).writeStream.option("checkpointLocation", f"{scratch}/checkpoint")
                               .foreachBatch(log.write_batch))
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 1024
    got = sorted((r.user_name, r.first_seq, r.second_seq, r.third_seq) for r in log.rows(spark).collect())
    assert got == sorted((f"u{k}", 2 * k, 2 * k + 1, 6000 + k) for k in range(0, 3000, 2))


def test_late_calls_leave_before_the_next_piece_is_read(spark, scratch, monkeypatch):
    class State:
        exists, get = True, ([], [])

        def getCurrentWatermarkMs(self):
            return 1_000_000

        def update(self, value):
            self.get = value

    steps = []
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", lambda rows, step, *args: steps.append(step))
    _land(spark, f"{scratch}/calls", [_call(0, 0)])
    late_windows_stream(_stream(spark, f"{scratch}/calls"), "sid", "call_time", 2_000, 5_000, 10_000, 5_000,
                        ["seq", "sid", "call_time"])
    read, state = [], State()

    def pieces():
        for k in range(3):
            read.append(k)
            yield pd.DataFrame({"sid": "s", "call_time": [1_000, 2_000_001], "seq": [2 * k, 2 * k + 1]})

    out = steps[0](("s",), pieces(), state)
    assert next(out).seq.tolist() == [0] and read == [0]
    rest = pd.concat(list(out))
    assert rest[rest.kind == "late"].seq.tolist() == [2, 4]
    assert dict(zip(*state.get, strict=True)) == {1_995_000: 3, 2_000_000: 3}
    assert rest[rest.kind == "count"].cnt.tolist() == [3, 3]


def test_a_busy_station_needs_few_bytes_per_window(spark, scratch, monkeypatch):
    class State:
        exists = False

        def getCurrentWatermarkMs(self):
            return -1

        def update(self, value):
            self.windows = len(value[0])

    steps = []
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", lambda rows, step, *args: steps.append(step))
    _land(spark, f"{scratch}/calls", [_call(0, 0)])
    late_windows_stream(_stream(spark, f"{scratch}/calls"), "sid", "call_time", 2_000, 5_000, 10_000, 5_000,
                        ["seq", "sid", "call_time"])
    pieces = (pd.DataFrame({"sid": "s", "call_time": range(at * 5_000, (at + 10_000) * 5_000, 5_000), "seq": 0})
              for at in range(0, 300_000, 10_000))
    state, calls = State(), 0
    tracemalloc.start()
    try:
        for rows in steps[0](("s",), pieces, state):
            calls += rows.cnt.sum()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (state.windows, calls) == (300_001, 600_000)
    assert peak < 120 * state.windows


def test_large_tables_are_replayed_in_more_parts(spark, scratch):
    sizes = []

    def job(calls):
        return (calls.writeStream.option("checkpointLocation", f"{scratch}/checkpoint")
                .foreachBatch(lambda batch, _: sizes.append(batch.count())))

    replay_in_parts(spark.range(1000), "id", f"{scratch}/landing", job, parts=2, part_rows=250)
    assert sizes == [250] * 4


def test_topic_jobs_store_offsets_and_all_records(spark, sf_dir, scratch):
    records = spark.read.parquet(f"{sf_dir}/kafka_records.parquet").where("topic = 'word-lines'")
    got = streams.kafka_value_consume(spark, sf_dir)
    assert got.count() == records.count() and got.where("value IS NULL").count() == records.where("value IS NULL").count()
    offsets = ConsumedOffsets(f"{scratch}/offsets")
    for batch_id, rows in enumerate([[("a", 0, 5), ("a", 1, 2)], [("a", 0, 9), ("b", 0, 0)]]):
        offsets.store(spark.createDataFrame(rows, "topic string, partition int, offset long"), batch_id)
    assert json.loads(offsets.starting(spark)) == {"a": {"0": 10, "1": 3}, "b": {"0": 1}}


def test_token_messages_equal_sql(spark, sf_dir):
    assert_same_rows(streams.kafka_token_publish(spark, sf_dir), words.KAFKA_TOKEN_PUBLISH_SQL, sf_dir)
