"""Streaming jobs: resuming from checkpoints, idempotent sinks and stateful operators."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.sinks import files
from tidemark.sinks.kv import HashSink
from tidemark.sources.replay import FileLog, read_replay_stream
from tidemark.streaming import stateful
from tidemark.streaming import words as stream_words
from tidemark.streaming.calls import longest_call_stream
from tidemark.streaming.sinks import AppendLog, UpsertLog, merge_by_key, run_draining, run_until_done


def land(folder, name, table, **options):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name), **options)


def lines_table(lines, start=0):
    return pa.table({"seq": pa.array(range(start, start + len(lines)), pa.int64()), "line": lines})


def counts(df):
    return {r.word: r.cnt for r in df.collect()}


def test_word_count_resumes_without_loss_or_double_counting(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    land(landing, "a.parquet", lines_table(["a b", "a", "", " b"]))
    log = UpsertLog(f"{work}/counts", ["word"])

    def run():
        stream = spark.readStream.schema("seq long, line string").option("maxFilesPerTrigger", 1).parquet(landing)
        run_until_done(stream_words.count_writer(stream, log, f"{work}/checkpoint"))

    run()
    assert counts(log.latest(spark)) == {"a": 2, "b": 2, "": 2}
    land(landing, "b.parquet", lines_table(["b c"], 4))
    run()
    run()
    assert counts(log.latest(spark)) == {"a": 2, "b": 3, "": 2, "c": 1}


def test_replay_source_reads_ranges_and_resumes(spark, scratch):
    folder, out, cp = f"{scratch}/table", f"{scratch}/out", f"{scratch}/cp"
    land(folder, "1.parquet", pa.table({"id": ["x"] * 7, "v": [float(i) for i in range(7)]}))

    def run():
        stream = read_replay_stream(spark, folder, f"{scratch}/files", rows_per_split=2)
        run_until_done(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", cp))

    run()
    land(folder, "2.parquet", pa.table({"id": ["y", "y"], "v": [float("nan"), None]}))
    run()
    got = spark.read.parquet(out)
    assert got.count() == 9
    assert got.where(F.col("id") == "y").count() == 2


def test_replay_source_reads_an_older_file_that_comes_late(spark, scratch):
    folder, out = f"{scratch}/table", AppendLog(f"{scratch}/out")

    def run():
        stream = read_replay_stream(spark, folder, f"{scratch}/files", max_rows_per_trigger=4)
        run_until_done(stream.writeStream.option("checkpointLocation", f"{scratch}/cp").foreachBatch(out.write_batch))

    land(folder, "b.parquet", pa.table({"k": list(range(6))}))
    run()  # stops within the file
    land(folder, "a.parquet", pa.table({"k": [10, 11, 12]}))
    os.utime(f"{folder}/a.parquet", (0, 0))
    for _ in range(3):
        run()
    assert [sorted(r.k for r in out.batch(spark, n).collect()) for n in range(3)] == [[0, 1, 2, 3], [4, 5, 10, 11], [12]]


def test_ranges_end_with_row_groups(scratch):
    folder = f"{scratch}/table"
    land(folder, "a.parquet", pa.table({"k": list(range(10))}), row_group_size=3)
    land(folder, "b.parquet", pa.table({"k": list(range(4))}))
    log = FileLog(folder, f"{scratch}/files")
    assert log.refresh() == 14 and FileLog(folder, f"{scratch}/files").starts == log.starts == [0, 10, 14]
    ranges = [(os.path.basename(file)[0], start, end) for file, start, end in log.ranges(1, 13, 4)]
    assert ranges == [("a", 1, 6), ("a", 6, 10), ("b", 0, 3)]


def test_rate_limited_replay_gives_several_batches(spark, scratch):
    folder, work = f"{scratch}/table", f"{scratch}/work"
    land(folder, "1.parquet", pa.table({"k": list(range(10))}))
    sink = AppendLog(f"{work}/rows")
    stream = read_replay_stream(spark, folder, f"{work}/files", max_rows_per_trigger=3)
    run_draining(stream.writeStream.option("checkpointLocation", f"{work}/cp").foreachBatch(sink.write_batch))
    got = sink.rows(spark, with_batch=True)
    assert sorted(r.k for r in got.collect()) == list(range(10))
    assert got.select("batch_id").distinct().count() >= 4


class FileHash:
    """A stand-in for a key-value store client, made up for the test: it appends writes to a file."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")


def test_hash_sink_is_idempotent(spark, scratch):
    path = f"{scratch}/hash.jsonl"
    sink = HashSink(lambda: FileHash(path), "wc")
    batch = spark.createDataFrame([("a", "2"), ("b", "1")], "field string, value string")
    sink(batch, 0)
    sink(batch, 0)
    state = {}
    with open(path) as f:
        for line in f:
            state.update(json.loads(line)["mapping"])
    assert state == {"a": "2", "b": "1"}


def test_merge_by_key_is_idempotent(spark, scratch):
    target = f"{scratch}/table"
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "seq long, v string")
    b = spark.createDataFrame([(2, "y"), (3, "z")], "seq long, v string")
    for batch in (a, b, a, b):
        merge_by_key(batch, target, ["seq"])
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "x"), (2, "y"), (3, "z")]


def test_bucketed_files_commit_once(spark, scratch):
    folder, out, cp = f"{scratch}/calls", f"{scratch}/out", f"{scratch}/cp"
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 7, 59, 59, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    land(folder, "1.parquet", pa.table({
        "seq": pa.array([1, 2], pa.int64()), "arrival_time": pa.array([t0, t1], pa.timestamp("us", tz="UTC")),
        "sid": ["0011", "0012"], "call_out": ["1", "2"], "call_in": [None, "3"], "call_type": ["fail", "success"],
        "call_time": pa.array([5, None], pa.int64()), "duration": pa.array([0, 9], pa.int64())}))
    for _ in range(2):
        lines = files.bucketed_lines(read_replay_stream(spark, folder, f"{scratch}/files"))
        run_until_done(files.bucket_writer(lines, out, cp, max_lines=1))
    got = sorted(tuple(r) for r in files.read_buckets(spark, out).collect())
    assert got == [("2026-03-02--07", "StationLog(0011,1,null,fail,5,0)"),
                   ("2026-03-02--08", "StationLog(0012,2,3,success,null,9)")]


def test_live_triples_match_batch_when_in_order(spark, scratch):
    folder, work = f"{scratch}/logins", f"{scratch}/work"
    # Times start well after the epoch: Spark's first watermark is 0 and drops rows at 0.
    times = [1000 + t for t in [0, 5, 10, 15, 40, 41, 42, 70, 95, 96, 97]]
    types = ["type_1"] * 7 + ["type_0"] + ["type_1"] * 3
    for i in range(0, len(times), 4):
        land(folder, f"{i:03d}.parquet", pa.table({
            "user_name": ["u"] * len(times[i:i + 4]), "seq": pa.array(range(i, i + len(times[i:i + 4])), pa.int64()),
            "event_time": pa.array([t * 1000 for t in times[i:i + 4]], pa.int64()), "event_type": types[i:i + 4]}))
        os.utime(os.path.join(folder, f"{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    stream = spark.readStream.schema("user_name string, seq long, event_time long, event_type string") \
        .option("maxFilesPerTrigger", 1).parquet(folder)
    sink = AppendLog(f"{work}/m")
    run_draining(stateful.triple_failure_stream(stream, 20_000, 0).writeStream
                 .option("checkpointLocation", f"{work}/cp").foreachBatch(sink.write_batch))
    got = sorted((r.first_seq, r.second_seq, r.third_seq) for r in sink.rows(spark).collect())
    # The last three failures stay buffered: no later event moves the watermark past them.
    assert got == [(0, 1, 2), (1, 2, 3), (4, 5, 6)]


def test_longest_call_stream_emits_closed_windows(spark, scratch):
    folder, work = f"{scratch}/calls", f"{scratch}/work"
    batches = [[(1, "s", 1_000, "success", 5), (2, "s", 2_000, "success", 9)], [(3, "s", 30_000, "fail", 1)]]
    for i, b in enumerate(batches):
        land(folder, f"{i}.parquet", pa.table({
            "seq": pa.array([r[0] for r in b], pa.int64()), "sid": [r[1] for r in b], "call_out": ["o"] * len(b),
            "call_in": ["i"] * len(b), "call_type": [r[3] for r in b],
            "call_time": pa.array([r[2] for r in b], pa.int64()), "duration": pa.array([r[4] for r in b], pa.int64())}))
        os.utime(os.path.join(folder, f"{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    schema = "seq long, sid string, call_out string, call_in string, call_type string, call_time long, duration long"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = longest_call_stream(stream, 0, 10_000, 5_000)
    run_draining(out.writeStream.format("parquet").option("path", f"{work}/out")
                 .option("checkpointLocation", f"{work}/cp").outputMode("append"))
    got = sorted((r.window_start, r.seq) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(-5_000, 2), (0, 2)]


def _one_row_per_file(folder, times_s):
    for i, t in enumerate(times_s):
        land(folder, f"{i:03d}.parquet", pa.table({
            "seq": pa.array([i], pa.int64()), "sid": ["s"], "call_out": ["o"], "call_in": ["i"],
            "call_type": ["success"], "call_time": pa.array([t * 1000], pa.int64()),
            "duration": pa.array([1], pa.int64())}))
        os.utime(os.path.join(folder, f"{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    schema = "seq long, sid string, call_out string, call_in string, call_type string, call_time long, duration long"
    return schema


def test_late_window_counts_and_side_output_on_a_stream(spark, scratch):
    folder, work = f"{scratch}/calls", f"{scratch}/work"
    # Times in seconds, well after the epoch; one row per micro-batch, so the
    # watermark moves after every row as in the batch rule.
    times = [1101, 1113, 1102, 1118, 1103, 1107]
    schema = _one_row_per_file(folder, times)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    both = stateful.late_windows_stream(stream, "sid", "call_time", 2_000, 5_000, 10_000, 5_000,
                                        ["seq", "sid", "call_time"])
    counts, side = UpsertLog(f"{work}/counts", ["sid", "window_start"]), AppendLog(f"{work}/side")

    def split(batch, batch_id):
        counts.write_batch(batch.where("kind = 'count'").select("sid", "window_start", "window_end", "cnt"), batch_id)
        side.write_batch(batch.where("kind = 'late'").select("seq", "sid", "call_time"), batch_id)

    run_draining(both.writeStream.option("checkpointLocation", f"{work}/cp").foreachBatch(split))
    got = {r.window_start // 1000 - 1000: r.cnt for r in counts.latest(spark).collect()}
    assert got == {95: 1, 100: 2, 105: 2, 110: 2, 115: 1}
    assert [r.call_time // 1000 for r in side.rows(spark).collect()] == [1103]


def test_text_files_read_once_and_as_a_stream(spark, scratch):
    from tidemark.sources.text_files import read_text_files, read_text_stream
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    os.makedirs(landing)
    with open(f"{landing}/a.txt", "w") as f:
        f.write("a b\n\n b\n")
    assert sorted(r.line for r in read_text_files(spark, landing).collect()) == ["", " b", "a b"]
    log = UpsertLog(f"{work}/counts", ["word"])
    run_until_done(stream_words.count_writer(read_text_stream(spark, landing, 1), log, f"{work}/cp", drop_empty=True))
    with open(f"{landing}/b.txt", "w") as f:
        f.write("b c\n")
    run_until_done(stream_words.count_writer(read_text_stream(spark, landing, 1), log, f"{work}/cp", drop_empty=True))
    assert counts(log.latest(spark)) == {"a": 1, "b": 3, "c": 1}


def test_upsert_log_compaction_keeps_the_state(spark, scratch):
    log = UpsertLog(f"{scratch}/log", ["k"])
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    log.compact(spark)
    log.write_batch(spark.createDataFrame([("b", 5), ("c", 1)], "k string, v long"), 2)
    log.write_batch(spark.createDataFrame([("b", 5), ("c", 1)], "k string, v long"), 2)
    assert sorted(tuple(r) for r in log.latest(spark).collect()) == [("a", 2), ("b", 5), ("c", 1)]
    log.compact(spark)
    assert sorted(tuple(r) for r in log.latest(spark).collect()) == [("a", 2), ("b", 5), ("c", 1)]


def test_hourly_talk_time_stream_emits_closed_hours(spark, scratch):
    from tidemark.streaming.calls import hourly_talk_time_stream
    folder, work = f"{scratch}/calls", f"{scratch}/work"
    hour = 3_600_000
    batches = [[(1, 10 * hour + 5, "success", 30), (1, 10 * hour + 5, "success", 30), (2, 10 * hour + 9, "fail", 0)],
               [(3, 11 * hour + 1, "success", None), (4, 10 * hour + 7, "success", 5)],
               [(5, 13 * hour, "busy", 0)]]
    for i, b in enumerate(batches):
        land(folder, f"{i}.parquet", pa.table({
            "seq": pa.array([r[0] for r in b], pa.int64()), "sid": ["s"] * len(b), "call_type": [r[2] for r in b],
            "call_time": pa.array([r[1] for r in b], pa.int64()), "duration": pa.array([r[3] for r in b], pa.int64())}))
        os.utime(os.path.join(folder, f"{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    schema = "seq long, sid string, call_type string, call_time long, duration long"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out = hourly_talk_time_stream(stream, 0)
    run_draining(out.writeStream.format("parquet").option("path", f"{work}/out")
                 .option("checkpointLocation", f"{work}/cp").outputMode("append"))
    got = sorted((r.window_start // hour, r.calls, r.talk_seconds) for r in spark.read.parquet(f"{work}/out").collect())
    # Hour 10 closes when hour 11 is seen: the copy of seq 1 counts once and seq 4
    # arrives before the watermark passes hour 10. Hour 11 closes at hour 13.
    assert got == [(10, 2, 35), (11, 1, 0)]
