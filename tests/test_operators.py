"""Window, lateness, sequence, timer and lookup operators on hand-worked cases."""

from pyspark.sql import functions as F

from tidemark.operators import enrich, lateness, sequences, timers, windows
from tidemark.operators.aggregates import count_accumulator, window_aggregate


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sliding_count_windows(spark):
    df = spark.createDataFrame([("k", 10_000), ("k", 11_000)], "sid string, t long")
    out = window_aggregate(df, ["sid"], "t", 5_000, 3_000, count_accumulator("cnt"))
    got = rows(out, "window_start", "window_end", "cnt")
    assert (6_000, 11_000, 1) in got and (9_000, 14_000, 2) in got


def test_longest_call_tie_goes_to_later_arrival(spark):
    df = spark.createDataFrame([("s", 1, 100, 7), ("s", 2, 200, 7), ("s", 3, 300, 5)],
                               "sid string, seq long, call_time long, duration long")
    out = windows.window_max_record(df, ["sid"], "call_time", 10_000, 5_000, ["duration", "seq"],
                                    ["seq", "call_time", "duration"])
    assert {r.seq for r in out.collect()} == {2}


def test_allowed_lateness_counts_and_side_output(spark):
    times = [101, 113, 102, 118, 103, 107]
    df = spark.createDataFrame([(i, "s", t * 1000) for i, t in enumerate(times)], "seq long, sid string, t long")
    counts = lateness.late_window_counts(df, ["sid"], "seq", "t", 2_000, 10_000, 5_000, 5_000, block_rows=2)
    got = {r.window_start // 1000: r.cnt for r in counts.collect()}
    assert got == {95: 1, 100: 2, 105: 2, 110: 2, 115: 1}
    side = lateness.fully_expired_rows(df, "seq", "t", 2_000, 10_000, 5_000, 5_000, block_rows=2)
    assert [r.t for r in side.collect()] == [103_000]
    pairs = lateness.classified_pairs(df, "seq", "t", 2_000, 10_000, 5_000, 5_000, block_rows=2)
    refired = sorted(r.t for r in pairs.where(F.col("pair_class") == "refire").collect())
    assert refired == [102_000, 107_000]


def test_gaps_to_previous(spark):
    df = spark.createDataFrame([(1, "c", 1000), (2, "c", 1000), (3, "c", 4000), (4, "c", 2000), (5, "c", None)],
                               "seq long, call_out string, call_time long")
    gaps = sequences.gaps_to_previous(df, "call_out", "seq", "call_time", block_rows=2)
    assert rows(gaps, "seq", "gap_ms") == [(2, 0), (3, 3000), (4, -2000)]


def _triples(spark, events, block_ms=300_000):
    df = spark.createDataFrame(events, "user_name string, seq long, event_time long, event_type string")
    out = sequences.adjacent_triples(df, "user_name", "event_time", "seq", F.col("event_type") == "type_1",
                                     20_000, block_ms)
    return rows(out, "first_time", "second_time", "third_time")


def test_adjacent_triples(spark):
    fail = "type_1"
    assert _triples(spark, [("u", i, t * 1000, fail) for i, t in enumerate([0, 5, 10, 15])]) == [
        (0, 5000, 10000), (5000, 10000, 15000)]
    assert _triples(spark, [("u", i, t * 1000, fail) for i, t in enumerate([0, 10, 20])]) == []
    assert _triples(spark, [("u", 0, 0, fail), ("u", 1, 1000, fail), ("u", 2, 2000, "type_0"),
                            ("u", 3, 3000, fail)]) == []


def _alerts(spark, events, timeout=5_000):
    df = spark.createDataFrame([(i, "n", t * 1000, typ) for i, (t, typ) in enumerate(events)],
                               "seq long, call_in string, t long, call_type string")
    out = timers.timer_alerts(df, "call_in", "seq", "t", F.col("call_type") == "fail", timeout, block_rows=2)
    return sorted(r.alert_time // 1000 for r in out.collect())


def test_timer_alert_cases(spark):
    assert _alerts(spark, [(0, "fail"), (3, "fail")]) == [5]
    assert _alerts(spark, [(0, "fail"), (4, "busy")]) == []
    assert _alerts(spark, [(0, "fail"), (6, "fail")]) == [5, 11]
    assert _alerts(spark, [(0, "fail"), (5, "success")]) == [5]


def test_lookup_keeps_row_count_and_match_flag(spark):
    facts = spark.createDataFrame([(1, "111", "222"), (2, "333", None), (3, "444", "111")],
                                  "seq long, call_out string, call_in string")
    directory = spark.createDataFrame([("111", "Bo"), ("111", "Al"), ("333", None), ("111", None)],
                                      "phone_num string, name string")
    out = enrich.replace_with_lookup(facts, ["call_out", "call_in"], enrich.resolve_directory(directory))
    assert rows(out, "seq", "call_out", "call_in") == [(1, "Al", "222"), (2, None, None), (3, "444", "Al")]
    missing = enrich.unlisted_numbers(facts, ["call_out", "call_in"], directory)
    assert rows(missing, "number", "calls") == [("222", 1), ("444", 1)]


def test_prefix_max_ignores_copies_of_the_same_row(spark):
    from tidemark.operators.ordered import prefix_max_before
    # Row seq 2 is stored twice; its copy must not count as an earlier row.
    df = spark.createDataFrame([(1, 10), (2, 50), (2, 50), (3, 20)], "seq long, t long")
    got = sorted((r.seq, r.m) for r in prefix_max_before(df, "seq", "t", "m", block_rows=2).collect())
    assert got == [(1, None), (2, 10), (2, 10), (3, 50)]


def test_routed_outputs_go_to_separate_sinks(spark, tmp_path):
    from tidemark.operators.routing import route_outputs, write_routed
    calls = spark.createDataFrame([(1, "fail"), (2, "success"), (3, " fail"), (4, None)],
                                  "seq long, call_type string")
    routed = route_outputs(calls, {"main": F.lit(True), "side": F.col("call_type") == "fail"})
    sinks = {name: (lambda df, n=name: df.write.parquet(str(tmp_path / n))) for name in ("main", "side")}
    write_routed(routed, sinks)
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path / "main")).collect()) == [1, 2, 3, 4]
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "side")).collect()] == [1]


def test_sizing_scales_partitions_with_input():
    from tidemark.session import sizing
    small = sizing(10 << 20, cores=8)
    large = sizing(100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)


def test_window_function_sees_all_rows_of_the_window(spark):
    df = spark.createDataFrame([("s", 1_000, 4), ("s", 2_000, 5), ("s", 7_000, 6), ("t", 1_500, 1)],
                               "sid string, t long, duration long")
    total = lambda rows: F.aggregate(rows, F.lit(0).cast("long"), lambda acc, r: acc + r["duration"])
    out = windows.array_windows(df, ["sid"], "t", 5_000, None, F.struct("t", "duration"), total, "total")
    assert rows(out, "sid", "window_start", "total") == [("s", 0, 9), ("s", 5_000, 6), ("t", 0, 1)]


def test_prefix_max_across_super_blocks(spark, monkeypatch):
    from tidemark.operators import ordered
    monkeypatch.setattr(ordered, "SUPER_BLOCKS", 2)
    times = [5, None, 3, 9, 1, 4, 12, 2, None, 7, 6, 11, 0]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "seq long, t long")
    got = {r.seq: r.m for r in ordered.prefix_max_before(df, "seq", "t", "m", block_rows=2).collect()}
    best, want = None, {}
    for i, t in enumerate(times):
        want[i] = best
        if t is not None:
            best = t if best is None else max(best, t)
    assert got == want
