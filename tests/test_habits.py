"""Reports on callers' habits equal their SQL, also with small blocks, and keep to their bounds."""

import pytest

from tidemark.plans import habits

from .duck import assert_same_rows

CASES = [
    (habits.caller_retention, habits.CALLER_RETENTION_SQL),
    (habits.station_flows, habits.STATION_FLOWS_SQL),
    (habits.missed_call_callbacks, habits.MISSED_CALL_CALLBACKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_habits_match_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


@pytest.mark.parametrize("job,sql", CASES[1:], ids=[c[0].__name__ for c in CASES[1:]])
def test_habits_match_sql_with_small_blocks(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir, block_ms=1_000), sql, odd_dir)


def test_a_return_call_answers_one_missed_call(spark, scratch):
    # Made-up calls: two missed ones in a row, one callback, then a missed one that the caller repeats.
    rows = [(1, "s", "a", "b", "fail", 10, 0), (2, "s", "a", "b", "busy", 20, 0), (3, "t", "b", "a", "success", 30, 7),
            (4, "t", "a", "b", "fail", 40, 0), (5, "s", "a", "b", "success", 50, 9), (5, "s", "a", "b", "success", 50, 9),
            (6, "s", "a", "a", "fail", 60, 0), (7, "s", "a", None, "fail", 70, 0), (8, "s", "a", "c", "fail", None, 0)]
    schema = "seq long, sid string, call_out string, call_in string, call_type string, call_time long, duration long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/station_log.parquet")
    assert [tuple(r) for r in habits.missed_call_callbacks(spark, scratch).collect()] == [("a", 3, 1, 1, 7)]
    moves = {(r.from_sid, r.to_sid): (r.moves, r.callers) for r in habits.station_flows(spark, scratch).collect()}
    assert moves == {("s", "t"): (1, 1), ("t", "s"): (1, 1)}
