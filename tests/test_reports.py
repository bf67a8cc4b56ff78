"""Reports equal their SQL, also with small blocks, and the call history accounts for every input row."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import ingest, reports
from tidemark.sources.tables import read_table

from .duck import assert_same_rows

CASES = [
    (reports.monthly_caller_statement, reports.MONTHLY_CALLER_STATEMENT_SQL),
    (reports.station_peak_load, reports.STATION_PEAK_LOAD_SQL),
    (reports.failed_call_recovery, reports.FAILED_CALL_RECOVERY_SQL),
    (reports.login_attack_incidents, reports.LOGIN_ATTACK_INCIDENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


@pytest.mark.parametrize("job,sql", CASES[1:], ids=[c[0].__name__ for c in CASES[1:]])
def test_report_matches_sql_with_small_blocks(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir, block_ms=1_000), sql, odd_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_call_history_accounts_for_every_row(spark, data_root, folder):
    tables = [read_table(spark, f"{data_root}/{folder}", t) for t in ("station_log", "call_lines", "kafka_records")]
    history, rejects = reports.merge_call_feeds(*tables)
    read = (tables[0].select("seq").distinct().count() + tables[1].count()
            + tables[2].where(F.col("topic") == ingest.CALL_TOPIC).select("partition", "offset").distinct().count())
    assert history.agg(F.sum("copies")).first()[0] + rejects.count() == read
    assert {r.feeds for r in history.select("feeds").distinct().collect()} <= {1, 2, 3}


def test_equal_calls_of_all_feeds_are_one(spark):
    log = spark.createDataFrame([(1, " a", "1", None, "x", 5, 6), (1, " a", "1", None, "x", 5, 6), (2, "a", "1", "2", "x", 5, 6)],
                                "seq long, sid string, call_out string, call_in string, call_type string, "
                                "call_time long, duration long")
    lines = spark.createDataFrame([(1, "a,1,2,x,5,6\r"), (2, "a,1,2,x,5"), (3, "a,1,2,x,5,6,7")], "seq long, line string")
    records = spark.createDataFrame([(ingest.CALL_TOPIC, 0, 0, b"a, 1,2,x,5,6"), (ingest.CALL_TOPIC, 0, 1, None)],
                                    "topic string, partition int, offset long, value binary")
    history, rejects = reports.merge_call_feeds(log, lines, records)
    assert {(r.call_in, r.feeds, r.copies) for r in history.collect()} == {(None, 1, 1), ("2", 3, 4)}
    assert sorted(r.feed for r in rejects.collect()) == ["call_lines", "call_topic"]
