"""Jobs without SQL: approximate reports within their error limits, bus records and merged streams by hand."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import calls, ingest, streams, words
from tidemark.plans.feeds import connect_pairs_and_words

from .duck import duck_rows


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_callers_within_five_percent(spark, data_root, folder):
    exact = {(r["sid"], r["day"]): r["callers"]
             for r in duck_rows(calls.APPROX_DISTINCT_CALLERS_SQL, f"{data_root}/{folder}")[1]}
    got = {(r.sid, r.day): r.callers for r in calls.approx_distinct_callers(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == exact.keys()
    assert all(n > 0 and abs(n - exact[k]) <= 0.05 * exact[k] for k, n in got.items())


def test_duration_quantiles_have_the_right_rank(spark, sf_dir):
    won = calls.calls(spark, sf_dir, ["sid", "call_type", "duration"]).where("call_type = 'success' AND duration IS NOT NULL")
    joined = won.join(calls.approx_duration_quantiles(spark, sf_dir), "sid")
    ranks = joined.groupBy("sid", "calls").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(F.col("duration") < F.col(q), 1).otherwise(0)).alias(f"{q}_below") for q in ("p50", "p95")],
        *[F.sum(F.when(F.col("duration") <= F.col(q), 1).otherwise(0)).alias(f"{q}_upto") for q in ("p50", "p95")])
    for r in ranks.collect():
        assert r.calls == r.n
        for q, share in (("p50", 0.5), ("p95", 0.95)):
            assert r[f"{q}_below"] - 0.01 * r.n - 1 <= share * r.n <= r[f"{q}_upto"] + 0.01 * r.n + 1


def test_top_words_within_limits(spark, sf_dir):
    exact = {r.word: r.cnt for r in words.batch_word_count(spark, sf_dir).where("word <> ''").collect()}
    total, ranked = sum(exact.values()), sorted(exact.values(), reverse=True)
    got = {r.word: r.cnt for r in words.approx_top_words(spark, sf_dir).collect()}
    assert all(abs(n - exact[w]) <= 0.001 * total for w, n in got.items())
    floor = (ranked[99] if len(ranked) > 99 else 0) + 0.002 * total
    assert {w for w, n in exact.items() if n > floor} <= got.keys()


def test_bus_records_decode(spark, tmp_path):
    rows = [("word-lines", 0, 0, b"k", "é b".encode()), ("word-lines", 0, 1, None, None), ("call-events", 0, 0, None, b"\xff,1")]
    (spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
     .write.parquet(f"{tmp_path}/kafka_records.parquet"))
    values = streams.kafka_value_consume(spark, str(tmp_path))
    assert sorted(map(tuple, values.collect())) == [(0, 0, "é b"), (0, 1, None)]
    pairs = {(r.topic, r.offset): (r.key, r.value) for r in ingest.kafka_key_value_consume(spark, str(tmp_path)).collect()}
    assert pairs["word-lines", 0] == ("k", "é b") and pairs["word-lines", 1] == ("null", "null")
    rejects = ingest.kafka_call_rejects(spark, str(tmp_path))
    assert [r.reason for r in rejects.collect()] == ["invalid_utf8"] and len(rejects.toPandas()) == 1


def test_pairs_pass_and_words_count_one(spark, tmp_path):
    (spark.createDataFrame([(1, "north", "a", 5), (2, "south", "b", 6), (3, "north", None, None)],
                           "seq long, feed string, key string, n long").write.parquet(f"{tmp_path}/pair_feeds.parquet"))
    (spark.createDataFrame([(1, "a  a"), (2, ""), (3, None)], "seq long, line string")
     .write.parquet(f"{tmp_path}/text_lines.parquet"))
    got = connect_pairs_and_words(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("pair", "a", 5), ("pair", None, None), ("word", "a", 1), ("word", "a", 1)], key=str)
