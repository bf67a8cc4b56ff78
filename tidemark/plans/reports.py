"""Reports for operators and fraud teams: statements, station load, recovery after failures, attacks, history.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import CALL_FIELDS
from tidemark.functions.text import trim_control
from tidemark.functions.timecols import utc_day
from tidemark.operators import enrich, sequences
from tidemark.operators.ordered import next_min, running_sum
from tidemark.plans import ingest
from tidemark.plans.calls import FAIL, SUCCESS, calls
from tidemark.plans.logins import FAILURE, login_events
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

LOGIN_SUCCESS = "type_0"
HOUR_MS = 3_600_000


def monthly_caller_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller and UTC month: name, calls, talk time, numbers reached and the number called most.

    Calls are first combined per number called, so a caller with very many calls
    crosses the second shuffle as one row per number and task.
    """
    won = F.coalesce(F.col("call_type") == F.lit(SUCCESS), F.lit(False))
    dated = (calls(spark, data_dir, ["call_out", "call_in", "call_type", "call_time", "duration"])
             .where(F.col("call_time").isNotNull())
             .withColumn("month", F.trunc(utc_day("call_time"), "month")))
    reached = dated.groupBy("call_out", "month", "call_in").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(won, F.lit(1))).alias("won"),
        F.sum(F.when(won, F.col("duration"))).alias("talk"))
    number = F.col("call_in").isNotNull() & (F.col("won") > 0)
    months = reached.groupBy("call_out", "month").agg(
        F.sum("n").alias("calls"), F.sum("won").alias("success_calls"),
        F.coalesce(F.sum("talk"), F.lit(0)).alias("talk_seconds"),
        F.count(F.when(number, F.lit(1))).alias("numbers_called"),
        F.min(F.when(number, F.struct((-F.col("won")).alias("rank"), "call_in"))).alias("top"))
    names = (enrich.resolve_directory(read_table(spark, data_dir, "phone_book"))
             .withColumnRenamed("phone_num", "call_out"))
    return months.join(names, "call_out", "left").select(
        "call_out", "month", "name", "calls", "success_calls", "talk_seconds", "numbers_called",
        F.col("top.call_in").alias("top_number"))


MONTHLY_CALLER_STATEMENT_SQL = """
WITH c AS (SELECT *, coalesce(call_type = 'success', false) AS won,
                  CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(call_time / 86400000) AS INTEGER)) AS DATE) AS month
           FROM (SELECT DISTINCT ON (seq) * FROM station_log) WHERE call_time IS NOT NULL),
top AS (SELECT DISTINCT ON (call_out, month) call_out, month, call_in
        FROM (SELECT call_out, month, call_in, count(*) AS n FROM c WHERE won AND call_in IS NOT NULL GROUP BY 1, 2, 3)
        ORDER BY call_out, month, n DESC, call_in),
p AS (SELECT phone_num, min(name) AS name FROM phone_book GROUP BY phone_num),
m AS (SELECT call_out, month, count(*) AS calls, count(*) FILTER (WHERE won) AS success_calls,
             CAST(coalesce(sum(duration) FILTER (WHERE won), 0) AS BIGINT) AS talk_seconds,
             count(DISTINCT call_in) FILTER (WHERE won) AS numbers_called FROM c GROUP BY 1, 2)
SELECT m.call_out, m.month, p.name, calls, success_calls, talk_seconds, numbers_called, top.call_in AS top_number
FROM m LEFT JOIN top ON m.call_out = top.call_out AND m.month = top.month LEFT JOIN p ON m.call_out = p.phone_num
"""


def station_peak_load(spark: SparkSession, data_dir: str, block_ms: int = HOUR_MS) -> DataFrame:
    """Per station and UTC day, the most calls in progress at the start of any call, and when first.

    Starts and ends are summed per station and millisecond; the load is their
    running sum, cut into blocks of time so that a busy station is spread out.
    """
    won = (calls(spark, data_dir, ["sid", "call_type", "call_time", "duration"])
           .where((F.col("call_type") == F.lit(SUCCESS)) & F.col("call_time").isNotNull() & (F.col("duration") > 0)))
    edges = won.select("sid", F.inline(F.array(
        F.struct(F.col("call_time").alias("t"), F.lit(1).alias("step")),
        F.struct((F.col("call_time") + F.col("duration") * 1000).alias("t"), F.lit(-1).alias("step")))))
    moments = edges.groupBy("sid", "t").agg(F.sum("step").alias("net"), F.max("step").alias("kind"))
    load = running_sum(moments, "sid", "t", "net", "load", block_rows=block_ms)
    peak = F.min(F.struct((-F.col("load")).alias("rank"), "t"))
    return (load.where(F.col("kind") == 1).groupBy("sid", utc_day("t").alias("day")).agg(peak.alias("peak"))
            .select("sid", "day", (-F.col("peak.rank")).alias("peak_calls"), F.col("peak.t").alias("peak_time")))


STATION_PEAK_LOAD_SQL = """
WITH c AS (SELECT sid, call_time AS t, call_time + duration * 1000 AS e
           FROM (SELECT DISTINCT ON (seq) * FROM station_log)
           WHERE call_type = 'success' AND call_time IS NOT NULL AND duration > 0),
l AS (SELECT a.sid, a.t, (SELECT count(*) FROM c b WHERE b.sid = a.sid AND b.t <= a.t AND b.e > a.t) AS load
      FROM (SELECT DISTINCT sid, t FROM c) a)
SELECT DISTINCT ON (sid, day) sid, day, load AS peak_calls, t AS peak_time
FROM (SELECT *, DATE '1970-01-01' + CAST(floor(t / 86400000) AS INTEGER) AS day FROM l)
ORDER BY sid, day, load DESC, t
"""


def failed_call_recovery(spark: SparkSession, data_dir: str, block_ms: int = HOUR_MS) -> DataFrame:
    """Per station and UTC day: failed calls, how many callers got through later, and their mean wait.

    A failed call is recovered by the caller's next successful call, at any station.
    """
    timed = (calls(spark, data_dir, ["sid", "call_out", "call_type", "call_time"])
             .where(F.col("call_time").isNotNull() & F.col("call_type").isin(FAIL, SUCCESS)))
    success_time = F.when(F.col("call_type") == F.lit(SUCCESS), F.col("call_time"))
    nexts = next_min(timed, "call_out", ["call_time", "seq"], success_time, "through", block_rows=block_ms)
    wait = F.col("through") - F.col("call_time")
    return (nexts.where(F.col("call_type") == F.lit(FAIL)).groupBy("sid", utc_day("call_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("failed_calls"), F.count("through").alias("recovered"),
                 F.avg(wait).alias("mean_wait_ms")))


FAILED_CALL_RECOVERY_SQL = """
WITH c AS (SELECT *, min(CASE WHEN call_type = 'success' THEN call_time END) OVER (
                  PARTITION BY call_out ORDER BY call_time, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS through
           FROM (SELECT DISTINCT ON (seq) * FROM station_log) WHERE call_time IS NOT NULL)
SELECT sid, DATE '1970-01-01' + CAST(floor(call_time / 86400000) AS INTEGER) AS day, count(*) AS failed_calls,
       count(through) AS recovered, avg(through - call_time) AS mean_wait_ms
FROM c WHERE call_type = 'fail' GROUP BY 1, 2
"""


def login_attack_incidents(spark: SparkSession, data_dir: str, within_ms: int = 20_000,
                           block_ms: int = HOUR_MS) -> DataFrame:
    """Each password attack on a user as one row, with the login that succeeded right after it.

    An attack is an unbroken run of failures that holds three within ``within_ms``.
    """
    failed = F.coalesce(F.col("event_type") == F.lit(FAILURE), F.lit(False))
    events = (login_events(spark, data_dir).select("user_name", "seq", "event_time", "event_type")
              .where(F.col("event_time").isNotNull()))
    other = F.when(failed, F.lit(0)).otherwise(F.lit(1))
    # A run is numbered by the other events before it; the event that ends it gets the same number.
    runs = (running_sum(events, "user_name", ["event_time", "seq"], other, "upto", block_rows=block_ms)
            .withColumn("run", F.col("upto") - other))
    triples = sequences.adjacent_triples(events, "user_name", "event_time", "seq", failed, within_ms)
    hits = triples.select("user_name", F.col("first_seq").alias("seq"), F.lit(True).alias("hit"))
    ended = F.when(~failed & (F.col("event_type") == F.lit(LOGIN_SUCCESS)), F.col("event_time"))
    return (runs.join(hits, ["user_name", "seq"], "left").groupBy("user_name", "run")
            .agg(F.min(F.when(failed, F.struct("event_time", "seq"))).alias("first"),
                 F.count(F.when(failed, F.lit(1))).alias("failures"),
                 F.max(F.when(failed, F.col("event_time"))).alias("last_time"),
                 F.max(ended).alias("breach_time"), F.max("hit").alias("hit"))
            .where("hit")
            .select("user_name", F.col("first.seq").alias("first_seq"), "failures",
                    F.col("first.event_time").alias("first_time"), "last_time", "breach_time"))


LOGIN_ATTACK_INCIDENTS_SQL = """
WITH e AS (SELECT user_name, seq, event_time AS t, event_type, coalesce(event_type = 'type_1', false) AS bad
           FROM login_events WHERE event_time IS NOT NULL),
r AS (SELECT *, count(*) FILTER (WHERE NOT bad) OVER w AS run, lead(event_type) OVER w AS next_type, lead(t) OVER w AS next_t
      FROM e WINDOW w AS (PARTITION BY user_name ORDER BY t, seq)),
f AS (SELECT *, lag(t, 2) OVER w AS t2, row_number() OVER w AS n FROM r WHERE bad
      WINDOW w AS (PARTITION BY user_name, run ORDER BY t, seq))
SELECT user_name, arg_min(seq, n) AS first_seq, count(*) AS failures, min(t) AS first_time, max(t) AS last_time,
       max(CASE WHEN next_type = 'type_0' THEN next_t END) AS breach_time
FROM f GROUP BY user_name, run HAVING bool_or(t - t2 < 20000)
"""


def merge_call_feeds(log: DataFrame, lines: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One clean call history from the call table, the landed lines and the call topic, and the rejects.

    Calls equal in all six fields, null equal to null, are one call: ``feeds``
    is how many of the three hold it, ``copies`` how many calls it stands for.
    """
    typed_lines, bad_lines = ingest.ingest_call_lines(lines)
    typed_records, bad_records = ingest.kafka_call_records(records)
    stored = log.select("seq", *CALL_FIELDS).distinct()
    clean = stored.select(*[trim_control(F.col(c)).alias(c) if t == "string" else F.col(c)
                            for c, t in stored.dtypes if c != "seq"])
    feeds = [clean, typed_lines.select(*CALL_FIELDS), typed_records.select(*CALL_FIELDS)]
    every = feeds[0].withColumn("feed", F.lit(1))
    for i, feed in enumerate(feeds[1:], 1):
        every = every.unionByName(feed.withColumn("feed", F.lit(1 << i)))
    history = every.groupBy(*CALL_FIELDS).agg(F.bit_count(F.bit_or("feed")).alias("feeds"),
                                              F.count(F.lit(1)).alias("copies"))
    rejects = (bad_lines.select(F.lit("call_lines").alias("feed"), "line", "reason")
               .unionByName(bad_records.select(F.lit("call_topic").alias("feed"), "line", "reason")))
    return history, rejects


def call_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged call history and, beside it, the quarantine of rejected lines and records."""
    history, rejects = merge_call_feeds(*(read_table(spark, data_dir, name)
                                          for name in ("station_log", "call_lines", "kafka_records")))
    work = new_work_dir(spark, "call_history")
    ingest.write_ingest(history, rejects, f"{work}/calls", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/calls")
