"""Login jobs over ``login_events`` (one row per login attempt).

``type_1`` is a failure and ``type_0`` a success; the comparison is exact, so
``TYPE_1`` and null are neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sequences, windows
from tidemark.sources.tables import read_table

FAILURE = "type_1"
SUCCESS = "type_0"


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def _failed():
    return F.col("event_type") == F.lit(FAILURE)


def login_triple_failure(spark: SparkSession, data_dir: str, within_ms: int = 20_000,
                         block_ms: int = 300_000) -> DataFrame:
    """Three adjacent failed logins of a user, the third less than ``within_ms`` after the first."""
    df = login_events(spark, data_dir).select("user_name", "seq", "event_time", "event_type")
    return sequences.adjacent_triples(df, "user_name", "event_time", "seq", _failed(), within_ms, block_ms)


LOGIN_TRIPLE_FAILURE_SQL = """
WITH e AS (SELECT user_name, seq, event_time, coalesce(event_type = 'type_1', false) AS hit
           FROM login_events WHERE event_time IS NOT NULL),
l AS (SELECT *, lag(seq, 1) OVER w AS s1, lag(seq, 2) OVER w AS s2, lag(event_time, 1) OVER w AS t1,
             lag(event_time, 2) OVER w AS t2, lag(hit, 1) OVER w AS h1, lag(hit, 2) OVER w AS h2
      FROM e WINDOW w AS (PARTITION BY user_name ORDER BY event_time, seq))
SELECT user_name, s2 AS first_seq, s1 AS second_seq, seq AS third_seq,
       t2 AS first_time, t1 AS second_time, event_time AS third_time
FROM l WHERE hit AND h1 AND h2 AND event_time - t2 < 20000
"""


def guessed_password_alerts(spark: SparkSession, data_dir: str, within_ms: int = 20_000) -> DataFrame:
    """Successful logins right after two failures of the user, all within ``within_ms``: a password was guessed."""
    df = login_events(spark, data_dir).select("user_name", "seq", "event_time", "event_type")
    steps = [_failed(), _failed(), F.col("event_type") == F.lit(SUCCESS)]
    event = F.col("events")
    return sequences.adjacent_pattern(df, "user_name", "event_time", "seq", steps, within_ms).select(
        "user_name", event[0]["seq"].alias("first_seq"), event[1]["seq"].alias("second_seq"),
        event[2]["seq"].alias("login_seq"), event[0]["time"].alias("first_time"), event[2]["time"].alias("login_time"))


GUESSED_PASSWORD_ALERTS_SQL = """
WITH l AS (SELECT user_name, seq, event_time, event_type, lag(seq, 1) OVER w AS s1, lag(seq, 2) OVER w AS s2,
                  lag(event_time, 2) OVER w AS t2, lag(event_type, 1) OVER w AS e1, lag(event_type, 2) OVER w AS e2
           FROM login_events WHERE event_time IS NOT NULL
           WINDOW w AS (PARTITION BY user_name ORDER BY event_time, seq))
SELECT user_name, s2 AS first_seq, s1 AS second_seq, seq AS login_seq, t2 AS first_time, event_time AS login_time
FROM l WHERE event_type = 'type_0' AND e1 = 'type_1' AND e2 = 'type_1' AND event_time - t2 < 20000
"""


def login_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures and failure rate per user and hour of event time."""
    df = login_events(spark, data_dir).select("user_name", "event_time", "event_type") \
        .where(F.col("event_time").isNotNull())
    hourly = windows.assign_windows(df, "event_time", 3_600_000, start_col="hour_start", end_col="__end")
    return (hourly.groupBy("user_name", "hour_start")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(_failed(), F.lit(1))).alias("failures"))
            .withColumn("failure_rate", (F.col("failures") / F.col("attempts")).cast("double")))


LOGIN_FAILURE_RATE_SQL = """
SELECT user_name, event_time - ((event_time % 3600000) + 3600000) % 3600000 AS hour_start,
       count(*) AS attempts, count(*) FILTER (WHERE event_type = 'type_1') AS failures,
       CAST(count(*) FILTER (WHERE event_type = 'type_1') AS DOUBLE) / count(*) AS failure_rate
FROM login_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def login_failure_bursts(spark: SparkSession, data_dir: str, min_failures: int = 3,
                         size_ms: int = 60_000) -> DataFrame:
    """Users with at least ``min_failures`` failed logins in a one-minute tumbling window."""
    df = login_events(spark, data_dir).select("user_name", "event_time", "event_type") \
        .where(F.col("event_time").isNotNull() & _failed())
    return (windows.window_count(df, ["user_name"], "event_time", size_ms, out_col="failures")
            .where(F.col("failures") >= min_failures)
            .select("user_name", "window_start", "window_end", "failures"))


LOGIN_FAILURE_BURSTS_SQL = """
SELECT user_name, event_time - ((event_time % 60000) + 60000) % 60000 AS window_start,
       event_time - ((event_time % 60000) + 60000) % 60000 + 60000 AS window_end, count(*) AS failures
FROM login_events WHERE event_time IS NOT NULL AND event_type = 'type_1' GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""
