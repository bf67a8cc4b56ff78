"""Reports on what callers do over time: coming back, moving between stations, returning missed calls.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_day
from tidemark.operators.ordered import max_before, next_min
from tidemark.plans.calls import FAIL, SUCCESS, calls
from tidemark.sources.tables import read_table

BUSY = "busy"
DAY_MS = 86_400_000


def caller_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the callers first seen on a day, how many call again on each day after it.

    Repeated deliveries change nothing here, so calls shrink to one row per
    caller and day before anything is shuffled.
    """
    days = (read_table(spark, data_dir, "station_log")
            .where(F.col("call_time").isNotNull() & F.col("call_out").isNotNull())
            .select("call_out", utc_day("call_time").alias("day")).distinct())
    since = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("call_out")))
    active = (since.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    # All callers of a cohort are active on its first day.
    size = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "days_after", size.alias("callers"), "active")


CALLER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT call_out, DATE '1970-01-01' + CAST(floor(call_time / 86400000) AS INTEGER) AS day
           FROM station_log WHERE call_time IS NOT NULL AND call_out IS NOT NULL),
f AS (SELECT call_out, min(day) AS cohort_day FROM d GROUP BY 1),
s AS (SELECT cohort_day, count(*) AS callers FROM f GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, any_value(callers) AS callers, count(*) AS active
FROM d JOIN f USING (call_out) JOIN s USING (cohort_day) GROUP BY 1, 2
"""


def station_flows(spark: SparkSession, data_dir: str, block_ms: int = DAY_MS) -> DataFrame:
    """How often callers moved from one station to another, and how many did, per UTC day of the later call."""
    timed = (calls(spark, data_dir, ["sid", "call_out", "call_time"])
             .where(F.col("call_time").isNotNull() & F.col("call_out").isNotNull()))
    # The greatest earlier (time, seq) is the call before.
    placed = max_before(timed, "call_out", ["call_time", "seq"], F.struct("call_time", "seq", "sid"), "before",
                        block_rows=block_ms)
    moved = placed.where(F.col("before.sid") != F.col("sid"))
    route = [utc_day("call_time").alias("day"), F.col("before.sid").alias("from_sid"), F.col("sid").alias("to_sid")]
    # First per caller, so that a busy route is counted without keeping its callers apart in one task.
    per_caller = moved.groupBy(*route, "call_out").agg(F.count(F.lit(1)).alias("n"))
    return per_caller.groupBy("day", "from_sid", "to_sid").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("callers"))


STATION_FLOWS_SQL = """
WITH m AS (SELECT call_out, sid, lag(sid) OVER (PARTITION BY call_out ORDER BY call_time, seq) AS from_sid,
                  DATE '1970-01-01' + CAST(floor(call_time / 86400000) AS INTEGER) AS day
           FROM (SELECT DISTINCT ON (seq) * FROM station_log) WHERE call_time IS NOT NULL AND call_out IS NOT NULL)
SELECT day, from_sid, sid AS to_sid, count(*) AS moves, count(DISTINCT call_out) AS callers
FROM m WHERE from_sid <> sid GROUP BY 1, 2, 3
"""


def missed_call_callbacks(spark: SparkSession, data_dir: str, block_ms: int = DAY_MS) -> DataFrame:
    """Per caller with missed calls: how many were called back, by how many people and for how long.

    Many callbacks to short, missed calls point to one-ring fraud. A missed call
    is returned when the very next call between the two numbers goes the other
    way and succeeds.
    """
    pairs = (calls(spark, data_dir, ["call_out", "call_in", "call_type", "call_time", "duration"])
             .where(F.col("call_time").isNotNull() & (F.col("call_out") != F.col("call_in")))
             .withColumns({"one": F.least("call_out", "call_in"), "other": F.greatest("call_out", "call_in")}))
    # The smallest later (time, seq) is the next call of the pair.
    then = next_min(pairs, ["one", "other"], ["call_time", "seq"],
                    F.struct("call_time", "seq", "call_out", "call_type", "duration"), "then", block_rows=block_ms)
    back = F.coalesce((F.col("then.call_out") == F.col("call_in")) & (F.col("then.call_type") == F.lit(SUCCESS)), F.lit(False))
    per_pair = (then.where(F.col("call_type").isin(FAIL, BUSY)).groupBy("call_out", "call_in")
                .agg(F.count(F.lit(1)).alias("missed"), F.count(F.when(back, F.lit(1))).alias("back"),
                     F.sum(F.when(back, F.col("then.duration"))).alias("talk")))
    return per_pair.groupBy("call_out").agg(
        F.sum("missed").alias("missed_calls"), F.sum("back").alias("returned"),
        F.count(F.when(F.col("back") > 0, F.lit(1))).alias("people"),
        F.coalesce(F.sum("talk"), F.lit(0)).cast("long").alias("talk_seconds"))


MISSED_CALL_CALLBACKS_SQL = """
WITH c AS (SELECT *, lead(call_out) OVER w AS next_out, lead(call_type) OVER w AS next_type, lead(duration) OVER w AS talk
           FROM (SELECT DISTINCT ON (seq) * FROM station_log) WHERE call_time IS NOT NULL AND call_out <> call_in
           WINDOW w AS (PARTITION BY least(call_out, call_in), greatest(call_out, call_in) ORDER BY call_time, seq)),
m AS (SELECT *, coalesce(next_out = call_in AND next_type = 'success', false) AS back FROM c WHERE call_type IN ('fail', 'busy'))
SELECT call_out, count(*) AS missed_calls, count(*) FILTER (WHERE back) AS returned,
       count(DISTINCT call_in) FILTER (WHERE back) AS people,
       CAST(coalesce(sum(talk) FILTER (WHERE back), 0) AS BIGINT) AS talk_seconds
FROM m GROUP BY 1
"""
