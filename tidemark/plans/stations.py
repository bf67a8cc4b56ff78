"""Jobs for network planning over the call log: reports restated by late calls, and load forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import MS_PER_DAY, epoch_ms, floor_to, utc_day
from tidemark.plans.calls import SUCCESS, calls
from tidemark.session import new_work_dir
from tidemark.sources.tables import stored
from tidemark.streaming.sinks import AppendLog

HOUR_MS = 3_600_000
_EPOCH = dt.date(1970, 1, 1)


class DailyStationReport:
    """Calls and talk time per station and day, kept current load by load.

    A load brings the calls that arrived on one day, some of them about earlier days.
    It publishes a new version of every (station, day) it touches. A load reads
    versions of earlier loads only and replaces its own, so repeating it changes
    nothing.
    """

    def __init__(self, path: str):
        self.versions = AppendLog(path)

    def load(self, arrived: DataFrame, load_day: dt.date) -> None:
        """Add the calls ``arrived`` (sid, call_type, call_time, duration; no copies) of ``load_day``."""
        number = (load_day - _EPOCH).days
        talk = F.sum(F.when(F.col("call_type") == F.lit(SUCCESS), F.col("duration")))
        new = (arrived.where(F.col("call_time").isNotNull()).groupBy("sid", utc_day("call_time").alias("day"))
               .agg(F.count(F.lit(1)).alias("calls"), F.coalesce(talk, F.lit(0)).alias("talk_seconds")))
        earlier = None
        if self.versions.newest(arrived.sparkSession, before=number) is not None:
            new = new.persist()
            first, last = new.agg(F.min("day"), F.max("day")).first()
            before = self.versions.rows(arrived.sparkSession, with_batch=True).where(
                (F.col("batch_id") < number) & F.col("day").between(F.lit(first), F.lit(last)))
            earlier = before.groupBy("sid", "day").agg(
                F.max("version").alias("version"), F.max_by("calls", "version").alias("old_calls"),
                F.max_by("talk_seconds", "version").alias("old_talk"))
            report = new.join(earlier, ["sid", "day"], "left").select(
                "sid", "day", (F.coalesce("version", F.lit(0)) + 1).alias("version"),
                (F.col("calls") + F.coalesce("old_calls", F.lit(0))).alias("calls"),
                (F.col("talk_seconds") + F.coalesce("old_talk", F.lit(0))).alias("talk_seconds"))
        else:
            report = new.select("sid", "day", F.lit(1).alias("version"), "calls", "talk_seconds")
        self.versions.write_batch(report.sortWithinPartitions("day"), number)
        if earlier is not None:
            new.unpersist()

    def history(self, spark: SparkSession) -> DataFrame:
        """Every version: sid, day, load_day, version, calls, talk_seconds."""
        return self.versions.rows(spark, with_batch=True).select(
            "sid", "day", F.date_from_unix_date("batch_id").alias("load_day"), "version", "calls", "talk_seconds")


def station_daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily station report as each day's load restated it.

    The calls are cut by day of arrival once; each load then reads its own part.
    """
    work = new_work_dir(spark, "daily_restatement")
    dated = calls(spark, data_dir, ["arrival_time", "sid", "call_type", "call_time", "duration"]).select(
        "sid", "call_type", "call_time", "duration", utc_day(epoch_ms("arrival_time")).alias("load_day"))
    dated.repartition("load_day", F.pmod(F.hash("sid", "call_time"), F.lit(8))).write.partitionBy("load_day").parquet(
        f"{work}/loads")
    loads = spark.read.schema(dated.schema).parquet(f"{work}/loads")
    report = DailyStationReport(f"{work}/report")
    # One load a day: the list has a row per day on which calls arrived.
    for row in loads.select("load_day").distinct().orderBy("load_day").collect():
        report.load(loads.where(F.col("load_day") == F.lit(row.load_day)), row.load_day)
    return report.history(spark)


STATION_DAILY_RESTATEMENT_SQL = """
WITH c AS (SELECT sid, CAST(epoch_ms(call_time) AS DATE) AS day, CAST(arrival_time AS DATE) AS load_day, call_type, duration
           FROM (SELECT DISTINCT ON (seq) * FROM station_log) WHERE call_time IS NOT NULL),
l AS (SELECT sid, day, load_day, count(*) AS n, coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS talk
      FROM c GROUP BY 1, 2, 3)
SELECT sid, day, load_day, CAST(row_number() OVER w AS INTEGER) AS version, CAST(sum(n) OVER w AS BIGINT) AS calls,
       CAST(sum(talk) OVER w AS BIGINT) AS talk_seconds
FROM l WINDOW w AS (PARTITION BY sid, day ORDER BY load_day)
"""


def hourly_forecast(hours: DataFrame, target: int, half_life_days: float = 14.0, prior_days: float = 7.0) -> DataFrame:
    """Expected calls per station in each hour of the day that starts at ``target`` (epoch ms).

    ``hours`` has calls per sid and hour_start; only hours before ``target`` are
    used. An hour's forecast is its mean over the station's earlier days, where a day
    counts half as much as one ``half_life_days`` later. A few days say little about one
    hour of a quiet station, so the mean is drawn towards the station's overall
    level times the network's daily profile, as if that had been seen on ``prior_days`` days.
    """
    past = hours.where(F.col("hour_start") < F.lit(target)).withColumns({
        "age": F.floor((F.lit(target - 1) - F.col("hour_start")) / MS_PER_DAY),
        "hour": F.floor(F.pmod(F.col("hour_start"), F.lit(MS_PER_DAY)) / HOUR_MS)})

    def weight(age):
        return F.pow(F.lit(0.5), age / half_life_days)

    seen = F.sum(F.col("calls") * weight(F.col("age")))
    by_hour = past.groupBy("sid", "hour").agg(seen.alias("seen"), F.max("age").alias("oldest"))
    # Weights of all days since the station's first call, quiet ones included: a geometric series.
    ratio = 0.5 ** (1 / half_life_days)
    levels = by_hour.groupBy("sid").agg(F.sum("seen").alias("all_seen"), F.max("oldest").alias("oldest")).select(
        "sid", "all_seen", ((1 - F.pow(F.lit(ratio), F.col("oldest") + 1)) / (1 - ratio)).alias("days"))
    profile = by_hour.groupBy("hour").agg(F.sum("seen").alias("hour_seen"))
    profile = profile.select("hour", (F.col("hour_seen") / F.sum("hour_seen").over(Window.partitionBy())).alias("share"))
    every = (levels.withColumn("hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))))
             .join(F.broadcast(profile), "hour", "left")  # 24 rows at most
             .join(by_hour.select("sid", "hour", "seen"), ["sid", "hour"], "left"))
    usual = F.col("all_seen") / F.col("days") * F.coalesce("share", F.lit(0.0))
    forecast = (F.coalesce("seen", F.lit(0.0)) + prior_days * usual) / (F.col("days") + prior_days)
    return every.select("sid", (F.lit(target) + F.col("hour") * HOUR_MS).alias("hour_start"), forecast.alias("forecast_calls"))


def station_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls expected per station and hour of the last day, learnt from the days before, beside those that came."""
    arrived = calls(spark, data_dir, ["sid", "arrival_time"]).select("sid", epoch_ms("arrival_time").alias("at"))
    hours = stored(arrived.groupBy("sid", floor_to("at", HOUR_MS).alias("hour_start"))
                   .agg(F.count(F.lit(1)).alias("calls")), "hourly-calls")
    last = hours.agg(F.max("hour_start")).first()[0] or 0
    forecast = hourly_forecast(hours, last - last % MS_PER_DAY)
    return forecast.join(hours, ["sid", "hour_start"], "left").select(
        "sid", "hour_start", "forecast_calls", F.coalesce("calls", F.lit(0)).alias("actual_calls"))
