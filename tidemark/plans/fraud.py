"""Jobs for fraud teams over the call log: circles of contacts, weight in the call network and cloned numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.operators.influence import influence
from tidemark.operators.ordered import max_before
from tidemark.plans.calls import SUCCESS, calls, station_log
from tidemark.sources.tables import stored

HOUR_MS = 3_600_000


def contact_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers that have called each other, in circles: everyone who is linked through such contacts.

    One row per number with a contact: the smallest number of its circle, the
    circle's size and how many contacts the number has itself.
    """
    made = station_log(spark, data_dir).where((F.col("call_type") == F.lit(SUCCESS)) & (F.col("call_out") != F.col("call_in")))
    return circles_of(made.select("call_out", "call_in"))


def circles_of(made: DataFrame) -> DataFrame:
    """:func:`contact_circles` of the calls ``made`` (call_out, call_in)."""
    # 1 for a call from the smaller number, 2 for one to it: contacts have both.
    way = F.when(F.col("call_out") < F.col("call_in"), 1).otherwise(2)
    contacts = stored(made.groupBy(F.least("call_out", "call_in").alias("a"), F.greatest("call_out", "call_in").alias("b"))
                      .agg(F.bit_or(way).alias("ways")).where("ways = 3").select("a", "b"), "contacts")
    circles = stored(connected_components(contacts), "circles")
    sizes = circles.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    degrees = (contacts.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node")
               .agg(F.count(F.lit(1)).alias("contacts")))
    return circles.join(degrees, "node").join(sizes, "root").select(
        F.col("node").alias("number"), F.col("root").alias("circle"), "members", "contacts")


def subscriber_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every number in the call network: it counts for more if numbers that count call it.

    Calls are summed per pair of numbers first, so repeated calls cost nothing in the rounds.
    """
    made = (calls(spark, data_dir, ["call_out", "call_in", "call_type"])
            .where((F.col("call_type") == F.lit(SUCCESS)) & (F.col("call_out") != F.col("call_in"))))
    links = made.groupBy(F.col("call_out").alias("a"), F.col("call_in").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    return influence(links).select(F.col("node").alias("number"), F.col("links_in").alias("calls_in"), "score")


def cloned_number_alerts(spark: SparkSession, data_dir: str, block_ms: int = HOUR_MS) -> DataFrame:
    """Calls that a number starts while an earlier one of it still runs at another station.

    Of the earlier calls only two matter: the one that ends last, and the one that
    ends last among those at other stations than the first. The second is the
    largest value that ever lost against a call of another station, so two running
    maximums over blocks of time find both, however busy the number is.
    """
    won = (calls(spark, data_dir, ["sid", "call_out", "call_type", "call_time", "duration"])
           .where((F.col("call_type") == F.lit(SUCCESS)) & F.col("call_time").isNotNull() & (F.col("duration") > 0)))
    order = ["call_time", "seq"]
    # Ordered by end; of equal ends the smaller seq counts as the larger value.
    call = F.struct((F.col("call_time") + F.col("duration") * 1000).alias("end"), (-F.col("seq")).alias("rank"), "sid")
    first = max_before(won.withColumn("call", call), "call_out", order, "call", "longest", block_ms)
    elsewhere = F.col("longest.sid") != F.col("sid")
    beaten = max_before(first, "call_out", order, F.when(elsewhere, F.least("call", "longest")), "second", block_ms)
    other = F.when(elsewhere, F.col("longest")).otherwise(F.col("second"))
    return (beaten.withColumn("other", other).where(F.col("other.end") > F.col("call_time"))
            .select("seq", "call_out", "sid", "call_time", (-F.col("other.rank")).alias("other_seq"),
                    F.col("other.sid").alias("other_sid"), F.col("other.end").alias("other_end")))


CLONED_NUMBER_ALERTS_SQL = """
WITH c AS (SELECT seq, call_out, sid, call_time, call_time + duration * 1000 AS e
           FROM (SELECT DISTINCT ON (seq) * FROM station_log)
           WHERE call_type = 'success' AND call_time IS NOT NULL AND duration > 0)
SELECT DISTINCT ON (a.seq) a.seq, a.call_out, a.sid, a.call_time, b.seq AS other_seq, b.sid AS other_sid, b.e AS other_end
FROM c a JOIN c b ON a.call_out = b.call_out AND a.sid != b.sid AND (b.call_time, b.seq) < (a.call_time, a.seq)
                 AND b.e > a.call_time
ORDER BY a.seq, b.e DESC, b.seq
"""
