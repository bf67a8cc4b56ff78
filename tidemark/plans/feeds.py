"""Jobs that merge streams: pair feeds and word streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import words
from tidemark.sources.tables import read_table

FEEDS = ("north", "south", "east")


def pair_feed_union(spark: SparkSession, data_dir: str, feeds=FEEDS) -> DataFrame:
    """Every row of each feed, read as its own input and merged with duplicates kept."""
    table = read_table(spark, data_dir, "pair_feeds")
    parts = [table.where(F.col("feed") == F.lit(f)).select("seq", "feed", "key", "n") for f in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PAIR_FEED_UNION_SQL = """
SELECT seq, feed, key, n FROM pair_feeds WHERE feed IN ('north', 'south', 'east')
"""


def connect_pairs_and_words(spark: SparkSession, data_dir: str, feed: str = "north") -> DataFrame:
    """Pairs of one feed pass through; each non-empty token of the text becomes (token, 1)."""
    pairs = (read_table(spark, data_dir, "pair_feeds").where(F.col("feed") == F.lit(feed))
             .select(F.lit("pair").alias("side"), "key", "n"))
    toks = words.tokens(read_table(spark, data_dir, "text_lines").select("line"), drop_empty=True)
    return pairs.unionByName(toks.select(F.lit("word").alias("side"), F.col("word").alias("key"),
                                         F.lit(1).cast("long").alias("n")))
