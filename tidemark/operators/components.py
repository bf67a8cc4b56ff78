"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), where root is the smallest node it is connected to.

    Nodes are of any one type with an order; strings are ordered by code points.
    In each round every node hands its larger neighbours on to its smallest one,
    then its other neighbours too. Both steps keep what is connected and about
    halve the paths, so a chain of a million nodes takes some twenty rounds. Only the
    smallest neighbour is gathered per node, so a node with very many
    links is no burden for one task. Each round is written to the shared work
    folder, from which a lost task is repeated.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(links.select(larger, smaller).where("a > b").distinct(), "components")
    seen = None
    while (state := tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != seen:
        seen = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low"))
        up = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        up = stored(up.distinct(), "components")
        nearest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(nearest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(down.unionByName(nearest.withColumnRenamed("low", "b")).distinct(), "components")
    members = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(members.select(F.col("root").alias("node"), "root").distinct())
