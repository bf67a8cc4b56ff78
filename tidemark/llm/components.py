"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node with an edge, as (node, root).

    ``edges`` has two long columns, a and b. Alternates two steps until nothing
    changes: every node links its larger neighbours to its smallest one, then
    its smaller neighbours and itself to the smallest. Paths shorten by about
    half in each round, ending in stars around the roots. Neighbourhoods are
    reduced to their minimum before they are joined back, so no task gathers
    the neighbours of a hub.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                     .where("u > v").distinct(), "component-edges")
    before = None
    while (mark := _mark(current)) != before:
        before = mark
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        large = stored(large, "component-edges")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        current = stored(small, "component-edges")
    roots = current.select("v").distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        roots.select(F.col("v").alias("node"), F.col("v").alias("root")))


def _mark(edges: DataFrame) -> tuple:
    """Count and hash sum of the edges: equal marks mean equal sets."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
