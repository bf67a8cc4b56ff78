"""Weight of the nodes of a directed graph, by who points to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import stored

# Earlier moves that a new one is combined with.
_KEPT = 2


def influence(links: DataFrame, damping: float = 0.85, error: float = 0.005) -> DataFrame:
    """(node, links_in, score) for every node of ``links`` (a, b, n: a points to b n times).

    A node has ``1 - damping`` plus ``damping`` times what those that point to it
    hand on; each hands on its whole score in equal shares, one per link. Nodes
    without links of their own hand on nothing.

    Rounds go on until what is missing in each equation is at most ``error`` of the
    least score. As shares are never negative, every score is then within ``error``
    of the exact one, relative to it.

    A round hands on only what was missing after the last one. The first rounds add
    that as it is. Once no node is far too low, a round adds the mix of it and the
    last moves that leaves least missing, each node weighed by its score. In that
    measure a plain step shrinks what is missing on any graph, and the best mix is at
    least as good, so it takes a third of the rounds or fewer on most graphs.

    Links stay on the executors, partitioned by where they start, so a round shuffles one
    number per link, summed on each task first, and the scores. Those are kept as
    checkpoints in the shared work folder.
    """
    least = 1 - damping
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stored(links.where(F.col("a").isNotNull()), "influence-links")
    names = stored(links.select(F.explode(F.array("a", "b")).alias("name")).distinct()
                   .withColumn("node", F.monotonically_increasing_id()), "influence-nodes")
    start, end = (names.select(F.col("name").alias(f"{side}_name"), F.col("node").alias(side)) for side in ("start", "end"))
    numbered = (links.join(start, F.col("a") == F.col("start_name")).join(end, F.col("b").eqNullSafe(F.col("end_name")))
                .select("start", "end", "n").repartition(partitions, "start").persist())

    def handed_on(now: DataFrame, column: str) -> DataFrame:
        """``now`` with what each node gets if all hand on their ``column``."""
        parts = now.select(F.col("node").alias("start"), (F.col(column) * F.col("share")).alias("part"))
        got = numbered.join(parts, "start").groupBy(F.col("end").alias("node")).agg(F.sum(F.col("n") * F.col("part")).alias("got"))
        return now.join(got, "node", "left").withColumn("got", F.coalesce("got", F.lit(0.0))).checkpoint()

    shares = numbered.groupBy(F.col("start").alias("node")).agg((damping / F.sum("n")).alias("share"))
    came = numbered.groupBy(F.col("end").alias("node")).agg(F.sum("n").alias("links_in"))
    none = [F.lit(0.0).alias(f"{c}{k}") for k in range(1, _KEPT + 1) for c in ("move", "gone")]
    nodes = names.select("node").join(shares, "node", "left").select(
        "node", F.coalesce("share", F.lit(0.0)).alias("share"), F.lit(1.0).alias("score"),
        F.lit(None).cast("double").alias("weight"), *none)
    held = handed_on(nodes, "score")
    now = held.withColumn("missing", least + F.col("got") - F.col("score")).drop("got")
    limit, mixing = least * error / (1 + error), False
    while True:
        low = F.max(F.col("missing") - F.col("score") * (1 / damping - 1) / 2)
        most, lowest = now.agg(F.max(F.abs("missing")), low).first()
        if most is None or most <= limit:
            break
        if not mixing and lowest <= least:
            now, mixing = now.withColumn("weight", 1 / F.col("score")), True
        held = handed_on(now, "missing")
        moves = [F.col("missing"), *[F.col(f"move{k}") for k in range(1, _KEPT + 1)]]
        gone = [F.col("missing") - F.col("got"), *[F.col(f"gone{k}") for k in range(1, _KEPT + 1)]]
        mix = _best_mix(held, gone) if mixing else [1.0] + [0.0] * _KEPT
        move, less = (sum(F.lit(m) * c for m, c in zip(mix, columns, strict=True)) for columns in (moves, gone))
        kept = [(move, less), *zip(moves[1:], gone[1:], strict=True)][:_KEPT] if mixing else []
        now = held.select("node", "share", "weight", (F.col("score") + move).alias("score"),
                          (F.col("missing") - less).alias("missing"),
                          *([c.alias(f"{name}{k}") for k, pair in enumerate(kept, 1)
                             for name, c in zip(("move", "gone"), pair, strict=True)] or none))
    scores = stored(now.select("node", "score").join(came, "node", "left").join(names, "node").select(
        F.col("name").alias("node"), F.coalesce("links_in", F.lit(0)).alias("links_in"), "score"), "influence")
    numbered.unpersist()
    return scores


def _best_mix(rows: DataFrame, gone: list) -> list[float]:
    """Factors of the columns ``gone`` whose sum comes closest to ``missing``."""
    size = len(gone)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.agg(*[F.sum(F.col("weight") * gone[i] * gone[j]) for i, j in pairs],
                    *[F.sum(F.col("weight") * g * F.col("missing")) for g in gone]).first()
    products = np.zeros((size, size))
    for (i, j), value in zip(pairs, sums, strict=False):
        products[i, j] = products[j, i] = value
    scale = np.sqrt(products.diagonal())
    scale[scale == 0] = 1
    mix = np.linalg.lstsq(products / np.outer(scale, scale), np.array(sums[len(pairs):]) / scale, rcond=1e-12)[0]
    return (mix / scale).tolist()
