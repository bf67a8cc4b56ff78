"""Per-key sequences: gaps to the previous event and adjacent-event patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_BLOCK_ROWS, previous_value


def gaps_to_previous(df: DataFrame, key: str, order_col: str, time_col: str, out_col: str = "gap_ms",
                     block_rows: int = DEFAULT_BLOCK_ROWS, dedup: bool = False) -> DataFrame:
    """Per key in ``order_col`` order: this row's time minus the previous row's.

    Rows with a null time are ignored; the first row of a key emits nothing;
    zero and negative gaps are kept. ``dedup=True`` drops identical copies first.
    """
    timed = df.where(F.col(time_col).isNotNull())
    with_prev = previous_value(timed, key, order_col, time_col, "__prev", block_rows, dedup)
    return (with_prev.where(F.col("__prev").isNotNull())
            .withColumn(out_col, F.col(time_col) - F.col("__prev"))
            .drop("__prev"))


def gap_stats(gaps: DataFrame, key: str, gap_col: str = "gap_ms") -> DataFrame:
    """Count, smallest, largest and mean gap per key."""
    return gaps.groupBy(key).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min(gap_col).alias(f"min_{gap_col}"),
        F.max(gap_col).alias(f"max_{gap_col}"),
        F.avg(gap_col).cast("double").alias(f"mean_{gap_col}"),
    )


def adjacent_pattern(df: DataFrame, key: str, time_col: str, tie_col: str, steps: Sequence[Column],
                     within_ms: int, block_ms: int = 300_000) -> DataFrame:
    """Adjacent events of a key that meet one condition each, the last within ``within_ms`` of the first.

    ``steps`` has the condition of each event in turn, any number of them; a null
    condition is not met. Events of a key are ordered by (``time_col``, ``tie_col``);
    any event between them breaks adjacency, and matches may overlap. Output: key
    and ``events``, an array of (``tie_col``, time) in the order of the steps.

    The order is cut into time blocks of ``block_ms`` so a hot key is spread
    over many tasks. A match ending in one block can only start less than
    ``within_ms`` earlier, so each block also sees a copy of the previous
    block's last ``within_ms`` of events; their predecessors are never needed,
    because any earlier event is too old to complete a match.
    """
    if block_ms < within_ms:
        raise ValueError("block_ms must be at least within_ms")
    if not steps:
        raise ValueError("a pattern needs at least one step")
    met = F.array(*[F.coalesce(step, F.lit(False)) for step in steps])
    base = df.where(F.col(time_col).isNotNull()).select(
        F.col(key), F.struct(F.col(time_col).alias("time"), F.col(tie_col), met.alias("met")).alias("__e0"))
    time = F.col("__e0.time")
    blk = F.floor(time / F.lit(block_ms)).cast("long")
    own = base.withColumn("__blk", blk).withColumn("__carried", F.lit(False))
    carried = (base.withColumn("__blk", blk + F.lit(1))
               .where(time >= F.col("__blk") * F.lit(block_ms) - F.lit(within_ms))
               .withColumn("__carried", F.lit(True)))
    w = Window.partitionBy(key, "__blk").orderBy(time, F.col(f"__e0.{tie_col}"))
    last = len(steps) - 1
    ev = own.unionByName(carried).withColumns({f"__e{i}": F.lag("__e0", i).over(w) for i in range(1, last + 1)})
    match = ~F.col("__carried") & (time - F.col(f"__e{last}.time") < F.lit(within_ms))
    for i in range(last + 1):
        match = match & F.col(f"__e{i}.met")[last - i]
    events = F.array(*[F.struct(f"__e{i}.{tie_col}", f"__e{i}.time") for i in range(last, -1, -1)])
    return ev.where(match).select(F.col(key), events.alias("events"))


def adjacent_triples(df: DataFrame, key: str, time_col: str, tie_col: str, hit: Column,
                     within_ms: int, block_ms: int = 300_000) -> DataFrame:
    """Three adjacent events of a key that all match ``hit``, the third within ``within_ms``.

    Output: key, then ``first_/second_/third_`` + ``tie_col`` and ``time``
    (see :func:`adjacent_pattern`).
    """
    found = adjacent_pattern(df, key, time_col, tie_col, [hit] * 3, within_ms, block_ms)
    places = list(enumerate(("first", "second", "third")))
    return found.select(key, *[F.col("events")[i][tie_col].alias(f"{place}_{tie_col}") for i, place in places],
                        *[F.col("events")[i]["time"].alias(f"{place}_time") for i, place in places])
