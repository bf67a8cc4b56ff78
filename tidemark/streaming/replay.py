"""Feeding a stored table to a stream job in order, in several parts with a restart between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.streaming.sinks import run_until_done


def replay_in_parts(table: DataFrame, order: Column | str, landing: str,
                    job: Callable[[DataFrame], DataStreamWriter], parts: int = 4,
                    run: Callable[[DataStreamWriter], object] = run_until_done, part_rows: int | None = None) -> None:
    """Run ``job`` over ``table`` as it would have arrived: ``parts`` ranges of ``order``, oldest first.

    With ``part_rows``, there are more parts if one would hold more rows than that on
    average. A job whose tasks hold the open windows of a part then needs no more
    memory for a larger table.

    ``order`` is a whole number that is never null. The table is scanned and
    written once, in parallel, into one folder per range of equal width below
    ``landing``. The job then starts once for each part, finds the new files,
    goes on from its checkpoint and stops, so every part but the first is read
    after a restart. Rows inside a part have no order: a job that needs one
    sorts by the column. Ranges without rows are passed over.
    """
    order = F.col(order) if isinstance(order, str) else order
    low, high, rows = table.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if low is None:
        low = high = 0
    if part_rows:
        parts = max(parts, -(-rows // part_rows))
    width = (high - low) // parts + 1
    part = F.floor((order - F.lit(low)) / F.lit(width)).cast("int")
    table.withColumn("part", part).write.partitionBy("part").parquet(landing)
    for last in range(parts):
        landed = ",".join(str(i) for i in range(last + 1))
        run(job(table.sparkSession.readStream.schema(table.schema).parquet(f"{landing}/part={{{landed}}}")))
