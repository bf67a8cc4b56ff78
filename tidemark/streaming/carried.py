"""Per-row results that depend on earlier rows of the same key, computed batch by batch.

A stateful streaming function sees all of a key's new rows in one task. These
jobs instead hand each micro-batch to the blockwise batch operators, which
spread a hot key over many tasks, and add what the key brought from earlier
batches: one stored row per key in a :class:`~tidemark.streaming.keyed_state.KeyedState`,
of which a batch reads the buckets that its own keys fall into. It reads only what
earlier batches stored and writes under its own number, so a batch that is repeated
after a failure gives the same rows again.

Rows must arrive in order from one batch to the next; inside a batch they may
lie in any order. Repeated deliveries are removed before
(:func:`~tidemark.operators.dedup.one_per_key`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_BLOCK_ROWS, previous_value, running_sum
from tidemark.operators.timers import arming_pieces, piece_alerts
from tidemark.streaming.keyed_state import KeyedState
from tidemark.streaming.sinks import AppendLog


def _with_carried(rows: DataFrame, earlier: DataFrame | None, key: str, value: str) -> DataFrame:
    """``rows`` with ``__carried``: the ``value`` that ``earlier`` has for their key, else null."""
    if earlier is None:
        return rows.withColumn("__carried", F.lit(None).cast("long"))
    earlier = earlier.select(F.col(key).alias("__key"), F.col(value).alias("__carried"))
    return rows.join(earlier, rows[key].eqNullSafe(earlier["__key"]), "left").drop("__key")


class RunningTotals:
    """``foreachBatch`` function: every row with its key's total up to and including it."""

    def __init__(self, path: str, key: str, order_cols: list[str], value: Column | str, out_col: str,
                 block_rows: int = DEFAULT_BLOCK_ROWS, buckets: int = 64):
        self.out = AppendLog(f"{path}/rows")
        self.state = KeyedState(f"{path}/totals", [key], buckets)
        self.key, self.order_cols, self.value, self.out_col = key, order_cols, value, out_col
        self.block_rows = block_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        touched = self.state.touched(batch)
        inside = running_sum(batch, self.key, self.order_cols, self.value, "__inside", block_rows=self.block_rows)
        total = (F.coalesce("__carried", F.lit(0)) + F.col("__inside")).cast("long").alias(self.out_col)
        rows = _with_carried(inside, self.state.before(spark, batch_id, touched), self.key, self.out_col)
        self.out.write_batch(rows.select(*self.order_cols, self.key, total), batch_id)
        last = F.max_by(self.out_col, F.struct(*self.order_cols)).alias(self.out_col)
        self.state.write_batch(self.out.batch(spark, batch_id).groupBy(self.key).agg(last), batch_id, touched)
        batch.unpersist()


class GapsToPrevious:
    """``foreachBatch`` function: each row's time minus that of its key's previous row.

    Rows without a time are ignored; a key's first row gives nothing.
    """

    def __init__(self, path: str, key: str, order_col: str, time_col: str, out_col: str = "gap_ms",
                 block_rows: int = DEFAULT_BLOCK_ROWS, buckets: int = 64):
        self.out = AppendLog(f"{path}/rows")
        self.state = KeyedState(f"{path}/last", [key], buckets)
        self.key, self.order_col, self.time_col, self.out_col = key, order_col, time_col, out_col
        self.block_rows = block_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        timed = (batch.where(F.col(self.time_col).isNotNull())
                 .select(self.key, self.order_col, self.time_col).persist())
        touched = self.state.touched(timed)
        inside = previous_value(timed, self.key, self.order_col, self.time_col, "__inside", self.block_rows)
        rows = _with_carried(inside, self.state.before(batch.sparkSession, batch_id, touched), self.key, self.time_col)
        gap = F.col(self.time_col) - F.coalesce("__inside", "__carried")
        self.out.write_batch(rows.select(self.order_col, self.key, gap.alias(self.out_col))
                             .where(F.col(self.out_col).isNotNull()), batch_id)
        last = F.max_by(self.time_col, self.order_col).alias(self.time_col)
        self.state.write_batch(timed.groupBy(self.key).agg(last), batch_id, touched)
        timed.unpersist()


class FailureTimers:
    """``foreachBatch`` function: timers that run on the time stored in the rows.

    The rules are those of :mod:`tidemark.operators.timers`, in (time, order)
    order. Time has passed up to the latest row of any key, so a timer fires
    without waiting for its key's next row. Armed timers go on to the next batch
    as the row that armed them.
    """

    def __init__(self, path: str, key: str, time_col: str, order_col: str, arms: str, timeout_ms: int,
                 out_col: str = "alert_time", block_rows: int = DEFAULT_BLOCK_ROWS):
        self.fired, self.armed = AppendLog(f"{path}/fired"), AppendLog(f"{path}/armed")
        self.key, self.time_col, self.order_col, self.arms = key, time_col, order_col, arms
        self.timeout_ms, self.out_col, self.block_rows = timeout_ms, out_col, block_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(self.key, self.time_col, self.order_col, self.arms).persist()
        now = rows.agg(F.max(self.time_col)).first()[0]
        armed = self.armed.newest(spark, before=batch_id)
        events = rows
        if armed is not None:
            events = rows.unionByName(armed.select(
                self.key, (F.col(self.out_col) - F.lit(self.timeout_ms)).alias(self.time_col),
                F.lit(-1).cast("long").alias(self.order_col), F.lit(True).alias(self.arms)))
        pieces = arming_pieces(events, self.key, [self.time_col, self.order_col], self.time_col, F.col(self.arms),
                               self.block_rows).persist()
        alerts = piece_alerts(pieces, self.key, self.timeout_ms, self.out_col).persist()
        # Without rows no time has passed, and every timer stays armed.
        over = F.col(self.out_col) <= F.lit(now) if now is not None else F.lit(False)
        self.fired.write_batch(alerts.where(over), batch_id)
        self.armed.write_batch(alerts.where(~over), batch_id)
        for cached in (alerts, pieces, rows):
            cached.unpersist()

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts once the input has ended: timers still armed then fire too."""
        return self.fired.rows(spark).unionByName(self.armed.newest(spark))
