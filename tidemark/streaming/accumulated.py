"""User-written accumulators that live as long as a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.aggregates import ColumnAccumulator, PandasAccumulator
from tidemark.operators.windows import assign_windows
from tidemark.streaming.keyed_state import KeyedState


class AccumulatedWindows:
    """``foreachBatch`` function: one accumulator per key and window, merged from batch to batch.

    A batch folds its rows into accumulators, merges them with the stored ones of the
    same windows and stores the result. Rows count in their own window however late
    they come, since no window is ever closed. A batch that runs again after a failure
    starts from what it found the first time.
    """

    def __init__(self, path: str, keys: Sequence[str], time_col: str, size_ms: int,
                 accumulator: ColumnAccumulator | PandasAccumulator, buckets: int = 64):
        self.groups = [*keys, "window_start", "window_end"]
        self.time_col, self.size_ms, self.accumulator = time_col, size_ms, accumulator
        self.state = KeyedState(path, self.groups, buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = self.accumulator.partial(assign_windows(batch, self.time_col, self.size_ms), self.groups).persist()
        touched = self.state.touched(new)
        known = self.state.before(batch.sparkSession, batch_id, touched)
        both = new if known is None else new.unionByName(known.join(new.select(*self.groups).distinct(), self.groups, "left_semi"))
        self.state.write_batch(self.accumulator.merged(both, self.groups), batch_id, touched)
        new.unpersist()

    def results(self, spark: SparkSession) -> DataFrame | None:
        """The result of every window so far, None before the first row."""
        accumulators = self.state.latest(spark)
        return None if accumulators is None else self.accumulator.finished(accumulators, self.groups)
