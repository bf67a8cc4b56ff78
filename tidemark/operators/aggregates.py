"""User-written mergeable accumulators (create, add, merge, result).

Two forms are offered:

* :class:`ColumnAccumulator` describes the accumulator with Spark columns:
  each field is a per-row contribution and a built-in merge (``sum``, ``min``,
  ``max``, ``count``); the result is an expression over the fields. Spark merges
  the partial accumulators of each task before and after the shuffle, all in
  the JVM. This is the form to use whenever the merge is one of those.
* :class:`PandasAccumulator` is for arbitrary Python. Each task folds its rows
  into one accumulator per group (``add``), only those partial accumulators are
  shuffled, and ``merge`` combines them per group before ``result``.

Both are applied per key and time window by :func:`window_aggregate`. On a stream,
:class:`tidemark.streaming.accumulated.AccumulatedWindows` keeps the accumulators of all
windows between batches; it uses ``partial``, ``merged`` and ``finished``, the steps of
``apply`` one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.windows import assign_windows

_MERGES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "concat": lambda c: F.flatten(F.collect_list(c)),
}
# How accumulators of the same group are merged: counts add up.
_REMERGES = _MERGES | {"count": F.sum}


@dataclass
class ColumnAccumulator:
    """Fields as (per-row contribution, built-in merge); ``result`` reads the fields.

    The merge ``concat`` joins arrays, for results that need every value of a group.
    """

    fields: dict[str, tuple[Column, str]]
    result: dict[str, Column] = field(default_factory=dict)

    def partial(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        aggs = [_MERGES[merge](contribution).alias(name) for name, (contribution, merge) in self.fields.items()]
        return df.groupBy(*group_cols).agg(*aggs)

    def merged(self, accs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return accs.groupBy(*group_cols).agg(*[_REMERGES[merge](name).alias(name) for name, (_, merge) in self.fields.items()])

    def finished(self, accs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        for name, expr in self.result.items():
            accs = accs.withColumn(name, expr)
        return accs

    def apply(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return self.finished(self.partial(df, group_cols), group_cols)


@dataclass
class PandasAccumulator:
    """Accumulator written in pandas, vectorized over the groups of a batch.

    ``add(groups)`` gets a pandas ``GroupBy`` of input rows and returns one
    accumulator row per group (indexed by the group columns); ``merge(groups)``
    gets a ``GroupBy`` of accumulator rows and returns one merged row per
    group; ``result(accs)`` returns the output columns for merged accumulators.
    ``acc_schema`` and ``result_schema`` list those columns (group columns
    excluded).
    """

    add: Callable
    merge: Callable
    result: Callable[[pd.DataFrame], pd.DataFrame]
    input_cols: Sequence[str]
    acc_schema: T.StructType
    result_schema: T.StructType

    def _schema(self, df: DataFrame, group_cols: Sequence[str], values: T.StructType) -> T.StructType:
        return T.StructType([df.schema[c] for c in group_cols] + list(values.fields))

    def partial(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """One accumulator per group and Arrow batch: a task holds one batch at a time."""
        group_cols, add, names = list(group_cols), self.add, self.acc_schema.names
        rows = df.select(*group_cols, *self.input_cols)

        def added(batches):
            for pdf in batches:
                if not pdf.empty:
                    yield add(pdf.groupby(group_cols, sort=False, dropna=False)).reset_index()[[*group_cols, *names]]

        return rows.mapInPandas(added, self._schema(rows, group_cols, self.acc_schema))

    def _merged(self, accs: DataFrame, group_cols: Sequence[str], finish: Callable, values: T.StructType) -> DataFrame:
        group_cols, merge, names = list(group_cols), self.merge, values.names

        def finals(batches):
            # All accumulators of a group are in this partition after the shuffle.
            frames = [b for b in batches if not b.empty]
            if frames:
                accs = merge(pd.concat(frames, ignore_index=True).groupby(group_cols, sort=False, dropna=False))
                yield finish(accs).reset_index()[[*group_cols, *names]]

        return accs.repartition(*group_cols).mapInPandas(finals, self._schema(accs, group_cols, values))

    def merged(self, accs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return self._merged(accs, group_cols, lambda merged: merged, self.acc_schema)

    def finished(self, accs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return self._merged(accs, group_cols, self.result, self.result_schema)

    def apply(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return self.finished(self.partial(df, group_cols), group_cols)


def window_aggregate(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                     slide_ms: int | None, accumulator: ColumnAccumulator | PandasAccumulator) -> DataFrame:
    """Apply ``accumulator`` per key and window ``[start, start + size)``."""
    windowed = assign_windows(df, time_col, size_ms, slide_ms)
    return accumulator.apply(windowed, [*keys, "window_start", "window_end"])


def count_accumulator(out_col: str = "cnt") -> ColumnAccumulator:
    """Counts rows: contribution 1, merged by sum."""
    return ColumnAccumulator(fields={out_col: (F.lit(1).cast("long"), "sum")})
