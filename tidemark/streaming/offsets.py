"""Dropping repeated deliveries from endless streams, with state that dense offsets keep small.

An at-least-once source delivers some records again, at any later time. Keeping
every offset ever seen would need state as large as the stream. Here the offsets are
cut into blocks, and a block remembers ranges of seen offsets: as gaps close, its
ranges merge, and a complete block is a single pair of numbers. An offset that comes
late falls into a gap and counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_OFFSETS = 1 << 14


def add_offsets(edges: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the ``offsets`` (distinct, ascending) outside the ranges and the ranges with them.

    ``edges`` are the starts and ends (not inside) of separate ranges, ascending.
    """
    fresh = np.searchsorted(edges, offsets, side="right") % 2 == 0
    new = offsets[fresh]
    # Where one range ends another may start: such a number occurs twice and is no edge any more.
    values, times = np.unique(np.concatenate((edges, new, new + 1)), return_counts=True)
    return fresh, values[times == 1]


def _plain(field: T.StructField) -> Column:
    """The column in a form that pandas neither rounds nor confuses with null."""
    column = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        column = F.unix_micros(column)
    return column.cast("string") if isinstance(field.dataType, (T.NumericType, T.TimestampType)) else column


def _restored(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.TimestampType):
        return F.timestamp_micros(F.col(field.name).cast("long")).alias(field.name)
    return F.col(field.name).cast(field.dataType).alias(field.name)


def one_per_offset(rows: DataFrame, offset: str, within: Sequence[str] = (), block: int = BLOCK_OFFSETS) -> DataFrame:
    """The first row of each offset, in whichever micro-batches its copies come.

    ``offset`` is a whole number, unique among records that share the ``within``
    columns (a topic's partition, say); rows without one are dropped. The rows are
    shuffled by block, so no task depends on how skewed other columns are. No
    watermark is involved: set one afterwards, or it drops late rows.
    """
    others = [f.name for f in rows.schema if f.name != offset]
    keyed = rows.where(F.col(offset).isNotNull()).select(
        F.floor(F.col(offset) / block).alias("__block"), F.col(offset).cast("long").alias(offset),
        *[_plain(rows.schema[name]).alias(name) for name in others])

    def first_copies(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        edges = np.array(state.get[0] if state.exists else [], np.int64)
        for batch in batches:
            offsets, first = np.unique(batch[offset].to_numpy(np.int64), return_index=True)
            fresh, edges = add_offsets(edges, offsets)
            yield batch.iloc[np.sort(first[fresh])][[offset, *others]]
        state.update((edges.tolist(),))

    schema = T.StructType([keyed.schema[name] for name in (offset, *others)])
    found = keyed.groupBy("__block", *within).applyInPandasWithState(
        first_copies, schema, "edges array<long>", "append", GroupStateTimeout.NoTimeout)
    return found.select(*[_restored(f) for f in rows.schema])
