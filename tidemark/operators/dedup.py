"""Collapsing repeated deliveries.

At-least-once loaders store some records twice. When the copies are identical
and share a key (an ingest offset, or topic/partition/offset), keeping one row
per key restores exactly-once input. In batch this is one shuffle on the key,
which is spread evenly even when the data's business keys are skewed. A stream
remembers all it has seen: a limit in time would drop late rows, not only late
copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tidemark.streaming.offsets import one_per_offset


def one_per_key(df: DataFrame, keys: Sequence[str] | str, identical_copies: bool = False,
                as_ranges: bool = True) -> DataFrame:
    """One row per distinct ``keys``.

    When rows sharing the keys are known to be identical copies, pass
    ``identical_copies=True``: a batch is then de-duplicated as whole rows, a
    hash aggregate that combines copies on each task before the shuffle.
    On a streaming DataFrame the first row of each key passes, however late it
    is. Call it before any watermark is set, or rows behind that are dropped.
    If the last key is a whole number (an ingest offset), seen ones are kept as ranges
    (:mod:`tidemark.streaming.offsets`), so the state stays small on an endless
    stream. Other keys are kept one by one; for long-running jobs choose the
    disk-backed state store (``spark.sql.streaming.stateStore.providerClass``).
    Spark allows one stateful Python function per stream, so pass ``as_ranges=False``
    where another one follows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if identical_copies and not df.isStreaming:
        return df.distinct()
    if as_ranges and df.isStreaming and isinstance(df.schema[keys[-1]].dataType, IntegralType):
        return one_per_offset(df, keys[-1], keys[:-1])
    return df.dropDuplicates(keys)
