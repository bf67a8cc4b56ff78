"""Upserting fields into one hash of a key-value store (for example Redis ``HSET``).

The client comes from a factory called once per partition on the executors,
so connections are never shipped from the driver. Values are absolute (a
word's total count), so writing the same batch twice leaves the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


class HashSink:
    """``foreachBatch`` body that writes (field, value) rows into hash ``name``.

    ``client_factory()`` must return an object with ``hset(name, mapping=...)``
    (redis-py's signature); rows are sent in chunks of ``chunk`` fields.
    """

    def __init__(self, client_factory: Callable[[], object], name: str, field_col: str = "field",
                 value_col: str = "value", chunk: int = 1000):
        self.client_factory = client_factory
        self.name = name
        self.field_col, self.value_col, self.chunk = field_col, value_col, chunk

    def write_partition(self, rows) -> None:
        client = self.client_factory()
        pending: dict[str, str] = {}
        for row in rows:
            pending[row[self.field_col]] = row[self.value_col]
            if len(pending) >= self.chunk:
                client.hset(self.name, mapping=pending)
                pending = {}
        if pending:
            client.hset(self.name, mapping=pending)
        close = getattr(client, "close", None)
        if close:
            close()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(self.field_col, self.value_col).foreachPartition(self.write_partition)
