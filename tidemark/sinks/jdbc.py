"""Appending calls to a relational table through JDBC, once per key across restarts.

A micro-batch may be replayed after a failure. Before appending, the batch is
reduced to one row per key and the keys already stored in the batch's key
range are read back (a pushed-down range query), so a replay inserts nothing
twice. Columns are bound by name, whatever their order in the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column order of the relational call table.
STATION_LOG_TABLE_COLUMNS = ["seq", "sid", "call_in", "call_out", "call_type", "call_time", "duration"]


class JdbcAppendSink:
    """``foreachBatch`` body appending new rows (by ``key``) to ``table`` at ``url``."""

    def __init__(self, url: str, table: str, properties: dict, key: str = "seq",
                 columns: Sequence[str] = STATION_LOG_TABLE_COLUMNS):
        self.url, self.table, self.properties = url, table, dict(properties)
        self.key, self.columns = key, list(columns)

    def stored_keys(self, batch: DataFrame, lo, hi) -> DataFrame:
        query = f"(SELECT {self.key} FROM {self.table} WHERE {self.key} BETWEEN {lo} AND {hi}) stored"
        return batch.sparkSession.read.jdbc(self.url, query, properties=self.properties)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.columns).dropDuplicates([self.key]).persist()
        try:
            bounds = rows.agg(F.min(self.key), F.max(self.key)).first()
            if bounds[0] is None:
                return
            fresh = rows.join(self.stored_keys(batch, bounds[0], bounds[1]), self.key, "left_anti")
            fresh.select(*self.columns).write.jdbc(self.url, self.table, mode="append", properties=self.properties)
        finally:
            rows.unpersist()
