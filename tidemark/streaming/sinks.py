"""Streaming sinks built on ``foreachBatch`` and the running of stream jobs.

Spark's file sinks accept append mode only, so updating results (running
counts, upserts) are written through ``foreachBatch``. Each micro-batch is
written to its own folder named by the batch id with overwrite, so a batch that
is replayed after a failure replaces its own earlier attempt: the stored result
is exactly-once even though ``foreachBatch`` itself is at-least-once.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.session import to_uri

BATCH_COL = "batch_id"


def run_until_done(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait for it to finish.

    Everything present in the sources when the query starts is processed, in
    as many micro-batches as the sources' limits ask for; then the query stops.
    Without ``timeout_s`` it may take as long as it needs. The session's shuffle
    partitions at the first start are the state partitions of the checkpoint for
    good, so set them for the cluster the job is to grow into.
    """
    query = writer.trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def run_draining(writer: DataStreamWriter, interval: str = "0 seconds", settle_s: float = 0.0,
                 timeout_s: float | None = None, poll_s: float = 0.5) -> StreamingQuery:
    """Run ``writer`` until its sources have nothing new, then stop it.

    Unlike an available-now trigger, this lets a rate-limited source keep
    reporting new offsets, so the input is processed in several micro-batches.
    ``settle_s`` keeps the query triggering for that long afterwards, so
    timers and watermark-driven output can fire on no-data batches.
    """
    query = writer.trigger(processingTime=interval).start()
    deadline = time.monotonic() + timeout_s if timeout_s is not None else None
    idle_since = None
    try:
        while query.isActive:
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"stream {query.id} still had input after {timeout_s} s")
            progress = query.lastProgress
            drained = (progress is not None and progress["numInputRows"] == 0
                       and not query.status["isDataAvailable"])
            if drained:
                idle_since = idle_since or time.monotonic()
                if time.monotonic() - idle_since >= max(settle_s, 2 * poll_s):
                    break
            else:
                idle_since = None
            time.sleep(poll_s)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def _newest_batch(path: str, before: int | None = None) -> int | None:
    """The highest batch id (below ``before``) among the batch folders of ``path``, else None."""
    fs, root = pafs.FileSystem.from_uri(to_uri(path))
    folders = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    ids = [int(i.base_name.partition("=")[2]) for i in folders if i.base_name.startswith(f"{BATCH_COL}=")]
    return max((i for i in ids if before is None or i < before), default=None)


class UpsertLog:
    """A keyed table kept as a log of per-batch updates; the latest value per key wins.

    ``write_batch`` is the ``foreachBatch`` function; :meth:`latest` reads the
    current state (one row per key) back as a batch DataFrame. :meth:`compact`
    stores the current state as a snapshot; later reads start from the newest
    snapshot and only the batches after it (pruned by the batch-id folders),
    so reading the state does not grow with the number of micro-batches.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.keys = list(keys)
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{self.path}/{BATCH_COL}={batch_id}"))
        if self.compact_every and batch_id and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession)

    def _newest(self, log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in self.keys and c != BATCH_COL]
        newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("__v")
        return log.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in values])

    def _log(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        log = spark.read.parquet(self.path)
        if before is not None:
            log = log.where(F.col(BATCH_COL) < F.lit(before))
        snap = _newest_batch(self.snapshots, before)
        if snap is None:
            return log
        base = spark.read.parquet(f"{self.snapshots}/{BATCH_COL}={snap}").withColumn(BATCH_COL, F.lit(snap))
        return base.unionByName(log.where(F.col(BATCH_COL) > F.lit(snap)))

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest values; with ``before``, as they were before that batch (None if nothing was stored)."""
        if before is not None and _newest_batch(self.path, before) is None:
            return None
        return self._newest(self._log(spark, before))

    def compact(self, spark: SparkSession) -> None:
        """Store the current state under the newest batch id as a snapshot."""
        log = self._log(spark)
        last = log.agg(F.max(BATCH_COL)).first()[0]
        if last is not None:
            self._newest(log).write.mode("overwrite").parquet(f"{self.snapshots}/{BATCH_COL}={last}")

    def history(self, spark: SparkSession) -> DataFrame:
        """Every stored update with its batch id."""
        return spark.read.parquet(self.path)


class AppendLog:
    """Append-only rows, written per batch id so a replayed batch is not stored twice."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def rows(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        out = spark.read.parquet(self.path)
        return out if with_batch else out.drop(BATCH_COL)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        return spark.read.parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def newest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The rows of the last batch (the last below ``before``), None if there is none."""
        last = _newest_batch(self.path, before)
        return None if last is None else self.batch(spark, last)


def merge_by_key(batch: DataFrame, target_path: str, keys: Sequence[str]) -> None:
    """Insert the rows of ``batch`` whose key is not yet in the target table.

    Copies share a key and are identical, so merging a batch twice, or batches
    in any order, leaves the same table. Only the target's key columns are
    read, and only within the batch's range of the first key, so Parquet
    statistics skip files and row groups outside it.
    """
    spark = batch.sparkSession
    unique = batch.dropDuplicates(list(keys)).persist()
    try:
        lo, hi = unique.agg(F.min(keys[0]), F.max(keys[0])).first()
        if lo is None:
            return
        fresh = unique
        try:
            existing = (spark.read.parquet(target_path).select(*keys)
                        .where(F.col(keys[0]).between(lo, hi)))
            fresh = unique.join(existing, list(keys), "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        fresh.write.mode("append").parquet(target_path)
    finally:
        unique.unpersist()
