"""Values per key that outlive micro-batches, read only where a batch's keys are."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import to_uri
from tidemark.streaming.sinks import BATCH_COL

BUCKET = "bucket"


class KeyedState:
    """The newest value per key, stored in hash buckets below ``path``.

    A batch names the buckets its keys fall into (:meth:`touched`), reads those
    (:meth:`before`) and writes new versions of them (:meth:`write_batch`), so its
    cost follows its own keys and not all keys ever seen. Versions are kept
    by batch: a batch that runs again after a failure finds what it found the first
    time. Choose ``buckets`` so that one holds what a task can write; the number
    cannot change later.

    A version that no later batch can need is removed if this object wrote it.
    """

    def __init__(self, path: str, keys: Sequence[str], buckets: int = 64):
        self.path, self.keys, self.buckets = path.rstrip("/"), list(keys), buckets
        self._versions: dict[int, list[int]] | None = None
        self._own: set[tuple[int, int]] = set()

    def bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets)).alias(BUCKET)

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``; at most ``buckets`` numbers."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def _stored(self) -> dict[int, list[int]]:
        """The batches that wrote each bucket, oldest first; listed once, then kept up to date."""
        if self._versions is None:
            fs, root = pafs.FileSystem.from_uri(to_uri(self.path))
            self._versions = defaultdict(list)
            for info in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True, recursive=True)):
                batch, _, bucket = info.path[len(root):].strip("/").partition("/")
                if bucket.startswith(f"{BUCKET}=") and "/" not in bucket:
                    self._versions[int(bucket.split("=")[1])].append(int(batch.split("=")[1]))
            for batches in self._versions.values():
                batches.sort()
        return self._versions

    def _folder(self, batch_id: int, bucket: int) -> str:
        return f"{self.path}/{BATCH_COL}={batch_id}/{BUCKET}={bucket}"

    def before(self, spark: SparkSession, batch_id: int, touched: Sequence[int]) -> DataFrame | None:
        """Keys and values of the ``touched`` buckets as earlier batches left them; None if there are none."""
        newest = {b: max((v for v in self._stored()[b] if v < batch_id), default=None) for b in touched}
        folders = [self._folder(version, bucket) for bucket, version in newest.items() if version is not None]
        return spark.read.parquet(*folders) if folders else None

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """All keys and their newest values; None if nothing was stored."""
        newest = max((v for versions in self._stored().values() for v in versions), default=-1)
        return self.before(spark, newest + 1, range(self.buckets))

    def write_batch(self, values: DataFrame, batch_id: int, touched: Sequence[int]) -> None:
        """Store the batch's ``values`` (one row per key) over those of earlier batches."""
        spark = values.sparkSession
        known = self.before(spark, batch_id, touched)
        if known is not None:
            fields = [c for c in values.columns if c not in self.keys]
            both = known.withColumn("__new", F.lit(0)).unionByName(values.withColumn("__new", F.lit(1)))
            newest = F.max_by(F.struct(*fields), "__new").alias("__value")
            values = both.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"__value.{c}") for c in fields])
        (values.withColumn(BUCKET, self.bucket()).repartition(BUCKET).write.mode("overwrite")
         .partitionBy(BUCKET).parquet(f"{self.path}/{BATCH_COL}={batch_id}"))
        fs, _ = pafs.FileSystem.from_uri(to_uri(self.path))
        for bucket in touched:
            versions = self._stored()[bucket]
            if batch_id not in versions:
                versions.append(batch_id)
            self._own.add((batch_id, bucket))
            # This batch may run again and then reads the version before its own.
            for old in [v for v in versions if v < batch_id][:-1]:
                if (old, bucket) in self._own:
                    fs.delete_dir(pafs.FileSystem.from_uri(to_uri(self._folder(old, bucket)))[1])
                    self._own.discard((old, bucket))
                    versions.remove(old)
