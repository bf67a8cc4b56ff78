"""Exact deduplication as a stateful stream over stored files.

The stream keeps one entry per digest of the normalised text in a disk-backed
state store, without expiry: how many rows had it, and the identifier and
content locator (file and row) of the row that stays. A digest seen more than
once is only a hit: the texts behind it are then compared byte by byte with the
text at the locator, and texts that differ are classed by their own bytes. All
of it is built-in expressions; the state survives restarts in the checkpoint.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.text import ascii_lower
from tidemark.session import new_work_dir
from tidemark.sources.tables import table_path

_STATE = "spark.sql.streaming.stateStore."
_DISK_BACKED = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Reserving log space ahead would take megabytes for every partition, however small.
    f"{_STATE}rocksdb.allowFAllocate": "false",
}


@contextmanager
def _disk_backed_state(spark: SparkSession):
    """Stream queries started inside keep their state in RocksDB instead of executor memory."""
    before = {key: spark.conf.get(key, None) for key in _DISK_BACKED}
    for key, value in _DISK_BACKED.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _located(rows: DataFrame, digest_length: int) -> DataFrame:
    """Rows with their normalised text, its digest and their place in the files."""
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    return rows.select(
        "doc_id", text.alias("text"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"),
    ).withColumn("digest", F.substring(F.sha2(F.col("text").cast("binary"), 256), 1, digest_length))


class ExactDedup:
    """Deduplicates the Parquet files of one folder (or one file), whenever :meth:`update` is called.

    ``work_dir`` holds the checkpoint with the state and must be shared by all
    executors; a later object on the same folder goes on from there. Input files
    need the columns doc_id and text; others are ignored. A shorter
    ``digest_length`` (hex digits) only makes hits that the comparison of bytes
    has to tell apart more frequent.
    """

    def __init__(self, spark: SparkSession, path: str, work_dir: str | None = None, digest_length: int = 64):
        self.spark, self.path, self.digest_length = spark, path.rstrip("/"), digest_length
        self.work_dir = work_dir or new_work_dir(spark, "exact-dedup")
        self.log = f"{self.work_dir}/classes"

    def update(self) -> None:
        """Take in every file that arrived since the last call."""
        schema = self.spark.read.parquet(self.path).schema
        # As a pattern that only fits itself, the path may name a single file too.
        pattern = f"{self.path[:-1]}[{self.path[-1]}]"
        arriving = _located(self.spark.readStream.schema(schema).parquet(pattern), self.digest_length)
        classes = arriving.groupBy("digest").agg(
            F.count(F.lit(1)).alias("copies"), F.max(F.struct("doc_id", "place")).alias("keep"))
        # A first, empty part gives the log its columns even if nothing ever arrives.
        (self.spark.range(0).select(F.lit("").alias("digest"), F.lit(0).cast("long").alias("copies"),
                                    F.lit(None).cast(classes.schema["keep"].dataType).alias("keep"))
         .write.mode("overwrite").parquet(f"{self.log}/batch=-1"))

        def store(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{self.log}/batch={batch_id}")

        with _disk_backed_state(self.spark):
            query = (classes.writeStream.outputMode("update").foreachBatch(store)
                     .option("checkpointLocation", f"{self.work_dir}/checkpoint")
                     .trigger(availableNow=True).start())
        query.awaitTermination()

    def classes(self) -> DataFrame:
        """The newest state of every digest: digest, copies and keep (doc_id and place)."""
        updates = self.spark.read.parquet(self.log)
        return updates.groupBy("digest").agg(F.max(F.struct("copies", "keep")).alias("newest")).select(
            "digest", "newest.copies", "newest.keep")

    def result(self) -> DataFrame:
        """One row per input row: doc_id, place, digest, keep_id, group_size and kept.

        Of equal texts the row with the largest doc_id stays, among equal ids the
        last in the files; null ids come first and null texts count as empty.
        Texts cross the network once, and only those behind hits are stored.
        """
        rows = _located(self.spark.read.parquet(self.path), self.digest_length)
        # Read back from storage, the classes leave the join free to split a digest that most rows share.
        classes = stored(self.classes(), "dedup-classes")
        marked = stored(
            rows.join(classes, "digest").select(
                "doc_id", "place", "digest", "keep", "copies", F.when(F.col("copies") > 1, F.col("text")).alias("text")),
            "dedup-hits")
        single = marked.where("copies = 1").select(
            "doc_id", "place", "digest", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
            F.lit(True).alias("kept"))
        hits = marked.where("copies > 1")
        stays = hits.where(F.col("place") == F.col("keep.place")).select("digest", F.col("text").alias("keep_text"))
        # Null where the bytes agree; a text that only shares the digest is its own class.
        checked = stored(hits.join(stays, "digest").select(
            "doc_id", "place", "digest", F.when(F.col("text") != F.col("keep_text"), F.col("text")).alias("other")),
            "dedup-checked")
        groups = checked.groupBy(F.col("digest").alias("of"), F.col("other").alias("of_other")).agg(
            F.max(F.struct("doc_id", "place")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        repeated = checked.join(
            groups, (F.col("digest") == F.col("of")) & F.col("other").eqNullSafe(F.col("of_other"))).select(
            "doc_id", "place", "digest", F.col("keep.doc_id").alias("keep_id"), "group_size",
            (F.col("place") == F.col("keep.place")).alias("kept"))
        return single.unionByName(repeated)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and the digest of its text."""
    job = ExactDedup(spark, table_path(data_dir, "documents"))
    job.update()
    return job.result().select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text, all columns kept.

    The rows are first written where the stream can find them again by place.
    """
    spark = documents.sparkSession
    landing = f"{new_work_dir(spark, 'dedup-landing')}/rows"
    documents.write.parquet(landing)
    job = ExactDedup(spark, landing)
    job.update()
    dropped = job.result().where(~F.col("kept")).select("place")
    rows = spark.read.schema(documents.schema).parquet(landing)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.withColumn("__place", place).join(
        dropped.withColumnRenamed("place", "__place"), "__place", "left_anti").select(*documents.columns)
