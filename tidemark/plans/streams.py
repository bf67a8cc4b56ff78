"""Stream jobs over the stored tables.

Each job reads a stored table as a stream of Parquet files, runs the streaming
plan into a sink under a fresh folder below ``spark.checkpoint.dir``, and
returns the sink's committed state as a batch DataFrame. Jobs that must survive
stops get their table in several parts and are stopped and started again
between them (:func:`tidemark.streaming.replay.replay_in_parts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.timecols import epoch_ms
from tidemark.operators import words as word_ops
from tidemark.operators.dedup import one_per_key
from tidemark.plans import ingest as ingest_jobs
from tidemark.session import new_work_dir
from tidemark.sinks import files
from tidemark.sources import kafka
from tidemark.sources.csv_table import register_view, schema_text
from tidemark.sources.replay import read_replay_stream
from tidemark.sources.tables import read_table, table_path
from tidemark.streaming import words as stream_words
from tidemark.streaming.replay import replay_in_parts
from tidemark.streaming.sinks import AppendLog, UpsertLog, merge_by_key, run_until_done


def _stored_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table as a file stream."""
    # A glob, so the stored file is picked up the way new files in a folder are.
    return (spark.readStream.schema(read_table(spark, data_dir, table).schema)
            .parquet(table_path(data_dir, table) + "*"))


def streaming_word_count(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Running count per non-empty token of lines that land in a folder, with a stop between; the final state per word."""
    work = new_work_dir(spark, "streaming_word_count")
    log = UpsertLog(f"{work}/counts", ["word"])
    replay_in_parts(read_table(spark, data_dir, "text_lines").select("seq", "line"), "seq", f"{work}/landing",
                    lambda lines: stream_words.count_writer(lines, log, f"{work}/checkpoint", drop_empty=True), parts)
    return log.latest(spark)


def checkpointed_word_count(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Running word count (empty tokens kept), stopped after each part of the lines and resumed."""
    work = new_work_dir(spark, "checkpointed_word_count")
    log = UpsertLog(f"{work}/counts", ["word"])
    replay_in_parts(read_table(spark, data_dir, "text_lines"), "seq", f"{work}/landing",
                    lambda lines: stream_words.count_writer(lines, log, f"{work}/checkpoint"), parts)
    return log.latest(spark)


def redis_word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts upserted into one hash; here the hash is a table-backed store."""
    work = new_work_dir(spark, "word_hash")
    store = UpsertLog(f"{work}/hash", ["field"])
    run_until_done(stream_words.hash_field_writer(_stored_stream(spark, data_dir, "text_lines"), store.write_batch,
                                                  f"{work}/checkpoint"))
    return store.latest(spark)


def kafka_count_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed count messages of a running word count; the latest message per key."""
    work = new_work_dir(spark, "count_messages")
    topic = AppendLog(f"{work}/topic")
    run_until_done(stream_words.message_writer(_stored_stream(spark, data_dir, "text_lines"), topic, f"{work}/checkpoint"))
    latest = F.max_by(F.col("value"), F.col("batch_id")).alias("value")
    return topic.rows(spark, with_batch=True).groupBy("key").agg(latest)


def kafka_exactly_once_publish(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Count messages stored once per (micro-batch, key), across stops and restarts.

    Each batch's messages are written under the batch id, so a replayed batch
    replaces its own first attempt and consumers see every message once.
    """
    work = new_work_dir(spark, "count_messages_once")
    topic = AppendLog(f"{work}/topic")
    replay_in_parts(read_table(spark, data_dir, "text_lines"), "seq", f"{work}/landing",
                    lambda lines: stream_words.message_writer(lines, topic, f"{work}/checkpoint"), parts)
    return topic.rows(spark, with_batch=True).select("batch_id", "key", "value")


def kafka_value_consume(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Records of the text topic as delivered: partition, offset and the value as UTF-8 text; keys ignored.

    The offsets consumed are stored with each batch, so a restart goes on behind them.
    """
    work = new_work_dir(spark, "topic_values")
    values, offsets = AppendLog(f"{work}/values"), kafka.ConsumedOffsets(f"{work}/offsets")

    def consume(batch: DataFrame, batch_id: int) -> None:
        values.write_batch(batch.select("partition", "offset", kafka.utf8_text("value").alias("value")), batch_id)
        offsets.store(batch, batch_id)

    def job(records: DataFrame) -> DataStreamWriter:
        topic = kafka.of_topic(records, ingest_jobs.TEXT_TOPIC)
        return topic.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(consume)

    replay_in_parts(read_table(spark, data_dir, "kafka_records"), "offset", f"{work}/landing", job, parts)
    return values.rows(spark)


def kafka_token_publish(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """One message without a key per token of the arriving lines, with the line's seq and the token's position.

    A batch that is repeated replaces its own messages.
    """
    work = new_work_dir(spark, "token_messages")
    topic = AppendLog(f"{work}/topic")

    def job(lines: DataFrame) -> DataStreamWriter:
        tokens = word_ops.tokens(lines, keep=("seq",), with_pos=True).withColumnRenamed("word", "value")
        return tokens.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(topic.write_batch)

    replay_in_parts(read_table(spark, data_dir, "text_lines").select("seq", "line"), "seq", f"{work}/landing", job, parts)
    return topic.rows(spark).select("seq", "pos", "value")


def kafka_stream_word_count(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Non-empty token counts over the text topic's records, each stored record once."""
    work = new_work_dir(spark, "topic_word_count")
    log = UpsertLog(f"{work}/counts", ["word"])

    def job(records: DataFrame) -> DataStreamWriter:
        stored = kafka.stored_once(kafka.of_topic(records, ingest_jobs.TEXT_TOPIC))
        lines = stored.select(kafka.utf8_text("value").alias("line")).where(F.col("line").isNotNull())
        return stream_words.count_writer(lines, log, f"{work}/checkpoint", drop_empty=True)

    replay_in_parts(read_table(spark, data_dir, "kafka_records"), "offset", f"{work}/landing", job, parts)
    return log.latest(spark)


def _call_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored call log as a stream, each call once."""
    return one_per_key(_stored_stream(spark, data_dir, "station_log"), "seq")


def station_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per station as an upsert stream keyed by sid; the final state."""
    work = new_work_dir(spark, "station_counts")
    log = UpsertLog(f"{work}/counts", ["sid"])
    counts = _call_stream(spark, data_dir).groupBy("sid").agg(F.count(F.lit(1)).alias("cnt"))
    run_until_done(counts.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
                   .foreachBatch(log.write_batch))
    return log.latest(spark)


def bucketed_call_files(spark: SparkSession, data_dir: str, max_lines: int = 100_000, parts: int = 2) -> DataFrame:
    """Each call as a text line in its arrival-hour folder; the committed lines."""
    work = new_work_dir(spark, "call_buckets")

    def job(log: DataFrame) -> DataStreamWriter:
        lines = files.bucketed_lines(one_per_key(log, "seq"))
        return files.bucket_writer(lines, f"{work}/out", f"{work}/checkpoint", max_lines)

    replay_in_parts(read_table(spark, data_dir, "station_log"), "seq", f"{work}/landing", job, parts)
    return files.read_buckets(spark, f"{work}/out")


def station_log_dedup_merge(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Merge the arriving calls into a table keyed by seq; the merged table."""
    work = new_work_dir(spark, "call_table")
    target = f"{work}/table"
    replay_in_parts(read_table(spark, data_dir, "station_log"), "seq", f"{work}/landing",
                    lambda log: (log.writeStream.option("checkpointLocation", f"{work}/checkpoint")
                                 .foreachBatch(lambda batch, _id: merge_by_key(batch, target, ["seq"]))), parts)
    return spark.read.parquet(target)


def custom_source_replay(spark: SparkSession, data_dir: str, rows_per_split: int = 100_000, parts: int = 3) -> DataFrame:
    """Sensor readings through the resumable offset-range source; what the stream delivered.

    The job stops ``parts - 1`` times in the middle of the input and goes on from the row where it stopped.
    """
    work = new_work_dir(spark, "sensor_replay")
    rows = read_table(spark, data_dir, "sensor_readings").count()
    stream = read_replay_stream(spark, table_path(data_dir, "sensor_readings"), f"{work}/files", rows_per_split,
                                max_rows_per_trigger=max(1, -(-rows // parts)))
    for _ in range(parts):
        run_until_done(stream.writeStream.format("parquet").option("path", f"{work}/out")
                       .option("checkpointLocation", f"{work}/checkpoint"))
    return spark.read.schema(stream.schema).parquet(f"{work}/out").select("id", "timestamp", "temperature")


def call_topic_ingest(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Typed calls streamed from the call topic; bad records go to a quarantine."""
    work = new_work_dir(spark, "call_topic")
    typed, rejects = AppendLog(f"{work}/calls"), AppendLog(f"{work}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = ingest_jobs.kafka_call_records(batch)
        typed.write_batch(good, batch_id)
        rejects.write_batch(bad, batch_id)

    def job(records: DataFrame) -> DataStreamWriter:
        stored = kafka.stored_once(kafka.of_topic(records, ingest_jobs.CALL_TOPIC))
        return stored.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(write)

    replay_in_parts(read_table(spark, data_dir, "kafka_records"), "offset", f"{work}/landing", job, parts)
    return typed.rows(spark)


def processing_time_window_count_live(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Calls per station in 5-second windows of the processing time at which the job sees them.

    The watermark follows the clock, so windows of the past leave the state.
    """
    work = new_work_dir(spark, "live_window_counts")
    log = UpsertLog(f"{work}/counts", ["sid", "window_start"])

    def job(calls: DataFrame) -> DataStreamWriter:
        seen = (one_per_key(calls, "seq").withColumn("seen", F.current_timestamp())
                .withWatermark("seen", "5 seconds"))
        counts = (seen.groupBy(F.window("seen", "5 seconds"), "sid").agg(F.count(F.lit(1)).alias("cnt"))
                  .select("sid", epoch_ms("window.start").alias("window_start"),
                          epoch_ms("window.end").alias("window_end"), "cnt"))
        return (counts.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
                .foreachBatch(log.write_batch))

    replay_in_parts(read_table(spark, data_dir, "station_log").select("seq", "sid"), "seq", f"{work}/landing", job, parts)
    return log.latest(spark)


def sql_select_all(spark: SparkSession, data_dir: str, view: str = "station_log_stream") -> DataFrame:
    """Register the call stream under a name, select every row by SQL and store what it delivers.

    The stream's schema (as ``name type`` pairs) is recorded next to the output
    in ``schema.txt``.
    """
    work = new_work_dir(spark, "sql_select_all")
    register_view(_stored_stream(spark, data_dir, "station_log"), view)
    selected = spark.sql(f"SELECT * FROM {view}")
    _write_text(f"{work}/schema.txt", schema_text(selected))
    run_until_done(selected.writeStream.format("parquet").option("path", f"{work}/out")
                   .option("checkpointLocation", f"{work}/checkpoint"))
    return spark.read.schema(selected.schema).parquet(f"{work}/out")


def table_filter_append(spark: SparkSession, data_dir: str, condition: str = "duration > 4") -> DataFrame:
    """Insert-only stream of the calls that pass a filter expression; what the sink holds."""
    work = new_work_dir(spark, "filter_append")
    kept = _call_stream(spark, data_dir).where(F.expr(condition))
    run_until_done(kept.writeStream.format("parquet").outputMode("append").option("path", f"{work}/out")
                   .option("checkpointLocation", f"{work}/checkpoint"))
    return spark.read.schema(kept.schema).parquet(f"{work}/out")


def _write_text(path: str, text: str) -> None:
    import pyarrow.fs as pafs

    from tidemark.session import to_uri
    fs, root = pafs.FileSystem.from_uri(to_uri(path))
    with fs.open_output_stream(root) as f:
        f.write(text.encode())
