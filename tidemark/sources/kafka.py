"""Message-bus records in Kafka's schema: subscribing, decoding and de-duplicating.

The functions take any DataFrame with Kafka's columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so
they serve a live ``readStream.format("kafka")`` and a stored copy alike.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import one_per_key
from tidemark.streaming.sinks import UpsertLog

RECORD_ID = ("topic", "partition", "offset")


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str | None = None,
              starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """A stream of a topic's records; a new consumer starts at ``starting_offsets``.

    Spark stores consumed offsets in the query checkpoint, so a restarted query
    resumes where it stopped; ``group_id`` names the consumer group on the bus.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


class ConsumedOffsets:
    """The next offset per partition that a consumer group is to read, stored batch by batch.

    A query's checkpoint resumes that query alone. These offsets also serve a new one:
    pass :meth:`starting` to :func:`subscribe`.
    """

    def __init__(self, path: str):
        self.state = UpsertLog(path, ["topic", "partition"], compact_every=100)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Note the records of ``batch`` as consumed."""
        self.state.write_batch(batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next")), batch_id)

    def starting(self, spark: SparkSession) -> str:
        """Where to go on, as Kafka's ``startingOffsets``."""
        found: dict[str, dict[str, int]] = {}
        for row in self.state.latest(spark).collect():  # one row per partition
            found.setdefault(row.topic, {})[str(row.partition)] = row.next
        return json.dumps(found, sort_keys=True)


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8; each malformed sequence becomes U+FFFD; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def is_utf8(c: Column | str) -> Column:
    """True when the bytes are valid UTF-8."""
    c = F.col(c) if isinstance(c, str) else c
    return F.is_valid_utf8(c.cast("string"))


def text_or_null_word(c: Column | str) -> Column:
    """Decoded text, with a null value written as the word ``null``."""
    return F.coalesce(utf8_text(c), F.lit("null"))


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == F.lit(topic))


def stored_once(records: DataFrame) -> DataFrame:
    """One row per stored record (topic, partition, offset); redeliveries removed."""
    return one_per_key(records, list(RECORD_ID), identical_copies=True)


def to_messages(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Rows shaped for the Kafka sink: ``value`` (and ``key``) as UTF-8 strings."""
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.insert(0, key.cast("string").alias("key"))
    return df.select(*cols)


def publish(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, output_mode: str = "append"):
    """Start publishing a stream of messages; delivery is at least once."""
    return (messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .outputMode(output_mode)
            .start())
