"""Streaming word counts and their publishers.

The running count is Spark's stateful ``groupBy(word).count()`` in update
mode: each micro-batch emits the new total of every word it changed. The
totals are absolute, so writing them again after a replay can never lower or
double a count; the sinks here make each batch's write idempotent as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import space_tokens
from tidemark.operators import words as word_ops
from tidemark.streaming.sinks import AppendLog, UpsertLog


def running_counts(lines: DataFrame, line_col: str = "line", drop_empty: bool = False,
                   tokenizer: Callable[[Column], Column] = space_tokens) -> DataFrame:
    """Per-word running totals of a (streaming) DataFrame of lines."""
    toks = word_ops.tokens(lines.select(line_col), line_col, tokenizer=tokenizer, drop_empty=drop_empty)
    return word_ops.word_count(toks)


def count_writer(lines: DataFrame, log: UpsertLog, checkpoint: str, drop_empty: bool = False,
                 interval: str | None = None):
    """A stream writer that keeps the latest count per word in ``log``.

    ``interval`` (for example ``"5 seconds"``) sets how often a live job
    triggers, and so how often state is checkpointed.
    """
    writer = (running_counts(lines, drop_empty=drop_empty).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(log.write_batch))
    return writer.trigger(processingTime=interval) if interval else writer


def count_messages(counts: DataFrame) -> DataFrame:
    """Keyed messages for a running count: key the word, value the decimal count."""
    return counts.select(F.col("word").alias("key"), F.col("cnt").cast("string").alias("value"))


def message_writer(lines: DataFrame, log: AppendLog, checkpoint: str, drop_empty: bool = False):
    """A stream writer that stores each batch's keyed count messages once per batch id."""
    messages = count_messages(running_counts(lines, drop_empty=drop_empty))
    return (messages.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(log.write_batch))


def hash_field_writer(lines: DataFrame, write_fields, checkpoint: str):
    """A stream writer that upserts (field, value) pairs of running counts into a hash store.

    ``write_fields(batch, batch_id)`` receives the batch's changed fields; see
    :class:`tidemark.sinks.kv.HashSink` for a key-value store client and
    :class:`tidemark.streaming.sinks.UpsertLog` for a table-backed hash.
    """
    fields = running_counts(lines).select(F.col("word").alias("field"), F.col("cnt").cast("string").alias("value"))
    return (fields.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_fields))
