"""Ingest jobs: raw call lines and message-bus records into typed call tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import CALL_FIELDS
from tidemark.operators import parse, words
from tidemark.session import new_work_dir
from tidemark.sources import kafka
from tidemark.sources.csv_table import register_view, schema_text
from tidemark.sources.tables import read_table

_LOG = logging.getLogger(__name__)

CALL_TOPIC = "call-events"
TEXT_TOPIC = "word-lines"


def call_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_lines")


def ingest_call_lines(lines: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Typed calls and the quarantine (seq, line, reason) from one parse of the lines."""
    parsed = parse.parse_call_fields(lines.select("seq", "line"))
    typed = parse.accepted(parsed, on_error).select("seq", *CALL_FIELDS)
    return typed, parse.rejected(parsed)


def call_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted call lines as a typed table, one row per line under its own seq, and the others to a quarantine."""
    work = new_work_dir(spark, "call_ingest")
    write_ingest(*ingest_call_lines(call_lines(spark, data_dir)), f"{work}/calls", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/calls")


def call_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines the ingest rejects, with the reason."""
    return ingest_call_lines(call_lines(spark, data_dir))[1]


def write_ingest(typed: DataFrame, rejects: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed table and the quarantine (each an independent Parquet folder)."""
    typed.write.mode("overwrite").parquet(table_path)
    rejects.write.mode("overwrite").parquet(quarantine_path)


# Field i (1-based) of a line split at commas with trailing empty fields dropped,
# trimmed of characters at or below U+0020.
_DUCK_PARSE = """
WITH p AS (SELECT seq, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM call_lines),
q AS (SELECT seq, len(f) AS n,
             [regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') for x in f] AS g FROM p)
"""

CALL_LOG_INGEST_SQL = _DUCK_PARSE + """
SELECT seq, g[1] AS sid, g[2] AS call_out, g[3] AS call_in, g[4] AS call_type,
       TRY_CAST(g[5] AS BIGINT) AS call_time, TRY_CAST(g[6] AS BIGINT) AS duration
FROM q WHERE n >= 6 AND regexp_full_match(g[5], '[+-]?[0-9]+') AND regexp_full_match(g[6], '[+-]?[0-9]+')
  AND TRY_CAST(g[5] AS BIGINT) IS NOT NULL AND TRY_CAST(g[6] AS BIGINT) IS NOT NULL
"""


def call_csv_table_scan(spark: SparkSession, data_dir: str, name: str = "call_log_csv") -> DataFrame:
    """Register the call lines as a table with declared f1..f6 columns, log its schema and scan it by name."""
    parsed = parse.strict_csv_fields(call_lines(spark, data_dir).select("seq", "line"))
    table = parse.accepted(parsed).select("seq", "f1", "f2", "f3", "f4", "f5", "f6")
    register_view(table, name)
    found = spark.table(name)
    _LOG.info("table %s: %s", name, schema_text(found))
    return found


CALL_CSV_TABLE_SCAN_SQL = """
WITH p AS (SELECT seq, string_split(line, ',') AS f FROM call_lines)
SELECT seq, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, CAST(f[5] AS BIGINT) AS f5, CAST(f[6] AS BIGINT) AS f6
FROM p WHERE len(f) = 6 AND regexp_full_match(f[5], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
  AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL
"""


# --- message-bus records ------------------------------------------------------------

def kafka_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kafka_records")


def kafka_key_value_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record with key and value decoded; a null becomes the text ``null``."""
    return kafka_records(spark, data_dir).select(
        "topic", "partition", "offset",
        kafka.text_or_null_word("key").alias("key"), kafka.text_or_null_word("value").alias("value"))


def kafka_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored record (topic, partition, offset), columns unchanged."""
    return kafka.stored_once(kafka_records(spark, data_dir))


KAFKA_REDELIVERY_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM kafka_records
"""


def kafka_call_records(records: DataFrame, topic: str = CALL_TOPIC) -> tuple[DataFrame, DataFrame]:
    """Typed calls (partition, offset, six fields) and rejected records with a reason."""
    stored = kafka.stored_once(kafka.of_topic(records, topic))
    lines = stored.select("partition", "offset", kafka.utf8_text("value").alias("line"),
                          F.col("value").isNull().alias("__null"), kafka.is_utf8("value").alias("__utf8"))
    parsed = parse.parse_call_fields(lines)
    parsed = parsed.withColumn(
        "reason",
        F.when(F.col("__null"), F.lit("null_value"))
        .when(~F.col("__utf8"), F.lit("invalid_utf8"))
        .otherwise(F.col("reason")))
    typed = parse.accepted(parsed).select("partition", "offset", *CALL_FIELDS)
    rejects = parse.rejected(parsed, keep=("partition", "offset"))
    return typed, rejects


def kafka_call_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls from the call topic, once per stored record; bad records are quarantined."""
    return kafka_call_records(kafka_records(spark, data_dir))[0]


def kafka_call_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the call topic that the ingest quarantines: partition, offset, line and reason."""
    return kafka_call_records(kafka_records(spark, data_dir))[1]


def kafka_stream_word_count(spark: SparkSession, data_dir: str, topic: str = TEXT_TOPIC) -> DataFrame:
    """Non-empty token counts over the text topic, each stored record counted once."""
    stored = kafka.stored_once(kafka.of_topic(kafka_records(spark, data_dir), topic))
    lines = stored.select(kafka.utf8_text("value").alias("line")).where(F.col("line").isNotNull())
    return words.word_count(words.tokens(lines, drop_empty=True))
