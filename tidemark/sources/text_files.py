"""Landed text files: one row per line, read once or as a stream of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_files(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Every line of a file or folder of text files, as column ``line``.

    Without ``line_end`` a line feed, a carriage return or both end a line.
    """
    return spark.read.text(path, lineSep=line_end).withColumnRenamed("value", "line")


def read_text_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """New text files of a landing folder as an unbounded stream of ``line`` rows.

    Files are taken oldest first; ``files_per_trigger`` caps each micro-batch.
    """
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_dir).withColumnRenamed("value", "line")


def read_parquet_stream(spark: SparkSession, landing_dir: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a landing folder as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)
