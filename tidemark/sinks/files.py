"""Writing calls as text lines into hourly folders, committed at checkpoints.

Spark's file sink writes each micro-batch's files and records them in the
sink's metadata log only when the batch commits, so readers see whole batches
and a restarted query neither loses nor repeats lines. Files roll when they
reach ``max_lines``; a new micro-batch always starts new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import record_line
from tidemark.functions.timecols import epoch_ms, utc_hour_bucket


def bucketed_lines(calls: DataFrame, time_col: str = "arrival_time") -> DataFrame:
    """One row per call: its hour folder (``yyyy-MM-dd--HH`` in UTC) and its text line."""
    return calls.select(utc_hour_bucket(epoch_ms(time_col)).alias("bucket"), record_line().alias("line"))


def bucket_writer(lines: DataFrame, out_dir: str, checkpoint: str, max_lines: int = 100_000):
    """Stream writer of ``bucketed_lines`` into ``out_dir/bucket=.../part-*.txt``."""
    return (lines.select("line", "bucket").writeStream.format("text")
            .partitionBy("bucket")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", max_lines)
            .outputMode("append"))


def read_buckets(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed lines with their bucket (folder) names."""
    return (spark.read.format("text").schema("value string, bucket string").load(out_dir)
            .select("bucket", F.col("value").alias("line")))
