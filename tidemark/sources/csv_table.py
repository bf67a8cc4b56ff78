"""Headerless CSV files registered as a named table with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.parse import accepted, strict_csv_fields

# Declared schema of the call table read from headerless CSV files.
CALL_CSV_SCHEMA = T.StructType([
    T.StructField("f1", T.StringType()),
    T.StructField("f2", T.StringType()),
    T.StructField("f3", T.StringType()),
    T.StructField("f4", T.StringType()),
    T.StructField("f5", T.LongType()),
    T.StructField("f6", T.LongType()),
])


def register_csv_table(spark: SparkSession, name: str, path: str,
                       schema: T.StructType = CALL_CSV_SCHEMA) -> DataFrame:
    """Register CSV files under ``name`` and return ``spark.table(name)``.

    Quotes are ordinary characters and field values are not trimmed; a line
    with the wrong number of fields or a non-numeric number is skipped, whichever
    columns a query then reads.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    accepted(strict_csv_fields(lines, names=schema.names)).select(*schema.names).createOrReplaceTempView(name)
    return spark.table(name)


def register_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Register ``df`` (batch or stream) under ``name`` and scan it back by name.

    ``columns`` renames the fields by position; by default they keep their names.
    """
    if columns:
        df = df.toDF(*columns)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def schema_text(df: DataFrame) -> str:
    """The schema as ``name type`` pairs, the way a table reports it."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
