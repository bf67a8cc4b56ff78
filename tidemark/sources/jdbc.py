"""Reading a directory table from a relational database over JDBC.

The table is read in parallel ranges of a numeric column when one is given,
so a large directory is not pulled through a single connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_directory(spark: SparkSession, url: str, table: str = "t_phone", properties: dict | None = None,
                   partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                   partitions: int = 1) -> DataFrame:
    """The directory table (``phone_num``, ``name``) as a DataFrame.

    On a stream, call this inside ``foreachBatch`` to see the table's current
    contents in every micro-batch.
    """
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
