"""Reading the stored Parquet tables by name from a data folder, and intermediate tables in the work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_work_dir


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``; later projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: later jobs neither recompute ``df`` nor depend on the
    executors that made it.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
