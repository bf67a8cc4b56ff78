"""Sensor jobs over ``sensor_readings`` (id, timestamp in ms, temperature)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.aggregates import ColumnAccumulator, PandasAccumulator, window_aggregate
from tidemark.sources.tables import read_table


def _add(groups) -> pd.DataFrame:
    return groups.agg(cnt=("temperature", "count"), total=("temperature", "sum"))


def _merge(groups) -> pd.DataFrame:
    return groups.agg(cnt=("cnt", "sum"), total=("total", "sum"))


def _result(accs: pd.DataFrame) -> pd.DataFrame:
    return accs.assign(mean=accs["total"] / accs["cnt"])


# Count and sum of readings, merged across tasks; the mean is computed at the end.
MEAN_TEMPERATURE = PandasAccumulator(
    add=_add, merge=_merge, result=_result, input_cols=["temperature"],
    acc_schema=T.StructType([T.StructField("cnt", T.LongType()), T.StructField("total", T.DoubleType())]),
    result_schema=T.StructType([T.StructField("cnt", T.LongType()), T.StructField("total", T.DoubleType()),
                                T.StructField("mean", T.DoubleType())]),
)


def median(values: Column) -> Column:
    """The middle value, or the mean of the two middle ones; null if there is none."""
    ordered, size = F.array_sort(values), F.size(values)
    return F.when(size > 0, (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2)


def daily_readings() -> ColumnAccumulator:
    """Valid and faulty readings with their mean and median.

    The accumulator keeps all valid readings: a median cannot be merged from less. The
    mean adds them in ascending order, so it does not depend on how they arrived.
    """
    valid = F.coalesce(~F.isnan("temperature") & (F.abs("temperature") != float("inf")), F.lit(False))
    return ColumnAccumulator(
        fields={"readings": (F.when(valid, F.lit(1)), "count"), "faults": (F.when(~valid, F.lit(1)), "count"),
                "values": (F.when(valid, F.array("temperature")), "concat")},
        result={"mean": F.when(F.col("readings") > 0, F.aggregate(F.array_sort("values"), F.lit(0.0), lambda a, b: a + b)
                               / F.col("readings")), "median": median(F.col("values"))})


def measured(readings: DataFrame) -> DataFrame:
    """Readings with a temperature, null and NaN left out."""
    return (readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
            .select("id", "timestamp", "temperature"))


def sensor_window_aggregate(spark: SparkSession, data_dir: str, size_ms: int = 60_000,
                            accumulator: PandasAccumulator = MEAN_TEMPERATURE) -> DataFrame:
    """Count, sum and mean temperature per sensor and one-minute window; null and NaN skipped."""
    readings = measured(read_table(spark, data_dir, "sensor_readings"))
    return window_aggregate(readings, ["id"], "timestamp", size_ms, None, accumulator) \
        .select("id", "window_start", "window_end", "cnt", "total", "mean")


SENSOR_WINDOW_AGGREGATE_SQL = """
SELECT id, "timestamp" - (("timestamp" % 60000) + 60000) % 60000 AS window_start,
       "timestamp" - (("timestamp" % 60000) + 60000) % 60000 + 60000 AS window_end,
       count(*) AS cnt, sum(temperature) AS total, sum(temperature) / count(*) AS mean
FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1, 2, 3
"""

SENSOR_DAILY_REPORT_SQL = """
WITH r AS (SELECT id, CAST(epoch_ms("timestamp") AS DATE) AS day,
                  CASE WHEN isfinite(temperature) THEN temperature END AS v FROM sensor_readings)
SELECT id, day, count(v) AS readings, count(*) - count(v) AS faults, avg(v) AS mean, median(v) AS median
FROM r GROUP BY 1, 2
"""
