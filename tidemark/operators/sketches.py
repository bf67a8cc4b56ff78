"""Approximate aggregates for dashboards at scale.

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``), merged per task,
  which stay as small as their values while a group has few;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose results
  are values that occur in the data;
* heavy hitters: Misra-Gries summaries built per task and merged, so only
  ``capacity`` counters per task cross the shuffle. With ``capacity`` counters
  every estimate is at most ``N / (capacity + 1)`` below the exact count
  (Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, out_col: str, log2_size: int = 13) -> DataFrame:
    """Estimated distinct ``col`` values per key, from sketches of at most ``2 ** log2_size`` registers.

    The relative standard error is about ``0.83 / sqrt(2 ** log2_size)``: 0.9% for 13.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, log2_size)).alias(out_col))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, quantiles: dict[str, float],
                     accuracy: int = 10_000, count_col: str | None = "calls") -> DataFrame:
    """Exact row count and approximate quantiles of ``col`` per key.

    With ``accuracy`` A the rank error is at most ``n / A``.
    """
    probs = list(quantiles.values())
    aggs = [F.percentile_approx(col, probs, accuracy).alias("__q")]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    for i, name in enumerate(quantiles):
        out = out.withColumn(name, F.col("__q")[i])
    return out.drop("__q")


def _misra_gries(counts: pd.Series, capacity: int) -> pd.Series:
    """Reduce exact counts to at most ``capacity`` counters, the Misra-Gries way."""
    if len(counts) <= capacity:
        return counts
    top = counts.nlargest(capacity + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:-1] - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, col: str, k: int, capacity: int = 4096, count_col: str = "cnt") -> DataFrame:
    """The ``k`` most frequent values of ``col`` with approximate counts, in one pass.

    Each task counts its values and keeps a Misra-Gries summary of ``capacity``
    counters; the summaries are summed per value, reduced once more, and the top
    ``k`` are returned. Estimates never exceed the exact counts.
    """
    schema = T.StructType([T.StructField(col, T.StringType()), T.StructField(count_col, T.LongType())])

    def summarise(batches):
        total = None
        for pdf in batches:
            counts = pdf[col].value_counts(dropna=True)
            total = counts if total is None else total.add(counts, fill_value=0)
            total = _misra_gries(total, capacity)
        if total is not None and len(total):
            yield pd.DataFrame({col: total.index.astype(object), count_col: total.values.astype("int64")})

    partial = df.select(col).mapInPandas(summarise, schema)
    # Summed summaries are still underestimates by at most N / (capacity + 1):
    # each task's decrements are bounded by its own share of N.
    merged = partial.groupBy(col).agg(F.sum(count_col).alias(count_col))
    return merged.orderBy(F.col(count_col).desc(), F.col(col)).limit(k)
