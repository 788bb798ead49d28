"""Approximate aggregates with bounded state.

All are mergeable sketches computed as partial aggregates in every task:
HyperLogLog (the DataSketches implementation, kept as one binary buffer) for
distinct counts, Greenwald-Khanna summaries for quantiles and a sketch of
frequent items for the most common values.  Their state
per task is fixed by the accuracy asked for, not by the data volume, and
only the merged sketch reaches the final task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the distinct-count sketch size: 2^18 buckets, a relative standard error near
# 0.2%, so a 2% bound is about ten standard errors; the sketch holds about 128 KiB.
DISTINCT_LG_K = 18
# Quantile sketch accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# Values that the frequent-items sketch tracks: counts are off by at most about 3 in a million rows,
# which is within 1% for every value that makes up a 3,000th of the rows.
TRACKED_ITEMS = 750_000

# The reported percentiles.
PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct(df: DataFrame, col: str, out: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row: an estimate of the number of distinct non-NULL values of ``col``, as a double."""
    sketch = F.hll_sketch_agg(col, lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def approx_quantiles(df: DataFrame, col: str, probabilities=PERCENTILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability: ``[p double, value]``, with rank error at most ``1/accuracy``.

    The values never decrease as ``p`` grows, since they come from one sketch.
    """
    probs = [float(p) for p in probabilities]
    sketch = df.agg(F.percentile_approx(col, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_v"))
    return (sketch.select(F.posexplode("_v").alias("_i", "value"))
                  .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
                          "value"))


def approx_top(df: DataFrame, col: str, k: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` with estimated counts: ``[<col>, cnt double]``.

    A task holds at most ``tracked`` values, however many there are.
    """
    top = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k({col}, {k}, {tracked})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias(col), F.col("count").cast("double").alias("cnt"))
