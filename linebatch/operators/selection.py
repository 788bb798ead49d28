"""Exact selection by position within groups, without gathering a group in one task.

A group's values are counted, and the counts are summed over ranges of
65,536 values first.  Only the ranges that hold a wanted position are looked
into, so no sort within a group sees more than 65,536 rows, whatever the number
of rows that share a key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 16


def values_at(df: DataFrame, key: str, value: str, positions: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Per key, its values at some 1-based positions of its ascending order, repeats kept: ``[key, _n, names...]``.

    ``value`` holds 32-bit integers without NULL.  ``positions`` gives the name
    and place of each wanted value from the number of the key's rows, ``_n``.
    """
    counts = (df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_cnt"))
                .withColumn("_range", F.shiftright(value, RANGE_BITS)))
    per_key = Window.partitionBy(key)
    ranges = (counts.groupBy(key, "_range").agg(F.sum("_cnt").alias("_inside"))
                    .withColumn("_n", F.sum("_inside").over(per_key))
                    .withColumn("_before", F.sum("_inside").over(per_key.orderBy("_range")) - F.col("_inside")))
    wanted = positions(F.col("_n"))
    places = F.array(*(F.struct(F.lit(name).alias("name"), place.cast("bigint").alias("place")) for name, place in wanted.items()))
    here = F.filter(places, lambda p: (p["place"] > F.col("_before")) & (p["place"] <= F.col("_before") + F.col("_inside")))
    chosen = ranges.withColumn("_wanted", here).where(F.size("_wanted") > 0).drop("_inside")
    upto = F.col("_before") + F.sum("_cnt").over(Window.partitionBy(key, "_range").orderBy(value))
    found = (counts.join(chosen, [key, "_range"]).withColumn("_upto", upto)
                   .select(key, "_n", value, "_cnt", "_upto", F.explode("_wanted").alias("_w"))
                   .where((F.col("_w.place") <= F.col("_upto")) & (F.col("_w.place") > F.col("_upto") - F.col("_cnt"))))
    return found.groupBy(key, "_n").agg(*(F.max(F.when(F.col("_w.name") == name, F.col(value))).alias(name) for name in wanted))
