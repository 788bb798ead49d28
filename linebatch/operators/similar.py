"""Exact joins of strings that one edit sets apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(names: DataFrame, name: str, longest: int = 200) -> DataFrame:
    """Pairs of distinct ``name`` that differ by one inserted, deleted or replaced character: ``[name_a, name_b]``, each once.

    Up to ``longest`` characters, every name is filed under what is left of
    it without each one of its characters.  Two names of the same length meet
    where the same place is left out; names of different lengths meet where
    one is what is left of the other.  So names meet only if they are a result.
    Longer names, for which that index would be too large, are filed under
    their two halves, one of which an edit leaves alone, and then compared.
    The index is many times larger than the names, which planners take for its
    size; so it is merged, never sent whole to the driver and every task.
    """
    rows = names.select(F.col(name).alias("name")).where("name is not null").distinct().withColumn("size", F.length("name"))
    left_out = F.transform(F.sequence(F.lit(1), F.col("size")), lambda at: F.struct(
        at.alias("place"), F.concat(F.substring(F.col("name"), F.lit(1), at - 1), F.substring(F.col("name"), at + 1, F.col("size"))).alias("rest")))
    filed = rows.where((F.col("size") > 0) & (F.col("size") <= longest)).select("name", F.inline(left_out))
    replaced = (filed.withColumnRenamed("name", "a").hint("merge").join(filed.withColumnRenamed("name", "b"), ["place", "rest"])
                     .where("a < b").select("a", "b"))
    deleted = (filed.select("name", "rest").distinct().hint("merge").join(rows.select(F.col("name").alias("rest")), "rest")
                    .select(F.least("name", "rest").alias("a"), F.greatest("name", "rest").alias("b")))

    # As the shorter of a pair, or one of equal length, a name is cut in its own middle; as the longer, in the other's.
    def halves(size):
        middle = F.shiftright(size, 1)
        return (F.struct(size.alias("size"), F.lit("begins").alias("side"), F.substring(F.col("name"), F.lit(1), middle).alias("half")),
                F.struct(size.alias("size"), F.lit("ends").alias("side"), F.right(F.col("name"), size - middle).alias("half")))

    own = F.col("size")
    long = rows.where(own >= longest).select("name", F.explode(F.array(*halves(own), *halves(own - 1))).alias("key"))
    compared = (long.withColumnRenamed("name", "a").hint("merge").join(long.withColumnRenamed("name", "b"), "key").where("a < b").select("a", "b").distinct()
                    .where((F.greatest(F.length("a"), F.length("b")) > longest) & (F.levenshtein("a", "b", 1) == 1)))
    return replaced.union(deleted).union(compared).select(F.col("a").alias("name_a"), F.col("b").alias("name_b"))
