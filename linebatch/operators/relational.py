"""Relational operators: header filters, joins, grouped averages, distinct and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebatch.session import checkpoint_root


def drop_header_rows(df: DataFrame, col: str, equals: tuple[str, ...] = (),
                     contains: tuple[str, ...] = ()) -> DataFrame:
    """Drop rows whose ``col`` equals a header value or contains a marker, wherever they occur.

    The tests are case-sensitive and also drop data rows that happen to match.
    """
    c = F.col(col)
    out = df
    if equals:
        out = out.filter(~c.isin(*equals) | c.isNull())
    for m in contains:
        out = out.filter(~c.contains(m) | c.isNull())
    return out


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner many-to-many equi-join: m x n rows per key, duplicates kept, keys dropped.

    Keys compare with SQL equality on their own types; pass strings to match
    ids as text.  Adaptive execution splits the partition of a hot key over
    several tasks.
    """
    return left.join(right, F.col(left_key) == F.col(right_key)).drop(left_key, right_key)


def even_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, most: int = 1_000_000) -> DataFrame:
    """``equi_join`` for keys with many rows on both sides: about ``most`` result rows of a key go to one task.

    Adaptive execution weighs what goes into a join, not what comes out, so it
    leaves such a key to one task.  Here its left rows are dealt out over
    slices, each of which gets all of its right rows.
    """
    rows = left.groupBy(F.col(left_key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    partners = right.groupBy(F.col(right_key).alias("_key2")).agg(F.count(F.lit(1)).alias("_m"))
    checkpoint_root(left.sparkSession)
    large = (rows.join(partners, F.col("_key") == F.col("_key2")).where(F.col("_n") * F.col("_m") > most)
                 .select("_key", F.least("_n", F.ceil(F.col("_n") * F.col("_m") / most)).cast("int").alias("_slices")).checkpoint())
    slices = large.agg(F.sum("_slices")).first()[0]
    if not slices:
        return equi_join(left, right, left_key, right_key)
    dealt = (left.join(F.broadcast(large), F.col(left_key) == F.col("_key"))
                 .select(*left.columns, F.pmod(F.xxhash64(*left.columns), "_slices").cast("int").alias("_slice"))
                 .repartition(slices, left_key, "_slice"))
    copied = (right.join(F.broadcast(large), F.col(right_key) == F.col("_key"))
                   .select(*right.columns, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice2"))
                   .repartition(slices, right_key, "_slice2"))
    of_large = (dealt.join(copied, (F.col(left_key) == F.col(right_key)) & (F.col("_slice") == F.col("_slice2")))
                     .drop(left_key, right_key, "_slice", "_slice2"))
    others = left.join(F.broadcast(large), F.col(left_key) == F.col("_key"), "left_anti")
    return equi_join(others, right, left_key, right_key).unionByName(of_large)


def two_hop(edges: DataFrame, src: str = "child", dst: str = "parent",
            out_src: str = "grandchild", out_dst: str = "grandparent") -> DataFrame:
    """One row per path of two edges ``a -> b -> c``: ``[out_src=a, out_dst=c]``.

    Repeated edges multiply rows; cycles and self loops are kept.
    """
    first = edges.select(F.col(src).alias("_a"), F.col(dst).alias("_b"))
    second = edges.select(F.col(src).alias("_b2"), F.col(dst).alias("_c"))
    return even_join(first, second, "_b", "_b2").select(F.col("_a").alias(out_src), F.col("_c").alias(out_dst))


def group_int_average(df: DataFrame, key: str, value: str, out: str = "average") -> DataFrame:
    """Per key, the sum of ``value`` divided by its non-NULL count, truncated toward zero.

    Sums are 64-bit, so 32-bit scores never overflow; ``div`` truncates toward
    zero (-7 div 2 = -3) where ``floor`` would round down.
    """
    agg = df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias("_s"),
                              F.count(F.col(value)).alias("_n"))
    return agg.select(key, F.expr("_s div _n").cast("bigint").alias(out))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each whole row, compared exactly (a partial aggregate per task, then a shuffle)."""
    return df.distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Treat several inputs as one bag, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Merge inputs, removing repeats within and across them."""
    return union_all(*dfs).distinct()
