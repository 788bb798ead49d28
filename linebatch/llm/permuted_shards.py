"""Reproducible shuffling of a table into shards of equal row counts.

Rows are numbered by key, and a keyed Feistel permutation of those numbers
gives each row its place in the shuffled order.  The permutation works on a
rectangle of a little more than N cells; a number that lands outside 0..N-1
is permuted again until it lands inside (cycle walking), so the result is a
permutation of exactly N rows.  Shard and slot follow from the row number,
the row count and the seed alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linebatch.session import checkpoint_root

ROUNDS = 6
#: A walk leaves 0..N-1 with probability below 1/sqrt(N) per step, and N up to 4096 leaves fewer cells outside than this.
WALK = 64


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to rows - 1) in a shuffled order of ``rows`` rows: one to one."""
    width = max(1, math.isqrt(max(0, rows - 1)) + 1)
    height = max(1, -(-rows // width))

    def half_round(cell: Column, turn: Column) -> Column:
        left, right = cell["left"], cell["right"]
        return F.when(turn % 2 == 0, F.struct(
            ((left + F.pmod(F.xxhash64(right, turn, F.lit(seed)), F.lit(width))) % width).alias("left"), right.alias("right"),
        )).otherwise(F.struct(
            left.alias("left"), ((right + F.pmod(F.xxhash64(left, turn, F.lit(seed)), F.lit(height))) % height).alias("right")))

    def once(x: Column) -> Column:
        cell = F.struct((x % width).cast("bigint").alias("left"), F.floor(x / width).cast("bigint").alias("right"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), cell, half_round,
                           lambda c: c["left"] + c["right"] * F.lit(width).cast("bigint"))

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), once(number),
                         lambda x, _: F.when(x < rows, x).otherwise(once(x)))
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("the permutation did not return to the table")))


def row_numbers(table: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``table`` with ``row_number`` from 0 in the order of the columns ``order``, and the number of rows.

    Ties get consecutive numbers.  The sorted table is saved once in the
    shared checkpoint folder, so keep it narrow.
    """
    checkpoint_root(table.sparkSession)
    tied = F.monotonically_increasing_id()
    placed = (table.withColumn("_tie", tied).repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie")
              .drop("_tie").withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table.
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = (placed.join(F.broadcast(offsets), part == F.col("_part"))
                .withColumn("row_number", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
                .drop("_at", "_part", "_before"))
    return numbered, placed.count()


def shuffled_shards(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shards: int = 16,
                    seed: int = 0) -> DataFrame:
    """The shard and the slot of each row in a reproducible shuffle; row counts differ by one at most.

    Returns ``key``, ``size`` (UTF-8 bytes of the text and one for its end),
    ``text_crc32``, ``shard`` from 0 and ``slot`` from 0 without gaps.  A null
    text has no bytes.  Rows with a null key come first in the order that the
    permutation starts from; repeated keys are told apart by their texts.
    """
    whole = F.coalesce(text, F.lit(""))
    narrow = documents.select(F.col(key).alias("key"), (F.octet_length(whole) + 1).cast("bigint").alias("size"),
                              F.crc32(whole).alias("text_crc32"))
    numbered, rows = row_numbers(narrow, "key", "text_crc32", "size")
    place = numbered.withColumn("place", permuted(F.col("row_number"), rows, seed))
    return place.select(F.col("key").alias(key), "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
                        F.floor(F.col("place") / shards).cast("bigint").alias("slot"))
