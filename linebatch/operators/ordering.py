"""Total orders, global positions, equal-width binning and top-k.

Global positions (1..N in a total order) are the hard part at scale.  A window
``row_number() OVER (ORDER BY v)`` without a partition sends every row to one
task.  Here positions are built in three distributed steps:

1. pre-aggregate: one row per distinct order key with its weight (how many
   input rows hold it), a partial aggregate that is cheap even for a value
   held by a third of all rows;
2. prefix sums over that table: a range-partitioned sort, checkpointed so the
   partition boundaries are fixed, then per-partition totals (one small row
   per partition) turned into offsets, plus a running sum within partitions;
3. where one output row per input row is needed, each key's position range is
   cut into chunks of at most ``chunk_rows`` positions, and the chunks are sent
   to the partition of their first position and expanded there, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linebatch.session import checkpoint_root

DEFAULT_CHUNK_ROWS = 1_000_000
_IDX_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def total_sort(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending total order, repeats kept; NULLs last.  Strings order by their UTF-8 bytes."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def range_bucket(df: DataFrame, col: str, n: int, max_value: int, out: str = "bucket") -> DataFrame:
    """Equal-width binning below a maximum.

    With ``w = max_value div n + 1`` the bucket of ``v`` is ``v div w`` when
    ``0 <= v < n * w``, else -1 (NULL included).
    """
    if n <= 0:
        raise ValueError("n must be positive")
    w = max_value // n + 1
    v = F.col(col).cast("bigint")
    bucket = F.when((v >= F.lit(0)) & (v < F.lit(n * w)), F.expr(f"`{col}` div {w}")).otherwise(F.lit(-1))
    return df.withColumn(out, bucket.cast("bigint"))


def prefix_positions(df: DataFrame, order: list, weight: str | None = None,
                     out: str = "pos", descending: bool = False) -> DataFrame:
    """Add the 1-based starting position of each row in the total order of ``order``.

    ``order`` holds column names (sorted ascending, or descending with
    ``descending``) or sort expressions such as ``F.col('x').desc()``.

    With ``weight`` the row stands for that many consecutive positions, so
    ``out`` is its first position and ``out + weight - 1`` its last.  Rows with
    equal order keys take consecutive positions in an arbitrary order.  The
    sorted table is checkpointed to the session's shared checkpoint folder, so
    the partition boundaries used for offsets and for the final numbering are
    the same, and a lost executor recomputes nothing before it.
    """
    checkpoint_root(df.sparkSession)
    keys = [c if not isinstance(c, str) else (F.desc_nulls_last(c) if descending else F.asc_nulls_last(c))
            for c in order]
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    ordered = (df.withColumn("_w", w)
                 .orderBy(*keys)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _IDX_BITS)
    totals = ordered.groupBy(pid.alias("_pid")).agg(F.sum("_w").alias("_total"))
    # One row per partition: a bounded table, numbered in one task and broadcast.
    offsets = totals.select("_pid", (F.sum("_total").over(Window.orderBy("_pid"))
                                     - F.col("_total")).alias("_offset"))
    if weight is None:
        within = F.col("_mid") - F.shiftleft(F.col("_pid"), _IDX_BITS)
    else:
        running = F.sum("_w").over(Window.partitionBy("_pid").orderBy("_mid")
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        within = running - F.col("_w")
    numbered = (ordered.withColumn("_pid", pid)
                       .join(F.broadcast(offsets), "_pid")
                       .withColumn(out, (F.col("_offset") + within + F.lit(1)).cast("bigint")))
    return numbered.drop("_pid", "_offset", "_mid", "_w")


def frequencies(df: DataFrame, col: str, out: str = "cnt") -> DataFrame:
    """Rows per distinct value of ``col``: ``[col, out]`` (NULL is a value)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def expand_positions(freq: DataFrame, value: str, start: str = "pos", cnt: str = "cnt",
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Turn ``[value, start, cnt]`` into one ``[pos, value]`` row per position, in order.

    A value's positions are cut into chunks of at most ``chunk_rows``.  Each
    chunk goes to the partition of its first position, and is expanded there:
    the shuffle carries chunks, not positions, and no partition holds more
    than twice ``chunk_rows`` positions, however often one value occurs.
    """
    last = freq.agg(F.max(F.col(start) + F.col(cnt) - F.lit(1))).first()[0] or 0
    chunk = F.explode(F.sequence(F.lit(0), F.expr(f"({cnt} - 1) div {chunk_rows}")))
    chunks = (freq.select(value, start, cnt, chunk.alias("_chunk"))
                  .select(value,
                          (F.col(start) + F.col("_chunk") * F.lit(chunk_rows)).alias("_lo"),
                          F.least(F.col(start) + F.col(cnt),
                                  F.col(start) + (F.col("_chunk") + F.lit(1)) * F.lit(chunk_rows))
                           .alias("_hi")))
    placed = (chunks.repartitionById(last // chunk_rows + 1, F.expr(f"cast((_lo - 1) div {chunk_rows} AS int)"))
                    .sortWithinPartitions("_lo"))
    return placed.select(F.explode(F.sequence(F.col("_lo"), F.col("_hi") - F.lit(1))).alias("pos"), value)


def numbered_in_order(df: DataFrame, col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All non-NULL values of ``col`` numbered 1..N ascending, repeats kept: ``[pos, col]``.

    Equal values take consecutive positions (row numbers, not ranks).  The
    result is sorted by ``pos``, so partitions and written files follow it.
    """
    freq = frequencies(df.filter(F.col(col).isNotNull()).select(col), col)
    starts = prefix_positions(freq, [col], weight="cnt", out="pos")
    return expand_positions(starts, col, "pos", "cnt", chunk_rows)


def global_row_number(df: DataFrame, col: str, out: str = "pos") -> DataFrame:
    """Number all rows 1..N by ascending ``col`` (NULLs last), keeping every column: ``[out] + df``.

    Equal values take consecutive numbers in an arbitrary order (row numbers,
    not ranks).  Rows are sorted by value and then by where they were read, so
    a value held by many rows, identical ones included, is cut over many tasks.
    """
    placed = df.withColumn("_read", F.monotonically_increasing_id())
    return prefix_positions(placed, [F.asc_nulls_last(col), F.asc("_read")], out=out).select(out, *df.columns)


def distinct_positions(df: DataFrame, col: str, out: str = "pos", descending: bool = False) -> DataFrame:
    """Each distinct non-NULL value of ``col`` numbered 1..D in order: ``[col, out]``."""
    values = df.filter(F.col(col).isNotNull()).select(col).distinct()
    return prefix_positions(values, [col], out=out, descending=descending)


def top_k(df: DataFrame, order: list, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in the order ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` plans a per-task top-k followed by one merge of
    at most k rows per task, so only ``k`` rows ever meet in one place; the
    rank is numbered over those ``k`` rows.
    """
    taken = df.orderBy(*order).limit(k)
    return taken.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
