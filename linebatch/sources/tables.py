"""Readers for the landed tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy, so
Catalyst prunes the columns a query does not use and pushes its filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw line tables: one row per line of a landed text file.
LINE_TABLES = ("text_lines", "score_lines", "number_lines", "record_lines",
               "kinship_lines", "directory_lines")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read one table of the folder ``root``.

    A Parquet row group is the smallest unit a scan can split, so a small
    table written as one row group is read by one task, and all per-row work
    after the scan (tokenizing, parsing) would run there too.  With
    ``spread``, a scan yielding fewer splits than the session has cores is
    spread round-robin over that many partitions.  That shuffles every raw
    row, so ask for it only where a table is small and its rows cost much.
    """
    df = spark.read.parquet(table_path(root, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
