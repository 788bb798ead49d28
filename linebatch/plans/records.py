"""Queries over the dated record files ``record_lines`` (the de-duplication job).

Lines compare by exact bytes: no trimming, case folding or normalisation, and
the empty line is a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebatch.operators.ordering import total_sort
from linebatch.operators.relational import distinct_rows
from linebatch.plans.output import output_dir
from linebatch.sources.tables import read_table
from linebatch.sources.writers import read_tsv, write_tsv

RECORDS = "record_lines"

# DuckDB statements of what the record queries return (tables registered as views by name).
DEDUP_LINES_SQL = "SELECT DISTINCT line FROM record_lines"

DUPLICATE_LINE_REPORT_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT path) AS files, min(line_id) AS first_line_id
FROM record_lines GROUP BY line HAVING count(*) >= 2
"""

DISTINCT_LINES_PER_FILE_SQL = """
SELECT path, count(*) AS lines, count(DISTINCT line) AS distinct_lines FROM record_lines GROUP BY path
"""


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


def dedup_lines_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every distinct record line once, sorted by bytes, each followed by a tab.

    Returns the written folder read back as ``[line]``: only line feeds end a
    written line, so a carriage return inside a record survives the round trip.
    """
    lines = distinct_rows(_records(spark, root).select("line"))
    path = output_dir(spark, "dedup_lines", out_dir)
    write_tsv(total_sort(lines, "line"), path, ["line"], trailing_tab=True)
    return read_tsv(spark, path, "line string", trailing_tab=True)


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Record lines held by two or more rows: ``[line, copies, files, first_line_id]``.

    Rows are first combined per (line, path), shuffled on that pair, so a
    line repeated in every file is not gathered in one task; the per-line
    totals that follow are partial aggregates.
    """
    per_file = (_records(spark, root)
                .groupBy("line", "path")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")))
    per_line = per_file.groupBy("line").agg(F.sum("_n").cast("bigint").alias("copies"),
                                            F.count(F.lit(1)).alias("files"),
                                            F.min("_first").alias("first_line_id"))
    return per_line.filter(F.col("copies") >= 2)


def distinct_lines_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per record file, its rows and its distinct line values: ``[path, lines, distinct_lines]``."""
    per_value = (_records(spark, root).groupBy("path", "line")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return per_value.groupBy("path").agg(F.sum("_n").cast("bigint").alias("lines"),
                                         F.count(F.lit(1)).alias("distinct_lines"))
