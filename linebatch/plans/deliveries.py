"""What the corpus files ``text_lines`` held on any day, and which of their lines never arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linebatch.plans.corpus import CORPUS
from linebatch.plans.output import save_table
from linebatch.sources.tables import read_table

# DuckDB statements of the results (tables registered as views by name).
CORPUS_AS_OF_SQL = """
WITH daily AS (
  SELECT path, line_no, CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) AS day, line FROM text_lines
  QUALIFY row_number() OVER (PARTITION BY path, line_no, day ORDER BY ingested_at DESC, line_id DESC) = 1),
changed AS (
  SELECT * FROM daily WINDOW w AS (PARTITION BY path, line_no ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR line IS DISTINCT FROM lag(line) OVER w)
SELECT path, line_no, day AS valid_from, lead(day) OVER (PARTITION BY path, line_no ORDER BY day) - 1 AS valid_to, line FROM changed
"""

MISSING_LINE_RUNS_SQL = """
SELECT path, before + 1 AS first_missing, line_no - 1 AS last_missing, line_no - before - 1 AS missing
FROM (SELECT path, line_no, lag(line_no, 1, 0) OVER (PARTITION BY path ORDER BY line_no) AS before
      FROM (SELECT DISTINCT path, line_no FROM text_lines WHERE line_no >= 1))
WHERE line_no > before + 1
"""


def line_history(lines: DataFrame) -> DataFrame:
    """One row per text of a file line and the days at whose end it stood: ``[path, line_no, valid_from, valid_to, line]``.

    ``valid_to`` is NULL for the text that still stands.  The last arrival of
    each day is found inside every task before the shuffle; what remains of a
    file line is one row per day on which it arrived.
    """
    arrived = F.struct("ingested_at", "line_id", "line")
    daily = lines.groupBy("path", "line_no", F.to_date("ingested_at").alias("valid_from")).agg(F.max(arrived)["line"].alias("line"))
    days = Window.partitionBy("path", "line_no").orderBy("valid_from")
    changed = (daily.withColumn("_known", F.lag(F.lit(True)).over(days).isNotNull()).withColumn("_old", F.lag("line").over(days))
                    .where(~F.col("_known") | ~F.col("line").eqNullSafe(F.col("_old"))))
    return changed.select("path", "line_no", "valid_from", F.date_sub(F.lead("valid_from").over(days), 1).alias("valid_to"), "line")


def lines_on(history: DataFrame, day: dt.date) -> DataFrame:
    """Each file's lines as they stood at the end of ``day``, from a table of ``line_history``: ``[path, line_no, line]``."""
    standing = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day)))
    return history.where(standing).select("path", "line_no", "line")


def corpus_as_of(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The history of every corpus file's lines, written as a table that ``lines_on`` reads for any day."""
    return save_table(line_history(read_table(spark, root, CORPUS)), "line_history", out_dir)


def missing_runs(df: DataFrame, group: str, number: str, range_size: int = 1_000_000) -> DataFrame:
    """Longest runs of absent numbers from 1 to each group's largest: ``[group, first_missing, last_missing, missing]``.

    Numbers are compared with the one before them within ranges of
    ``range_size``; the ends of neighbouring ranges are compared after that.  So
    a group with most of the rows is spread over tasks, and a run costs one
    row however long it is.
    """
    there = (df.where(F.col(number) >= 1).select(group, number).distinct()
               .withColumn("_range", F.expr(f"`{number}` div {range_size}")))
    inside = there.select(group, F.lag(number).over(Window.partitionBy(group, "_range").orderBy(number)).alias("_before"),
                          F.col(number).alias("_next")).where("_before is not null")
    ends = there.groupBy(group, "_range").agg(F.min(number).alias("_next"), F.max(number).alias("_last"))
    before = F.lag("_last", 1, 0).over(Window.partitionBy(group).orderBy("_range"))
    between = ends.select(group, before.alias("_before"), "_next")
    return (inside.unionByName(between).where("_next > _before + 1")
                  .select(group, (F.col("_before") + 1).cast("bigint").alias("first_missing"), (F.col("_next") - 1).cast("bigint").alias("last_missing"),
                          (F.col("_next") - F.col("_before") - 1).cast("bigint").alias("missing")))


def missing_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of line numbers that never arrived for each corpus file, to have them delivered again."""
    return missing_runs(read_table(spark, root, CORPUS), "path", "line_no")
