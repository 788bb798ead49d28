"""Line-oriented text files: landing a table as files and reading them back.

``read_lines`` is the plain text scan: one row per line, split at LF, CR and
CRLF, blank lines kept, with the path of the file it came from.
``land_text_files`` writes one text file per source path: rows are grouped by
path with a hash shuffle, so each file is produced by one task, and sorted by
line number within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, folders: str = "") -> DataFrame:
    """One row per line of every file under ``path``: ``[line]`` and the columns that folder names give.

    ``folders`` is the schema of those columns, such as ``path string`` for
    folders named ``path=...``.
    """
    schema = "value string" + (f", {folders}" if folders else "")
    return spark.read.schema(schema).text(path).withColumnRenamed("value", "line")


def land_text_files(df: DataFrame, out_dir: str, path: str = "path", order: str = "line_no",
                    line: str = "line") -> str:
    """Write one text file per distinct ``path`` value: its lines in ``order``.

    The folder is laid out as ``<out_dir>/<path>=<escaped value>/part-*.txt``
    so the source path survives any characters it holds.  A NULL line is
    written as an empty line.  The text writer ends every row with LF, so the
    last row of a file is written without a trailing LF of its own, and left
    out when that makes it empty; a path whose only line is empty has no
    file.  All rows of one path meet in one task, since one file has one
    writer.
    """
    last = F.max("_order").over(Window.partitionBy("path"))
    value = F.coalesce(F.col(line), F.lit(""))
    trimmed = F.when(F.col("_order") == F.col("_last"),
                     F.regexp_replace(F.col("value"), r"\n\z", "")).otherwise(F.col("value"))
    drop_last = (F.col("_order") == F.col("_last")) & (F.col("value") == F.lit(""))
    (df.select(F.col(path).alias("path"), F.col(order).alias("_order"), value.alias("value"))
       .repartition("path")
       .withColumn("_last", last)
       .filter(~drop_last)
       .withColumn("value", trimmed)
       .sortWithinPartitions("path", "_order")
       .select("value", "path")
       .write.mode("errorifexists")
       .partitionBy("path")
       .text(out_dir))
    return out_dir


def read_landed_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a folder written by ``land_text_files``: one row per text line, ``[path, line]``.

    The schema is given, so the path comes back as text and is not guessed
    to be a number or a date.
    """
    return read_lines(spark, out_dir, folders="path string").select("path", "line")
