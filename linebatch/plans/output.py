"""Where the jobs write, and how their output is read back.

Every job writes to a folder that does not exist yet (``errorifexists``), so a
rerun never mixes with an earlier run; Spark's job commit makes the folder
complete or absent.  The DataFrame a job returns reads that folder back, so
what callers see is what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linebatch.session import new_output_dir


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_output_dir(spark, name)


def save_table(df: DataFrame, name: str, out_dir: str | None = None,
               partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder and return the table read back."""
    spark = df.sparkSession
    path = output_dir(spark, name, out_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = spark.read
    if partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path).select(*df.columns)
