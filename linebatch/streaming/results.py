"""Result tables that streams keep current: plain Parquet, partitioned by micro-batch.

A stream in update mode hands over, with each micro-batch, the new row of
every key that changed.  ``append_to`` adds these rows to the table and
``read_current`` takes each key's row of its last batch.  A batch that is
replayed after a stop holds the same rows again, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def append_to(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends every micro-batch to ``table``."""
    def write(rows: DataFrame, batch: int) -> None:
        rows.withColumn("batch", F.lit(batch).cast("bigint")).write.partitionBy("batch").mode("append").parquet(table)

    return write


def read_current(spark: SparkSession, table: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Each key's row of the last batch that changed it; no rows if nothing was written yet."""
    try:
        rows = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    # One aggregate per column: numbers are then updated in a hash table, while a struct of them would be sorted.
    last = [F.max_by(c, "batch").alias(c) for c in schema.fieldNames() if c not in keys]
    return rows.groupBy(*keys).agg(*last).select(*schema.fieldNames())
