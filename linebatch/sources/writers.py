"""Tab-separated text output and its exact read-back.

``write_tsv`` writes ``a<TAB>b`` lines, unquoted, one per row.  NULL is
written as an empty field (``concat_ws`` alone would drop the field and its
tab).  ``write_tsv_header`` uses the CSV writer so that every part file starts
with a header line; it quotes a field only when it must (a tab, a line break,
or a leading quote).  Both fail when the folder exists, so a run never mixes
with an earlier one, and Spark's job commit publishes a folder only when every
task has finished: a stopped run leaves no committed output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "escapeQuotes": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def tsv_line(df: DataFrame, cols: list[str] | None = None, trailing_tab: bool = False) -> DataFrame:
    """Project the columns into one ``value`` column of tab-joined text."""
    cols = cols or df.columns
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    if trailing_tab:
        fields.append(F.lit(""))
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_tsv(df: DataFrame, path: str, cols: list[str] | None = None,
              trailing_tab: bool = False) -> str:
    """Write ``col1<TAB>col2...`` lines as a new text folder; returns the path.

    Row order in the files follows the partitions of ``df``: sort it first
    for ordered output.  ``trailing_tab`` adds an empty last field.
    """
    tsv_line(df, cols, trailing_tab).write.mode("errorifexists").text(path)
    return path


def write_tsv_header(df: DataFrame, path: str) -> str:
    """Write tab-separated rows with a header line in every part file; returns the path."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)
    return path


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_tsv`` as ``[value]`` lines.

    Only line feeds end a line, so a carriage return inside a field stays.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str,
             trailing_tab: bool = False) -> DataFrame:
    """Read a folder written by ``write_tsv`` back into typed columns."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    n = len(schema.fields)
    value = F.col("value")
    if trailing_tab:
        value = F.expr("substring(value, 1, length(value) - 1)")
    parts = F.split(value, "\t", n)
    cols = [F.get(parts, i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return read_tsv_lines(spark, path).select(*cols)


def read_tsv_header(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_tsv_header``.

    Records end only at a line feed outside quotes (``multiLine`` with
    ``lineSep='\\n'``), so a quoted field holding a carriage return or a
    line break comes back whole; each part file is then read by one task.
    The CSV reader turns an empty field into NULL; string fields written by
    the jobs are never NULL, so they are read back as the empty string.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = (spark.read.schema(schema).options(**_CSV_OPTIONS)
               .option("multiLine", "true").option("lineSep", "\n").csv(path))
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in schema.fields])
