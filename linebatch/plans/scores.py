"""Queries over the score files ``score_lines`` (the average job).

A line is ``name<blanks>score``: tokens split on space, tab, LF, CR and form
feed; the second token an optional sign and ASCII digits within the signed
32-bit range; later tokens ignored; empty lines skipped.  Names are
case-sensitive bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebatch.operators.ordering import prefix_positions, total_sort
from linebatch.operators.relational import group_int_average
from linebatch.operators.selection import values_at
from linebatch.plans.output import output_dir, save_table
from linebatch.sources.loaders import load_scores, score_rejects
from linebatch.sources.tables import read_table
from linebatch.sources.writers import read_tsv, write_tsv

SCORES = "score_lines"

# DuckDB statements of what the score queries return (tables registered as views by name).
PARSED_SCORES_SQL = r"""
SELECT line_id, path, line_no, line, t,
       CASE WHEN len(t) < 2 THEN 'too_few_tokens'
            WHEN NOT regexp_full_match(t[2], '[+-]?[0-9]+') THEN 'not_an_integer'
            WHEN TRY_CAST(t[2] AS INTEGER) IS NULL THEN 'out_of_range' END AS reason
FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM score_lines WHERE line <> '')
"""

LOAD_SCORES_SQL = f"""
SELECT line_id, t[1] AS name, CAST(t[2] AS INTEGER) AS score FROM ({PARSED_SCORES_SQL}) WHERE reason IS NULL
"""

SCORE_LINE_REJECTS_SQL = f"""
SELECT line_id, path, line_no, line, reason FROM ({PARSED_SCORES_SQL}) WHERE reason IS NOT NULL
"""

SCORE_TOTALS_SQL = f"""
SELECT name, count(*) AS lines, CAST(sum(score) AS BIGINT) AS total,
       CAST(CASE WHEN sum(score) >= 0 THEN sum(score) // count(*) ELSE -((-sum(score)) // count(*)) END
            AS BIGINT) AS average,
       CAST(sum(score) AS DOUBLE) / count(*) AS mean
FROM ({LOAD_SCORES_SQL}) GROUP BY name
"""

SCORE_AVERAGE_SQL = f"SELECT name, average FROM ({SCORE_TOTALS_SQL})"

SCORE_AVERAGE_RANKING_SQL = f"""
SELECT name, average, CAST(row_number() OVER (ORDER BY average DESC, name) AS BIGINT) AS pos
FROM ({SCORE_TOTALS_SQL})
"""

SCORE_MEDIAN_SQL = f"SELECT name, CAST(median(score) AS DOUBLE) AS median FROM ({LOAD_SCORES_SQL}) GROUP BY name"

# Quartiles stand at the positions ceil(n / 4) and ceil(3n / 4) of a name's sorted scores.
SCORE_FENCES_SQL = f"""
SELECT name, 4 * q1 - 3 * q3 AS low, 4 * q3 - 3 * q1 AS high
FROM (SELECT name, CAST(s[(len(s) + 3) // 4] AS BIGINT) AS q1, CAST(s[(3 * len(s) + 3) // 4] AS BIGINT) AS q3
      FROM (SELECT name, list_sort(list(score)) AS s FROM ({LOAD_SCORES_SQL}) GROUP BY name))
"""

SCORE_OUTLIERS_SQL = f"""
SELECT line_id, name, score, low, high FROM ({LOAD_SCORES_SQL}) JOIN ({SCORE_FENCES_SQL}) USING (name)
WHERE score < low OR score > high
"""

SCORES_WITHIN_SQL = f"""
SELECT name, CAST(trunc(CAST(sum(score) AS DECIMAL(38, 0)) / count(*)) AS BIGINT) AS average
FROM ({LOAD_SCORES_SQL}) JOIN ({SCORE_FENCES_SQL}) USING (name) WHERE score BETWEEN low AND high GROUP BY name
"""


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCORES)


def load_scores_table(spark: SparkSession, root: str, on_error: str = "fail",
                      out_dir: str | None = None) -> DataFrame:
    """Parse score lines into ``[line_id, name, score]``, write the table and return it."""
    return save_table(load_scores(_scores(spark, root), on_error=on_error), "scores", out_dir)


def score_line_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of malformed non-empty score lines with a reason; written and returned."""
    return save_table(score_rejects(_scores(spark, root)), "score_rejects", out_dir)


def score_average_job(spark: SparkSession, root: str, on_error: str = "fail",
                      out_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Per name, the truncated integer average score, written as ``name<TAB>average`` sorted by name.

    With ``on_error='drop'`` malformed lines are written to a quarantine
    table with their line id and reason; with ``'fail'`` the first one stops
    the job before anything is written.  The average is a 64-bit sum and a
    count per name, combined in each task before the shuffle, so a name held
    by many rows is cheap.  Returns the folder read back as ``[name, average]``.
    """
    lines = _scores(spark, root)
    if on_error == "drop":
        save_table(score_rejects(lines), "average_rejects", quarantine_dir)
    scores = load_scores(lines, on_error=on_error, keep=())
    averages = group_int_average(scores, "name", "score")
    path = output_dir(spark, "score_average", out_dir)
    write_tsv(total_sort(averages, "name"), path, ["name", "average"])
    return read_tsv(spark, path, "name string, average bigint")


def score_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per name: valid lines, 64-bit total, truncated average and exact mean."""
    scores = load_scores(_scores(spark, root), on_error="drop", keep=())
    agg = scores.groupBy("name").agg(F.count(F.lit(1)).alias("lines"),
                                     F.sum(F.col("score").cast("bigint")).alias("total"))
    return agg.select("name", "lines", "total",
                      F.expr("total div lines").cast("bigint").alias("average"),
                      (F.col("total") / F.col("lines")).cast("double").alias("mean"))


def score_average_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Names ranked 1..N by truncated average, highest first, ties by name bytes: ``[name, average, pos]``."""
    scores = load_scores(_scores(spark, root), on_error="drop", keep=())
    averages = group_int_average(scores, "name", "score")
    ranked = prefix_positions(averages, [F.col("average").desc(), F.col("name").asc()], out="pos")
    return ranked.select("name", "average", "pos")


def score_median_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The exact median score per name; between two middle scores, their mean: ``[name, median]``."""
    scores = load_scores(_scores(spark, root), on_error="drop", keep=())
    middle = values_at(scores, "name", "score", lambda n: {"_lower": F.expr("(_n + 1) div 2"), "_upper": F.expr("_n div 2 + 1")})
    return middle.select("name", ((F.col("_lower").cast("bigint") + F.col("_upper")) / F.lit(2.0)).alias("median"))


def score_outliers_job(spark: SparkSession, root: str, on_error: str = "fail", out_dir: str | None = None,
                       averages_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Score lines more than three quartile ranges outside their name's quartiles: ``[line_id, name, score, low, high]``.

    The average of each name's other lines, truncated toward zero, goes to a
    second table ``[name, average]``.  With ``on_error='drop'`` malformed lines
    go to a quarantine table; with ``'fail'`` the first one stops the job.
    """
    lines = _scores(spark, root)
    if on_error == "drop":
        save_table(score_rejects(lines), "outlier_rejects", quarantine_dir)
    scores = load_scores(lines, on_error=on_error)
    quartiles = values_at(scores, "name", "score", lambda n: {"_q1": F.expr("(_n + 3) div 4"), "_q3": F.expr("(3 * _n + 3) div 4")})
    q1, q3 = F.col("_q1").cast("bigint"), F.col("_q3").cast("bigint")
    fences = quartiles.select(F.col("name").alias("_of"), (q1 - 3 * (q3 - q1)).alias("low"), (q3 + 3 * (q3 - q1)).alias("high"))
    fenced = scores.join(fences, F.col("name") == F.col("_of"))
    outside = (F.col("score") < F.col("low")) | (F.col("score") > F.col("high"))
    save_table(group_int_average(fenced.where(~outside), "name", "score"), "averages_within", averages_dir)
    return save_table(fenced.where(outside).select("line_id", "name", "score", "low", "high"), "score_outliers", out_dir)
