"""Reports on how the words of the corpus ``text_lines`` are used: keywords of files and weekly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linebatch.operators.text import word_count
from linebatch.plans.corpus import CORPUS, DEDUP_REDELIVERIES_SQL, WORD_COUNT_PER_FILE_SQL, first_arrivals
from linebatch.plans.output import save_table
from linebatch.sources.tables import read_table

# DuckDB statements of the results (tables registered as views by name).
FILE_KEYWORDS_SQL = f"""
WITH counts AS ({WORD_COUNT_PER_FILE_SQL}),
     files AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
     weighed AS (SELECT path, word, cnt, round(cnt * ln((SELECT count(DISTINCT path) FROM text_lines) / files), 6) AS weight
                 FROM counts JOIN files USING (word))
SELECT path, row_number() OVER (PARTITION BY path ORDER BY weight DESC, word) AS rank, word, cnt, weight
FROM weighed QUALIFY rank <= 10
"""

WORD_TRENDS_SQL = rf"""
WITH used AS (
  SELECT CAST(date_trunc('week', CAST(written_at AS TIMESTAMP)) AS DATE) AS week, word, count(*) AS cnt
  FROM (SELECT written_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM ({DEDUP_REDELIVERIES_SQL})) GROUP BY ALL),
totals AS (SELECT week, CAST(sum(cnt) AS BIGINT) AS total FROM used GROUP BY week),
pairs AS (
  SELECT used.week, used.word, used.cnt AS a, coalesce(old.cnt, 0) AS b, now.total AS t, past.total AS u
  FROM used JOIN totals now ON used.week = now.week JOIN totals past ON past.week = used.week - 7
  LEFT JOIN used old ON old.week = used.week - 7 AND old.word = used.word),
scored AS (
  SELECT week, word, a AS cnt, b AS previous_cnt,
         round(2 * (a * ln(a * (t + u) / (t * (a + b))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * (t + u) / (u * (a + b))) END), 6) AS score
  FROM pairs WHERE a::HUGEINT * u > b::HUGEINT * t)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY score DESC, word) AS rank, word, cnt, previous_cnt, score
FROM scored QUALIFY rank <= 20
"""


def first_of_each(df: DataFrame, group: str, score: str, name: str, k: int) -> DataFrame:
    """The ``k`` rows of each ``group`` with the highest ``score``, ties by ``name``, and their ``rank`` from 1.

    Spark keeps ``k`` rows per group and task before the shuffle, so a group
    with a large share of the rows is not gathered in one task.
    """
    order = Window.partitionBy(group).orderBy(F.desc(score), F.asc(name))
    return df.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)


def file_keywords_job(spark: SparkSession, root: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` tokens that set each corpus file apart most: ``[path, rank, word, cnt, weight]``, written as a table.

    A token weighs its occurrences in the file times the logarithm of all
    files over those that hold it, so a token of every file weighs nothing.
    """
    lines = read_table(spark, root, CORPUS)
    files = lines.select("path").distinct().count()
    counts = word_count(lines, "line", by=("path",))
    spread = counts.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("_files"))
    weight = F.round(F.col("cnt") * F.log(F.lit(files) / F.col("_files")), 6)
    weighed = counts.join(spread, F.col("word") == F.col("_word")).withColumn("weight", weight)
    return save_table(first_of_each(weighed, "path", "weight", "word", k).select("path", "rank", "word", "cnt", "weight"),
                      "file_keywords", out_dir)


def word_trends_job(spark: SparkSession, root: str, k: int = 20, out_dir: str | None = None) -> DataFrame:
    """Per week, the ``k`` tokens whose share of all tokens rose most clearly over the week before, written as a table.

    Returns ``[week, rank, word, cnt, previous_cnt, score]``; ``week`` is a
    Monday.  The score is the log-likelihood ratio of the two weeks' counts:
    how unlikely they are if the token was used at one rate.  Re-delivered
    file lines count once.  A week without one before it has no rows.
    """
    rows = read_table(spark, root, CORPUS).select("path", "line_no", "ingested_at", "line_id", "written_at", "line")
    weekly = first_arrivals(rows, ["path", "line_no"]).select(F.to_date(F.date_trunc("week", "written_at")).alias("week"), "line")
    used = word_count(weekly, "line", by=("week",))
    totals = used.groupBy("week").agg(F.sum("cnt").alias("_all"))
    before = used.select(F.date_add("week", 7).alias("week"), "word", F.col("cnt").alias("_b"))
    all_before = totals.select(F.date_add("week", 7).alias("week"), F.col("_all").alias("_all_before"))
    both = (used.join(before, ["week", "word"], "left").join(totals.join(all_before, "week"), "week")
                .withColumn("previous_cnt", F.coalesce("_b", F.lit(0)).cast("bigint")))
    a, b, now, then = (F.col(c) for c in ("cnt", "previous_cnt", "_all", "_all_before"))
    wide = "decimal(19,0)"
    rising = both.where(a.cast(wide) * then.cast(wide) > b.cast(wide) * now.cast(wide))

    def surprise(seen, total):
        expected = total.cast("double") * (a + b) / (now + then)
        return F.when(seen == 0, F.lit(0.0)).otherwise(seen * F.log(seen / expected))

    scored = rising.withColumn("score", F.round(2 * (surprise(a, now) + surprise(b, then)), 6))
    return save_table(first_of_each(scored, "week", "score", "word", k).select("week", "rank", "word", "cnt", "previous_cnt", "score"),
                      "word_trends", out_dir)
