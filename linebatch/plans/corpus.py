"""Queries over the prose corpus ``text_lines``.

Columns: ``line_id, path, line_no, line, written_at, ingested_at``.  A file
line is ``(path, line_no)``; re-delivered files repeat it with a new
``line_id`` and a later ``ingested_at``.  Unless a query says otherwise, every
row counts, re-deliveries included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linebatch.functions.timeparts import hour_start
from linebatch.functions.tokens import is_blank
from linebatch.operators.ordering import top_k, total_sort
from linebatch.operators.relational import union_all, union_distinct
from linebatch.operators.sketches import approx_distinct, approx_top
from linebatch.operators.text import (
    bigrams,
    explode_distinct_tokens,
    explode_token_positions,
    explode_tokens,
    word_count,
)
from linebatch.plans.output import output_dir, save_table
from linebatch.sources.lines import land_text_files, read_landed_files
from linebatch.sources.tables import read_table
from linebatch.sources.writers import read_tsv, write_tsv

CORPUS = "text_lines"
RECORDS = "record_lines"

# DuckDB statements of what the corpus queries return (tables registered as views by name).
# Tokens: maximal runs of characters other than space, tab, LF, CR and form feed.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

TOKENIZE_LINES_SQL = r"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS BIGINT) AS pos, unnest(t) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines)
"""

WORD_COUNT_PER_FILE_SQL = r"""
SELECT path, word, count(*) AS cnt
FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY path, word
"""

DOCUMENT_FREQUENCY_SQL = r"""
SELECT word, count(DISTINCT path) AS files, count(DISTINCT line_id) AS lines
FROM (SELECT path, line_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

TOP_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT) AS rank, word, cnt
FROM (SELECT word, count(*) AS cnt
      FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
      GROUP BY word)
ORDER BY cnt DESC, word
LIMIT 100
"""

BIGRAM_COUNT_SQL = r"""
SELECT t[i] AS first, t[i + 1] AS second, count(*) AS cnt
FROM (SELECT t, unnest(range(1, len(t))) AS i
      FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines))
GROUP BY first, second
"""

INVERTED_INDEX_SQL = r"""
SELECT word, list_sort(list(DISTINCT path)) AS paths, count(DISTINCT path) AS files
FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

HOURLY_WORD_COUNT_SQL = r"""
SELECT to_timestamp((epoch_us(written_at) // 3600000000) * 3600) AS hour, word, count(*) AS cnt
FROM (SELECT written_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY hour, word
"""

WORD_FIRST_SEEN_SQL = r"""
SELECT word, min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM (SELECT written_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM text_lines"

UNION_ALL_LINES_SQL = "SELECT line FROM record_lines UNION ALL SELECT line FROM text_lines"

UNION_DISTINCT_LINES_SQL = "SELECT line FROM record_lines UNION SELECT line FROM text_lines"

FILE_INVENTORY_SQL = r"""
SELECT path, count(*) AS rows,
       count(*) FILTER (WHERE line IS NULL) AS null_lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND regexp_full_match(line, '[ \t\n\r\f]+')) AS blank_lines,
       min(line_no) AS min_line_no, max(line_no) AS max_line_no,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM text_lines GROUP BY path
"""

REDELIVERY_REPORT_SQL = r"""
WITH per_line AS (
  SELECT path, line_no, count(*) AS copies,
         count(DISTINCT coalesce(line, '')) + (count(*) FILTER (WHERE line IS NULL) > 0
                                              AND count(*) FILTER (WHERE line = '') > 0)::INT AS vals
  FROM text_lines GROUP BY path, line_no)
SELECT path, sum(copies)::BIGINT AS rows, count(*) AS file_lines,
       (sum(copies) - count(*))::BIGINT AS extra_rows,
       count(*) FILTER (WHERE vals > 1) AS changed_lines
FROM per_line GROUP BY path HAVING max(copies) > 1
"""

DEDUP_REDELIVERIES_SQL = r"""
SELECT line_id, path, line_no, line, written_at, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY path, line_no ORDER BY ingested_at, line_id) AS rn
      FROM text_lines)
WHERE rn = 1
"""

LATE_FILE_REPORT_SQL = r"""
SELECT path, count(*) AS rows,
       count(*) FILTER (WHERE ingested_at - written_at > INTERVAL 1 DAY) AS late_rows,
       CAST(max(epoch_us(ingested_at) - epoch_us(written_at)) AS DOUBLE) / 3600000000 AS max_delay_hours,
       min(written_at) AS first_written_at, max(ingested_at) AS last_ingested_at
FROM text_lines GROUP BY path
HAVING count(*) FILTER (WHERE ingested_at - written_at > INTERVAL 1 DAY) > 0
"""

READ_CORPUS_FILES_SQL = r"""
WITH kept AS (
  SELECT path, line_no, line
  FROM (SELECT *, row_number() OVER (PARTITION BY path, line_no ORDER BY ingested_at, line_id) AS rn
        FROM text_lines)
  WHERE rn = 1),
files AS (
  SELECT path, string_agg(coalesce(line, ''), chr(10) ORDER BY line_no) AS content FROM kept GROUP BY path),
parts AS (
  SELECT path, content, regexp_split_to_array(content, '\r\n|\r|\n') AS p FROM files)
SELECT path, unnest(CASE WHEN content = '' THEN []::VARCHAR[]
                         WHEN regexp_matches(content, '[\r\n]$') THEN p[1:len(p) - 1]
                         ELSE p END) AS line
FROM parts
"""


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CORPUS)


# ---------------------------------------------------------------- word counts

def word_count_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Count every token of the corpus and write ``word<TAB>cnt`` lines sorted by word bytes.

    The count is a partial aggregate per task; the sort is a range-partitioned
    sort, so part files in name order hold the words in order.  Returns the
    written folder read back as ``[word, cnt]``.
    """
    counts = word_count(_corpus(spark, root).select("line"), "line")
    path = output_dir(spark, "word_count", out_dir)
    write_tsv(total_sort(counts, "word"), path, ["word", "cnt"])
    return read_tsv(spark, path, "word string, cnt bigint")


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence with its 1-based place in its line: ``[line_id, pos, word]``."""
    return explode_token_positions(_corpus(spark, root), "line", keep=("line_id",))


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences per corpus file: ``[path, word, cnt]``."""
    return word_count(_corpus(spark, root), "line", by=("path",)).select("path", "word", "cnt")


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per token, the files and the rows that contain it at least once: ``[word, files, lines]``.

    Tokens are de-duplicated within each row first; the (word, path) pairs
    are then counted with a shuffle on the pair, so a word found in every file
    is not gathered in one task before its final partial count.
    """
    per_line = explode_distinct_tokens(_corpus(spark, root), "line", keep=("path",))
    per_file = per_line.groupBy("word", "path").agg(F.count(F.lit(1)).alias("_lines"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"),
                                        F.sum("_lines").cast("bigint").alias("lines"))


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word bytes: ``[rank, word, cnt]``."""
    counts = word_count(_corpus(spark, root).select("line"), "line")
    ranked = top_k(counts, [F.col("cnt").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "cnt")


def approx_top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """About the ``k`` most frequent tokens with estimated counts, from one sketch per task: ``[word, cnt double]``."""
    return approx_top(explode_tokens(_corpus(spark, root).select("line"), "line"), "word", k)


def bigram_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each ordered pair of adjacent tokens within a line: ``[first, second, cnt]``."""
    pairs = bigrams(_corpus(spark, root).select("line"), "line")
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))


def inverted_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per token, the sorted distinct files holding it: ``[word, paths, files]``, written as a table.

    Distinct (word, path) pairs are formed first with a shuffle on the pair;
    only then are one word's paths gathered into its row.
    """
    pairs = explode_distinct_tokens(_corpus(spark, root), "line", keep=("path",)).distinct()
    index = (pairs.groupBy("word")
                  .agg(F.array_sort(F.collect_list("path")).alias("paths"))
                  .withColumn("files", F.size("paths").cast("bigint")))
    return save_table(index, "inverted_index", out_dir)


def hourly_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences per UTC hour of writing time: ``[hour, word, cnt]``."""
    rows = _corpus(spark, root).select(hour_start("written_at").alias("hour"), "line")
    return word_count(rows, "line", by=("hour",)).select("hour", "word", "cnt")


def word_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per token, the earliest and latest writing time of a line holding it."""
    rows = explode_distinct_tokens(_corpus(spark, root), "line", keep=("written_at",))
    return rows.groupBy("word").agg(F.min("written_at").alias("first_written_at"),
                                    F.max("written_at").alias("last_written_at"))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog sketch, within 2%): ``[distinct_words]``."""
    return approx_distinct(explode_tokens(_corpus(spark, root).select("line"), "line"),
                           "word", "distinct_words")


# ---------------------------------------------------------------- lines

def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct corpus line value once, by exact bytes; all NULLs give one NULL row."""
    return _corpus(spark, root).select("line").distinct()


def approx_distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct non-NULL line values (within 2%): ``[distinct_lines]``."""
    return approx_distinct(_corpus(spark, root), "line", "distinct_lines")


def union_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the record files and of the corpus as one bag: ``[line]``."""
    return union_all(read_table(spark, root, RECORDS).select("line"),
                     _corpus(spark, root).select("line"))


def union_distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct line values over the record files and the corpus together: ``[line]``."""
    return union_distinct(read_table(spark, root, RECORDS).select("line"),
                          _corpus(spark, root).select("line"))


# ---------------------------------------------------------------- deliveries

def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus file: rows, NULL, empty and blank lines, line number and time ranges.

    All measures are sums, minima and maxima, so a file holding a large share
    of the rows is combined inside each task before the shuffle.
    """
    line = F.col("line")
    return _corpus(spark, root).groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(line.isNull()).alias("null_lines"),
        _count_if(line == F.lit("")).alias("empty_lines"),
        _count_if(F.coalesce(is_blank(line), F.lit(False))).alias("blank_lines"),
        F.min("line_no").alias("min_line_no"),
        F.max("line_no").alias("max_line_no"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once: ``[path, rows, file_lines, extra_rows, changed_lines]``.

    A file line changed when its copies do not all hold the same line, NULL
    counting as a value.  Grouping by ``(path, line_no, line)`` puts all NULL
    copies in one group, so the number of groups per file line is its number
    of distinct values.
    """
    rows = _corpus(spark, root).select("path", "line_no", "line")
    per_line = (rows.groupBy("path", "line_no", "line").agg(F.count(F.lit(1)).alias("_n"))
                    .groupBy("path", "line_no").agg(F.sum("_n").alias("_copies"),
                                                     F.count(F.lit(1)).alias("_values")))
    per_file = per_line.groupBy("path").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("file_lines"),
        F.sum(F.when(F.col("_values") > 1, 1).otherwise(0)).cast("bigint").alias("changed_lines"),
        F.max("_copies").alias("_max_copies"))
    return (per_file.filter(F.col("_max_copies") > 1)
                    .select("path", "rows", "file_lines",
                            (F.col("rows") - F.col("file_lines")).alias("extra_rows"),
                            "changed_lines"))


def first_arrivals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the whole row that arrived first (smallest ``ingested_at``, then ``line_id``).

    ``min`` over a struct led by the arrival order is a partial aggregate, so
    copies are reduced inside each task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    order_first = ["ingested_at", "line_id"] + [c for c in others if c not in ("ingested_at", "line_id")]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order_first)).alias("_r"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) if c not in keys else F.col(c) for c in df.columns])


def dedup_redeliveries(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep the first-arriving row of every file line; write and return the table."""
    kept = first_arrivals(_corpus(spark, root), ["path", "line_no"])
    return save_table(kept, "dedup_redeliveries", out_dir)


def read_corpus_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the corpus as one text file per path and read the folder back: ``[path, line]``.

    Each file holds the first-arriving copy of each of its lines in line
    number order, NULL written as an empty line.  Reading splits at LF, CR
    and CRLF, so a line holding a carriage return comes back as several.
    """
    kept = first_arrivals(_corpus(spark, root).select("path", "line_no", "line", "ingested_at", "line_id"),
                          ["path", "line_no"])
    path = output_dir(spark, "corpus_files", out_dir)
    land_text_files(kept, path)
    return read_landed_files(spark, path)


def late_file_report(spark: SparkSession, root: str, late_after_hours: int = 24) -> DataFrame:
    """Corpus files holding rows that arrived more than ``late_after_hours`` after they were written.

    One row per such path: ``[path, rows, late_rows, max_delay_hours,
    first_written_at, last_ingested_at]``.  The largest delays tell how far
    a streaming watermark must trail the writing time to keep late files.
    All measures are partial aggregates per path.
    """
    rows = _corpus(spark, root)
    delay = F.unix_micros("ingested_at") - F.unix_micros("written_at")
    late = delay > F.lit(late_after_hours * 3_600_000_000)
    per_path = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(late).alias("late_rows"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        F.min("written_at").alias("first_written_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    return per_path.filter(F.col("late_rows") > 0)
