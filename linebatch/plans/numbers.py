"""Queries over the integer files ``number_lines`` (the sort job).

A line is valid when the whole untrimmed line is an optional sign and ASCII
digits within the signed 32-bit range.  Reports ignore other lines; the load
and the sort job quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebatch.operators.ordering import (
    distinct_positions,
    frequencies,
    numbered_in_order,
    prefix_positions,
    range_bucket,
    top_k,
)
from linebatch.operators.sketches import PERCENTILES, approx_quantiles
from linebatch.plans.output import output_dir, save_table
from linebatch.sources.loaders import integer_rejects, load_integers, valid_integers
from linebatch.sources.tables import read_table
from linebatch.sources.writers import read_tsv, write_tsv

NUMBERS = "number_lines"

# Equal-width ranges of the bucket reports: n ranges below and including the maximum.
BUCKETS = 4
BUCKET_MAX_VALUE = 65223

# DuckDB statements of what the number queries return (tables registered as views by name).
# A valid line: an optional sign and ASCII digits, the whole line, within 32-bit range.
VALID_INTEGERS_SQL = """
SELECT line_id, path, line_no, CAST(line AS INTEGER) AS value FROM number_lines
WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
"""

LOAD_INTEGERS_SQL = f"SELECT line_id, value FROM ({VALID_INTEGERS_SQL})"

NUMBER_LINE_REJECTS_SQL = """
SELECT line_id, path, line_no, line,
       CASE WHEN line = '' THEN 'empty'
            WHEN NOT regexp_full_match(line, '[+-]?[0-9]+') THEN 'not_an_integer'
            ELSE 'out_of_range' END AS reason
FROM number_lines
WHERE NOT (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)
"""

TOTAL_SORT_NUMBERS_SQL = f"SELECT value FROM ({VALID_INTEGERS_SQL}) ORDER BY value"

SORT_NUMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value) AS BIGINT) AS pos, value FROM ({VALID_INTEGERS_SQL})
"""

RANGE_BUCKETS_SQL = f"""
SELECT line_id, value,
       CAST(CASE WHEN value >= 0 AND value < 65224 THEN value // 16306 ELSE -1 END AS BIGINT) AS bucket
FROM ({VALID_INTEGERS_SQL})
"""

BUCKET_HISTOGRAM_SQL = f"""
SELECT bucket, count(*) AS cnt, min(value) AS min_value, max(value) AS max_value
FROM ({RANGE_BUCKETS_SQL}) GROUP BY bucket
"""

VALUE_FREQUENCY_SQL = f"SELECT value, count(*) AS cnt FROM ({VALID_INTEGERS_SQL}) GROUP BY value"

DISTINCT_VALUE_POSITIONS_SQL = f"""
SELECT value, CAST(row_number() OVER (ORDER BY value) AS BIGINT) AS pos
FROM (SELECT DISTINCT value FROM ({VALID_INTEGERS_SQL}))
"""

EXACT_QUANTILES_SQL = f"""
WITH v AS (SELECT value, row_number() OVER (ORDER BY value) AS pos FROM ({VALID_INTEGERS_SQL})),
     n AS (SELECT count(*) AS n FROM v),
     p AS (SELECT unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DECIMAL(12, 6)[]) AS p)
SELECT CAST(p.p AS DOUBLE) AS p, v.value
FROM p, n, v WHERE v.pos = greatest(CAST(ceil(p.p * n.n) AS BIGINT), 1)
"""

LARGEST_VALUES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC) AS BIGINT) AS rank, value
FROM ({VALID_INTEGERS_SQL}) ORDER BY value DESC LIMIT 100
"""


def _numbers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, NUMBERS)


def _values(spark: SparkSession, root: str) -> DataFrame:
    return valid_integers(_numbers(spark, root))


def load_integers_table(spark: SparkSession, root: str, on_error: str = "fail",
                        out_dir: str | None = None) -> DataFrame:
    """Parse the number lines into ``[line_id, value]``, write the table and return it.

    ``on_error='fail'`` stops on the first malformed line instead of leaving it out.
    """
    parsed = load_integers(_numbers(spark, root), on_error=on_error)
    return save_table(parsed, "integers", out_dir)


def number_line_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of malformed number lines with a reason; written and returned."""
    return save_table(integer_rejects(_numbers(spark, root)), "integer_rejects", out_dir)


def total_sort_numbers(spark: SparkSession, root: str) -> DataFrame:
    """All valid integers in ascending order, repeats kept: ``[value]``.

    Values travel with their counts and are repeated only in the partition of
    their positions, so one held by a large share of the rows is spread over many tasks.
    """
    return numbered_in_order(_values(spark, root), "value").select("value")


def sort_numbers_job(spark: SparkSession, root: str, on_error: str = "fail",
                     out_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Number all valid integers 1..N ascending and write ``pos<TAB>value`` lines in order.

    With ``on_error='drop'`` malformed lines go to a quarantine table first;
    with ``'fail'`` the first one stops the job before anything is written.
    Returns the written folder read back as ``[pos, value]``.
    """
    lines = _numbers(spark, root)
    if on_error == "drop":
        save_table(integer_rejects(lines), "sort_rejects", quarantine_dir)
    values = load_integers(lines, on_error=on_error, keep=())
    numbered = numbered_in_order(values, "value")
    path = output_dir(spark, "sorted_numbers", out_dir)
    write_tsv(numbered, path, ["pos", "value"])
    return read_tsv(spark, path, "pos bigint, value int")


def range_buckets(spark: SparkSession, root: str, n: int = BUCKETS, max_value: int = BUCKET_MAX_VALUE,
                  out_dir: str | None = None) -> DataFrame:
    """Assign each valid line's value to an equal-width range; write one folder per bucket.

    Rows are written straight from the scan tasks into ``bucket=<b>``
    folders: no shuffle, so a crowded bucket is written by every task in parallel.
    """
    parsed = load_integers(_numbers(spark, root), on_error="drop")
    bucketed = range_bucket(parsed, "value", n, max_value)
    return save_table(bucketed.select("line_id", "value", "bucket"), "range_buckets", out_dir,
                      partition_by=("bucket",))


def bucket_histogram(spark: SparkSession, root: str, n: int = BUCKETS,
                     max_value: int = BUCKET_MAX_VALUE) -> DataFrame:
    """Per bucket: count, smallest and largest value: ``[bucket, cnt, min_value, max_value]``."""
    bucketed = range_bucket(_values(spark, root), "value", n, max_value)
    return bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("cnt"),
                                          F.min("value").alias("min_value"),
                                          F.max("value").alias("max_value"))


def value_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each valid integer occurs: ``[value, cnt]``."""
    return frequencies(_values(spark, root), "value")


def distinct_value_positions(spark: SparkSession, root: str) -> DataFrame:
    """The distinct valid integers numbered 1..D ascending: ``[value, pos]``."""
    return distinct_positions(_values(spark, root), "value").select("value", "pos")


def exact_quantiles(spark: SparkSession, root: str, probabilities=PERCENTILES) -> DataFrame:
    """Nearest-rank percentiles: the value at position ``ceil(p * N)`` of the ascending order.

    Each distinct value gets its position range from prefix sums of its
    count; the few wanted positions (a fixed list, broadcast) are matched to
    the range holding them.  No task ever holds more than its share of values.
    """
    values = _values(spark, root)
    freq = frequencies(values, "value")
    ranges = prefix_positions(freq, ["value"], weight="cnt", out="_start")
    total = ranges.agg(F.sum("cnt").alias("_n"))
    # Exact decimal percentages: 0.01 * 700 must be 7, not 7.000000000000001.
    probs = F.array(*[F.lit(str(p)).cast("decimal(12,6)") for p in probabilities])
    wanted = total.select(F.explode(probs).alias("_p"), "_n").select(
        F.col("_p").cast("double").alias("p"),
        F.greatest(F.ceil(F.col("_p") * F.col("_n")), F.lit(1)).cast("bigint").alias("_r"))
    hit = (F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_start") + F.col("cnt"))
    return ranges.join(F.broadcast(wanted), hit).select("p", "value")


def approx_number_quantiles(spark: SparkSession, root: str, probabilities=PERCENTILES) -> DataFrame:
    """Percentiles from a mergeable quantile sketch with rank error at most 0.01%: ``[p, value]``."""
    return approx_quantiles(_values(spark, root), "value", probabilities)


def largest_values(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` largest valid integers with their rank, repeats kept: ``[rank, value]``."""
    return top_k(_values(spark, root), [F.col("value").desc()], k).select("rank", "value")

