"""Parsers that turn raw line tables into typed tables, with a quarantine.

Each parser adds a ``reason`` column: NULL for a valid line, otherwise why the
line is rejected.  ``load_*`` keeps the valid rows.  With ``on_error='fail'``
a malformed line stops the job: the check is the filter predicate itself, so
Catalyst cannot prune it away even when no column of the line is read later
(a ``raise_error`` in an unread projection would be dropped).  With
``on_error='drop'`` malformed lines are left out, and ``*_rejects`` lists them
for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebatch.functions.parsing import (
    first_space_split,
    int_reject_reason,
    last_space_split,
    starts_with_ascii_digit,
    strict_int,
)
from linebatch.functions.tokens import token_array
from linebatch.operators.relational import drop_header_rows

ON_ERROR_MODES = ("fail", "drop")

# Quarantine columns carried from the raw line tables.
REJECT_COLUMNS = ("line_id", "path", "line_no", "line")

# Header markers of the child-parent files (first field equal to it).
EDGE_HEADER_CHILD = "child"
# Header markers of the factory and address files (line containing either).
DIRECTORY_HEADER_MARKERS = ("factoryname", "addressId")


def _keep_valid(df: DataFrame, reason: Column, skipped: Column, on_error: str,
                what: str, line: str = "line") -> DataFrame:
    """Keep rows whose reason is NULL and are not skipped; fail or drop the others."""
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    if on_error == "drop":
        return df.filter(reason.isNull() & ~skipped)
    message = F.concat(F.lit(f"malformed {what} line ("), reason, F.lit("): "),
                       F.coalesce(F.col(line), F.lit("<null>")))
    check = (F.when(skipped, F.lit(False))
             .when(reason.isNull(), F.lit(True))
             .otherwise(F.raise_error(message).cast("boolean")))
    return df.filter(check)


# ---------------------------------------------------------------- scores

def parse_scores(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``name``, ``score`` and ``reason`` for ``name<blanks>score`` lines.

    Empty lines get reason 'empty' and are skipped, never rejected.  Other
    reasons: 'too_few_tokens', 'not_an_integer', 'out_of_range'.  Tokens after
    the score are ignored.
    """
    tokens = token_array(line)
    second = F.get(tokens, 1)
    reason = (F.when(F.col(line) == F.lit(""), F.lit("empty"))
              .when(F.size(tokens) < 2, F.lit("too_few_tokens"))
              .otherwise(int_reject_reason(second)))
    return (df.withColumn("_tokens", tokens)
              .withColumn("name", F.get(F.col("_tokens"), 0))
              .withColumn("score", strict_int(F.get(F.col("_tokens"), 1)))
              .withColumn("reason", reason)
              .drop("_tokens"))


def load_scores(df: DataFrame, on_error: str = "fail", line: str = "line",
                keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed ``[keep..., name string, score int]`` rows, one per valid line."""
    parsed = parse_scores(df, line)
    reason = F.col("reason")
    skipped = F.coalesce(reason == F.lit("empty"), F.lit(False))
    real_reason = F.when(reason != F.lit("empty"), reason)
    valid = _keep_valid(parsed, real_reason, skipped, on_error, "score", line)
    cols = [c for c in keep if c in df.columns]
    return valid.select(*cols, "name", "score")


def score_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Malformed non-empty score lines with their reason."""
    parsed = parse_scores(df, line)
    return (parsed.filter(F.col("reason").isNotNull() & (F.col("reason") != F.lit("empty")))
                  .select(*[c for c in REJECT_COLUMNS if c in df.columns], "reason"))


# ---------------------------------------------------------------- integers

def parse_integers(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``value`` and ``reason`` for one-integer lines ('empty', 'not_an_integer', 'out_of_range')."""
    reason = (F.when(F.col(line) == F.lit(""), F.lit("empty"))
              .otherwise(int_reject_reason(line)))
    return df.withColumn("value", strict_int(line)).withColumn("reason", reason)


def load_integers(df: DataFrame, on_error: str = "fail", line: str = "line",
                  keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed ``[keep..., value int]`` rows, one per valid line."""
    parsed = parse_integers(df, line)
    valid = _keep_valid(parsed, F.col("reason"), F.lit(False), on_error, "integer", line)
    cols = [c for c in keep if c in df.columns]
    return valid.select(*cols, "value")


def valid_integers(df: DataFrame, line: str = "line") -> DataFrame:
    """Only the values of the valid lines, malformed lines ignored: ``[value int]``.

    This is the shape the number reports start from; the shape test and the
    cast are the whole filter, so nothing else is read.
    """
    return (df.select(strict_int(line).alias("value"))
              .filter(F.col("value").isNotNull()))


def integer_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Malformed integer lines, the empty line included, with their reason."""
    parsed = parse_integers(df, line)
    return (parsed.filter(F.col("reason").isNotNull())
                  .select(*[c for c in REJECT_COLUMNS if c in df.columns], "reason"))


# ---------------------------------------------------------------- edges

def parse_edges(df: DataFrame, line: str = "line",
                header_child: str = EDGE_HEADER_CHILD) -> DataFrame:
    """Add ``child``, ``parent`` and ``reason`` for ``child parent`` lines, without the header rows.

    The split is at the first U+0020 only; the parent keeps later spaces and
    may be empty.  A line without a space has reason 'no_space'.  A line with
    a space whose child equals ``header_child`` (case-sensitive) is a header,
    wherever it occurs.
    """
    has_space, before, after = first_space_split(line)
    parsed = (df.withColumn("child", F.when(has_space, before))
                .withColumn("parent", F.when(has_space, after))
                .withColumn("reason", F.when(~has_space, F.lit("no_space"))))
    return drop_header_rows(parsed, "child", equals=(header_child,))


def load_edges(df: DataFrame, on_error: str = "fail", line: str = "line",
               keep: tuple[str, ...] = ("line_id",),
               header_child: str = EDGE_HEADER_CHILD) -> DataFrame:
    """Typed ``[keep..., child, parent]`` edge rows; header rows dropped."""
    parsed = parse_edges(df, line, header_child)
    valid = _keep_valid(parsed, F.col("reason"), F.lit(False), on_error, "child-parent", line)
    cols = [c for c in keep if c in df.columns]
    return valid.select(*cols, "child", "parent")


def edge_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Child-parent lines that hold no space, the empty line included."""
    has_space, _, _ = first_space_split(line)
    return df.filter(~has_space).select(*[c for c in REJECT_COLUMNS if c in df.columns])


# ---------------------------------------------------------------- mixed directory

def parse_directory(df: DataFrame, line: str = "line",
                    markers: tuple[str, ...] = DIRECTORY_HEADER_MARKERS) -> DataFrame:
    """Add ``relation``, ``key``, ``name`` and ``reason`` for mixed lines, without those that contain a header marker.

    The split is at the last space: A before it, B after it.  A line starting
    with an ASCII digit is an address, relation 'right', key A and name B; any
    other is a factory, relation 'left', name A and key B.  Keys stay text.
    """
    has_space, a, b = last_space_split(line)
    is_right = starts_with_ascii_digit(line)
    return (drop_header_rows(df, line, contains=markers)
              .withColumn("reason", F.when(~has_space, F.lit("no_space")))
              .withColumn("relation", F.when(has_space, F.when(is_right, F.lit("right"))
                                                          .otherwise(F.lit("left"))))
              .withColumn("key", F.when(has_space, F.when(is_right, a).otherwise(b)))
              .withColumn("name", F.when(has_space, F.when(is_right, b).otherwise(a))))


def load_directory(df: DataFrame, on_error: str = "fail", line: str = "line",
                   keep: tuple[str, ...] = ("line_id",),
                   markers: tuple[str, ...] = DIRECTORY_HEADER_MARKERS) -> DataFrame:
    """Typed ``[keep..., relation, key, name]`` rows; header lines dropped first."""
    parsed = parse_directory(df, line, markers)
    valid = _keep_valid(parsed, F.col("reason"), F.lit(False), on_error, "directory", line)
    cols = [c for c in keep if c in df.columns]
    return valid.select(*cols, "relation", "key", "name")


def directory_rejects(df: DataFrame, line: str = "line",
                      markers: tuple[str, ...] = DIRECTORY_HEADER_MARKERS) -> DataFrame:
    """Non-header directory lines that hold no space, the empty line included."""
    has_space, _, _ = last_space_split(line)
    return (drop_header_rows(df, line, contains=markers).filter(~has_space)
              .select(*[c for c in REJECT_COLUMNS if c in df.columns]))
