"""Strict parsing of integers and splits of a line at a space.

Integers: an optional ``+`` or ``-`` and one or more ASCII digits, the whole
string and nothing else, within the signed 32-bit range.  Spark's own cast
trims white space and accepts more forms, so the shape is checked with an
anchored regular expression first (``\\z`` rather than ``$``, which would also
match before a final line terminator) and the range with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid integer: optional sign, ASCII digits, nothing else.
INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column) -> Column:
    """The integer value of a strictly valid string, else NULL."""
    col = _col(c)
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def int_reject_reason(c: str | Column) -> Column:
    """Why a string is not a valid integer: 'not_an_integer', 'out_of_range', or NULL when valid."""
    col = _col(c)
    shaped = F.coalesce(col.rlike(INT_PATTERN), F.lit(False))
    return (F.when(~shaped, F.lit("not_an_integer"))
            .when(col.try_cast("int").isNull(), F.lit("out_of_range")))


def first_space_split(c: str | Column) -> tuple[Column, Column, Column]:
    """Split at the first U+0020: (has_space, before, after).  ``after`` keeps later spaces."""
    col = _col(c)
    parts = F.split(col, " ", 2)
    has_space = F.coalesce(F.size(parts) == 2, F.lit(False))
    return has_space, F.get(parts, 0), F.get(parts, 1)


def last_space_split(c: str | Column) -> tuple[Column, Column, Column]:
    """Split at the last U+0020: (has_space, before, after)."""
    col = _col(c)
    after = F.substring_index(col, " ", -1)
    has_space = F.coalesce(F.instr(col, " ") > 0, F.lit(False))
    before = F.substring(col, F.lit(1), F.length(col) - F.length(after) - 1)
    return has_space, before, after


def starts_with_ascii_digit(c: str | Column) -> Column:
    """True when the first character is one of 0-9."""
    return F.coalesce(_col(c).rlike(r"\A[0-9]"), F.lit(False))
