"""Whitespace tokenizing.

A token is a maximal run of characters other than the five delimiters space,
tab, line feed, carriage return and form feed.  Everything else, vertical tab
and no-break space included, belongs to a token; case and punctuation are
kept.  ``split(c, '\\s+')`` is not used: it also splits on vertical tab and
yields an empty first token for a line that starts with a delimiter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token delimiters: space, tab, line feed, carriage return, form feed.
DELIMITERS = " \t\n\r\f"

# Java regular expression for one token (the escapes are read by the regex engine).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(c: str | Column) -> Column:
    """Tokens of a string column, in order, as ``array<string>``.

    NULL gives NULL (so ``explode`` yields no row); an empty or blank string
    gives an empty array.  Extracting the matches of one token pattern gives
    the clean array in one pass, with no empty ends to filter away.
    """
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def is_blank(c: str | Column) -> Column:
    """True for a non-empty string made only of delimiters."""
    col = _col(c)
    return (col != F.lit("")) & col.rlike(r"\A[ \t\n\r\f]+\z")
