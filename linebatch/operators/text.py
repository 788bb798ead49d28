"""Token operators over text columns.

Every count here is a grouped ``count``/``sum``, which Spark computes as a
partial aggregate inside each task before the shuffle, so a very frequent
token costs one row per task in the exchange, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebatch.functions.tokens import token_array


def explode_tokens(df: DataFrame, col: str = "line", out: str = "word",
                   keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per token occurrence: ``[keep..., word]``.  NULL and blank text give none."""
    return df.select(*keep, F.explode(token_array(col)).alias(out))


def explode_token_positions(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence with its 1-based place in the line: ``[keep..., pos, word]``."""
    return (df.select(*keep, F.posexplode(token_array(col)).alias("_pos", "word"))
              .select(*keep, (F.col("_pos") + F.lit(1)).cast("bigint").alias("pos"), "word"))


def explode_distinct_tokens(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct token of each row: a token repeated in a line counts once."""
    return df.select(*keep, F.explode(F.array_distinct(token_array(col))).alias("word"))


def word_count(df: DataFrame, col: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each token, optionally per group: ``[by..., word, cnt bigint]``."""
    return (explode_tokens(df, col, keep=by)
            .groupBy(*by, "word")
            .agg(F.count(F.lit(1)).alias("cnt")))


def bigrams(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per pair of adjacent tokens within a row: ``[keep..., first, second]``."""
    tokens = token_array(col)
    n = F.greatest(F.size(tokens) - F.lit(1), F.lit(0))
    pairs = F.arrays_zip(F.slice(tokens, F.lit(1), n).alias("first"),
                         F.slice(tokens, F.lit(2), n).alias("second"))
    return (df.select(*keep, F.explode(pairs).alias("_p"))
              .select(*keep, F.col("_p.first").alias("first"), F.col("_p.second").alias("second")))

