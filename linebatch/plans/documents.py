"""Queries over the shared ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linebatch.operators.text import word_count
from linebatch.sources.tables import read_table

# DuckDB statement of the documents word count (tables as views under their names).
WORD_COUNT_DOCUMENTS_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM documents)
GROUP BY word
"""

WORD_COUNT_BY_LANGUAGE_SQL = """
SELECT lang, word, count(*) AS cnt
FROM (SELECT lang, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM documents)
GROUP BY lang, word
"""


def word_count_documents(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token over the document texts: ``[word, cnt]``.

    Line breaks inside a text only separate tokens.  Only the ``text`` column
    is read from the Parquet files.
    """
    return word_count(read_table(spark, root, "documents").select("text"), "text")


def word_count_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences per document language: ``[lang, word, cnt]``, to compare vocabularies."""
    docs = read_table(spark, root, "documents").select("lang", "text")
    return word_count(docs, "text", by=("lang",)).select("lang", "word", "cnt")
