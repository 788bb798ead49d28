"""Every operator over an empty table and over one with nulls, repeated rows and columns named like its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linebatch.llm import (byte_language, secret_ledger, suffix_arrays,
                           toxicity, vantage_trees)

EXTRA = ("id", "key", "size", "group", "n", "matches", "secrets", "blob", "rank", "shard", "score", "seed", "_key", "_text", "_blob",
         "_address", "start", "end", "n_words", "a", "b")


def odd(spark, empty):
    rows = [] if empty else [(1, "some words of text here", "en"), (1, "some words of text here", "en"), (2, None, None), (None, "text", "en"),
                             (None, None, None), (3, "", "de"), (4, "ein paar andere Wörter", "de")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return table.select("*", *(F.lit("mine").alias(name) for name in EXTRA))


def languages(docs, spark, folder):
    return byte_language.predict_language(docs, byte_language.fit_language(docs))


def toxic(docs, spark, folder):
    labels = docs.withColumn("toxic", (F.col("doc_id") == 1).cast("int"))
    model = toxicity.fit_toxicity(docs, labels)
    assert toxicity.remove_toxic(docs, model).columns == docs.columns
    return toxicity.score_toxicity(docs, model)


def leaks(docs, spark, folder):
    items = docs.select(F.lit("none").alias("item_id"), F.lit(None).cast("string").alias("text"))
    assert suffix_arrays.remove_leaked(docs, items).count() == docs.count()
    return suffix_arrays.find_leaks(docs, items)


def secrets(docs, spark, folder):
    secret_ledger.scan(docs, folder)
    assert sorted(map(str, secret_ledger.mask_secrets(docs, folder).collect())) == sorted(map(str, docs.collect()))
    return secret_ledger.findings(docs, folder)


def test_nearest_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vantage_trees.nearest(table, F.col("vec_id") == 0).count() == 0
