"""The operators of this package over whole tables, with their results as plain columns.

Every query takes the session and the folder that holds the tables.  Those
that use a tokenizer take the folder of its file, by default ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linebatch.llm import (byte_language, disclosure, permuted_shards, piece_lattice, secret_ledger, source_divergence, suffix_arrays,
                           text_density, token_counts, toxicity, vantage_trees)
from linebatch.session import new_output_dir
from linebatch.sources.tables import read_table


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, spread=False)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A part of the rows, from 0, that follows from the document id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page: ``page_id, url, text, n_chars``."""
    pages = text_density.extract_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and from which items.

    ``items_sha256`` addresses the sorted ids of the items found, joined by commas.
    """
    found = suffix_arrays.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches")["item_id"]))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    placed = permuted_shards.shuffled_shards(_table(spark, root, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    return vantage_trees.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def sampled_pieces(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """A sampled segmentation of every document into pieces of a 32k vocabulary, and whether it decodes to the text."""
    encoded = piece_lattice.encode_sampled(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", folder))
    return encoded.withColumn("n_pieces", F.size("pieces"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that learns from four fifths of those with a known one."""
    documents = _table(spark, root, "documents")
    model = byte_language.fit_language(documents, learn_from=_fold(5) != 0)
    return byte_language.predict_language(documents, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token counts of every document, and whether it is longer than a context of 1024 tokens."""
    counts = token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, by a model that learns from two thirds of the labels."""
    documents = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, root, "labels"), learn_from=_fold(3) != 1)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document, by kind and place.

    ``spans`` lists them as kind:start:end; ``base_sha256`` is its address.
    """
    documents = _table(spark, root, "documents").select("doc_id", "text")
    ledger = new_output_dir(spark, "secret-ledger")
    secret_ledger.scan(documents, ledger)
    found = secret_ledger.findings(documents, ledger)
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"), F.sha2(spans, 256).alias("base_sha256"),
                        spans.alias("spans"))


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabularies of the sources of each language lie apart, and the 200 terms that set each source apart most."""
    return source_divergence.source_divergence(_table(spark, root, "documents"))


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document by kind and place, and the words that would give it away.

    ``spans`` lists them as kind:start:end; ``base_sha256`` addresses those of
    the personal data alone.
    """
    documents = _table(spark, root, "documents").select("doc_id", "text")
    found = disclosure.with_spans(documents, disclosure.find_private(documents))
    kinds = F.array(*(F.lit(k) for k in disclosure.KINDS))
    base = F.filter("private", lambda s: s["kind"] < len(disclosure.RULES))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    counts = [F.size(F.filter("private", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{r.kind}") for i, r in enumerate(disclosure.RULES)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("private")).alias("spans"))
