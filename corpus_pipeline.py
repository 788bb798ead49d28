"""From raw documents to training pieces: each stage works on what the one before it kept.

Toxic documents, near copies and documents with benchmark passages go,
secrets are masked, and the rest is cut into vocabulary pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebatch.llm import fragment_join, piece_lattice, secret_ledger, suffix_arrays, toxicity
from linebatch.llm.queries import tokenizer_file
from linebatch.session import new_output_dir
from linebatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from the labels does not call toxic.

    A fifth of the labels is kept out of the fit; the threshold is the lowest
    that rejects at most one in a hundred clean documents among them.
    """
    labels = read_table(spark, sf_dir, "labels", spread=False)
    kept_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels, learn_from=~kept_out)
    threshold = toxicity.choose_threshold(docs, labels, model, kept_out=kept_out, clean_loss=0.01)
    return toxicity.remove_toxic(docs, model, threshold=threshold.score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four in five of its five-word sequences."""
    return fragment_join.keep_one_per_group(docs, words=5, percent=80)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return suffix_arrays.remove_leaked(docs, read_table(spark, sf_dir, "benchmark", spread=False))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    ledger = new_output_dir(spark, "secret-ledger")
    secret_ledger.scan(docs, ledger)
    return secret_ledger.mask_secrets(docs, ledger)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return piece_lattice.encode_sampled(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_leaked),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet and read again by the next stage."""
    docs = read_table(spark, sf_dir, "documents", spread=False)
    for name, stage in STAGES:
        folder = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
