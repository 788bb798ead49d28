"""Sampled pieces: exact round trips, the same pieces in every run, and frequencies that follow the weights."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linebatch.llm import piece_lattice
from linebatch.llm.piece_lattice import Pieces, decode_pieces, encode_sampled, sample
from linebatch.llm.queries import tokenizer_file

TEXTS = [None, "", " ", "   lead and  double  ", "Plain words, and more.", "über 你好 \U0001f600\u0000\t\r\n", "▁ mark ▁",
         "x" * 5000, "word " * 20_000, "<s> </s> <0x41> <unk>"]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_decoding_gives_back_every_text(spark, model):
    documents = spark.createDataFrame([*enumerate(TEXTS), (4, TEXTS[4]), (None, "no key")], "doc_id bigint, text string")
    encoded = encode_sampled(documents, model)
    assert encoded.where("not lossless").count() == 0
    decoded = decode_pieces(encoded, model).collect()
    assert sorted((str(r.doc_id), r.text) for r in decoded) == sorted((str(key), text or "") for key, text in
                                                                      [*enumerate(TEXTS), (4, TEXTS[4]), (None, "no key")])
    pieces = lambda rows: sorted((str(r.doc_id), r.pieces) for r in rows)
    assert pieces(encoded.collect()) == pieces(encode_sampled(documents.repartition(3), model).collect())


def test_frequencies_follow_the_weights(spark, model):
    word, draws = "there", 20_000
    with open(model, "rb") as file:
        pieces = Pieces.of(file.read(), 1.0)
    by_text = {}
    for i in range(len(pieces.lengths)):
        text = pieces.data[pieces.starts[i]:pieces.starts[i] + pieces.lengths[i]].tobytes()
        if text and (text not in by_text or pieces.weights[i] > pieces.weights[by_text[text]]):
            by_text[text] = i

    def paths(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in by_text:
                for after, weight in paths(rest[n:]):
                    yield (rest[:n], *after), weight + pieces.weights[by_text[rest[:n]]]

    weights = {cut: math.exp(weight) for cut, weight in paths(word.encode())}
    encoded = encode_sampled(spark.range(draws).select(F.col("id").alias("doc_id"), F.lit(word).alias("text")), model)
    seen = Counter(tuple(pieces.data[pieces.starts[i]:pieces.starts[i] + pieces.lengths[i]].tobytes() for i in r.pieces)
                   for r in encoded.collect())
    assert seen.keys() <= weights.keys()
    for cut, weight in weights.items():
        chance = weight / sum(weights.values())
        assert abs(seen[cut] / draws - chance) < 5 * math.sqrt(chance * (1 - chance) / draws) + 1e-3


def test_pieces_cross_any_place_of_a_long_part(model, monkeypatch):
    monkeypatch.setattr(piece_lattice, "BLOCK", 100)
    with open(model, "rb") as file:
        pieces = Pieces.of(file.read(), 1.0)
    own = next(text for n, first in zip(pieces.lengths, pieces.starts, strict=True)
               if n == 3 and (text := pieces.data[first:first + 3].tobytes())[0] >= 0xE0).decode()
    ids, _ = sample(pieces, pa.array([" " + own * 1000]), np.zeros(1, np.uint64))
    assert pieces.weights[ids].min() > piece_lattice.BYTE_WEIGHT
    draws = 300
    ids, offsets = sample(pieces, pa.array(["there" * 80] * draws), np.arange(draws).astype(np.uint64) << np.uint64(32))
    ends = np.cumsum(pieces.lengths[ids]).reshape(-1) % 400
    cuts = np.bincount(ends, minlength=400)
    assert len(offsets) == draws + 1
    # Every fifth place is alike, so none is cut in much more of the texts than the others.
    for place in range(5):
        alike = cuts[20 + place:380:5]
        assert alike.max() < alike.mean() + 6 * math.sqrt(alike.mean()) + 1
