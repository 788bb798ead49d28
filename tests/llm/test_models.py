"""The two learnt models: accuracy on documents that they did not see, gradients, and texts without anything to read."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from linebatch.llm import queries
from linebatch.llm.byte_language import CONTEXT, WINDOW, GatedUnit, LanguageModel, Windows
from linebatch.llm.toxicity import FactorizationMachine, choose_threshold, terms
from tests.conftest import data_dir


def test_languages_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    found = queries.document_languages(spark, sf001).collect()
    assert len(found) == len(truth) and all(0 <= r.score <= 1 for r in found)
    held = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert np.mean(held) > 0.95


def test_gradients_of_the_gated_unit():
    random = np.random.default_rng(1)
    unit = GatedUnit(3, random)
    unit.inputs, unit.gates, unit.candidate = (p.astype(np.float64) for p in unit.parameters())
    codes, pull = random.integers(0, 4, (5, 6)), random.normal(size=(6, 5, 3))
    kept: list = []
    unit.forward(codes, kept)
    gradients = unit.backward(codes, kept, pull)
    for parameter, gradient in zip(unit.parameters(), gradients, strict=True):
        for place in [(1, 0), (2, 2), (0, 1)]:
            before, step, loss = parameter[place], 1e-2, []
            for moved in (before + step, before - step):
                parameter[place] = moved
                loss.append(float((unit.forward(codes) * pull).sum()))
            parameter[place] = before
            assert abs((loss[0] - loss[1]) / (2 * step) - gradient[place]) < 5e-3


def test_languages_of_odd_texts():
    model = LanguageModel.fit(pa.array(["abc abd aab", "xyz xyy zzy"]), ["a", "x"], steps=100)
    names, score = model.predict(pa.array([None, "", "12 34 !", "abc", "x" * 10_000, "\U0001f600"]))
    assert names.to_pylist() == ["und", "und", "und", "a", "x", "und"]
    assert (score[[0, 1, 2, 5]] == 0).all()


def test_windows_cover_texts_and_cut_no_character():
    texts = ["日本語é" * 200, None, "", "a", "x" * WINDOW, "é" * WINDOW]
    windows = Windows.over(pa.array(texts), WINDOW, CONTEXT)
    for row, text in enumerate(texts):
        mine = range(windows.rows[row], windows.rows[row + 1])
        parts = [windows.data[windows.begin[i]:windows.end[i]].tobytes().decode() for i in mine]
        assert "".join(parts) == (text or "")
        for i in mine:
            windows.data[windows.low[i]:windows.high[i]].tobytes().decode()


def test_windows_give_the_labels_of_a_plain_loop():
    model = LanguageModel.fit(pa.array(["abc abd aab " * 20, "xyz xyy zzy " * 20]), ["a", "x"], steps=60)
    texts = ["abc 12 xyz", "a", "abd aab, xyy " * 150]
    found = model.probabilities(pa.array(texts))
    for text, got in zip(texts, found, strict=True):
        whole = model.labels(np.frombuffer(text.encode(), np.uint8)[None])[0]
        assert whole.shape[0] == len(text) and np.allclose(whole.mean((0, 1)), got, atol=1e-5 if len(text) < WINDOW else 0.01)


def test_toxicity_of_held_out_documents(spark):
    tables = f"{data_dir()}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null").collect()}
    found = [r for r in queries.toxic_documents(spark, tables).collect() if r.held_out and r.doc_id in labels]
    truth, score = np.array([labels[r.doc_id] for r in found]), np.array([r.score for r in found])
    assert ((score >= 0) & (score <= 1)).all()
    ones, zeros = score[truth == 1], score[truth == 0]
    assert (ones[:, None] > zeros).mean() > 0.9
    assert (zeros >= 0.7).mean() < 0.02 and (ones >= 0.7).mean() > 0.8


def test_pairs_say_what_single_terms_do_not():
    # Made-up words: either of two words alone is harmless, both together are not.
    texts, labels = [], []
    for i in range(400):
        a, b = i % 2, i // 2 % 2
        texts.append(f"{'insultword' if a else 'plain'} {'groupword' if b else 'other'} filler{i % 7}")
        labels.append(float(a and b))
    model = FactorizationMachine.fit(pa.array(texts), np.array(labels))
    score = model.score(pa.array(["insultword groupword", "insultword other", "plain groupword", "", None]))
    assert score[0] > 0.9 and (score[1:] < 0.3).all()


def test_terms_that_matter_only_in_pairs():
    # Made-up words: each of the two is as common in toxic texts as in clean ones.
    rows = [(a, b, i) for i in range(100) for a in (0, 1) for b in (0, 1)]
    texts = [f"{'insultword' if a else 'plain'} {'groupword' if b else 'other'} filler{i % 7}" for a, b, i in rows]
    model = FactorizationMachine.fit(pa.array(texts), np.array([float(a == b) for a, b, _ in rows]))
    score = model.score(pa.array(["insultword groupword", "plain other", "insultword other", "plain groupword"]))
    assert (score[:2] > 0.9).all() and (score[2:] < 0.1).all()


def test_without_two_labels_the_score_is_their_rate():
    for labels in ([], [0.0, 0.0]):
        model = FactorizationMachine.fit(pa.array(["a"] * len(labels), pa.string()), np.array(labels))
        assert (model.score(pa.array(["a", None])) < 0.01).all()


def test_threshold_follows_the_share_of_clean_texts_lost(spark):
    # Made-up texts; "odd" scores 0.27 and all others 0.007.
    model = FactorizationMachine(terms(pa.array(["odd"]))[1], -5.0, np.array([4.0]), np.zeros((1, 4)))
    rows = [(i, "odd" if i < 10 or i == 50 else "fine", int(i < 12)) for i in range(212)] + [(900, "odd", 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    found = choose_threshold(documents.drop("toxic"), documents.drop("text"), model, kept_out=F.col("doc_id") < 900, clean_loss=0.01)
    assert 1 / (1 + np.exp(5)) < found.score < 0.26
    assert (found.caught, found.lost) == (10 / 12, 1 / 200)
    strict = choose_threshold(documents.drop("toxic"), documents.drop("text"), model, kept_out=F.col("doc_id") < 900, clean_loss=0.001)
    assert strict.score > 0.26 and (strict.caught, strict.lost) == (0, 0)
