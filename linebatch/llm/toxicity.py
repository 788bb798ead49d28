"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and the beginnings of its words, as 64-bit
hashes.  Beside a weight per term, the model learns a short vector per term;
the product of two vectors is the weight of the pair, so that two terms can
say together what neither says alone.  The model is fitted in numpy on a
bounded sample of labelled rows and then scores every whole text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebatch.llm.texts import ALPHANUMERIC, LOWER, batch_slices, hash_spans, row_slices, text_bytes, word_bounds

#: Beginnings of words that count as terms, in bytes: they join the forms of one stem.
STEMS = (4, 5, 6)
#: How much more clearly than either of its terms a pair must tell the labels apart, in chi-squared.
#: Among two million pairs without any effect, less than one reaches this.
PAIR_GAIN = 30


def terms(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs of a string column, sorted: hashes, or places in ``wanted`` if given."""
    data, offsets = text_bytes(column)
    data, offsets = LOWER[data[offsets[0]:offsets[-1]]], offsets - offsets[0]
    starts, ends, rows = word_bounds(data, offsets, ALPHANUMERIC)
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    found = []
    for size in (None, *STEMS):
        some = slice(None) if size is None else ends - starts >= size
        first, last = starts[some], ends[some]
        hashes = hash_spans(data, first, last if size is None else first + size) ^ np.uint64(size or 0)
        of = row[some]
        if wanted is not None:
            at = np.searchsorted(wanted, hashes)
            at[at == len(wanted)] = 0
            known = np.flatnonzero(wanted[at] == hashes) if len(wanted) else np.zeros(0, np.int64)
            hashes, of = at[known], of[known]
        found.append((of, hashes))
    of, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (np.diff(of) != 0) | (hashes[1:] != hashes[:-1])
    return of[new], hashes[new]


def _sums(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Sums of the rows of ``values`` by ``group``, which is sorted."""
    out = np.zeros((groups, *values.shape[1:]), np.float64)
    if len(group):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        out[group[first]] = np.add.reduceat(values, first, axis=0)
    return out


def _chi_squared(hit: np.ndarray, seen: np.ndarray, ones: float, n: int) -> np.ndarray:
    """How clearly presence in ``seen`` of ``n`` texts, ``hit`` of them among the ``ones`` with label 1, depends on the label."""
    expected = seen * (ones / n)
    return (hit - expected) ** 2 * n / np.maximum(expected * (1 - ones / n) * (n - seen), 1e-9)


@dataclass
class FactorizationMachine:
    """Logistic second-order factorization machine over the presence of terms."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, row: np.ndarray, term: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds per row, and the sums of the factors that they were made of."""
        v = self.factors[term]
        total = _sums(v, row, rows)
        pairs = (total ** 2 - _sums(v ** 2, row, rows)).sum(1) / 2
        return self.bias + _sums(self.weights[term], row, rows) + pairs, total

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        row, term = terms(column, self.terms)
        return 1 / (1 + np.exp(-np.clip(self.margins(row, term, len(column))[0], -30, 30)))

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, *, most_terms: int = 2000, rank: int = 4, steps: int = 300,
            rate: float = 0.05, decay: float = 1e-3) -> FactorizationMachine:
        """Fit to ``labels`` (0 or 1) over the terms that tell them apart best, alone or in pairs.

        Pairs are looked for among the ``most_terms`` most frequent terms.  Without both labels the score is their rate.
        """
        n, ones = len(labels), float(labels.sum())
        prior = float(np.log((ones + 0.5) / (n - ones + 0.5))) if ones else -30.0
        model = cls(np.zeros(0, np.uint64), prior, np.zeros(0), np.zeros((0, rank)))
        if not 0 < ones < n:
            return model
        # Terms are counted a slice of texts at a time; only the counts of distinct ones are kept.
        slices = list(row_slices(texts, 1 << 20))
        counted = []
        for first, end in slices:
            row, hashes = terms(texts.slice(first, end - first))
            some, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
            counted.append((some, times, np.bincount(place, labels[first + row], len(some))))
        found, place = np.unique(np.concatenate([c[0] for c in counted]), return_inverse=True)
        seen, hit = (np.bincount(place, np.concatenate([c[k] for c in counted]), len(found)) for k in (1, 2))
        alone = _chi_squared(hit, seen, ones, n)
        chosen = np.flatnonzero((seen >= 3) & (alone >= 15))
        chosen = chosen[np.argsort(-alone[chosen], kind="stable")[:most_terms]]
        frequent = np.sort(np.argsort(-seen, kind="stable")[:most_terms])
        present = np.zeros((n, len(frequent)), np.float32)
        for first, end in slices:
            row, term = terms(texts.slice(first, end - first), found[frequent])
            present[first + row, term] = 1
        together = _chi_squared(present[labels > 0].T @ present[labels > 0], present.T @ present, ones, n)
        together -= np.maximum.outer(alone[frequent], alone[frequent])
        np.fill_diagonal(together, 0)
        chosen = np.union1d(chosen, frequent[together.max(axis=1, initial=0) >= PAIR_GAIN])
        del present, together
        model.terms, model.weights = found[chosen], np.zeros(len(chosen))
        present = [(first, *terms(texts.slice(first, end - first), model.terms)) for first, end in slices]
        row, term = np.concatenate([first + row for first, row, _ in present]), np.concatenate([term for _, _, term in present])
        model.factors = np.random.default_rng(0).normal(0, 0.01, (len(chosen), rank))
        by_term = np.argsort(term, kind="stable")
        row_t, term_t = row[by_term], term[by_term]
        parameters = [np.array([model.bias]), model.weights, model.factors]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        for step in range(1, steps + 1):
            model.bias = float(parameters[0][0])
            margin, total = model.margins(row, term, n)
            slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
            pull = slope[row_t]
            gradients = [np.array([slope.sum()]), _sums(pull, term_t, len(chosen)) + decay * model.weights / n * 10,
                         _sums(pull[:, None] * (total[row_t] - model.factors[term_t]), term_t, len(chosen)) + decay * model.factors]
            for p, g, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        model.bias = float(parameters[0][0])
        return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, learn_from: Column | None = None, key: str = "doc_id",
                 text: str = "text", label: str = "toxic", sample_rows: int = 8000,
                 sample_chars: int = 30_000) -> FactorizationMachine:
    """Fit the model on at most ``sample_rows`` labelled rows, whose texts have at most ``sample_chars`` characters.

    One task holds the sample and fits the model; only the model reaches the
    driver.  ``learn_from`` is a condition on the labels' rows.  The sample is the same
    in every run.  Rows with a null key or label are left out.
    """
    rows = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    if learn_from is not None:
        rows = rows.where(learn_from)
    chosen = rows.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label")).orderBy(
        F.xxhash64("_key"), "_key", "_label").limit(sample_rows)
    sample = (documents.where(F.length(text) <= sample_chars).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
              .join(F.broadcast(chosen), "_key").orderBy("_key", "_text").limit(sample_rows).select("_text", "_label"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("_text", pa.string()), ("_label", pa.float64())]))
        model = FactorizationMachine.fit(rows.column("_text").combine_chunks(), rows.column("_label").to_numpy())
        yield pa.record_batch([pa.array([pickle.dumps(model)])], names=["model"])

    fitted = sample.coalesce(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted.model) if fitted else FactorizationMachine.fit(pa.array([], pa.string()), np.zeros(0))


def score_toxicity(documents: DataFrame, model: FactorizationMachine, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of each row's whole text; a null text scores like an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text"):
            yield pa.record_batch([batch.column("key"), pa.array(shared.value.score(batch.column("text")))], names=["key", "score"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)


@dataclass
class Threshold:
    """A score from which on texts are rejected, and the shares of toxic and of clean texts that reach it."""

    score: float
    caught: float
    lost: float


def choose_threshold(documents: DataFrame, labels: DataFrame, model: FactorizationMachine, *, kept_out: Column, clean_loss: float = 0.01,
                     key: str = "doc_id", text: str = "text", label: str = "toxic") -> Threshold:
    """The lowest threshold that at most ``clean_loss`` of the clean texts reach.

    ``kept_out`` is a condition on the labels' rows that were not used to fit
    ``model``.  Without clean rows among them the threshold is 0.7.
    """
    steps = 10_000
    chosen = labels.where(kept_out & F.col(label).isNotNull()).select(key, (F.col(label) > 0).cast("int").alias("_label"))
    scored = score_toxicity(documents.join(chosen.select(key).distinct(), key, "left_semi"), model, key=key, text=text).join(chosen, key)
    counts = np.zeros((2, steps + 1), np.int64)
    for r in scored.groupBy("_label", F.floor(F.col("score") * steps).alias("step")).count().collect():
        counts[r["_label"], r.step] = r["count"]
    reached = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    clean, toxic = reached[:, 0]
    within = np.flatnonzero(reached[0] <= clean_loss * clean)
    at = int(0.7 * steps) if not clean else int(within[0]) if len(within) else steps + 1
    caught, lost = (int(n[at]) if at <= steps else 0 for n in (reached[1], reached[0]))
    return Threshold(at / steps, caught / max(int(toxic), 1), lost / max(int(clean), 1))


def remove_toxic(documents: DataFrame, model: FactorizationMachine, *, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``documents`` without the rows whose text scores ``threshold`` or more; all columns stay as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, text):
            yield batch.filter(pa.array(shared.value.score(batch.column(text)) < threshold))

    return documents.mapInArrow(keep, documents.schema)
