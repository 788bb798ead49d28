"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads whole texts from both ends and labels every byte with a
language; a document's probabilities are the mean over all its bytes.  Texts
are read in windows that overlap, so that each byte is labelled with context
on both sides and long texts take no more memory than short ones.  Training is
backpropagation through time in numpy on a bounded sample of passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebatch.llm.texts import LOWER, batch_slices, text_bytes

#: Bytes that a window labels, and those it reads before and after them.
WINDOW, CONTEXT = 448, 32
#: Bytes of a passage to learn from.
PASSAGE = 16
#: Windows that are read side by side.
READ_AT_ONCE = 2048
#: Fills up short windows; no text holds this byte, and it leaves the state as it is.
PAD = 255
UNKNOWN = "und"


@dataclass
class Windows:
    """Windows over lower-cased texts: each labels the bytes [begin, end) and reads [low, high)."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: For each text, the number of windows before it.
    rows: np.ndarray

    @classmethod
    def over(cls, column: pa.Array, size: int, context: int) -> Windows:
        """Windows of about ``size`` bytes that cover every text and cut no character."""
        data, offsets = text_bytes(column)
        data, offsets = LOWER[data[offsets[0]:offsets[-1]]], offsets - offsets[0]
        many = -(-np.diff(offsets) // size)
        rows = np.concatenate([[0], np.cumsum(many)])
        first, last = np.repeat(offsets[:-1], many), np.repeat(offsets[1:], many)
        inner = np.append(data & 0xC0 == 0x80, False)

        def aligned(at: np.ndarray) -> np.ndarray:
            at = np.clip(at, first, last)
            for _ in range(3):
                at = at + (inner[at] & (at < last))
            return at

        begin = first + (np.arange(rows[-1]) - np.repeat(rows[:-1], many)) * size
        begin, end = aligned(begin), aligned(begin + size)
        return cls(data, begin, end, aligned(begin - context), aligned(end + context), rows)

    def codes(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the windows ``some`` read, filled up to one length, and which of them they label."""
        at = self.low[some][:, None] + np.arange((self.high - self.low)[some].max())
        read = self.data[np.minimum(at, len(self.data) - 1)]
        return np.where(at < self.high[some][:, None], read, PAD), (at >= self.begin[some][:, None]) & (at < self.end[some][:, None])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedUnit:
    """One direction of the network.  ``inputs`` has a row for each byte; gates stand in the order update, reset, candidate."""

    def __init__(self, size: int, random: np.random.Generator):
        self.size = size
        self.inputs = random.normal(0, 0.3, (256, 3 * size)).astype(np.float32)
        self.inputs[PAD, :size] = -1e4
        self.gates = random.normal(0, size ** -0.5, (size, 2 * size)).astype(np.float32)
        self.candidate = random.normal(0, size ** -0.5, (size, size)).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.gates, self.candidate]

    def forward(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte: (bytes, windows, size) for codes of (windows, bytes)."""
        n, size = self.size, codes.shape
        out = np.empty((size[1], size[0], n), np.float32)
        state = np.zeros((size[0], n), np.float32)
        for t in range(size[1]):
            x = self.inputs[codes[:, t]]
            gates = _sigmoid(x[:, :2 * n] + state @ self.gates)
            update, reset = gates[:, :n], gates[:, n:]
            fresh = np.tanh(x[:, 2 * n:] + (reset * state) @ self.candidate)
            if keep is not None:
                keep.append((state, update, reset, fresh))
            state = out[t] = state + update * (fresh - state)
        return out

    def backward(self, codes: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of the parameters from those of the states."""
        back = np.zeros_like(slopes[0])
        steps = []
        for t in range(codes.shape[1] - 1, -1, -1):
            state, update, reset, fresh = kept[t]
            back = back + slopes[t]
            d_fresh = back * update * (1 - fresh ** 2)
            d_reset_state = d_fresh @ self.candidate.T
            d_gates = np.concatenate([back * (fresh - state) * update * (1 - update), d_reset_state * state * reset * (1 - reset)], 1)
            steps.append(np.concatenate([d_gates, d_fresh], 1))
            back = back * (1 - update) + d_reset_state * reset + d_gates @ self.gates.T
        change = np.concatenate(steps[::-1])
        states, resets = (np.concatenate([k[i] for k in kept]) for i in (0, 2))
        seen = codes.T.ravel()
        order = np.argsort(seen, kind="stable")
        first = np.flatnonzero(np.diff(seen[order].astype(np.int64), prepend=-1))
        inputs = np.zeros_like(self.inputs)
        inputs[seen[order][first]] = np.add.reduceat(change[order], first)
        return [inputs, states.T @ change[:, :2 * self.size], (resets * states).T @ change[:, 2 * self.size:]]


@dataclass
class LanguageModel:
    """Both directions of the network and the layer that labels each byte."""

    languages: list[str]
    ahead: GatedUnit
    behind: GatedUnit
    output: np.ndarray
    bias: np.ndarray

    def labels(self, codes: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every byte, and the states they come from, for windows of one length."""
        states = np.concatenate([self.ahead.forward(codes, kept and kept[0]),
                                 self.behind.forward(codes[:, ::-1], kept and kept[1])[::-1]], 2)
        odds = np.exp(np.clip(states @ self.output + self.bias, -30, 30))
        return odds / odds.sum(2, keepdims=True), states

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Mean probabilities over all bytes of each text; zeros where it has none."""
        windows = Windows.over(column, WINDOW, CONTEXT)
        # The last column counts the bytes of each window.
        sums = np.zeros((len(windows.begin) + 1, len(self.languages) + 1))
        by_length = np.argsort(windows.high - windows.low, kind="stable")
        for at in range(0, len(by_length), READ_AT_ONCE):
            some = by_length[at:at + READ_AT_ONCE]
            codes, own = windows.codes(some)
            sums[some + 1, :-1] = np.einsum("twl,wt->wl", self.labels(codes)[0], own.astype(np.float32))
            sums[some + 1, -1] = own.sum(1)
        np.cumsum(sums, axis=0, out=sums)
        total = sums[windows.rows[1:]] - sums[windows.rows[:-1]]
        return np.clip(total[:, :-1] / np.maximum(total[:, -1:], 1), 0, 1)

    def predict(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 for texts without a letter."""
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return pa.array([UNKNOWN] * len(column)), np.zeros(len(column))
        found = self.probabilities(column)
        names = np.array(self.languages, object)[found.argmax(1)]
        return pa.array(np.where(lettered, names, UNKNOWN), pa.string()), np.where(lettered, found.max(1), 0.0)

    @classmethod
    def fit(cls, texts: pa.Array, languages: list[str], *, size: int = 8, most_passages: int = 60_000, batch: int = 256,
            steps: int = 400, rate: float = 0.02) -> LanguageModel:
        """Train on at most ``most_passages`` passages, each byte labelled with the language of its text."""
        random = np.random.default_rng(0)
        names = sorted(set(languages))
        model = cls(names, GatedUnit(size, random), GatedUnit(size, random),
                    random.normal(0, 0.3, (2 * size, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
        passages = Windows.over(texts, PASSAGE, 0)
        truth = np.repeat(np.array([names.index(x) for x in languages], np.int64), np.diff(passages.rows))
        filled = np.flatnonzero(passages.end > passages.begin)
        if not len(filled):
            return cls([], model.ahead, model.behind, model.output, model.bias)
        chosen = random.permutation(filled)[:most_passages]
        parameters = [*model.ahead.parameters(), *model.behind.parameters(), model.output, model.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        for step in range(1, steps + 1):
            some = chosen[random.integers(len(chosen), size=min(batch, len(chosen)))]
            codes, own = passages.codes(some)
            kept: tuple[list, list] = ([], [])
            slope, states = model.labels(codes, kept)
            slope[:, np.arange(len(some)), truth[some]] -= 1
            slope *= own.T[:, :, None] / np.float32(own.sum())
            back = slope @ model.output.T
            gradients = [*model.ahead.backward(codes, kept[0], back[:, :, :size]),
                         *model.behind.backward(codes[:, ::-1], kept[1], back[::-1, :, size:]),
                         np.tensordot(states, slope, ((0, 1), (0, 1))), slope.sum((0, 1))]
            for p, g, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (1 - 0.9 * step / steps) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return model


def fit_language(documents: DataFrame, *, learn_from: Column | None = None, key: str = "doc_id", text: str = "text",
                 lang: str = "lang", sample_rows: int = 2000, sample_chars: int = 20_000) -> LanguageModel:
    """Train on at most ``sample_rows`` rows with a language, whose texts have at most ``sample_chars`` characters.

    ``learn_from`` is a condition on the rows.  The sample is the same in every run.
    Rows with a null key are left out.
    """
    rows = documents.where(F.col(lang).isNotNull() & (F.length(text) <= sample_chars))
    if learn_from is not None:
        rows = rows.where(learn_from)
    rows = rows.select(F.col(key).alias("_id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    # The rows are chosen by key, so that no task gathers more texts than the sample has.
    chosen = rows.select(F.col("_id").alias("_key")).where("_key is not null").orderBy(F.xxhash64("_key"), "_key").limit(sample_rows)
    sample = (rows.join(F.broadcast(chosen.distinct()), F.col("_id") == F.col("_key")).select("_key", "text", "lang")
              .orderBy("_key", "text", "lang").limit(sample_rows).toArrow())
    return LanguageModel.fit(sample.column("text").combine_chunks(), sample.column("lang").to_pylist())


def predict_language(documents: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of each row's whole text; ``und`` where it is null or has no letter."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema[key].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "text"):
            names, score = shared.value.predict(batch.column("text"))
            yield pa.record_batch([batch.column("key"), names, pa.array(score)], names=["key", "lang_pred", "score"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
