"""Token counts of whole texts under a public tokenizer.

Only lengths leave the Arrow function, never tokens.  Texts are cut where a
word ends and white space begins; the tokenizer's own split pattern always
cuts there, so the counts of the pieces add up to the count of the text.  Each
distinct piece is encoded once and remembered by a 64-bit hash, in batches of
bounded size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linebatch.llm.texts import batch_slices, hash_spans, text_bytes

KEPT_PIECES = 3_000_000
_BLANK = np.isin(np.arange(256), [9, 10, 13, 32])
_PRINTABLE = (np.arange(256) > 32) & (np.arange(256) < 127)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin: at each text's start and where a blank follows what is surely no white space."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    third, second, last = padded[:-3], padded[1:-2], padded[2:-1]
    # Non-ASCII white space has the two-byte lead C2 or a three-byte lead from E1 to E3.
    solid = _PRINTABLE[last] | (last >= 128) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))
    cut = _BLANK[data] & solid
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


class PieceCounter:
    """Token counts of texts by pieces; remembers a bounded number of pieces."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _encoded(self, pieces: Iterator[str]) -> np.ndarray:
        return np.array([len(e) for e in self.tokenizer.encode_batch_fast(list(pieces), add_special_tokens=False)], np.int32)

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        data, offsets = text_bytes(column)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data)).astype(np.int64)[:len(starts)]
        distinct, first, piece = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KEPT_PIECES:
            self.hashes, self.counts = self.hashes[:0], self.counts[:0]
        place = np.searchsorted(self.hashes, distinct)
        known = np.append(self.hashes, np.uint64(0))[place] == distinct
        known &= place < len(self.hashes)
        new = first[~known]
        raw = data.tobytes()
        counts = [self._encoded(raw[starts[i]:ends[i]].decode() for i in new[at:at + 10_000]) for at in range(0, len(new), 10_000)]
        self.counts = np.insert(self.counts, place[~known], np.concatenate([np.zeros(0, np.int32), *counts]))
        self.hashes = np.insert(self.hashes, place[~known], distinct[~known])
        sizes = self.counts[np.searchsorted(self.hashes, distinct)][piece]
        before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return np.diff(before[np.searchsorted(starts, offsets)])


def count_tokens(documents: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text; a null text has none of either.

    Special tokens written out in a text count as the tokenizer reads them by
    default; none are added.  Works for tokenizers that split text at the start
    of white space, as byte-level BPE does.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    kind = documents.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(tokenizer.value)
        for batch in batch_slices(batches, "text"):
            yield pa.record_batch([batch.column("key"), batch.column("n_bytes"), pa.array(counter.count(batch.column("text")))],
                                  names=["key", "n_bytes", "n_tokens"])

    whole = F.coalesce(text, F.lit(""))
    rows = documents.select(F.col(key).alias("key"), F.octet_length(whole).cast("bigint").alias("n_bytes"), whole.alias("text"))
    return rows.mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("key", key)
