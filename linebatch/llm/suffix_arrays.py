"""Benchmark decontamination with suffix arrays over shards of the training texts.

Every task builds a suffix array over the words of a bounded slice of training
texts (a shard) and binary-searches every suffix of every test item in it.
That gives the longest verbatim matches and where they lie.  A match counts
from ``window`` words on, or from the whole item where the item is shorter.

Only suffixes that begin with enough words of the test vocabulary enter the
array; no other suffix can match.  Words are compared by 64-bit hashes.  The
test items are a query set: they travel to the tasks in blocks of bounded
size, one pass over the texts per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebatch.llm.texts import ALPHANUMERIC, batch_slices, hashed_words

BLOCK_BYTES = 32 << 20
#: Pairs of places in texts and items that are compared at once.
PAIRS_AT_ONCE = 1 << 20


@dataclass
class TestItems:
    """The words of a block of test items, numbered by their rank in the block's vocabulary from 1."""

    ids: list
    vocabulary: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    window: int

    @classmethod
    def of(cls, ids: list, texts: list, window: int) -> TestItems:
        hashes, offsets = hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        vocabulary, words = np.unique(hashes, return_inverse=True)
        return cls(ids, vocabulary, words + 1, offsets, window)


class Shard:
    """A suffix array over the words of some texts, for searches with ``items``."""

    def __init__(self, hashes: np.ndarray, rows: np.ndarray, items: TestItems):
        known = np.searchsorted(items.vocabulary, hashes)
        known[known == len(items.vocabulary)] = 0
        ranks = np.where(items.vocabulary[known] == hashes, known + 1, 0)
        self.bits = max(1, int(len(items.vocabulary)).bit_length())
        self.each = 62 // self.bits
        lengths = np.diff(items.offsets)
        self.longest = int(lengths.max())
        # A 0 follows each text, so that no match runs from one text into the next.
        at = np.arange(len(hashes)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        self.ranks = np.zeros(len(hashes) + len(rows) + self.longest + self.each, np.int64)
        self.ranks[at] = ranks
        self.text_starts = rows + np.arange(len(rows))
        stops = np.flatnonzero(self.ranks == 0)
        starts = np.flatnonzero(self.ranks)
        runs = stops[np.searchsorted(stops, starts)] - starts
        shortest = min(items.window, int(lengths[lengths > 0].min()))
        self.suffixes = self._sorted(starts[runs >= shortest])

    def packed(self, ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The next ``each`` words from ``at`` as one integer that sorts like them."""
        out = np.zeros(len(at), np.int64)
        for k in range(self.each):
            out = out << self.bits | ranks[at + k]
        return out

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        order = starts[np.argsort(self.packed(self.ranks, starts), kind="stable")]
        same = np.zeros(len(order), bool)
        same[1:] = np.diff(self.packed(self.ranks, order)) == 0
        for depth in range(self.each, self.longest, self.each):
            tied = np.flatnonzero(same | np.append(same[1:], False))
            if not len(tied):
                break
            group = np.cumsum(~same[tied])
            keys = self.packed(self.ranks, order[tied] + depth)
            by = np.lexsort((keys, group))
            order[tied], keys = order[tied][by], keys[by]
            same[tied[1:]] &= np.diff(keys) == 0
        return order

    def _bound(self, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray, shift: int) -> np.ndarray:
        """The first place in [low, high) whose words from ``depth`` on are at least ``wanted``."""
        low, high = low.copy(), high.copy()
        while len(todo := np.flatnonzero(low < high)):
            middle = (low[todo] + high[todo]) // 2
            less = self.packed(self.ranks, self.suffixes[middle] + depth) >> shift < wanted[todo]
            low[todo[less]] = middle[less] + 1
            high[todo[~less]] = middle[~less]
        return low

    def search(self, ranks: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For the ``length`` words from each of ``at``: the range of suffixes that begin with them."""
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.suffixes))
        for depth in range(0, length, self.each):
            shift = self.bits * max(0, depth + self.each - length)
            wanted = self.packed(ranks, at + depth) >> shift
            low, high = self._bound(low, high, depth, wanted, shift), self._bound(low, high, depth, wanted + 1, shift)
        return low, high


def verbatim_matches(hashes: np.ndarray, rows: np.ndarray, items: TestItems) -> tuple[np.ndarray, np.ndarray]:
    """Where texts repeat test items word for word.

    First the spans of words inside any match: text, first word, word after
    the last.  Then the longest match of each text and item that share one:
    text, first word in the text, item, first word in the item, number of words.
    """
    lengths = np.diff(items.offsets)
    spans, longest = np.zeros((0, 3), np.int64), np.zeros((0, 5), np.int64)
    if not len(hashes) or not lengths.any():
        return spans, longest
    shard = Shard(hashes, rows, items)
    # A 0 follows each item too.
    item_of = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(items.words)) + item_of
    ranks = np.full(len(items.words) + len(lengths) + shard.longest + shard.each, 0, np.int64)
    ranks[places] = items.words
    left = items.offsets[1:][item_of] - np.arange(len(items.words))
    least = np.minimum(items.window, lengths)[item_of]
    edges = np.zeros(len(shard.ranks) + 1, np.int64)
    text_packs, item_packs = (shard.packed(r, np.arange(len(r) - shard.each)) for r in (shard.ranks, ranks))
    for length in np.unique(least):
        tried = np.flatnonzero((least == length) & (left >= length))
        low, high = shard.search(ranks, places[tried], int(length))
        tried, low, high = (x[high > low] for x in (tried, low, high))
        if not len(tried):
            continue
        # Suffixes that begin with the same window form one range, and ranges of one length do not overlap.
        first, which = np.unique(low, return_inverse=True)
        many = np.zeros(len(first), np.int64)
        many[which] = high - low
        group = np.repeat(np.arange(len(first)), many)
        start = shard.suffixes[_ranges(first, many)]
        edges[start] += 1
        edges[start + length] -= 1
        # A match that could begin a word earlier is left to the window before: within a range, suffixes are sorted by the word
        # before them, so those after the item's own word are passed over at once.
        before = np.where(start > 0, shard.ranks[start - 1], 0)
        key = group << shard.bits | before
        order = np.argsort(key, kind="stable")
        start, key = start[order], key[order]
        ends = np.cumsum(many)
        own = np.where(places[tried] > 0, ranks[places[tried] - 1], 0)
        skip_from = np.searchsorted(key, which << shard.bits | own)
        skip_to = np.where(own > 0, np.searchsorted(key, which << shard.bits | own, side="right"), skip_from)
        begin = np.concatenate([ends[which] - many[which], skip_to])
        size = np.concatenate([skip_from, ends[which]]) - begin
        word = np.concatenate([tried, tried])
        part = np.cumsum(size) // PAIRS_AT_ONCE
        for some in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            at, of = start[_ranges(begin[some], size[some])], np.repeat(word[some], size[some])
            words = np.full(len(at), length)
            grows = np.flatnonzero(left[of] >= length + shard.each)
            while len(grows):
                grows = grows[text_packs[at[grows] + words[grows]] == item_packs[places[of[grows]] + words[grows]]]
                words[grows] += shard.each
                grows = grows[left[of[grows]] >= words[grows] + shard.each]
            grows = np.arange(len(at))
            while len(grows):
                a, b = shard.ranks[at[grows] + words[grows]], ranks[places[of[grows]] + words[grows]]
                grows = grows[(a == b) & (a > 0)]
                words[grows] += 1
            text, item = np.searchsorted(shard.text_starts, at, side="right") - 1, item_of[of]
            longest = np.concatenate([longest, np.stack([text, at - shard.text_starts[text], item, of - items.offsets[item], words], 1)])
            longest = longest[np.lexsort((longest[:, 3], longest[:, 1], -longest[:, 4], longest[:, 2], longest[:, 0]))]
            longest = longest[np.any(np.diff(longest[:, [0, 2]], axis=0, prepend=-1) != 0, axis=1)]
    hit = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    begins, stops = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    text = np.searchsorted(shard.text_starts, begins, side="right") - 1
    return np.stack([text, begins - shard.text_starts[text], stops - shard.text_starts[text]], 1), longest


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each of ``begin`` on, ``size`` of them, one after the other."""
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int, most: int) -> Iterator[TestItems]:
    items = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // most + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield TestItems.of([r.id for r in rows], [r.text for r in rows], window)


_SPAN = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("words", pa.int64())])


def _with_earlier(earlier: pa.ListArray, text: np.ndarray, values: list[pa.Array]) -> pa.ListArray:
    """The lists of ``earlier`` with new structs added to the list of ``text``, which is sorted."""
    kind = earlier.type.value_type
    added = pa.StructArray.from_arrays([v.cast(f.type) for v, f in zip(values, kind, strict=True)], fields=list(kind))
    old = earlier.flatten()
    of = np.concatenate([np.repeat(np.arange(len(earlier)), np.diff(earlier.offsets.to_numpy())), text])
    order = np.argsort(of, kind="stable")
    every = pa.concat_arrays([old.cast(kind), added]).take(pa.array(order))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of[order], np.arange(len(earlier) + 1)).astype(np.int32)), every)


def _finder(block) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.value
        names = np.array([str(i) for i in items.ids] or [""], object)
        for batch in batch_slices(batches, "text"):
            hashes, rows = hashed_words(batch.column("text"), ALPHANUMERIC)
            spans, longest = verbatim_matches(hashes, rows, items)
            hits = _with_earlier(batch.column("hits").cast(pa.list_(_SPAN)), spans[:, 0], [pa.array(spans[:, k]) for k in (1, 2)])
            matches = _with_earlier(batch.column("matches").cast(pa.list_(_MATCH)), longest[:, 0],
                                    [pa.array(names[longest[:, 2]], pa.string()), *(pa.array(longest[:, k]) for k in (3, 1, 4))])
            yield pa.record_batch([batch.column("key"), batch.column("text"), pa.array(np.diff(rows)), hits, matches],
                                  names=["key", "text", "n_words", "hits", "matches"])

    return find


#: Words inside the spans, each counted once where spans of different test items overlap.
_N_HIT = """aggregate(array_sort(hits), struct(0L as upto, 0L as n),
    (s, h) -> struct(greatest(s.upto, h.end) as upto, s.n + greatest(0L, h.end - greatest(s.upto, h.begin)) as n), s -> s.n)"""


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", window: int = 10,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The verbatim matches of each document with the test items: one row per document row.

    Returns ``key``, ``n_words``, ``n_hit`` (words inside a match) and
    ``matches``: for each item found, the longest match with the item's id as
    text, where it begins in item and document, and its length in words.  A null text has no
    words.  Items without words match nothing; repeated items match each.
    """
    context = documents.sparkSession.sparkContext
    kind = documents.schema[key].dataType.simpleString()
    match = "array<struct<item_id:string,item_word:bigint,doc_word:bigint,words:bigint>>"
    span = "array<struct<begin:bigint,end:bigint>>"
    found = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                             F.expr(f"cast(array() as {span})").alias("hits"), F.expr(f"cast(array() as {match})").alias("matches"))
    for items in _blocks(benchmark, item_id, item_text, window, block_bytes):
        found = found.mapInArrow(_finder(context.broadcast(items)),
                                 f"key {kind}, text string, n_words bigint, hits {span}, matches {match}")
    return found.select(F.col("key").alias(key), "n_words", F.expr(_N_HIT).alias("n_hit"), "matches")


def remove_leaked(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` without the rows whose text holds a match with a test item; all columns stay as they are."""
    context = documents.sparkSession.sparkContext

    def clean(block) -> Callable:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batch_slices(batches, text):
                hashes, rows = hashed_words(batch.column(text), ALPHANUMERIC)
                leaked = np.zeros(batch.num_rows, bool)
                leaked[verbatim_matches(hashes, rows, block.value)[0][:, 0]] = True
                yield batch.filter(pa.array(~leaked))

        return keep

    for items in _blocks(benchmark, item_id, item_text, window, block_bytes):
        documents = documents.mapInArrow(clean(context.broadcast(items)), documents.schema)
    return documents
