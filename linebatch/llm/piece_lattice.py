"""Sampled SentencePiece segmentations, and their decoding.

Every way to cut a text into pieces of the vocabulary is a path through a
lattice.  Forward filtering sums the weights of all paths up to each byte;
backward sampling then draws a path from the end, each with the probability
of its weight.  The draws come from the row's key and the place in the text,
so a row gets the same pieces in every run and on any cluster.

Pieces hold a space only before other characters, so the lattice falls apart
where a space follows a word.  Each distinct part of a batch is filtered once
and sampled wherever it stands.  Long parts fall apart further at places that no
piece crosses; what is still long is filtered in blocks that carry the weights
over their borders, so no segmentation is lost.  Bytes without a piece use the vocabulary's
byte pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linebatch.llm.texts import batch_slices, hash_spans, int_lists, mixed, text_bytes

SPACE = ord(" ")
#: Longer parts are searched for places that no piece crosses, and filtered in blocks if they stay longer.
LONGEST_PART = 192
#: Bytes of a long part that are filtered at a time.
BLOCK = 1 << 16
#: Log weight of a byte piece; far below any other, so that bytes stand only where nothing else fits.
BYTE_WEIGHT = -30.0


@dataclass
class Pieces:
    """The bytes of each piece by id, and a tree of them: ``steps[node, byte]`` is the next node, ``ends[node]`` the piece or -1."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    steps: np.ndarray
    ends: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, model: bytes, sharpness: float) -> Pieces:
        """Read a model.  A piece weighs the inverse of its rank by score, to the power ``sharpness``."""
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        whole = [b""] * len(ids)
        for i in ids:
            if processor.is_byte(i):
                whole[i] = bytes([int(processor.id_to_piece(i)[1:-1], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                whole[i] = processor.id_to_piece(i).replace("▁", " ").encode()
        scores = np.array([processor.get_score(i) for i in ids])
        rank = np.empty(len(ids))
        rank[np.argsort(-scores, kind="stable")] = np.arange(len(ids))
        weights = -sharpness * np.log(rank + 2)
        tree: list[dict[int, int]] = [{}]
        ends = [-1]
        for i in sorted(ids, key=processor.is_byte):
            if processor.is_byte(i):
                weights[i] = BYTE_WEIGHT
            node = 0
            for byte in whole[i]:
                if byte not in tree[node]:
                    tree[node][byte] = len(tree)
                    tree.append({})
                    ends.append(-1)
                node = tree[node][byte]
            if whole[i] and ends[node] < 0:
                ends[node] = i
        steps = np.zeros((len(tree), 256), np.int32)
        for node, after in enumerate(tree):
            steps[node, list(after)] = list(after.values())
        lengths = np.array([len(p) for p in whole])
        return cls(np.frombuffer(b"".join(whole), np.uint8), np.cumsum(lengths) - lengths, lengths, steps, np.array(ends), weights)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of rows of ids, and the rows' offsets in them."""
        sizes = self.lengths[ids]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return self.data[np.arange(before[-1]) + np.repeat(self.starts[ids] - before[:-1], sizes)], before[offsets]

    def edges(self, codes: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece that fits in ``codes``; ``stops`` has the end of the part that each byte lies in."""
        found = []
        at = np.arange(len(codes))
        node, depth = np.zeros(len(codes), np.int64), 0
        while len(at) or not found:
            node = self.steps[node, codes[at + depth]]
            depth += 1
            some = self.ends[node] >= 0
            found.append((at[some], np.full(some.sum(), depth), self.ends[node[some]]))
            go = (node > 0) & (at + depth < stops[at])
            at, node = at[go], node[go]
        start, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        return start, start + length, piece


def part_bounds(pieces: Pieces, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the parts that pieces do not cross."""
    cut = data == SPACE
    cut[1:] &= data[:-1] != SPACE
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data)).astype(np.int64)[:len(starts)]
    long = ends - starts > LONGEST_PART
    if long.any():
        starts = np.sort(np.concatenate([starts[~long], *_uncrossed(pieces, data, starts[long], ends[long])]))
        ends = np.append(starts[1:], len(data))
    return starts, ends


def _uncrossed(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """The places in some parts, their starts among them, that no piece crosses."""
    after = np.cumsum(ends - starts)
    farthest = 0
    for low in range(0, int(after[-1]), BLOCK):
        flat = np.arange(low, min(low + BLOCK, int(after[-1])))
        part = np.searchsorted(after, flat, side="right")
        place = ends[part] - after[part] + flat
        reach = np.zeros(len(place) + 1, np.int64)
        reach[0] = farthest
        walk, node, depth = np.arange(len(place)), np.zeros(len(place), np.int64), 0
        while len(walk):
            node = pieces.steps[node, data[place[walk] + depth]]
            depth += 1
            some = walk[pieces.ends[node] >= 0]
            reach[some + 1] = place[some] + depth
            go = (node > 0) & (place[walk] + depth < ends[part[walk]])
            walk, node = walk[go], node[go]
        reach = np.maximum.accumulate(reach)
        farthest = reach[-1]
        yield place[reach[:-1] <= place]


def _filtered(pieces: Pieces, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every byte of some parts, the pieces that may end there and the sums of their probabilities.

    Returns the first entry of each end (one more than bytes), and of each entry the piece and the summed probability.
    """
    stops = np.repeat(starts + sizes, sizes)
    start, end, piece = pieces.edges(codes, stops)
    depth = end - np.repeat(starts, sizes)[start]
    order = np.lexsort((start, end, depth))
    start, end, piece, depth = start[order], end[order], piece[order], depth[order]
    # ``ahead``: log weight of all paths from the start of a byte's part to the byte; that of the empty path is 0.
    weight = pieces.weights[piece]
    first_of_part = np.zeros(len(codes) + 1, bool)
    first_of_part[starts] = True
    chance = np.empty(len(start))
    bounds = np.searchsorted(depth, np.arange(1, int(sizes.max(initial=0)) + 2))
    ahead = np.zeros(len(codes) + 1)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        s, e = start[low:high], end[low:high]
        log = weight[low:high] + np.where(first_of_part[s], 0.0, ahead[s])
        group = np.flatnonzero(np.diff(e, prepend=-1))
        many = np.diff(np.append(group, len(e)))
        top = np.maximum.reduceat(log, group)
        scaled = np.exp(log - np.repeat(top, many))
        total = np.add.reduceat(scaled, group)
        ahead[e[group]] = top + np.log(total)
        chance[low:high] = scaled / np.repeat(total, many)
    order = np.argsort(end, kind="stable")
    end, piece, chance = end[order], piece[order], chance[order]
    first = np.searchsorted(end, np.arange(len(codes) + 2))
    summed = np.cumsum(chance)
    return first, piece, summed - np.repeat(np.concatenate([[0], summed])[first[:-1]], np.diff(first))


def _block(pieces: Pieces, codes: np.ndarray, low: int, high: int, ahead: list[float]) -> tuple[list, ...]:
    """For every byte of a block of one part, the pieces that may end there: first entry by end, then start, id and weight.

    ``ahead`` has the log weights of all paths to the last places up to
    ``low``, as far back as a piece reaches; those up to ``high`` are added.
    The starts of pieces are places in ``ahead``.
    """
    begin = low + 1 - len(ahead)
    start, end, piece = pieces.edges(codes[begin:high], np.full(high - begin, high - begin))
    order = np.lexsort((start, end))
    order = order[end[order] > low - begin]
    first = np.searchsorted(end[order], np.arange(low + 1, high + 2) - begin).tolist()
    start, piece, weight = start[order].tolist(), piece[order].tolist(), pieces.weights[piece[order]].tolist()
    for a, b in pairwise(first):
        logs = [ahead[start[i]] + weight[i] for i in range(a, b)]
        top = max(logs)
        ahead.append(top + math.log(sum(math.exp(x - top) for x in logs)))
    return first, start, piece, weight


def _sample_long(pieces: Pieces, codes: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A sampled segmentation of one part: the id of each piece at its first byte, and -1 elsewhere."""
    back = int(pieces.lengths.max())
    borders = list(range(0, len(codes), BLOCK))
    carried = [[0.0]]
    for low in borders[:-1]:
        ahead = list(carried[-1])
        _block(pieces, codes, low, low + BLOCK, ahead)
        carried.append(ahead[-back:])
    chosen = np.full(len(codes), -1, np.int32)
    here = len(codes)
    for low, ahead in zip(reversed(borders), reversed(carried), strict=True):
        high = min(low + BLOCK, len(codes))
        begin = low + 1 - len(ahead)
        first, start, piece, weight = _block(pieces, codes, low, high, ahead)
        drawn = _drawn(seed + np.arange(low + 1, high + 1).astype(np.uint64)).tolist()
        while here > low:
            a, b = first[here - low - 1], first[here - low]
            left = drawn[here - low - 1]
            for i in range(a, b):
                left -= math.exp(ahead[start[i]] + weight[i] - ahead[here - begin])
                if left < 0:
                    break
            here = begin + start[i]
            chosen[here] = piece[i]
    return chosen


def _drawn(places: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each seeded place."""
    return (mixed(places) >> np.uint64(11)) * 2.0 ** -53


def sample(pieces: Pieces, column: pa.Array, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts and the rows' offsets in them; ``seeds`` has a 64-bit number per text."""
    data, offsets = text_bytes(column)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.int32), offsets
    starts, ends = part_bounds(pieces, data, offsets)
    chosen = np.full(len(data), -1, np.int32)
    row = np.searchsorted(offsets, starts, side="right") - 1
    seed = seeds[row] - offsets[row].astype(np.uint64)
    long = ends - starts > LONGEST_PART
    for i in np.flatnonzero(long):
        chosen[starts[i]:ends[i]] = _sample_long(pieces, data[starts[i]:ends[i]], seed[i:i + 1] + starts[i:i + 1].astype(np.uint64))
    starts, ends, seed = starts[~long], ends[~long], seed[~long]
    _, one, part = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    sizes = (ends - starts)[one]
    begins = np.cumsum(sizes) - sizes
    codes = data[np.arange(sizes.sum()) + np.repeat(starts[one] - begins, sizes)]
    first, piece, summed = _filtered(pieces, codes, begins, sizes)
    shift = starts - begins[part]
    here, stop = ends - shift, begins[part]
    while len(here):
        drawn = _drawn(seed + (here + shift).astype(np.uint64))
        entry, last = first[here], first[here + 1] - 1
        more = np.flatnonzero((summed[entry] <= drawn) & (entry < last))
        while len(more):
            entry[more] += 1
            more = more[(summed[entry[more]] <= drawn[more]) & (entry[more] < last[more])]
        here = here - pieces.lengths[piece[entry]]
        chosen[here + shift] = piece[entry]
        go = here > stop
        here, stop, shift, seed = here[go], stop[go], shift[go], seed[go]
    taken = chosen >= 0
    return chosen[taken], np.concatenate([[0], np.cumsum(taken)])[offsets]


def encode_sampled(documents: DataFrame, model_file: str, *, key: str = "doc_id", text: str = "text", sharpness: float = 1.0,
                   seed: int = 0) -> DataFrame:
    """``key``, ``pieces`` (ids of a sampled segmentation of the whole text) and ``lossless`` (they decode to the text).

    A higher ``sharpness`` favours likely pieces more.  A null text has no
    pieces.  Rows with the same key and text get the same pieces.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    kind = documents.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces.of(model.value, sharpness)
        for batch in batch_slices(batches, "text", 1 << 20):
            ids, offsets = sample(pieces, batch.column("text"), batch.column("seed").to_numpy().view(np.uint64))
            data, places = text_bytes(batch.column("text"))
            decoded, bounds = pieces.decode(ids, offsets)
            same = np.diff(bounds) == np.diff(places)
            if same.all():
                wrong = np.flatnonzero(decoded != data[places[0]:places[-1]])
                same[np.searchsorted(bounds, wrong, side="right") - 1] = False
            else:
                for row in np.flatnonzero(same):
                    same[row] = np.array_equal(decoded[bounds[row]:bounds[row + 1]], data[places[row]:places[row + 1]])
            yield pa.record_batch([batch.column("key"), int_lists(ids, offsets), pa.array(same)], names=["key", "pieces", "lossless"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, F.lit(seed)).alias("seed"))
    return rows.mapInArrow(encode, f"key {kind}, pieces array<int>, lossless boolean").withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, model_file: str, *, column: str = "pieces", into: str = "text") -> DataFrame:
    """``encoded`` with the text of the ids in ``column`` in a new last column ``into``; null ids give the empty text."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    rows = encoded.drop(into)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces.of(model.value, 1.0)
        for batch in batches:
            lists = batch.column(column)
            sizes = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
            data, bounds = pieces.decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, into])

    return rows.mapInArrow(decode, rows.withColumn(into, F.lit("")).schema)
