"""Hard negatives for anchors, read from blocks of vectors with zone maps.

Vectors become whole numbers, are ordered along a Hilbert curve and saved as
Parquet blocks of near vectors.  Each block's zone map has the least and the
largest value of every dimension and the number of rows per label.  Interval
arithmetic over a zone map bounds the inner products of an anchor with all rows
of the block, so an anchor reads only blocks that can hold a row within its
window of scores.  The bounds leave nothing out: results are exact, whatever
share of the blocks they rule out.

Anchors are a stated query set.  They travel in blocks as well, and both
searches, for positives and then for negatives, are requests of one kind:
the best rows of the same or of other labels whose scores lie in a window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linebatch.operators.graph import written

#: Rows of a block of candidates, requests sent together, and zone maps compared with them at once.
BLOCK_ROWS, REQUEST_ROWS, ZONES = 512, 256, 2048
#: Bits of each dimension in a place on the curve.
CURVE_BITS = 4
_ENDLESS = 1 << 62


def hilbert_places(coordinates: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place of each row on a Hilbert curve through all dimensions, as bytes that sort like it.

    ``coordinates`` are whole numbers below 2**bits.  The rotations of the
    curve are undone from the highest bit down, and the bits are then
    interleaved (Skilling, "Programming the Hilbert curve", 2004).
    """
    x = coordinates.astype(np.int64).copy()
    rows, dimensions = x.shape
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for d in range(dimensions):
            flip = (x[:, d] & high) != 0
            swap = np.where(flip, 0, (x[:, 0] ^ x[:, d]) & low)
            x[:, 0] ^= np.where(flip, low, swap)
            x[:, d] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=1)
    turned = np.zeros(rows, np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[:, -1] >> level) & 1, (1 << level) - 1, 0)
    x ^= turned[:, None]
    planes = np.stack([(x >> level) & 1 for level in range(bits - 1, -1, -1)], 1).reshape(rows, -1)
    return np.packbits(planes.astype(np.uint8), axis=1)


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, length)


def _one(values: pa.Array | np.ndarray) -> pa.Array:
    """A column of one row that lists ``values``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _same_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of ``batch`` by the length of their vectors."""
    lengths = batch.column("length").to_numpy()
    for length in np.unique(lengths):
        yield int(length), batch.take(pa.array(np.flatnonzero(lengths == length)))


def _curve(largest: int) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _same_length(batch):
                cells = (_matrix(rows.column("vector"), length) + largest) * (1 << CURVE_BITS) // (2 * largest + 1)
                yield rows.append_column("curve", pa.array([p.tobytes() for p in hilbert_places(cells)], pa.binary()))

    return place


def _packed(most: int, columns: list[str]) -> Callable:
    """Consecutive rows with vectors of one length as one row of lists; at most ``most`` rows each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _same_length(batch):
                for first in range(0, rows.num_rows, most):
                    part = rows.slice(first, most)
                    lists = [_one(part.column(c).flatten() if c == "vector" else part.column(c)) for c in columns]
                    yield pa.record_batch([pa.array([length], pa.int32()), *lists], names=["length", *columns])

    return pack


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            length, vectors = batch.column("length")[row].as_py(), batch.column("vector")[row].values.to_numpy()
            labels, many = np.unique(batch.column("label")[row].values.to_numpy(), return_counts=True)
            vectors = vectors.reshape(-1, length)
            yield pa.record_batch([batch.column("block").slice(row, 1), batch.column("length").slice(row, 1),
                                   *(_one(v.astype(np.int64)) for v in (vectors.min(0), vectors.max(0), labels, many))],
                                  names=["block", "length", "low", "high", "labels", "many"])


_REQUEST = {"anchor": "bigint", "partner": "bigint", "score": "bigint", "label": "bigint", "least": "bigint", "most": "bigint", "vector": "int"}
_REQUESTS = ", ".join(f"{c} array<{t}>" for c, t in _REQUEST.items())


def _lists(batch: pa.RecordBatch, row: int, names) -> dict[str, np.ndarray]:
    return {c: batch.column(c)[row].values.to_numpy() for c in names}


def _choose(same: bool, want: int) -> Callable:
    """For each block of requests and bundle of zone maps: the requests that must read each block."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                length, ask = batch.column("length")[row].as_py(), _lists(batch, row, _REQUEST)
                zones = batch.column("zones")[row].values
                vectors = ask["vector"].reshape(-1, length).astype(np.float64)
                low, high = (_matrix(zones.field(c), length).astype(np.float64) for c in ("low", "high"))
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                best, worst = up @ high.T + down @ low.T, up @ low.T + down @ high.T
                # Rows that a request may take from each block; the anchor itself may be one of its own label.
                labels, place = np.unique(ask["label"], return_inverse=True)
                held = zones.field("labels")
                zone = np.repeat(np.arange(len(zones)), np.diff(held.offsets.to_numpy()))
                at = np.searchsorted(labels, held.flatten().to_numpy())
                known = (at < len(labels)) & (labels[np.minimum(at, len(labels) - 1)] == held.flatten().to_numpy())
                many = zones.field("many").flatten().to_numpy()
                alike = np.zeros((len(labels), len(zones)), np.int64)
                alike[at[known], zone[known]] = many[known]
                fit = alike[place] if same else np.bincount(zone, many, len(zones)).astype(np.int64) - alike[place]
                # Blocks that lie in the window as a whole promise a least score for the last row wanted.
                least, most = ask["least"][:, None], ask["most"][:, None]
                whole = (worst >= least) & (best <= most)
                sure = np.where(whole, worst, -np.inf)
                order = np.argsort(-sure, axis=1)
                promised = np.cumsum(np.take_along_axis(np.where(whole, np.maximum(fit - same, 0), 0), order, 1), 1) >= want
                nth = np.take_along_axis(np.take_along_axis(sure, order, 1), promised.argmax(1)[:, None], 1)
                floor = np.maximum(least, np.where(promised.any(1)[:, None], nth, -np.inf))
                reads = (fit > 0) & (best >= floor) & (worst <= most)
                for z in np.flatnonzero(reads.any(0)):
                    who = np.flatnonzero(reads[:, z])
                    parts = [_one(vectors[who].astype(np.int32).ravel() if c == "vector" else ask[c][who]) for c in _REQUEST]
                    yield pa.record_batch([zones.field("block").slice(z, 1), *parts], names=["of", *_REQUEST])

    return choose


def _read(same: bool, want: int) -> Callable:
    """The best ``want`` rows of one block for each request that reads it; ties go to the smaller id."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                length, ask = batch.column("length")[row].as_py(), _lists(batch, row, _REQUEST)
                ids, labels, own = (batch.column(c)[row].values.to_numpy() for c in ("b_id", "b_label", "b_vector"))
                by_id = np.argsort(ids, kind="stable")
                ids, labels, own = ids[by_id], labels[by_id], own.reshape(-1, length)[by_id].astype(np.float64)
                # Whole numbers below 2**53, so the products are exact.
                score = (ask["vector"].reshape(-1, length).astype(np.float64) @ own.T).astype(np.int64)
                fits = ((ask["label"][:, None] == labels) == same) & (ids != ask["anchor"][:, None])
                fits &= (score >= ask["least"][:, None]) & (score <= ask["most"][:, None])
                rank = np.where(fits, score * len(ids) - np.arange(len(ids)), -_ENDLESS)
                taken = np.argpartition(-rank, min(want, len(ids)) - 1, axis=1)[:, :want]
                request, column = np.nonzero(np.take_along_axis(fits, taken, 1))
                at = taken[request, column]
                yield pa.record_batch([*(pa.array(ask[c][request]) for c in ("anchor", "partner", "score")), pa.array(labels[at].astype(np.int64)),
                                       pa.array(ids[at]), pa.array(score[request, at])],
                                      names=["anchor", "partner", "partner_score", "label", "found", "found_score"])

    return read


def _search(requests: DataFrame, blocks: DataFrame, zones: DataFrame, bundles: int, *, same: bool, want: int) -> DataFrame:
    """The best ``want`` rows for each (anchor, partner): ``[anchor, partner, partner_score, label, found, found_score, rank]``."""
    asked = requests.mapInArrow(_packed(REQUEST_ROWS, list(_REQUEST)), f"length int, {_REQUESTS}")
    met = asked.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)))).join(zones, ["bundle", "length"])
    reads = met.mapInArrow(_choose(same, want), f"of bigint, {_REQUESTS}")
    own = blocks.select(F.col("block").alias("of"), "length", F.col("id").alias("b_id"), F.col("label").alias("b_label"), F.col("vector").alias("b_vector"))
    found = reads.join(own, "of").mapInArrow(
        _read(same, want), "anchor bigint, partner bigint, partner_score bigint, label bigint, found bigint, found_score bigint")
    order = Window.partitionBy("anchor", "partner").orderBy(F.desc("found_score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want)


def hard_negatives(embeddings: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are not too near.

    Components become floor(``scale`` * x), and a score is the inner product
    with the anchor.  A negative's score lies between ``least`` and ``most``
    hundredths of the positive's.  Equal scores go by the smaller key.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; an anchor without a positive or a negative has no rows.

    ``anchors`` is a condition on the rows.  Rows with a null key or label, an
    empty or null vector, or a null or non-finite component take no part, and
    vectors are compared with those of their own length.  Keys must be unique.
    """
    usable = (F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = embeddings.where(usable).select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), numbers.alias("vector"),
                                           F.size(vector).alias("length"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    largest, total = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))), F.count("*")).first()
    kinds = "id bigint, label bigint, vector array<int>, length int, asks boolean"
    on_curve = written(rows.mapInArrow(_curve(max(largest or 0, 1)), f"{kinds}, curve binary"))
    parts = -(-total // (64 * BLOCK_ROWS)) or 1
    ordered = on_curve.repartitionByRange(parts, "length", "curve", "id").sortWithinPartitions("length", "curve", "id").drop("curve")
    blocks = written(ordered.mapInArrow(_packed(BLOCK_ROWS, ["id", "label", "vector"]), "length int, id array<bigint>, label array<bigint>, vector array<int>")
                     .withColumn("block", F.monotonically_increasing_id()))
    bundles = total // (BLOCK_ROWS * ZONES) + 1
    zone = F.struct("block", "low", "high", "labels", "many")
    zones = (blocks.mapInArrow(_zones, "block bigint, length int, low array<bigint>, high array<bigint>, labels array<bigint>, many array<bigint>")
             .withColumn("bundle", F.pmod(F.hash("block"), F.lit(bundles))).groupBy("bundle", "length").agg(F.collect_list(zone).alias("zones")))
    zones = written(zones)

    endless = F.lit(_ENDLESS).cast("bigint")
    nothing = F.lit(0).cast("bigint")
    asking = on_curve.where("asks").select("id", "label", "vector", "length")
    first = asking.select("length", F.col("id").alias("anchor"), nothing.alias("partner"), nothing.alias("score"), "label",
                          (-endless).alias("least"), endless.alias("most"), "vector")
    near = written(_search(first, blocks, zones, bundles, same=True, want=positives))
    # A score s is within the window if least * p <= 100 * s <= most * p for the positive's score p.
    p = F.col("found_score")
    windows = near.where(p >= 0).join(asking, F.col("anchor") == F.col("id")).select(
        "length", "anchor", F.col("found").alias("partner"), p.alias("score"), asking["label"].alias("label"),
        F.expr(f"(found_score * {least} + 99) div 100").alias("least"), F.expr(f"found_score * {most} div 100").alias("most"), "vector")
    found = _search(windows, blocks, zones, bundles, same=False, want=negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("partner").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
                        F.col("partner_score").alias("positive_score"), F.col("found_score").alias("negative_score"))
