"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A tree splits its vectors by their distance from one of them.  The triangle
inequality bounds how near a branch can come to a query; a branch is left out
when that bound, times ``relax``, exceeds the k-th distance found so far.
``relax=1`` gives exact results, more gives faster and less complete ones.
Queries are a stated set of rows.  They reach each shard after its vectors, so
that its tree is built once and searched as they stream by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
SEARCHED_AT_ONCE = 256


@dataclass
class Node:
    """A vantage point with its two branches and the range of distances in each, or a leaf of rows."""

    rows: np.ndarray
    branches: tuple = ()


def build(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """The tree over ``rows`` of ``vectors``; equal distances may fall on either side."""
    if len(rows) <= LEAF:
        return Node(rows)
    vantage, rest = rows[:1], rows[1:]
    away = distances(vectors[vantage], vectors[rest])[0]
    order = np.argpartition(away, len(rest) // 2)
    halves = [order[:len(rest) // 2], order[len(rest) // 2:]]
    return Node(vantage, tuple((away[h].min(), away[h].max(), build(vectors, rest[h])) for h in halves))


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from the differences themselves; ``vectors`` for all queries or for each."""
    return np.sqrt(np.square(queries[:, None, :] - vectors).sum(-1))


class Search:
    """The k nearest rows found so far for some queries; ties go to the smaller id."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, relax: float):
        self.vectors, self.ids, self.queries, self.query_ids, self.relax, self.k = vectors, ids, queries, query_ids, relax, k
        self.score = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def _offer(self, who: np.ndarray, rows: np.ndarray) -> None:
        """Take in those of ``rows`` that can be among the nearest; products rule out most before distances are worked out."""
        queries, vectors = self.queries[who], self.vectors[rows]
        scale = np.square(queries).sum(1)[:, None] + np.square(vectors).sum(1)
        near = scale - 2 * queries @ vectors.T <= np.square(self.score[who, -1:]) + 1e-9 * scale
        most = near.sum(1).max()
        if not most:
            return
        some = np.flatnonzero(near.any(1))
        picked = np.argsort(~near[some], axis=1, kind="stable")[:, :most]
        who = who[some]
        away, ids = distances(queries[some], vectors[picked]), self.ids[rows][picked]
        away[(ids == self.query_ids[who, None]) | ~np.take_along_axis(near[some], picked, 1)] = np.inf
        score, ids = np.concatenate([self.score[who], away], 1), np.concatenate([self.found[who], ids], 1)
        order = np.lexsort((ids, score))[:, :self.k]
        self.score[who], self.found[who] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)

    def visit(self, node: Node, who: np.ndarray) -> None:
        """Search below ``node`` for the queries ``who``, the nearer branch first."""
        if not len(who):
            return
        self._offer(who, node.rows)
        if not node.branches:
            return
        away = distances(self.queries[who], self.vectors[node.rows])[:, 0]
        gaps = [np.maximum(np.maximum(low - away, away - high), 0) for low, high, _ in node.branches]
        nearer = gaps[1] < gaps[0]
        for first in (True, False):
            for side, (_, _, branch) in enumerate(node.branches):
                mine = nearer == bool(side) if first else nearer != bool(side)
                # The margin covers rounding.
                open_ = gaps[side] * self.relax <= self.score[who, -1] * (1 + 1e-9) + 1e-12
                self.visit(branch, who[mine & open_])


class ShardIndex:
    """The vectors of one length in a shard; the tree is built at the first search."""

    def __init__(self, length: int):
        self.length, self.parts, self.tree = length, [], None

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.parts.append((ids, vectors))

    def _build(self) -> None:
        ids, vectors = (np.concatenate(p) for p in zip(*self.parts, strict=True)) if self.parts else (np.zeros(0, np.int64), np.zeros((0, self.length)))
        self.parts.clear()
        # Rows come in order of id and vector, so the first of each id is the smallest.
        fresh = np.diff(ids, prepend=ids[:1] - 1) != 0
        self.ids, self.vectors = ids[fresh], vectors[fresh]
        self.tree = build(self.vectors, np.random.default_rng(0).permutation(len(self.ids)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> pa.RecordBatch:
        """``[query_id, id, score]`` of the ``k`` nearest rows of the shard for each query."""
        if self.tree is None:
            self._build()
        found = []
        for at in range(0, len(query_ids) if len(self.ids) else 0, SEARCHED_AT_ONCE):
            own = query_ids[at:at + SEARCHED_AT_ONCE]
            state = Search(self.vectors, self.ids, queries[at:at + SEARCHED_AT_ONCE], own, k, relax)
            state.visit(self.tree, np.arange(len(own)))
            query, place = np.nonzero(np.isfinite(state.score))
            found.append((own[query], state.found[query, place], state.score[query, place]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.record_batch([pa.array(c) for c in columns], names=["query_id", "id", "score"])


def nearest(embeddings: DataFrame, queries: Column, *, k: int = 10, relax: float = 1.0, key: str = "vec_id",
            vector: str = "embedding", shard_rows: int = 10_000, shard_bytes: int = 64 << 20) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` for each of its rows that meets ``queries``, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the Euclidean
    distance.  Null and zero vectors and those with a null or non-finite
    component take no part, nor do rows with a null key; vectors are compared
    with those of their own length.  Rows that repeat a key count as one, with
    the smallest of their vectors.

    Every shard receives all queries.  Shards hold about ``shard_rows`` rows, or
    more where the queries' copies would outgrow the table, but at most about
    ``shard_bytes`` of components.
    """
    usable = (F.col(key).isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))
    rows = embeddings.where(usable)
    columns = [F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    total, asked, components = rows.agg(F.count("*"), F.count(F.when(queries, 1)), F.sum(F.size(vector))).first()
    shards = max(1, -(-8 * (components or 0) // shard_bytes), min(-(-total // shard_rows), total // max(asked, 1)))
    own = rows.select(*columns, F.lit(False).alias("asks")).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asking = (rows.where(queries).select(*columns).groupBy("id").agg(F.min("vector").alias("vector"))
              .select("id", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    placed = (own.unionByName(asking).withColumn("length", F.size("vector")).repartitionById(shards, "shard")
              .sortWithinPartitions("length", "asks", "id", "vector").select("length", "asks", "id", "vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            lengths, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "asks", "id"))
            edges = np.flatnonzero((np.diff(lengths) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for first, end in zip([0, *edges], [*edges, len(ids)], strict=True):
                if first == end:
                    continue
                if index is None or index.length != lengths[first]:
                    index = ShardIndex(int(lengths[first]))
                vectors = batch.column("vector").slice(first, end - first).flatten().to_numpy().reshape(-1, index.length)
                if asks[first]:
                    yield index.search(ids[first:end], vectors, k, relax)
                else:
                    index.add(ids[first:end], vectors)

    found = placed.mapInArrow(search, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
