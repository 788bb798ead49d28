"""Nearest neighbours against all distances."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from linebatch.llm.vantage_trees import nearest


def vectors():
    random = np.random.default_rng(5)
    points = random.normal(size=(1500, 8)).round(1)
    points[100:160] = points[100]
    rows = [(int(i), [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7]
    return rows, rows + [(5000 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 8)]


def test_exact_search_finds_the_nearest(spark):
    rows, every = vectors()
    table = spark.createDataFrame(every, "vec_id bigint, embedding array<double>")
    points = np.array([v for _, v in rows])
    want = {}
    for query in range(0, len(rows), 100):
        away = np.sqrt(np.square(points - points[query]).sum(1))
        order = [i for i in np.lexsort((np.arange(len(rows)), away)) if i != query][:10]
        want[query] = [(rank, int(i), float(away[i])) for rank, i in enumerate(order, 1)]
    for shard_rows in (10_000, 400):
        got = {}
        for r in nearest(table, F.col("vec_id") % 100 == 0, shard_rows=shard_rows).collect():
            got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
        assert got.keys() == want.keys()
        for query, found in got.items():
            found = sorted(found)
            assert [x[:2] for x in found] == [x[:2] for x in want[query]]
            assert np.allclose([x[2] for x in found], [x[2] for x in want[query]], rtol=1e-12)


def test_relaxed_search_and_few_candidates(spark):
    rows, _ = vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    near = lambda relax: {(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") % 20 == 0, relax=relax).collect()}
    exact = near(1.0)
    assert len(near(1.2) & exact) >= 0.9 * len(exact)
    few = nearest(table.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0)
    assert [r["rank"] for r in few.orderBy("rank").collect()] == [1, 2]


def test_repeated_rows_and_other_lengths_and_columns(spark):
    schema = "vec_id bigint, embedding array<double>, id int, length int, shard int, rank int"
    rows = [(0, [1.0, 1.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 4.0]), (2, [9.0, 9.0]), (0, [1.0, 1.0]), (3, [1.0, 1.0, 1.0]), (4, [2.0, 1.0])]
    table = spark.createDataFrame([(*r, 7, 7, 7, 7) for r in rows], schema)
    for shard_bytes in (1 << 20, 40):
        found = nearest(table, F.col("vec_id") == 0, shard_bytes=shard_bytes)
        assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 1.0), (0, 2, 4, 1.0), (0, 3, 2, 3.0)]
    assert nearest(table.limit(0), F.col("vec_id") == 0).collect() == []
