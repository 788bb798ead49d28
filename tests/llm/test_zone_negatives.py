"""Hard negatives against a plain search of all rows, and the order along the curve."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linebatch.llm import zone_negatives
from linebatch.llm.zone_negatives import hard_negatives, hilbert_places

SCHEMA = "vec_id bigint, embedding array<float>, label int, length string, block string"


def plain(rows, asks, positives=5, negatives=3):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, a, label in usable:
        if not asks(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in usable if i != anchor and len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(-s, i) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(anchor, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_matches_a_search_of_all_rows(spark, monkeypatch, small):
    """Clusters, many equal vectors, a second length and rows that take no part; small blocks make zone maps rule some out."""
    if small:
        for name, size in (("BLOCK_ROWS", 8), ("REQUEST_ROWS", 3), ("ZONES", 4)):
            monkeypatch.setattr(zone_negatives, name, size)
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 0.4, (6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(0, 0.1, 8)).tolist(), int(draw.integers(4))) for i in range(400)]
    rows += [(i, [0.25] * 8, i % 3) for i in range(400, 520)] + [(i, draw.normal(0, 1, 3).tolist(), i % 2) for i in range(520, 560)]
    rows += [(600, None, 1), (610, [], 1), (620, [float("nan")] * 8, 1), (630, [None] * 8, 1), (640, [0.5] * 8, None), (None, [0.5] * 8, 1), (650, [0.0] * 8, 2),
             (660, [0.5] * 8, 99), (670, [float("inf")] * 8, 1)]
    table = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(4)
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert set(got) == plain(rows, lambda i: i % 10 == 0) and len(got) == len(set(got))


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (4, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    order = sorted(range(len(cells)), key=lambda i: hilbert_places(cells, bits)[i].tobytes())
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()
