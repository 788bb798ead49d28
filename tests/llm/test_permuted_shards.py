"""Shards of a shuffled table: one place per row, near-equal shards, the same in every run."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from linebatch.llm.permuted_shards import permuted, shuffled_shards


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 17, 1000, 10_007])
def test_permutation_is_one_to_one(spark, rows):
    places = [r[0] for r in spark.range(rows).select(permuted(F.col("id"), rows, seed=3)).collect()]
    assert sorted(places) == list(range(rows))
    if rows >= 1000:
        assert sum(abs(a - b) == 1 for a, b in zip(places, places[1:], strict=False)) < rows / 50


def test_shards_are_even_and_repeatable(spark):
    rows = [(i % 90, f"téxt {i % 95}") for i in range(100)] + [(None, None), (None, None), (7, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = shuffled_shards(table, shards=16).collect()
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(shards) == list(range(16))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    plain = lambda keyed: sorted(map(str, keyed))
    assert plain((r.doc_id, r["size"], r.text_crc32) for r in got) == plain(
        (key, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for key, text in rows)
    again = shuffled_shards(table.repartition(5), shards=16).collect()
    assert plain(got) == plain(again)
