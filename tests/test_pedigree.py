"""Circular links, path counts and related couples: hand-worked families, a brute-force version and statements."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from linebatch.plans import kinship
from tests.helpers import assert_same_bag, duckdb_over
from tests.test_graph import  closure

# Invented names.  Two circles that share no person but are linked (a-b-c and d-e), a person between
# them (m), one above (top) and one below (low), a self loop, repeated edges, and an inbred family:
# kid has four ways up to old, by pa and ma who are half siblings.
CIRCLES = [
    ("a", "b"), ("b", "c"), ("c", "a"), ("a", "b"), ("c", "m"), ("m", "d"), ("d", "e"), ("e", "d"), ("e", "top"),
    ("low", "a"), ("self", "self"), ("self", "top"),
    ("kid", "pa"), ("kid", "ma"), ("pa", "gran"), ("ma", "gran"), ("pa", "old"), ("ma", "old"), ("gran", "old"), ("gran", "old"),
]


def couples(edges):
    """Every couple with its smallest distance, by comparing all their ancestors."""
    above = {**closure(edges), **{(n, n): 0 for e in edges for n in e}}
    up, parents = defaultdict(dict), defaultdict(set)
    for (person, ancestor), hops in above.items():
        up[person][ancestor] = hops
    for c, p in edges:
        parents[c].add(p)
    found = defaultdict(int)
    for ps in parents.values():
        for pair in combinations(sorted(ps, key=lambda n: n.encode()), 2):
            found[pair] += 1
    out = {}
    for (a, b), children in found.items():
        common = [up[a][x] + up[b][x] for x in up[a].keys() & up[b].keys()]
        if common:
            out[a, b] = (children, min(common))
    return out


def related(df):
    return {(r.parent_a, r.parent_b): (r.children, r.distance) for r in df.collect()}


def test_related_couples_of_the_tables(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        edges = [(r.child, r.parent) for r in kinship._edges(spark, root).collect()]
        assert related(kinship.related_parents(spark, root)) == couples(edges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pedigree_of_the_tables(spark, sf001, odd_dir, tmp_path, folder):
    root = sf001 if folder == "sf0.01" else odd_dir
    con = duckdb_over(root)
    circular = str(tmp_path / "circular")
    clean = kinship.clean_pedigree_job(spark, root, on_error="drop", circular_dir=circular)
    assert_same_bag(clean, con, kinship.CLEAN_PEDIGREE_SQL)
    assert_same_bag(spark.read.parquet(circular), con, f"SELECT child, parent, edge_rows FROM ({kinship.MARKED_LINKS_SQL}) WHERE circular")
    assert_same_bag(kinship.lineage_paths_count(spark, root), con, kinship.LINEAGE_PATHS_COUNT_SQL)


def test_a_malformed_line_stops_the_pedigree(spark, sf001):
    with pytest.raises(Exception, match="malformed child-parent line"):
        kinship.clean_pedigree_job(spark, sf001)
