"""Graph operators against brute-force Python versions, on built edges and on the sf0.01 kinship table."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from linebatch.operators import graph
from linebatch.plans import kinship

# Invented names.  Odd rows: repeated edges, a self loop, a two-person cycle, a hub with many
# children, names holding '+' and spaces, a child with many parents, an empty parent.
BUILT_EDGES = [
    ("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("a", "b"),
    ("s", "s"), ("x", "y"), ("y", "x"), ("y", "z"),
    ("k1", "hub"), ("k2", "hub"), ("k3", "hub"), ("k4", "hub"), ("k5", "hub"), ("k+6", "hub"),
    ("hub", "Oda Vantrel"), ("hub", "g2"), ("g2", "g3"),
    ("many", "p1"), ("many", "p2"), ("many", "p3"), ("many", "hub"), ("k1", "p1"), ("k2", "p2"),
    ("lone", ""),
]


def closure(edges):
    adj = defaultdict(set)
    for c, p in edges:
        adj[c].add(p)
    out = {}
    for start in {c for c, _ in edges}:
        seen = {}
        q = deque((p, 1) for p in adj[start])
        while q:
            node, d = q.popleft()
            if node in seen:
                continue
            seen[node] = d
            q.extend((n, d + 1) for n in adj[node])
        for anc, d in seen.items():
            out[(start, anc)] = d
    return out


def depths(edges):
    people = {n for e in edges for n in e}
    children = defaultdict(set)
    for c, p in edges:
        children[p].add(c)
    roots = people - {c for c, _ in edges}
    dist = {r: 0 for r in roots}
    q = deque(roots)
    while q:
        n = q.popleft()
        for c in children[n]:
            if c not in dist:
                dist[c] = dist[n] + 1
                q.append(c)
    return {p: dist.get(p) for p in people}


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, p in edges:
        a, b = find(c), find(p)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for n in {n for e in edges for n in e}:
        groups[find(n)].add(n)
    return {n: min(g) for g in groups.values() for n in g}


def siblings(edges):
    kids = defaultdict(set)
    parents = defaultdict(set)
    for c, p in set(edges):
        kids[p].add(c)
        parents[c].add(p)
    return {c: len(set().union(*(kids[p] for p in ps)) - {c}) for c, ps in parents.items()}


def full_siblings(edges):
    parents = defaultdict(set)
    for c, p in edges:
        parents[c].add(p)
    return {c: sum(ps == other for other in parents.values()) - 1 for c, ps in parents.items()}


def edge_df(spark, rows):
    return spark.createDataFrame(rows, "child string, parent string")


@pytest.fixture(scope="module")
def real_edges(spark, sf001):
    rows = kinship._edges(spark, sf001).collect()
    return [(r.child, r.parent) for r in rows]


def test_closure_built(spark):
    got = {(r.person, r.ancestor): r.hops
           for r in graph.ancestor_closure(edge_df(spark, BUILT_EDGES)).collect()}
    assert got == closure(BUILT_EDGES)


def test_closure_real(spark, real_edges, sf001):
    got = {(r.person, r.ancestor): r.hops for r in kinship.all_ancestors(spark, sf001).collect()}
    assert got == closure(real_edges)


def test_depth_built(spark):
    got = {r.person: r.depth for r in graph.depth_to_roots(edge_df(spark, BUILT_EDGES)).collect()}
    assert got == depths(BUILT_EDGES)


def test_depth_real(spark, real_edges, sf001):
    got = {r.person: r.depth for r in kinship.lineage_depth(spark, sf001).collect()}
    assert got == depths(real_edges)


def test_components_built(spark):
    got = {r.person: r.family for r in graph.connected_components(edge_df(spark, BUILT_EDGES)).collect()}
    assert got == components(BUILT_EDGES)


def test_components_real(spark, real_edges, sf001):
    rows = kinship.family_components(spark, sf001).collect()
    expected = components(real_edges)
    assert {r.person: r.family for r in rows} == expected
    sizes = defaultdict(int)
    for fam in expected.values():
        sizes[fam] += 1
    assert all(r.members == sizes[r.family] for r in rows)


def test_cycles(spark, real_edges, sf001):
    for edges, got in [(BUILT_EDGES, graph.cycle_members(edge_df(spark, BUILT_EDGES))),
                       (real_edges, kinship.kin_cycle_members(spark, sf001))]:
        expected = {a: d for (a, b), d in closure(edges).items() if a == b}
        assert {r.person: r.cycle_length for r in got.collect()} == expected


@pytest.mark.parametrize("max_parents", [8, 1, 2])
def test_siblings_built(spark, max_parents):
    # Beside the built edges, a hub whose children have different other parents.
    edges = BUILT_EDGES + [(f"h{i}", p) for i in range(40) for p in ("hub2", f"q{i % 7}")]
    rows = graph.sibling_counts(edge_df(spark, edges), max_subset_parents=max_parents).collect()
    assert {r.person: r.siblings for r in rows} == siblings(edges)
    assert {r.person: r.full_siblings for r in rows} == full_siblings(edges)


def test_siblings_real(spark, real_edges):
    got = {r.person: r.siblings for r in graph.sibling_counts(
        edge_df(spark, real_edges), max_subset_parents=1).collect()}
    assert got == siblings(real_edges)


# Invented names: two circles, one above the other, with a way of two people between them, and a line without circles.
CIRCLES = [("a", "b"), ("b", "c"), ("c", "a"), ("b", "m"), ("m", "n"), ("n", "x"), ("x", "y"), ("y", "x"), ("y", "top"), ("c", "top"),
           ("low", "a"), ("low", "n"), ("s", "s"), ("s", "low")] + [(f"l{i}", f"l{i + 1}") for i in range(6)]


@pytest.fixture
def climbed(monkeypatch):
    """The edges that are searched by comparing with all pairs of earlier rounds."""
    seen = []
    climb = graph.climb
    monkeypatch.setattr(graph, "climb", lambda edges, *rest: seen.append(edges) or climb(edges, *rest))
    return seen


def test_pairs_outside_circles_are_not_compared_again(spark, climbed):
    got = {(r.person, r.ancestor): r.hops for r in graph.ancestor_closure(edge_df(spark, CIRCLES)).collect()}
    assert got == closure(CIRCLES)
    assert [edges.count() for edges in climbed] == [6]


def test_cycles_are_searched_within_their_circle(spark, climbed):
    got = {r.person: r.cycle_length for r in graph.cycle_members(edge_df(spark, CIRCLES)).collect()}
    assert got == {"a": 3, "b": 3, "c": 3, "x": 2, "y": 2, "s": 1}
    assert [edges.count() for edges in climbed] == [6]
