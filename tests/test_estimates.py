"""Estimating queries checked against exact answers computed by DuckDB, within their stated bounds."""

from __future__ import annotations

import math

import pytest

from linebatch.plans import corpus, numbers
from tests.helpers import duckdb_over

TOKENS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    root = sf001 if request.param == "sf0.01" else odd_dir
    return root, duckdb_over(root)


def test_distinct_lines_within_two_percent(spark, tables):
    root, con = tables
    exact = con.execute("SELECT count(DISTINCT line) FROM text_lines").fetchone()[0]
    est = corpus.approx_distinct_lines(spark, root).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_words_within_two_percent(spark, tables):
    root, con = tables
    exact = con.execute(f"SELECT count(DISTINCT w) FROM (SELECT unnest({TOKENS}) AS w FROM text_lines)").fetchone()[0]
    est = corpus.approx_distinct_words(spark, root).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_top_words_bounds(spark, tables):
    root, con = tables
    counts = dict(con.execute(
        f"SELECT w, count(*) FROM (SELECT unnest({TOKENS}) AS w FROM text_lines) GROUP BY w").fetchall())
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[min(99, len(ranked) - 1)]
    got = {r.word: r.cnt for r in corpus.approx_top_words(spark, root).collect()}
    assert len(got) <= 100
    assert all(abs(cnt - counts[w]) <= 0.01 * counts[w] for w, cnt in got.items())
    assert all(w in got for w, c in counts.items() if c >= 1.02 * c100)
    assert all(counts[w] >= 0.98 * c100 for w in got)


def test_quantile_rank_error(spark, tables):
    root, con = tables
    values = sorted(v for (v,) in con.execute(
        "SELECT CAST(line AS INTEGER) FROM number_lines "
        "WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL").fetchall())
    n = len(values)
    rows = sorted((r.p, r.value) for r in numbers.approx_number_quantiles(spark, root).collect())
    assert [p for p, _ in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    prev = -math.inf
    for p, v in rows:
        first = values.index(v) + 1
        last = n - values[::-1].index(v)
        assert first <= (p + 0.01) * n and last >= (p - 0.01) * n
        assert v >= prev
        prev = v
