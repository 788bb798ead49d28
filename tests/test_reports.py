"""Reports on scores, deliveries, vocabulary and names, on small tables worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from linebatch.operators.selection import values_at
from linebatch.operators.similar import one_edit_apart
from linebatch.plans import deliveries, directory, scores, vocabulary
from pyspark.sql import functions as F
from tests.helpers import assert_same_bag, duckdb_over


def table(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def score_lines(spark, root, lines):
    return table(spark, root, "score_lines", [(i, "f", i, line) for i, line in enumerate(lines)],
                 "line_id bigint, path string, line_no bigint, line string")


def test_medians(spark, tmp_path):
    root = score_lines(spark, tmp_path, ["ann 3", "ann 4", "Ann -3", "Ann -4", "bo 2147483647", "bo 2147483647", "cy 7", "cy x", "",
                                         "di 1", "di 1", "di 1", "di 900000"])
    got = {r.name: r["median"] for r in scores.score_median_by_name(spark, root).collect()}
    assert got == {"ann": 3.5, "Ann": -3.5, "bo": 2147483647.0, "cy": 7.0, "di": 1.0}


def test_positions_across_ranges(spark):
    """Values of many ranges, negative ones and ties: every position is found, wherever its range begins."""
    values = [-2147483648, -70000, -70000, -1, 0, 0, 65535, 65536, 65536, 131072, 2147483647]
    df = spark.createDataFrame([("k", v) for v in reversed(values)], "key string, value int")
    row = values_at(df, "key", "value", lambda n: {f"p{i}": F.lit(i + 1) for i in range(len(values))}).first()
    assert [row[f"p{i}"] for i in range(len(values))] == values


def test_outliers_and_the_average_of_the_rest(spark, tmp_path):
    """For 10, 11, 12, 13 and 1000 the quartiles are 11 and 13, so 5 and 19 are the limits."""
    root = score_lines(spark, tmp_path, ["ann 10", "ann 11", "ann 12", "ann 13", "ann 1000", "few 1", "few 1", "few 99", "bad"])
    kept = str(tmp_path / "averages")
    got = scores.score_outliers_job(spark, root, on_error="drop", averages_dir=kept).collect()
    assert [tuple(r) for r in got] == [(4, "ann", 1000, 5, 19)]
    assert {r.name: r.average for r in spark.read.parquet(kept).collect()} == {"ann": 11, "few": 33}
    with pytest.raises(Exception, match="malformed"):
        scores.score_outliers_job(spark, root)


def test_averages_of_the_tables(spark, sf001, tmp_path):
    kept = str(tmp_path / "averages")
    scores.score_outliers_job(spark, sf001, on_error="drop", averages_dir=kept)
    assert_same_bag(spark.read.parquet(kept), duckdb_over(sf001), scores.SCORES_WITHIN_SQL)


CORPUS = "line_id bigint, path string, line_no bigint, line string, written_at timestamp, ingested_at timestamp"


def corpus(spark, root, rows):
    return table(spark, root, "text_lines", [(i, path, no, line, written, arrived) for i, (path, no, line, written, arrived) in enumerate(rows)], CORPUS)


def on(day, hour=1):
    return dt.datetime(2030, 1, day, hour)


def test_history_of_a_line(spark, tmp_path):
    """A text replaced on the day it came leaves no row, the same text again starts none, and NULL is a text."""
    texts = [("old", on(1)), ("a", on(1, 5)), ("a", on(2)), (None, on(4)), (None, on(5)), ("a", on(6)), ("b", on(8)), ("a", on(8, 9))]
    root = corpus(spark, tmp_path, [("f", 1, text, on(1), arrived) for text, arrived in texts] + [("f", 2, "later", on(1), on(7))])
    history = deliveries.corpus_as_of(spark, root)
    day = lambda n: dt.date(2030, 1, n)
    assert sorted((tuple(r) for r in history.collect()), key=lambda r: (r[1], r[2])) == [
        ("f", 1, day(1), day(3), "a"), ("f", 1, day(4), day(5), None), ("f", 1, day(6), None, "a"), ("f", 2, day(7), None, "later")]
    assert {(r.line_no, r.line) for r in deliveries.lines_on(history, day(5)).collect()} == {(1, None)}
    assert {(r.line_no, r.line) for r in deliveries.lines_on(history, day(9)).collect()} == {(1, "a"), (2, "later")}
    assert deliveries.lines_on(history, dt.date(2029, 12, 31)).count() == 0


@pytest.mark.parametrize("range_size", [1, 3, 1_000_000])
def test_missing_runs(spark, range_size):
    rows = [("a", n) for n in (3, 4, 4, 9, 10, 3_000_000)] + [("full", 1), ("full", 2), ("below", 0), ("below", -5)]
    got = deliveries.missing_runs(spark.createDataFrame(rows, "path string, line_no bigint"), "path", "line_no", range_size)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, 2, 2), ("a", 5, 8, 4), ("a", 11, 2_999_999, 2_999_989)]


def test_keywords(spark, tmp_path):
    """A word of both files weighs nothing; the file without tokens counts as a file but has no row."""
    root = corpus(spark, tmp_path, [("a", 1, "the cat the cat", on(1), on(1)), ("b", 1, "the dog", on(1), on(1)), ("c", 1, None, on(1), on(1))])
    got = {(r.path, r["rank"]): (r.word, r.cnt, r.weight) for r in vocabulary.file_keywords_job(spark, root).collect()}
    assert got == {("a", 1): ("cat", 2, 2.197225), ("a", 2): ("the", 2, 0.81093), ("b", 1): ("dog", 1, 1.098612), ("b", 2): ("the", 1, 0.405465)}


def test_trends(spark, tmp_path):
    """2030-01-07 is a Monday.  The second delivery of a line does not count, nor does a word that fell."""
    week = [("f", 1, "x x y", on(7), on(7)), ("f", 2, "y y z z", on(14), on(14)), ("f", 2, "x x x x", on(14), on(20))]
    got = [tuple(r) for r in vocabulary.word_trends_job(spark, corpus(spark, tmp_path, week)).collect()]
    assert [r[:5] for r in sorted(got)] == [(dt.date(2030, 1, 14), 1, "z", 2, 0), (dt.date(2030, 1, 14), 2, "y", 2, 1)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[same + 1:] if len(a) == len(b) else a[same:]) == b[same + 1:]


@pytest.mark.parametrize("longest", [200, 3])
def test_one_edit_apart(spark, longest):
    """With 3, longer names are found by their halves."""
    names = ["", "a", "b", "ab", "ba", "aab", "aaab", "Mühle", "Muhle", "Mühles", "Mhle", "Mill", "Milk", "mill", "M ll", "Mi ll", "lliM", "😀ill", "ill", "Mi  ll"]
    got = [tuple(r) for r in one_edit_apart(spark.createDataFrame([(n,) for n in names + names[:5] + [None]], "name string"), "name", longest).collect()]
    assert sorted(got) == sorted(tuple(sorted(p, key=str.encode)) for p in combinations(names, 2) if one_edit(*p))


def test_names_of_the_tables(spark, sf0001):
    lines = {r.factoryname: r.n for r in directory.factories(directory._relations(spark, sf0001)).groupBy("factoryname").agg(F.count("*").alias("n")).collect()}
    expected = {tuple(sorted(p, key=str.encode)) for p in combinations(lines, 2) if one_edit(*p)}
    got = directory.misspelt_names(spark, sf0001).collect()
    assert {(r.name_a, r.name_b) for r in got} == expected and len(got) == len(expected)
    assert all((r.lines_a, r.lines_b) == (lines[r.name_a], lines[r.name_b]) for r in got)


def test_the_index_of_names_is_never_sent_to_every_task(spark, capsys):
    names = spark.range(50).selectExpr("concat('Factory ', id) AS name")
    one_edit_apart(names, "name").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
