"""Edge cases of the parsers and operators, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linebatch.operators.ordering import (
    distinct_positions,
    numbered_in_order,
    prefix_positions,
    range_bucket,
    top_k,
    total_sort,
)
from linebatch.operators.relational import (
    even_join,
    drop_header_rows,
    equi_join,
    group_int_average,
    two_hop,
    union_all,
    union_distinct,
)
from linebatch.operators.text import bigrams, explode_token_positions, explode_tokens, word_count
from linebatch.sources.loaders import (
    directory_rejects,
    edge_rejects,
    integer_rejects,
    load_directory,
    load_edges,
    load_integers,
    load_scores,
    score_rejects,
)


def lines(spark, values, with_ids=True):
    rows = [(i + 1, "f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, line string")


def test_tokens_keep_vertical_tab_and_punctuation(spark):
    df = lines(spark, [" a\x0bb\tE, e", "", None, "\x0c\r x y "])
    assert sorted(r.word for r in explode_tokens(df).collect()) == sorted(["a\x0bb", "E,", "e", "x y"])


def test_token_positions(spark):
    df = lines(spark, ["  b  a b ", "\t"])
    assert [(r.line_id, r.pos, r.word) for r in explode_token_positions(df).orderBy("pos").collect()] == \
        [(1, 1, "b"), (1, 2, "a"), (1, 3, "b")]


def test_word_count_and_bigrams(spark):
    df = lines(spark, ["Red fox", "Red kite", "Red squirrel", "one"])
    wc = {r.word: r.cnt for r in word_count(df).collect()}
    assert wc == {"Red": 3, "fox": 1, "kite": 1, "squirrel": 1, "one": 1}
    pairs = sorted((r.first, r.second) for r in bigrams(df).collect())
    assert pairs == [("Red", "fox"), ("Red", "kite"), ("Red", "squirrel")]


def test_scores_parse_and_reasons(spark):
    # Made-up score lines, odd ones included.
    df = lines(spark, ["ann 90", "bo 70", "cy -3", "ann 85", "bo 71 extra", "", "cy -4", "ann", " ",
                       "dee 61.5", "ed 2147483648", "fi ٣", "gu +0066\r"])
    got = sorted((r.name, r.score) for r in load_scores(df, on_error="drop").collect())
    assert got == [("ann", 85), ("ann", 90), ("bo", 70), ("bo", 71), ("cy", -4), ("cy", -3), ("gu", 66)]
    reasons = {r.line: r.reason for r in score_rejects(df).collect()}
    assert reasons == {"ann": "too_few_tokens", " ": "too_few_tokens", "dee 61.5": "not_an_integer",
                       "ed 2147483648": "out_of_range", "fi ٣": "not_an_integer"}
    averages = {r.name: r.average for r in group_int_average(load_scores(df, "drop"), "name", "score").collect()}
    assert averages == {"ann": 87, "bo": 70, "cy": -3, "gu": 66}


def test_average_truncates_and_does_not_overflow(spark):
    df = spark.createDataFrame([("a", -3), ("a", -4), ("b", 2147483647), ("b", 2147483647)], "k string, v int")
    assert {r.k: r.average for r in group_int_average(df, "k", "v").collect()} == {"a": -3, "b": 2147483647}


@pytest.mark.parametrize("loader, bad", [
    (load_scores, ["ann 1", "ann"]),
    (load_integers, ["7", " 7"]),
    (load_edges, ["a b", "nospace"]),
    (load_directory, ["Acme 1", "nospace"]),
])
def test_fail_mode_fails_even_under_count(spark, loader, bad):
    df = lines(spark, bad)
    with pytest.raises(Exception, match="malformed"):
        loader(df, on_error="fail").count()
    assert loader(df, on_error="drop").count() == 1


def test_integers(spark):
    df = lines(spark, ["+7", "007", "-2147483648", " 7", "7 ", "7.0", "", "2147483648", "7\r", "1e3", "-"])
    assert sorted(r.value for r in load_integers(df, on_error="drop").collect()) == [-2147483648, 7, 7]
    reasons = {r.line: r.reason for r in integer_rejects(df).collect()}
    assert reasons[""] == "empty" and reasons["2147483648"] == "out_of_range"
    assert reasons[" 7"] == reasons["7\r"] == reasons["-"] == "not_an_integer"


def test_edges_split_at_first_space_and_headers(spark):
    df = lines(spark, ["child parent", "Child Parent", "a Oda Vantrel", "b ", "x+y p", "nospace", "", "a\tb",
                       "child Bo"])
    got = sorted((r.child, r.parent) for r in load_edges(df, on_error="drop").collect())
    assert got == [("Child", "Parent"), ("a", "Oda Vantrel"), ("b", ""), ("x+y", "p")]
    assert sorted(r.line for r in edge_rejects(df).collect()) == ["", "a\tb", "nospace"]


def test_directory_split_at_last_space(spark):
    df = lines(spark, ["factoryname addressId", "3M Co 1", "5 New York", "Acme 01", "1 Oslo",
                       "my factoryname 1", "nospace", "", "Big  Works 2"])
    got = sorted((r.relation, r.key, r.name) for r in load_directory(df, on_error="drop").collect())
    assert got == [("left", "01", "Acme"), ("left", "2", "Big  Works"), ("right", "1", "Oslo"),
                   ("right", "3M Co", "1"), ("right", "5 New", "York")]
    assert sorted(r.line for r in directory_rejects(df).collect()) == ["", "nospace"]


def test_drop_header_rows(spark):
    df = spark.createDataFrame([("small ring",), ("a widget",), ("keep",), (None,)], "c string")
    assert sorted(r.c or "" for r in drop_header_rows(df, "c", ("small ring",), ("widget",)).collect()) == ["", "keep"]


def test_equi_join_keys_are_text_and_duplicates_multiply(spark):
    left = spark.createDataFrame([("A", "1"), ("B", "1"), ("C", "01"), ("D", "1")], "f string, fk string")
    right = spark.createDataFrame([("1", "Oslo"), ("1", "Oslo2"), ("2", "Rome")], "ak string, a string")
    got = sorted(tuple(r) for r in equi_join(left, right, "fk", "ak").collect())
    assert got == sorted([(f, a) for f in "ABD" for a in ("Oslo", "Oslo2")])


def test_two_hop_paths(spark):
    for rows, expected in [
        ([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")], [("a", "d"), ("a", "d")]),
        ([("a", "a")], [("a", "a")]),
        ([(f"c{i}", "p") for i in range(10)] + [("x+y", "p"), ("p", "g")],
         sorted([(f"c{i}", "g") for i in range(10)] + [("x+y", "g")])),
    ]:
        edges = spark.createDataFrame(rows, "child string, parent string")
        assert sorted(tuple(r) for r in two_hop(edges).collect()) == sorted(expected)


def test_join_splits_a_hot_key_over_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.skewJoin.enabled": "true",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        left = spark.range(0, 200_000, 1, 8).selectExpr("id", "if(id % 10 < 9, 'hot', cast(id AS string)) AS fk")
        right = spark.range(0, 20_000, 1, 8).selectExpr("if(id = 0, 'hot', cast(id AS string)) AS ak", "id AS v")
        tasks = equi_join(left, right, "fk", "ak").where("v = 0").groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 180_000
    assert len(tasks) > 1


@pytest.mark.parametrize("most", [50, 10**6])
def test_even_join_deals_out_the_rows_of_a_large_key(spark, most):
    left = spark.createDataFrame([(f"c{i % 90}", "hub") for i in range(100)] + [("x", "y"), ("x", "y"), ("z", None), ("hub", "p1")], "a string, k string")
    right = spark.createDataFrame([("hub", f"p{i}") for i in range(20)] + [("hub", "p1"), ("y", "q"), ("y", "q"), (None, "n")], "k2 string, b string")
    got = even_join(left, right, "k", "k2", most=most).withColumn("task", F.spark_partition_id()).collect()
    expected = [(a.a, b.b) for a in left.collect() for b in right.collect() if a.k is not None and a.k == b.k2]
    assert sorted((r.a, r.b) for r in got) == sorted(expected)
    if most == 50:
        tasks = [r.task for r in got if r.a.startswith("c")]
        assert max(map(tasks.count, set(tasks))) < len(tasks) / 3


def test_unions(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "n int")
    b = spark.createDataFrame([(2,), (3,)], "n int")
    assert sorted(r.n for r in union_all(a, b).collect()) == [1, 2, 2, 2, 3]
    assert sorted(r.n for r in union_distinct(a, b).collect()) == [1, 2, 3]


def test_total_sort_orders_by_bytes(spark):
    df = spark.createDataFrame([("b",), ("é",), ("B",), (None,)], "s string")
    assert [r.s for r in total_sort(df, "s").collect()] == ["B", "b", "é", None]


def test_range_bucket(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 21741, 21742, 65223, 65225, 65226]] + [(None,)], "v int")
    got = {r.v: r.bucket for r in range_bucket(df, "v", 3, 65223).collect()}
    assert got == {-1: -1, 0: 0, 21741: 0, 21742: 1, 65223: 2, 65225: 2, 65226: -1, None: -1}


def test_numbered_in_order_over_partitions_and_chunks(spark):
    values = [5, -1, 5, 70000] + [4096] * 50 + list(range(100, 0, -7))
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "value int").repartition(5)
    for chunk in (3, 1_000_000):
        got = [(r.pos, r.value) for r in numbered_in_order(df, "value", chunk_rows=chunk).collect()]
        assert got == list(enumerate(sorted(values), start=1))


def test_prefix_positions_descending_and_distinct(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 9), ("d", -1)], "name string, average bigint")
    ranked = prefix_positions(df, [F.col("average").desc(), F.col("name").asc()])
    assert [(r.name, r.pos) for r in ranked.orderBy("pos").collect()] == [("c", 1), ("a", 2), ("b", 3), ("d", 4)]
    vals = spark.createDataFrame([(v,) for v in [3, 1, 3, 2, 9, 1]], "value int").repartition(3)
    assert [(r.value, r.pos) for r in distinct_positions(vals, "value").orderBy("pos").collect()] == \
        [(1, 1), (2, 2), (3, 3), (9, 4)]


def test_top_k_with_ties(spark):
    df = spark.createDataFrame([(v,) for v in [5, 9, 9, 1, 7]], "value int")
    got = [(r.rank, r.value) for r in top_k(df, [F.col("value").desc()], 3).orderBy("rank").collect()]
    assert got == [(1, 9), (2, 9), (3, 7)]


def test_header_tsv_round_trip_of_awkward_values(spark, tmp_path):
    from linebatch.sources.writers import read_tsv_header, write_tsv_header

    values = ['"q', 'a"b', 'a\\b', 'a\\"b', "x\ty", " t ", "", "#c", 'end"', "a\rb", "a\r", "\r", "a\nb"]
    rows = [(v, v[::-1]) for v in values] + [("", "")]
    out = str(tmp_path / "tsv")
    write_tsv_header(spark.createDataFrame(rows, "a string, b string"), out)
    back = read_tsv_header(spark, out, "a string, b string").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_global_row_number_keeps_columns_and_numbers_globally(spark):
    from linebatch.operators.ordering import global_row_number

    values = [5, -1, 5, 70000, None] + [4096] * 9
    df = spark.createDataFrame([(v, f"r{i}") for i, v in enumerate(values)], "value int, tag string").repartition(3)
    got = sorted((r.pos, r.value, r.tag) for r in global_row_number(df, "value").collect())
    assert [p for p, _, _ in got] == list(range(1, len(values) + 1))
    order = sorted(values, key=lambda v: (v is None, v if v is not None else 0))
    assert [v for _, v, _ in got] == order
    assert sorted(t for _, _, t in got) == sorted(f"r{i}" for i in range(len(values)))


def test_read_lines_splits_at_lf_cr_and_crlf(spark, tmp_path):
    from linebatch.sources.lines import read_lines

    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"one\r\ntwo\rthree\n\nfour")
    (folder / "b.txt").write_bytes(b"five\n")
    (folder / "_hidden").write_bytes(b"skipped\n")
    got = sorted(r.line for r in read_lines(spark, str(folder)).collect())
    assert got == sorted(["one", "two", "three", "", "four", "five"])
