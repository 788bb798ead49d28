"""The file-to-file jobs on small tables built here: written bytes, order, headers and failure modes."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from linebatch.plans import corpus, directory, kinship, numbers, records, scores


def write_lines(spark, root, table, files: dict[str, list[str | None]], extra=None):
    rows = []
    n = 0
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            n += 1
            rows.append((1000 + n, path, i, line))
    df = spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, line string")
    if extra:
        df = extra(df)
    df.write.parquet(os.path.join(root, f"{table}.parquet"))


def folder_bytes(path: str) -> list[bytes]:
    parts = sorted(p for p in glob.glob(os.path.join(path, "**", "part-*"), recursive=True))
    return [open(p, "rb").read() for p in parts]


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / "tables")


def test_word_count_job_sorted_by_bytes(spark, root, tmp_path):
    # Made-up corpus lines.
    files = {"a.txt": ["Red Wren", "é b"], "b.txt": ["Red Kite", "Red Owl B", None, ""]}

    def with_times(df):
        from pyspark.sql import functions as F
        t = dt.datetime(2030, 1, 1)
        return df.withColumn("written_at", F.lit(t)).withColumn("ingested_at", F.lit(t))

    write_lines(spark, root, "text_lines", files, with_times)
    out = str(tmp_path / "wc")
    got = corpus.word_count_job(spark, root, out_dir=out)
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        [("B", 1), ("Kite", 1), ("Owl", 1), ("Red", 3), ("Wren", 1), ("b", 1), ("é", 1)])
    text = b"".join(folder_bytes(out)).decode("utf-8")
    assert text == "B\t1\nKite\t1\nOwl\t1\nRed\t3\nWren\t1\nb\t1\né\t1\n"


def test_dedup_lines_job_bytes(spark, root, tmp_path):
    write_lines(spark, root, "record_lines", {"r1": ["a", "a", "a ", ""], "r2": ["x\r", "a"]})
    out = str(tmp_path / "dd")
    got = sorted(r.line for r in records.dedup_lines_job(spark, root, out_dir=out).collect())
    assert got == ["", "a", "a ", "x\r"]
    assert b"".join(folder_bytes(out)) == b"\t\na\t\na \t\nx\r\t\n"


def test_sort_numbers_job_positions_and_quarantine(spark, root, tmp_path):
    values = ["15", "6", "2", "+7", "007", "65223", "-1", " 7", "bad", "", "2147483648"]
    write_lines(spark, root, "number_lines", {"n0": values[:6], "n1": values[6:]})
    out, quarantine = str(tmp_path / "sorted"), str(tmp_path / "q")
    got = [tuple(r) for r in numbers.sort_numbers_job(spark, root, out_dir=out, on_error="drop", quarantine_dir=quarantine)
           .orderBy("pos").collect()]
    assert got == [(1, -1), (2, 2), (3, 6), (4, 7), (5, 7), (6, 15), (7, 65223)]
    assert b"".join(folder_bytes(out)) == b"1\t-1\n2\t2\n3\t6\n4\t7\n5\t7\n6\t15\n7\t65223\n"
    rejected = {r.line: r.reason for r in spark.read.parquet(quarantine).collect()}
    assert rejected == {" 7": "not_an_integer", "bad": "not_an_integer", "": "empty",
                        "2147483648": "out_of_range"}


def test_fail_mode_writes_nothing(spark, root, tmp_path):
    write_lines(spark, root, "number_lines", {"n0": ["1", "x"]})
    out = str(tmp_path / "never")
    with pytest.raises(Exception, match="malformed"):
        numbers.sort_numbers_job(spark, root, out_dir=out)
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_score_average_job(spark, root, tmp_path):
    # Made-up score lines.
    write_lines(spark, root, "score_lines", {"s0": ["ann 90", "bo 70", "cy -3"],
                                             "s1": ["ann 85", "bo 71 extra", "", "cy -4", "ann"]})
    out = str(tmp_path / "avg")
    got = [tuple(r) for r in scores.score_average_job(spark, root, out_dir=out,
                                                       on_error="drop", quarantine_dir=str(tmp_path / "q")).collect()]
    assert sorted(got) == [("ann", 87), ("bo", 70), ("cy", -3)]
    assert b"".join(folder_bytes(out)) == b"ann\t87\nbo\t70\ncy\t-3\n"


def test_grandparents_job_header_and_fan_out(spark, root, tmp_path):
    kids = [f"c{i} p" for i in range(11)] + ["x+y p", "p g", "child parent", "Tom Lucy"]
    write_lines(spark, root, "kinship_lines", {"k0": ["child parent"] + kids, "k1": ["a a", "nospace"]})
    out = str(tmp_path / "gp")
    got = sorted(tuple(r) for r in kinship.grandparents_job(spark, root, out_dir=out,
                                                             on_error="drop", quarantine_dir=str(tmp_path / "q")).collect())
    assert got == sorted([(f"c{i}", "g") for i in range(11)] + [("x+y", "g"), ("a", "a")])
    for content in folder_bytes(out):
        assert content.startswith(b"grandchild\tgrandparent\n")


def test_factory_address_job_matches_sample(spark, root, tmp_path):
    # The two-table sample: factory names with spaces, ids as text, an unmatched address.
    factories = ["factoryname addressId", "Beijing Red Star 1", "Shengzhen Thunder 3", "Guangzhou Honda 2",
                 "Beijing Rising 1", "Guangzhou Development Bank 2", "Tencent 3", "Bnak of Beijing 1"]
    addresses = ["addressId addressname", "1 Beijing", "2 Guangzhou", "3 shenzhen", "4 xuab"]
    write_lines(spark, root, "directory_lines", {"d/factory-0.txt": factories, "d/address-0.txt": addresses})
    out = str(tmp_path / "fa")
    got = sorted(tuple(r) for r in directory.factory_address_job(spark, root, out_dir=out,
                                                                  on_error="drop", quarantine_dir=str(tmp_path / "q")).collect())
    assert got == sorted([("Beijing Red Star", "Beijing"), ("Beijing Rising", "Beijing"),
                          ("Bnak of Beijing", "Beijing"), ("Guangzhou Honda", "Guangzhou"),
                          ("Guangzhou Development Bank", "Guangzhou"), ("Shengzhen Thunder", "shenzhen"),
                          ("Tencent", "shenzhen")])
    for content in folder_bytes(out):
        assert content.startswith(b"factoryname\taddressname\n")


def test_read_corpus_files_exact_file_bytes(spark, root, tmp_path):
    from pyspark.sql import functions as F

    def with_times(df):
        t = dt.datetime(2030, 1, 1)
        return (df.withColumn("written_at", F.lit(t))
                  .withColumn("ingested_at", F.lit(t) + F.expr("make_interval(0,0,0,0,0,0,line_id)")))

    write_lines(spark, root, "text_lines", {"p/a.txt": ["x", "y\rz", "", None],
                                            "p/b.txt": [""], "c": ["last\n"]}, with_times)
    out = str(tmp_path / "files")
    got = sorted(tuple(r) for r in corpus.read_corpus_files(spark, root, out_dir=out).collect())
    assert got == sorted([("p/a.txt", "x"), ("p/a.txt", "y"), ("p/a.txt", "z"), ("p/a.txt", ""),
                          ("c", "last")])


def test_landed_paths_with_awkward_characters(spark, tmp_path):
    from linebatch.sources.lines import land_text_files, read_landed_files

    rows = [("x=y/%2 c+1.txt", 1, "one"), ("0012", 1, "two"), ("a/b c.txt", 2, "four"), ("a/b c.txt", 1, "three")]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    out = str(tmp_path / "landed")
    land_text_files(df, out)
    got = sorted(tuple(r) for r in read_landed_files(spark, out).collect())
    assert got == sorted([("x=y/%2 c+1.txt", "one"), ("0012", "two"), ("a/b c.txt", "three"), ("a/b c.txt", "four")])
    parts = folder_bytes(out)
    assert sorted(parts) == sorted([b"one\n", b"two\n", b"three\nfour\n"])
