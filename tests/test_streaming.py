"""Streaming jobs on small landed batches built here, run several times as restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from linebatch.streaming import jobs
from linebatch.streaming.jobs import CORPUS_SCHEMA, LINE_SCHEMA
from linebatch.streaming.results import append_to, read_current

T0 = dt.datetime(2030, 1, 1)


def corpus_rows(specs):
    """(line_id, path, line_no, line, written hour, arrival minute) -> corpus rows."""
    return [(i, p, n, line, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(minutes=m))
            for i, p, n, line, h, m in specs]


def land(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}")


def test_first_arrivals_and_word_counts_across_restarts(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # Made-up corpus lines; (f, 2) arrives twice with different text, the later copy must not count.
    batch1 = corpus_rows([(1, "f", 1, "a b", 0, 1), (2, "f", 2, "c", 0, 2), (5, "g", 1, None, 0, 3)])
    batch2 = corpus_rows([(3, "f", 2, "changed text", 0, 50), (4, "g", 2, "a a", 1, 51)])
    land(spark, landing, batch1, CORPUS_SCHEMA, "arrivals-0001")
    first = jobs.run_dedup_redeliveries(spark, f"{landing}/*", f"{work}/lines", f"{work}/ck-lines")
    assert first.count() == 3
    land(spark, landing, batch2, CORPUS_SCHEMA, "arrivals-0002")
    kept = {(r.path, r.line_no): r.line_id for r in
            jobs.run_dedup_redeliveries(spark, f"{landing}/*", f"{work}/lines", f"{work}/ck-lines").collect()}
    assert kept == {("f", 1): 1, ("f", 2): 2, ("g", 1): 5, ("g", 2): 4}

    counts = {r.word: r.cnt for r in jobs.run_word_count_incremental(spark, f"{landing}/*", f"{work}/inc").collect()}
    assert counts == {"a": 3, "b": 1, "c": 1}
    rerun = {r.word: r.cnt for r in jobs.run_word_count_incremental(spark, f"{landing}/*", f"{work}/inc").collect()}
    assert rerun == counts

    every_row = {r.word: r.cnt for r in
                 jobs.run_word_count(spark, f"{landing}/*", f"{work}/wc", f"{work}/ck-wc", 1).collect()}
    assert every_row == {"a": 3, "b": 1, "c": 1, "changed": 1, "text": 1}


def test_distinct_lines_keep_first_arrival(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, landing, corpus_rows([(7, "f", 1, "x", 0, 5), (3, "f", 2, "x", 0, 5), (9, "f", 3, "", 0, 1)]),
         CORPUS_SCHEMA, "arrivals-0001")
    land(spark, landing, corpus_rows([(1, "g", 1, "x", 0, 60), (2, "g", 2, None, 0, 61)]),
         CORPUS_SCHEMA, "arrivals-0002")
    got = {r.line: r.first_line_id for r in
           jobs.run_distinct_lines(spark, f"{landing}/*", f"{work}/t", f"{work}/ck", 1).collect()}
    assert got == {"x": 3, "": 9}


def test_score_average_and_merge_with_a_relanded_batch(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # Made-up score lines.
    rows = [(1, "s", 1, "ann 5"), (2, "s", 2, "ann -8"), (3, "s", 3, "bo x"), (4, "s", 4, ""), (5, "s", 5, "bo 1")]
    land(spark, landing, rows[:3], LINE_SCHEMA, "arrivals-0001")
    jobs.run_score_average(spark, f"{landing}/*", f"{work}/avg", f"{work}/q", f"{work}/ck")
    land(spark, landing, rows[3:], LINE_SCHEMA, "arrivals-0002")
    got = {r.name: (r.lines, r.average) for r in
           jobs.run_score_average(spark, f"{landing}/*", f"{work}/avg", f"{work}/q", f"{work}/ck").collect()}
    assert got == {"ann": (2, -1), "bo": (1, 1)}
    assert [r.line for r in spark.read.parquet(f"{work}/q").collect()] == ["bo x"]

    land(spark, landing, rows[:3], LINE_SCHEMA, "arrivals-0003")
    merged = {r.line: (r.first_line_id, r.copies) for r in
              jobs.run_dedup_lines_merge(spark, f"{landing}/*", f"{work}/m", f"{work}/ck-m", 1).collect()}
    assert merged == {"ann 5": (1, 1), "ann -8": (2, 1), "bo x": (3, 1), "": (4, 1), "bo 1": (5, 1)}


def test_windowed_counts_drop_rows_behind_the_watermark(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, landing, corpus_rows([(1, "f", 1, "w", 0, 0), (2, "f", 2, "w", 48, 1)]), CORPUS_SCHEMA, "arrivals-0001")
    jobs.run_windowed_word_count(spark, f"{landing}/*", f"{work}/t", f"{work}/ck")
    # Written at hour 1, arriving after the watermark passed hour 24: dropped.
    land(spark, landing, corpus_rows([(3, "f", 3, "w", 1, 100), (4, "f", 4, "w", 47, 101)]),
         CORPUS_SCHEMA, "arrivals-0002")
    got = {(r.hour, r.cnt) for r in jobs.run_windowed_word_count(spark, f"{landing}/*", f"{work}/t", f"{work}/ck").collect()}
    assert got == {(T0, 1), (T0 + dt.timedelta(hours=48), 1), (T0 + dt.timedelta(hours=47), 1)}


def test_rows_of_a_replayed_batch_change_nothing(spark, tmp_path):
    table, schema = str(tmp_path / "t"), jobs.WORD_COUNT_SCHEMA
    assert read_current(spark, table, schema, ["word"]).count() == 0
    write = append_to(table)
    write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    # The first attempt of batch 1 stops after one of its two rows.
    write(spark.createDataFrame([("a", 3)], schema), 1)
    write(spark.createDataFrame([("a", 3), ("c", 1)], schema), 1)
    assert {r.word: r.cnt for r in read_current(spark, table, schema, ["word"]).collect()} == {"a": 3, "b": 2, "c": 1}


def test_current_counts_are_found_without_sorting(spark, tmp_path, capsys):
    table = str(tmp_path / "t")
    append_to(table)(spark.createDataFrame([(T0, "a", 1)], jobs.HOURLY_COUNT_SCHEMA), 0)
    current = read_current(spark, table, jobs.HOURLY_COUNT_SCHEMA, ["hour", "word"])
    current.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_first_arrivals_are_stored_once(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    run = lambda: jobs.run_distinct_lines(spark, f"{landing}/*", f"{work}/t", f"{work}/ck")
    land(spark, landing, corpus_rows([(1, "f", 1, "x", 0, 1), (2, "f", 2, "x", 0, 2)]), CORPUS_SCHEMA, "arrivals-0001")
    run()
    land(spark, landing, corpus_rows([(3, "g", 1, "x", 0, 3), (4, "g", 2, "y", 0, 4)]), CORPUS_SCHEMA, "arrivals-0002")
    assert {r.line: r.first_line_id for r in run().collect()} == {"x": 1, "y": 4}
    assert sorted(r.line for r in spark.read.parquet(f"{work}/t").collect()) == ["x", "y"]


def test_a_run_stopped_after_writing_repeats_nothing(spark, tmp_path, monkeypatch):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    run = lambda: jobs.run_word_count_incremental(spark, f"{landing}/*", work)
    land(spark, landing, corpus_rows([(1, "f", 1, "a b", 0, 1), (2, "f", 2, "a", 0, 2)]), CORPUS_SCHEMA, "arrivals-0001")

    def stopping(table):
        def write(rows, batch):
            append_to(table)(rows, batch)
            raise RuntimeError("stopped before the batch was committed")

        return write

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "append_to", stopping)
        with pytest.raises(Exception, match="stopped before"):
            run()
    assert {r.word: r.cnt for r in run().collect()} == {"a": 2, "b": 1}


def test_files_with_old_modification_times_are_read(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    run = lambda: {r.word: r.cnt for r in jobs.run_word_count(spark, f"{landing}/*", f"{work}/t", f"{work}/ck").collect()}
    land(spark, landing, corpus_rows([(1, "f", 1, "new", 0, 1)]), CORPUS_SCHEMA, "arrivals-0001")
    assert run() == {"new": 1}
    land(spark, landing, corpus_rows([(2, "f", 2, "old", 0, 2)]), CORPUS_SCHEMA, "arrivals-0002")
    for file in glob.glob(f"{landing}/arrivals-0002/*.parquet"):
        nine_days_ago = os.path.getmtime(file) - 9 * 86400
        os.utime(file, (nine_days_ago, nine_days_ago))
    assert run() == {"new": 1, "old": 1}
