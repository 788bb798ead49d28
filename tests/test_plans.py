"""Physical plans: no Python evaluation, no Cartesian products, pruned scans, bounded single-task steps."""

from __future__ import annotations

import re

import pytest

from linebatch.plans import corpus, directory, documents, kinship, numbers, records, scores

MODULES = (corpus, records, numbers, scores, kinship, directory, documents)

# Queries whose plans gather rows in one task, and why that is bounded.
SINGLE_TASK_ALLOWED = {
    "approx_distinct_lines": "merge of one sketch per task",
    "approx_distinct_words": "merge of one sketch per task",
    "approx_number_quantiles": "merge of one sketch per task",
    "distinct_value_positions": "offsets: one row per partition",
    "score_average_ranking": "offsets: one row per partition",
    "total_sort_numbers": "offsets: one row per partition",
    "exact_quantiles": "offsets: one row per partition; seven wanted ranks",
}

# Lazily planned queries (the others write or checkpoint while they are built).
LAZY = ["word_count_per_file", "document_frequency", "top_words", "bigram_count", "hourly_word_count",
        "word_first_seen", "approx_distinct_words", "distinct_lines", "approx_distinct_lines",
        "union_all_lines", "union_distinct_lines", "file_inventory", "redelivery_report",
        "duplicate_line_report", "distinct_lines_per_file", "bucket_histogram", "value_frequency",
        "exact_quantiles", "approx_number_quantiles", "largest_values", "score_totals",
        "score_average_ranking", "grandparent_pair_counts", "great_grandparents", "kin_degrees",
        "kin_roots_leaves", "factories_without_address", "addresses_without_factory",
        "factories_per_address", "address_id_conflicts", "word_count_documents",
        "distinct_value_positions", "total_sort_numbers", "tokenize_lines"]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _formatted(df) -> str:
    qe = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(qe, "formatted")


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, sf0001, name):
    plan = _formatted(_query(name)(spark, sf0001))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan
    if "BroadcastNestedLoopJoin" in plan:
        assert name == "exact_quantiles"
    if "SinglePartition" in plan:
        assert name in SINGLE_TASK_ALLOWED, plan


@pytest.mark.parametrize("name, columns", [
    ("word_count_documents", "struct<text:string>"),
    ("distinct_lines", "struct<line:string>"),
    ("hourly_word_count", "struct<line:string,written_at:timestamp>"),
    ("redelivery_report", "struct<path:string,line_no:bigint,line:string>"),
])
def test_scans_read_only_needed_columns(spark, sf0001, name, columns):
    plan = _formatted(_query(name)(spark, sf0001))
    assert set(re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)) == {columns}


def test_partial_aggregation_before_shuffle(spark, sf0001):
    plan = _formatted(corpus.word_count_per_file(spark, sf0001))
    assert "partial_count" in plan
