"""Each query with a SQL statement of its result, compared with DuckDB over the sf0.01 tables."""

from __future__ import annotations

from functools import partial, update_wrapper

import pytest

from linebatch.plans import corpus, deliveries, directory, documents, kinship, numbers, records, scores, vocabulary
from tests.helpers import assert_same_bag, duckdb_over


def dropping(job):
    """``job`` with malformed lines left out; the tables hold some."""
    return update_wrapper(partial(job, on_error="drop"), job)


CASES = [
    (corpus.word_count_job, corpus.WORD_COUNT_SQL),
    (corpus.tokenize_lines, corpus.TOKENIZE_LINES_SQL),
    (corpus.word_count_per_file, corpus.WORD_COUNT_PER_FILE_SQL),
    (corpus.document_frequency, corpus.DOCUMENT_FREQUENCY_SQL),
    (corpus.top_words, corpus.TOP_WORDS_SQL),
    (corpus.bigram_count, corpus.BIGRAM_COUNT_SQL),
    (corpus.inverted_index, corpus.INVERTED_INDEX_SQL),
    (corpus.hourly_word_count, corpus.HOURLY_WORD_COUNT_SQL),
    (corpus.word_first_seen, corpus.WORD_FIRST_SEEN_SQL),
    (corpus.distinct_lines, corpus.DISTINCT_LINES_SQL),
    (corpus.union_all_lines, corpus.UNION_ALL_LINES_SQL),
    (corpus.union_distinct_lines, corpus.UNION_DISTINCT_LINES_SQL),
    (corpus.file_inventory, corpus.FILE_INVENTORY_SQL),
    (corpus.redelivery_report, corpus.REDELIVERY_REPORT_SQL),
    (corpus.dedup_redeliveries, corpus.DEDUP_REDELIVERIES_SQL),
    (corpus.read_corpus_files, corpus.READ_CORPUS_FILES_SQL),
    (corpus.late_file_report, corpus.LATE_FILE_REPORT_SQL),
    (vocabulary.file_keywords_job, vocabulary.FILE_KEYWORDS_SQL),
    (vocabulary.word_trends_job, vocabulary.WORD_TRENDS_SQL),
    (deliveries.corpus_as_of, deliveries.CORPUS_AS_OF_SQL),
    (deliveries.missing_line_runs, deliveries.MISSING_LINE_RUNS_SQL),
    (records.dedup_lines_job, records.DEDUP_LINES_SQL),
    (records.duplicate_line_report, records.DUPLICATE_LINE_REPORT_SQL),
    (records.distinct_lines_per_file, records.DISTINCT_LINES_PER_FILE_SQL),
    (dropping(numbers.load_integers_table), numbers.LOAD_INTEGERS_SQL),
    (numbers.number_line_rejects, numbers.NUMBER_LINE_REJECTS_SQL),
    (numbers.total_sort_numbers, numbers.TOTAL_SORT_NUMBERS_SQL),
    (dropping(numbers.sort_numbers_job), numbers.SORT_NUMBERS_SQL),
    (numbers.range_buckets, numbers.RANGE_BUCKETS_SQL),
    (numbers.bucket_histogram, numbers.BUCKET_HISTOGRAM_SQL),
    (numbers.value_frequency, numbers.VALUE_FREQUENCY_SQL),
    (numbers.distinct_value_positions, numbers.DISTINCT_VALUE_POSITIONS_SQL),
    (numbers.exact_quantiles, numbers.EXACT_QUANTILES_SQL),
    (numbers.largest_values, numbers.LARGEST_VALUES_SQL),
    (dropping(scores.load_scores_table), scores.LOAD_SCORES_SQL),
    (scores.score_line_rejects, scores.SCORE_LINE_REJECTS_SQL),
    (dropping(scores.score_average_job), scores.SCORE_AVERAGE_SQL),
    (scores.score_totals, scores.SCORE_TOTALS_SQL),
    (scores.score_average_ranking, scores.SCORE_AVERAGE_RANKING_SQL),
    (scores.score_median_by_name, scores.SCORE_MEDIAN_SQL),
    (dropping(scores.score_outliers_job), scores.SCORE_OUTLIERS_SQL),
    (dropping(kinship.load_edges_table), kinship.EDGES_SQL),
    (kinship.edge_line_rejects, kinship.EDGE_LINE_REJECTS_SQL),
    (dropping(kinship.grandparents_job), kinship.GRANDPARENTS_SQL),
    (kinship.grandparent_pair_counts, kinship.GRANDPARENT_PAIR_COUNTS_SQL),
    (kinship.great_grandparents, kinship.GREAT_GRANDPARENTS_SQL),
    (kinship.kin_degrees, kinship.KIN_DEGREES_SQL),
    (kinship.sibling_counts, kinship.SIBLING_COUNTS_SQL),
    (kinship.sibling_counts_by_kind, kinship.SIBLING_COUNTS_BY_KIND_SQL),
    (kinship.kin_roots_leaves, kinship.KIN_ROOTS_LEAVES_SQL),
    (dropping(directory.load_directory_table), directory.RELATIONS_SQL),
    (directory.directory_line_rejects, directory.DIRECTORY_LINE_REJECTS_SQL),
    (dropping(directory.factory_address_job), directory.FACTORY_ADDRESS_SQL),
    (directory.factories_without_address, directory.FACTORIES_WITHOUT_ADDRESS_SQL),
    (directory.addresses_without_factory, directory.ADDRESSES_WITHOUT_FACTORY_SQL),
    (directory.factories_per_address, directory.FACTORIES_PER_ADDRESS_SQL),
    (directory.address_id_conflicts, directory.ADDRESS_ID_CONFLICTS_SQL),
    (documents.word_count_documents, documents.WORD_COUNT_DOCUMENTS_SQL),
    (documents.word_count_by_language, documents.WORD_COUNT_BY_LANGUAGE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    root = sf001 if request.param == "sf0.01" else odd_dir
    return root, duckdb_over(root)


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    root, con = tables
    assert_same_bag(query(spark, root), con, sql)
