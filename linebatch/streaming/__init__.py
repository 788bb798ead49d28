"""Structured Streaming and incremental versions of the jobs, restartable from their checkpoints."""

from linebatch.streaming.jobs import (
    first_arrivals_stream,
    read_landed,
    run_dedup_lines_merge,
    run_dedup_redeliveries,
    run_distinct_lines,
    run_score_average,
    run_windowed_word_count,
    run_word_count,
    run_word_count_incremental,
    word_count_stream,
)
from linebatch.streaming.results import append_to, read_current

__all__ = [
    "read_landed", "first_arrivals_stream", "word_count_stream", "run_dedup_redeliveries",
    "run_distinct_lines", "run_word_count", "run_windowed_word_count", "run_score_average",
    "run_dedup_lines_merge", "run_word_count_incremental", "append_to", "read_current",
]
