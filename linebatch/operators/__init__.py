"""Reusable table operators: text, relational, joins, ordering, graph and sketches."""

from linebatch.operators.ordering import (
    distinct_positions,
    global_row_number,
    numbered_in_order,
    prefix_positions,
    range_bucket,
    top_k,
    total_sort,
)
from linebatch.operators.relational import (
    distinct_rows,
    drop_header_rows,
    equi_join,
    group_int_average,
    two_hop,
    union_all,
    union_distinct,
)
from linebatch.operators.text import bigrams, explode_tokens, word_count

__all__ = [
    "explode_tokens", "word_count", "bigrams", "drop_header_rows", "equi_join", "two_hop",
    "group_int_average", "distinct_rows", "union_all", "union_distinct",
    "total_sort", "range_bucket", "prefix_positions", "numbered_in_order",
    "distinct_positions", "global_row_number", "top_k",
]
