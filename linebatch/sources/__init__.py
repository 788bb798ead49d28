"""Table readers, line parsers with quarantine, and tab-separated writers."""

from linebatch.sources.lines import land_text_files, read_landed_files, read_lines
from linebatch.sources.loaders import (
    directory_rejects,
    edge_rejects,
    integer_rejects,
    load_directory,
    load_edges,
    load_integers,
    load_scores,
    parse_directory,
    parse_edges,
    parse_integers,
    parse_scores,
    score_rejects,
    valid_integers,
)
from linebatch.sources.tables import LINE_TABLES, read_table, table_path
from linebatch.sources.writers import (
    read_tsv,
    read_tsv_header,
    read_tsv_lines,
    tsv_line,
    write_tsv,
    write_tsv_header,
)

__all__ = [
    "read_lines", "land_text_files", "read_landed_files", "read_table", "table_path",
    "LINE_TABLES", "parse_scores", "load_scores", "score_rejects", "parse_integers",
    "load_integers", "valid_integers", "integer_rejects", "parse_edges", "load_edges",
    "edge_rejects", "parse_directory", "load_directory", "directory_rejects",
    "tsv_line", "write_tsv", "write_tsv_header", "read_tsv", "read_tsv_header",
    "read_tsv_lines",
]
