"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from linebatch.functions.parsing import (
    INT_PATTERN,
    first_space_split,
    int_reject_reason,
    last_space_split,
    starts_with_ascii_digit,
    strict_int,
)
from linebatch.functions.tokens import (
    DELIMITERS,
    TOKEN_PATTERN,
    is_blank,
    token_array,
)
from linebatch.functions.timeparts import hour_start

__all__ = [
    "DELIMITERS", "TOKEN_PATTERN", "INT_PATTERN", "token_array", "is_blank",
    "strict_int", "int_reject_reason", "first_space_split",
    "last_space_split", "starts_with_ascii_digit", "hour_start",
]
