"""Column expressions shared by the operators: strict number parsing and tokenizing."""

from linework.functions.numbers import (
    count_line_fields,
    count_or_null,
    fail_unless,
    int_or_null,
    long_or_null,
    pair_fields,
    pair_is_valid,
    pair_or_null,
    strict_count_line,
    strict_int,
    strict_long,
    strict_pair,
)
from linework.functions.tokens import space_tokens, text_lines

__all__ = [
    "count_line_fields",
    "count_or_null",
    "fail_unless",
    "int_or_null",
    "long_or_null",
    "pair_fields",
    "pair_is_valid",
    "pair_or_null",
    "space_tokens",
    "strict_count_line",
    "strict_int",
    "strict_long",
    "strict_pair",
    "text_lines",
]
