"""Column expressions built only from Spark SQL functions (no Python UDFs)."""

from larkspur.functions.missing import is_missing
from larkspur.functions.numbers import (
    mean_exact,
    mean_rounded,
    mean_rounding_aggs,
    plain_decimal_text,
)
from larkspur.functions.text import WHITESPACE_CLASS, WORD_PATTERN, tokenize

__all__ = [
    "WHITESPACE_CLASS",
    "WORD_PATTERN",
    "is_missing",
    "mean_exact",
    "mean_rounded",
    "mean_rounding_aggs",
    "plain_decimal_text",
    "tokenize",
]
