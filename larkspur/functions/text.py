"""Whitespace tokenizer.

Words are maximal runs of characters that are not white space, matching
Python's ``str.split()`` with no argument: case, punctuation and other Unicode
are kept, and blank or null text yields no word.  The split runs inside the JVM
as a regular expression, so it stays within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, exactly Python's str.split() set: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Written with \x{...} escapes, which both Java regex and RE2 understand.
WHITESPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"
EDGE_WHITESPACE_PATTERN = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def tokenize(text: Column | str) -> Column:
    """Array of the words of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text,
                                F.lit(WORD_PATTERN), 0)


def strip_whitespace(text: Column) -> Column:
    """``text`` without leading or trailing white space (same set as ``tokenize``)."""
    return F.regexp_replace(text, EDGE_WHITESPACE_PATTERN, "")
