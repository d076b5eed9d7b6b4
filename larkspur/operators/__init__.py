"""Reusable DataFrame operators; each takes DataFrames and returns a lazy DataFrame."""

from larkspur.operators.alike import most_alike
from larkspur.operators.cleaning import (
    drop_missing,
    fill_defaults,
    keep_at_least,
    keep_between,
    keep_not_null,
    usable,
)
from larkspur.operators.grouping import having_min_count, rating_stats, split_explode, usable_stats
from larkspur.operators.keyed_store import latest_per_key, live_at, within_lifetime
from larkspur.operators.profiling import (
    cleaning_audit,
    describe_numeric,
    missing_flags,
    missing_profile,
    row_count,
    schema_report,
)
from larkspur.operators.ranking import number_rows, top_k, top_n_per_group
from larkspur.operators.words import frequent_words, top_words_per_group, word_count, words

__all__ = [
    "cleaning_audit", "describe_numeric", "drop_missing", "fill_defaults",
    "frequent_words", "having_min_count", "keep_at_least", "keep_between",
    "keep_not_null", "latest_per_key", "live_at", "missing_flags",
    "missing_profile", "most_alike", "number_rows", "rating_stats", "row_count",
    "schema_report", "split_explode", "top_k", "top_n_per_group",
    "top_words_per_group", "usable", "usable_stats", "within_lifetime",
    "word_count", "words",
]
