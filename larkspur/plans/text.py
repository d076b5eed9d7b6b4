"""Word frequencies over landed text lines.

Words are whitespace-separated tokens exactly as Python's ``str.split()``
defines them (see ``larkspur.functions.text``); ``Data``, ``data`` and
``data,`` are three different words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.text import tokenize
from larkspur.operators import phrases
from larkspur.operators.ranking import top_k, top_n_per_group
from larkspur.operators.words import frequent_words, top_words_per_group, word_count, words

TEXT = "line"


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: line_id, 1-based position, word."""
    return words(lines, TEXT, keep=("line_id",), position="position")


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct word over all lines."""
    return word_count(lines, TEXT)


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, most frequent first (ties by word)."""
    return top_k(word_counts(lines), [F.desc("word_count"), F.asc("word")], k)


def top_words_per_source(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each source file."""
    return top_words_per_group(lines, TEXT, ["source"], n).select(
        "source", "rank", "word", "word_count")


def source_keywords(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that best set each source apart from the others.

    A word scores its occurrences in the source times ln(sources / sources with the
    word), counting only sources with a word; ties go by word.
    """
    counts = word_count(lines, TEXT, ["source"])
    spread = counts.groupBy("word").agg(F.count("*").alias("source_count"))
    sources = counts.select(F.count_distinct("source")).scalar()
    scored = counts.join(spread, "word").withColumn(
        "score", F.col("word_count") * F.ln(sources / F.col("source_count")))
    return (top_n_per_group(scored, ["source"], [F.desc("score"), F.asc("word")], n)
            .select("source", "rank", "word", "word_count", "source_count", "score"))


def approx_top_words(lines: DataFrame, support: float = 0.001,
                     error: float = 0.0005) -> DataFrame:
    """Frequent words found in bounded memory, with approximate counts."""
    return frequent_words(lines, TEXT, support, error)


def source_stats(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines (null or white space only), words and
    distinct words.

    One pass over the lines: every word occurrence becomes a row, a blank line
    one row without a word, and each line's first row is marked, so counting
    per (source, word) first and per source second gives all four figures
    exactly, with a large file's vocabulary spread over the cluster.
    """
    rows = lines.select("source", F.posexplode_outer(tokenize(F.col(TEXT))).alias("pos", "word"))
    per_word = rows.groupBy("source", "word").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("starts"))
    has_word = F.col("word").isNotNull()
    return per_word.groupBy("source").agg(
        F.sum("starts").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~has_word, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("blank_lines"),
        F.coalesce(F.sum(F.when(has_word, F.col("n"))), F.lit(0)).cast("bigint").alias("words"),
        F.count_if(has_word).cast("bigint").alias("distinct_words"))


def frequent_phrases(lines: DataFrame) -> DataFrame:
    """Phrases of any length found in at least ten lines and one in 10,000, with their number of lines."""
    return phrases.frequent_phrases(lines, TEXT, out="line_count")
