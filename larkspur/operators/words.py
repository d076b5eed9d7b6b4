"""Word counting over text columns.

Tokenizing and counting stay in the JVM: ``regexp_extract_all`` splits a line,
``explode`` yields the words and ``groupBy().count()`` combines counts on each
partition before the shuffle, so a handful of very common words costs one
partial count per partition rather than one row per occurrence.
"""

from __future__ import annotations

import math
from decimal import Decimal
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.text import tokenize
from larkspur.operators.ranking import top_n_per_group


def words(df: DataFrame, text_col: str, keep: Sequence[str] = (),
          position: str | None = None, out: str = "word") -> DataFrame:
    """One row per word occurrence of ``text_col``, with ``keep`` columns carried.

    ``position`` (1-based place of the word in its text) is added when named.
    Null and blank texts give no row.
    """
    tokens = tokenize(F.col(text_col))
    if position:
        return (df.select(*keep, F.posexplode(tokens).alias("_pos", out))
                .select(*keep, (F.col("_pos") + 1).cast("int").alias(position), out))
    return df.select(*keep, F.explode(tokens).alias(out))


def word_count(df: DataFrame, text_col: str, keys: Sequence[str] = (),
               out: str = "word_count") -> DataFrame:
    """Occurrences of each distinct word (exact text) per group of ``keys``."""
    return (words(df, text_col, keep=keys)
            .groupBy(*keys, "word").agg(F.count(F.lit(1)).alias(out)))


def top_words_per_group(df: DataFrame, text_col: str, keys: Sequence[str],
                        n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each group, ranked 1..n (ties by word)."""
    counts = word_count(df, text_col, keys)
    return top_n_per_group(counts, keys, [F.desc("word_count"), F.asc("word")], n)


def frequent_words(df: DataFrame, text_col: str, support: float = 0.001,
                   error: float = 0.0005) -> DataFrame:
    """Words making up at least ``support`` of all words, with approximate counts.

    Every word with true count c >= support * N is returned and none with
    c < error * N; ``est_count`` never overcounts and undercounts by less than
    ``error * N``.  Each partition keeps a Misra-Gries summary of at most
    ceil(1 / error) counters (bounded memory whatever the vocabulary), the
    summaries are summed per word in a distributed aggregate, and words whose
    summed estimate reaches ``error * N`` are kept.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    capacity = math.ceil(1 / error)

    def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Summary of one partition with at most `capacity` counters.  Arrow
        # batches are counted exactly and merged in; whenever the summary
        # exceeds capacity, every counter drops by the (capacity+1)-th largest
        # and non-positive ones go.  A count undercounts the truth by at most
        # (words in this partition) / (capacity + 1).  A last row with a null
        # word carries minus the partition's number of words, so it can never
        # pass the final threshold.  Defined inside so that executors receive
        # it by value, without importing this package.
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            summary = summary.add(batch["word"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        words_col = [*summary.index.astype(object), None]
        yield pd.DataFrame({"word": words_col, "est_count": [*summary.values, -seen]})

    summaries = words(df, text_col).mapInPandas(misra_gries, "word string, est_count bigint")
    sums = summaries.groupBy("word").agg(F.sum("est_count").alias("est_count"))
    # N, the number of words, as a scalar subquery over the same aggregate
    # (Spark reuses its shuffle).
    total = sums.select(F.sum(F.when(F.col("word").isNull(), -F.col("est_count")))).scalar()
    return (sums.where(F.col("est_count") >= total * F.lit(Decimal(str(error))))
            .select("word", F.col("est_count").cast("bigint").alias("est_count")))
