"""Short texts that are equal but for one character, without comparing all pairs.

A text has a deletion neighbourhood: itself and what is left of it without any one of
its characters.  Two texts that differ by one insertion, deletion or replacement have a
neighbour in common, so an equality join on hashes of neighbours finds all candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_neighbours(text: Column) -> Column:
    """Hashes of ``text`` and of all it becomes without one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), without))


def one_edit_apart(texts: DataFrame, group: str, text: str, least_length: int) -> DataFrame:
    """Pairs (group, a, b) of texts in the same group that one edit turns into each other.

    ``texts`` holds each text once per group; shorter ones than ``least_length``
    characters are in no pair.  ``a`` is the lower text.
    """
    near = (texts.where(F.length(text) >= least_length)
            .select(F.col(group).alias("group"), F.col(text).alias("a"), F.explode(deletion_neighbours(F.col(text))).alias("near")))
    return (near.join(near.withColumnRenamed("a", "b"), ["group", "near"])
            .where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
            .select(F.col("group").alias(group), "a", "b").distinct())
