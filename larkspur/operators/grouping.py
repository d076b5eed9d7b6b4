"""Multi-valued attributes and per-group statistics."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.numbers import mean_exact, mean_rounded, mean_rounding_aggs
from larkspur.operators.cleaning import usable


def split_explode(df: DataFrame, col: str, out: str, sep: str = "/",
                  position: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per item of the ``sep``-separated list in ``col``.

    Items are neither trimmed nor de-duplicated and empty items stay
    (``'a//b/'`` gives ``a``, ``''``, ``b``, ``''``); ``''`` gives one empty item
    and null gives no row.  ``position`` (1-based) is added when named.
    ``keep`` limits the other columns carried along (default: all).
    """
    items = F.split(F.col(col), re.escape(sep), -1)
    carried = [c for c in (keep if keep is not None else df.columns)]
    if position:
        exploded = df.select(*carried, F.posexplode(items).alias("_pos", out))
        return exploded.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.select(*carried, F.explode(items).alias(out))


def rating_stats(df: DataFrame, keys: Sequence[str], value: str,
                 count_name: str = "movie_count", mean_name: str = "avg_rating",
                 digits: int = 2) -> DataFrame:
    """Rows and rounded mean per group.

    ``count_name`` counts every row (a null value still counts); the mean is over
    non-null values, rounded to ``digits`` decimals with halves away from zero,
    null when there is none and NaN when any value is NaN.
    """
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_name),
                 *mean_rounding_aggs(F.col(value), "_m"))
            .select(*keys, count_name, mean_rounded("_m", digits).alias(mean_name)))


def usable_stats(df: DataFrame, keys: Sequence[str], value: str,
                 count_name: str = "rated_count", mean_name: str = "mean_rating",
                 rounded_name: str | None = None, digits: int = 2) -> DataFrame:
    """Count and unrounded mean of the usable values (neither null nor NaN) per group.

    Groups with no usable value are kept, with count 0 and a null mean.  The
    mean is exact for values with at most six decimals (see
    ``larkspur.functions.numbers``).  When ``rounded_name`` is given, the mean
    is also returned rounded half to even.
    """
    v = F.when(usable(F.col(value)), F.col(value))
    out = df.groupBy(*keys).agg(F.count(v).alias(count_name), *mean_rounding_aggs(v, "_m"))
    cols = [*keys, count_name, mean_exact("_m").alias(mean_name)]
    if rounded_name:
        cols.append(mean_rounded("_m", digits, half_even=True).alias(rounded_name))
    return out.select(*cols)


def having_min_count(df: DataFrame, count_col: str, minimum: int = 10) -> DataFrame:
    """Keep groups whose ``count_col`` is at least ``minimum``."""
    return df.where(F.col(count_col) >= minimum)
