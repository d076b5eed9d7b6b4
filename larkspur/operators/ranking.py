"""Sorting, top-k and numbering rows within groups.

* ``top_k`` plans as ``TakeOrderedAndProject``: each partition keeps its own k
  best rows, so only k rows per partition cross the network.
* ``top_n_per_group`` filters a ``row_number`` window on a literal, which Spark
  plans with ``WindowGroupLimit`` *before* the shuffle: a hot group sends at most
  n rows per partition instead of all of its rows.
* ``number_rows`` numbers every row of a group (or the whole table) without
  funnelling a group into one task: rows are range-partitioned on the sort key,
  numbered inside each partition, and shifted by the counts of earlier
  partitions.  A skewed group simply spans several partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import shared_root


# Bounds on the (partition, group) spans joined by broadcast: their number, and
# their measured size (group key bytes plus a fixed part for the partition id,
# three longs and row overhead).
MAX_BROADCAST_SPANS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
_SPAN_FIXED_BYTES = 48


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a global top-k, no full sort)."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1..n within each group of ``keys`` in ``order``.

    Ties get different numbers; put a unique column last in ``order`` to make
    the numbering deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``out``, the 1-based place of each row within its ``keys`` group in ``order``.

    With no keys the place is global.  The sorted rows are checkpointed once (to the
    session's checkpoint dir) so the partition boundaries used for the counts
    and for the final numbering are the same even if executors are lost.
    Without ``partitions``, adaptive execution sizes the ranges (merging
    adjacent ones keeps the order).
    """
    shared_root(df.sparkSession)  # makes sure a checkpoint dir is set
    sort_key = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (df.repartitionByRange(*sort_key) if partitions is None
              else df.repartitionByRange(partitions, *sort_key))
    sorted_rows = (ranged.sortWithinPartitions(*sort_key)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_idx", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    # One row per (partition, group): at most partitions + groups rows.
    spans = sorted_rows.groupBy("_part", *keys).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col("_part").alias("_span_part"),
        *[F.col(k).alias(f"_span_key{i}") for i, k in enumerate(keys)],
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")).checkpoint(eager=True)
    # Without keys there is one span per partition; with keys, broadcast only
    # after measuring them, so the sorted rows are never shuffled for the join.
    if not keys or _small_enough(spans, [f"_span_key{i}" for i in range(len(keys))]):
        spans = F.broadcast(spans)
    # Null-safe: a null key (sorted first) is a group like any other.
    cond = F.col("_part") == F.col("_span_part")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_span_key{i}"))
    return (sorted_rows.join(spans, cond, "inner")
            .withColumn(out, (F.col("_idx") - F.col("_first") + F.col("_before") + 1)
                        .cast("bigint"))
            .drop("_part", "_idx", "_first", "_before", "_span_part",
                  *[f"_span_key{i}" for i in range(len(keys))]))


def _small_enough(spans: DataFrame, key_cols: Sequence[str]) -> bool:
    """Whether ``spans`` is within both broadcast bounds (one aggregate, one row back)."""
    row_bytes = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0))
                     for c in key_cols), F.lit(_SPAN_FIXED_BYTES))
    n, size = spans.agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return n <= MAX_BROADCAST_SPANS and (size or 0) <= MAX_BROADCAST_BYTES
