"""Dealing rows to weighted shards by rendezvous hashing.

Every shard scores a row from a hash of the row's key and the shard's number; the
highest score wins.  A row's shard therefore depends on nothing but its key and
the shards, and a new shard only takes the rows that it now scores highest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.texts import column
from larkspur.session import run_folder


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that scores ``key`` highest.

    A shard's part of the keys is its weight over the sum of all weights.  Null is
    a key like any other.
    """

    def score(shard: int, weight: float) -> Column:
        drawn = (F.pmod(F.xxhash64(F.lit(shard), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((F.lit(float(weight)) / -F.ln(drawn)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*(score(i, w) for i, w in enumerate(weights))))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], *, new_weight: float = 1.0, text: str = "text",
                  key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Shard and place of every row, and its shard once one more is added.

    Returns one row per row of ``docs``: the key, ``size`` (UTF-8 bytes of the text
    plus 1; a null text has none), ``text_crc32``, ``shard``, ``slot`` (0, 1, 2 ...
    within the shard) and ``grown_shard``, then the ``keep`` columns, which must have
    other names.  Rows that repeat a key share its shard
    and have slots of their own.

    Slots need no shard in one task: rows are numbered within each partition and
    shard, and shifted by what earlier partitions hold.
    """
    value = F.coalesce(column(text).cast("string"), F.lit(""))
    rows = docs.select(
        column(key).alias("id"), (F.octet_length(value) + 1).cast("long").alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        rendezvous_shard(column(key), weights).alias("shard"),
        rendezvous_shard(column(key), [*weights, new_weight]).alias("grown_shard"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
        *(column(c).alias(f"_keep_{i}_") for i, c in enumerate(keep)))
    folder = run_folder(docs.sparkSession, "sharding")
    rows.write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (rows.withColumn("inside", inside).join(starts, ["shard", "part"])
            .select(F.col("id").alias(key), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("inside")).alias("slot"), "grown_shard",
                    *(F.col(f"_keep_{i}_").alias(c) for i, c in enumerate(keep))))
