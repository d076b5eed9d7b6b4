"""Telling most rows without a partner apart before a join, so that they need not be shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 2 MB however many keys there are.  With a million keys, 1 in 16 other rows is marked.
BITS = 1 << 24
_MAP_BITS = 1 << 15  # what Spark puts into one bitmap
_SLICE_BITS = 1 << 9  # looked up at once; a row copies its slice


def mark_possible(rows: DataFrame, keys: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with a boolean column ``mark``: false only if the integer ``key`` is not in ``keys``.

    Every row whose key is there is marked, and a few others; an exact join of the marked
    rows has to follow.  Rows stay where they are: only one bit per hash value is sent round.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BITS))
    maps = (keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / _MAP_BITS).alias("map"))
            .agg(F.bitmap_construct_agg(F.col("place") % _MAP_BITS).alias("bits")))
    each = _MAP_BITS // _SLICE_BITS
    slices = (maps.select("map", "bits", F.explode(F.sequence(F.lit(0), F.lit(each - 1))).alias("part"))
              .select((F.col("map") * each + F.col("part")).alias("_slice_"),
                      F.substring("bits", F.col("part") * (_SLICE_BITS // 8) + 1, F.lit(_SLICE_BITS // 8)).alias("_bits_")))
    bit = (place % _SLICE_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_bits_", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_slice_", F.floor(place / _SLICE_BITS)).join(F.broadcast(slices), "_slice_", "left")
            .withColumn(mark, F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False)))
            .drop("_slice_", "_bits_"))


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose integer ``key`` is not in ``keys``; only those that may have to go are shuffled."""
    marked = mark_possible(rows, keys, key, "_possible_")
    unsure = marked.where("_possible_").join(keys.select(key), key, "left_anti")
    return marked.where("not _possible_").unionByName(unsure).drop("_possible_")
