"""Items most like each other by the weighted features they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.ranking import top_n_per_group
from larkspur.session import shared_root

#: Items with more features are compared feature by feature: their combinations are too many.
MOST_COMBINED = 10


def most_alike(features: DataFrame, item: str, n: int, most_combined: int = MOST_COMBINED) -> DataFrame:
    """The ``n`` items most like each item: (item, rank, similar_id, similarity).

    ``features`` has one row per item and feature: ``item``, ``feature`` (a number) and
    a ``weight`` of at least 0.  Similarity is the summed weight of shared features; items
    that share none are left out.

    No pairs are formed within a feature, however common it is.  Each combination of
    features keeps ``n + 1`` items that have it, and an item looks up all combinations
    of its own.  That is exact: if a likely partner is not among those kept for what it
    shares with the item, ``n`` others that share as much are.  Only items with more than
    ``most_combined`` features are joined with all that share a feature, at a cost that
    grows with their number times that of all items.
    """
    shared_root(features.sparkSession)
    sets = (features.where("weight > 0").groupBy(F.col(item).alias("id"))
            .agg(F.array_sort(F.collect_list(F.struct("feature", "weight"))).alias("own")).checkpoint())
    few, many = sets.where(F.size("own") <= most_combined), sets.where(F.size("own") > most_combined)

    def total(parts):
        return F.aggregate(parts, F.lit(0.0), lambda sum_, x: sum_ + x["weight"])

    masks = F.sequence(F.lit(1), (F.pow(F.lit(2), F.size("own")) - 1).cast("int"))
    parts = F.transform(masks, lambda mask: F.filter("own", lambda _, i: F.getbit(mask, i) == 1))
    combinations = few.select("id", "own.feature", F.inline(F.transform(parts, lambda x: F.struct(
        F.xxhash64(x["feature"]).alias("combination"), total(x).alias("weight")))))
    holders = (top_n_per_group(combinations, ["combination"], [F.asc("id")], n + 1)
               .groupBy("combination").agg(F.collect_list(F.struct("id", "feature")).alias("holders"))
               .where(F.size("holders") > 1))
    # Of an item's combinations, those that weigh less than one with n others are not needed.
    found = (combinations.select("id", "combination", "weight").join(holders, "combination")
             .groupBy("id").agg(F.collect_list(F.struct("weight", "holders")).alias("found"),
                                F.max(F.when(F.size("holders") > n, F.col("weight"))).alias("enough")))
    needed = F.filter("found", lambda x: x["weight"] >= F.coalesce("enough", F.lit(0.0)))
    others = F.filter(F.array_distinct(F.flatten(needed["holders"])), lambda x: x["id"] != F.col("id"))
    scored = F.transform(others, lambda x: F.struct(
        total(F.filter("own", lambda y: F.array_contains(x["feature"], y["feature"]))).alias("similarity"),
        x["id"].alias("similar_id")))
    best = found.join(few, "id").select("id", F.inline(F.slice(F.sort_array(scored, asc=False), 1, n)))

    listed = many.select(F.col("id").alias("wide"), F.inline("own"))
    pairs = (listed.join(sets.select("id", F.explode("own.feature").alias("feature")), "feature").where("id <> wide")
             .groupBy("wide", "id").agg(F.sum("weight").alias("similarity")))
    best = (best.select("id", "similar_id", "similarity")
            .union(pairs.select("wide", "id", "similarity"))
            .union(pairs.join(few.select("id"), "id").select("id", "wide", "similarity")))
    ranked = top_n_per_group(best, ["id"], [F.desc("similarity"), F.asc("similar_id")], n)
    return ranked.select(F.col("id").alias(item), "rank", "similar_id", "similarity")
