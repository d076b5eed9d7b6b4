"""How central members are in the network of the groups they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import run_folder

#: Steps between two looks at the error, each of which writes the scores so far.
STEPS = 4


def link_scores(memberships: DataFrame, group: str, member: str, damping: float = 0.85,
                error: float = 1e-6) -> DataFrame:
    """(member, score) of everyone who shares a group, to within the relative ``error``.

    Partners are linked as often as they share a group, and hand on their score in
    proportion: ``score = 1 - damping + damping * sum(partner's score * link / partner's
    links)``.

    No pairs are formed: a group's total, less one's own part, is what its other members
    hand on, so a step costs one pass over the memberships whatever the size of a group.
    Each step also looks back at the one before (Chebyshev iteration), which needs about a
    quarter of the steps of plain repetition.
    """
    spark = memberships.sparkSession
    folder = run_folder(spark, "link_scores")
    members = memberships.select(F.col(group).alias("group"), F.col(member).alias("member")).distinct()
    shared = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    members.join(shared, "group").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    # ``part`` is a member's score per link.  It starts from the mean score, 1.
    degree = F.sum(F.col("size") - 1)
    scores = links.groupBy("member").agg(F.count("*").alias("groups"), degree.alias("degree"), (1 / degree).alias("part"))
    scores = scores.select("*", F.lit(0.0).alias("before"), F.lit(0.0).alias("change"))
    links, weight, round_ = links.select("group", "member"), 1.0, 0
    while True:
        for _ in range(STEPS):
            totals = links.join(scores.select("member", "part"), "member").groupBy("group").agg(F.sum("part").alias("total"))
            received = links.join(totals, "group").groupBy("member").agg(F.sum("total").alias("received"))
            plain = (1 - damping + damping * (F.col("received") - F.col("groups") * F.col("part"))) / F.col("degree")
            scores = (scores.join(received, "member").withColumn("plain", plain)
                      .select("member", "groups", "degree",
                              (weight * (F.col("plain") - F.col("before")) + F.col("before")).alias("part"),
                              F.col("part").alias("before"), F.abs(F.col("plain") - F.col("part")).alias("change")))
            weight = 1 / (1 - damping ** 2 * weight / (2 if weight == 1 else 4))
        scores.write.parquet(f"{folder}/scores-{round_}")
        scores = spark.read.parquet(f"{folder}/scores-{round_}")
        change, least = scores.agg(F.max("change"), F.min("before")).first()
        # What a plain step changes at most bounds how far the parts before it were off.
        if change is None or change <= error * (1 - damping) * least:
            return scores.select(F.col("member").alias(member), (F.col("before") * F.col("degree")).alias("score"))
        round_ += 1
