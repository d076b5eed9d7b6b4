"""Connected components: of a small link matrix, and of a graph that fits no machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import shared_root


def first_connected(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the first node it is connected to."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(np.where(linked, label, len(label)).min(1), label)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node of (a, b) edges: (node, component).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Nodes without an
    edge to another node are not listed.  A node with very many edges is no
    trouble: its smallest neighbour is found by partial aggregation and written
    first, so that the join back to its edges can be split over tasks.
    """
    shared_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links, before = links.distinct().checkpoint(), None
    while True:
        # To the larger neighbours of each node, through its edges in both directions.
        smallest = (links.select(F.col("high").alias("node"), F.col("low").alias("other"))
                    .union(links.select("low", "high")).groupBy("node")
                    .agg(F.least(F.min("other"), F.first("node")).alias("least")).checkpoint())
        links = (links.withColumnRenamed("low", "node").join(smallest, "node")
                 .select("high", F.col("least").alias("low")).distinct())
        # To each node itself and its smaller neighbours.
        lowest = links.groupBy("high").agg(F.min("low").alias("least"))
        links = (links.join(lowest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(lowest.select("high", "least")).where("high <> low").distinct().checkpoint())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select("low", "low").distinct())
