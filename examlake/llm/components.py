"""Connected components of large link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.common import saved


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the given links connect.

    Each component becomes links from its smallest member to all others.
    """
    if not len(left):
        return left, right
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    other = root != np.arange(len(nodes))
    return nodes[root[other]], nodes[other]


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every linked node.

    ``links`` has the long columns a and b.  Nodes are renamed to a one-to-one
    hash, which puts them in random order.  Every round each node moves to its
    smallest neighbour and on to that one's smallest; links within a place go
    away, so the graph shrinks by a constant factor a round, chains too.  Both
    sides of each join are plain shuffles of saved rows, so Spark can split a
    place that very many nodes share.
    """
    ends = links.where("a <> b").select("a", "b")
    ends = saved(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    places = saved(ends.select(F.col("a").alias("node")).distinct()
                   .select("node", F.xxhash64("node").alias("place")))
    ends = saved(ends.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    while not ends.isEmpty():
        step = saved(ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("next")))
        second = step.select(F.col("a").alias("next"), F.col("next").alias("after"))
        moves = saved(step.join(second, "next").select(F.col("a").alias("place"), F.col("after").alias("next")))
        places = saved(places.join(moves, "place", "left").select("node", F.coalesce("next", "place").alias("place")))
        ends = saved(ends.join(moves.toDF("a", "next_a"), "a").join(moves.toDF("b", "next_b"), "b")
                     .where("next_a <> next_b").select(F.col("next_a").alias("a"), F.col("next_b").alias("b")).distinct())
    smallest = saved(places.groupBy("place").agg(F.min("node").alias("component")))
    return places.join(smallest, "place").select("node", "component")
