"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component``.  Each round moves the larger neighbours
    of every node, then the smaller ones, to its smallest neighbour, so the
    number of rounds grows with the logarithm of the longest path.  Minima are
    taken before the shuffle and stored, so the joins can split a node that has
    very many edges.  Only counts reach the driver.  Edges with a null end are
    ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = stored(both.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        moved = stored(both.where("b > a").join(low, "a")
                       .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "edges")
        low = stored(moved.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        edges = stored(moved.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(low).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def lowest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 linked pairwise, the smallest node each one can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, label[left], low)
        np.minimum.at(after, label[right], low)
        after = after[after]
        if (after == label).all():
            return label
        label = after
