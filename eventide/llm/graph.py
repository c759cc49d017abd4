"""Connected components of links between documents, computed by Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from eventide.session import cut_lineage


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of the component of each of ``n`` nodes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) from links (a, b).

    Alternates two star contractions until every node points at the smallest
    id of its component; the links never outnumber the first ones."""
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("hub"), F.least("a", "low").alias("low"))
        # Larger neighbours of a node move to its smallest neighbour.
        large = (both.join(low, F.col("a") == F.col("hub")).where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # Smaller neighbours, and the node itself, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "hub")
        small = large.join(least, F.col("a") == F.col("hub"))
        links = cut_lineage(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(least.select("hub", "low")).where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
