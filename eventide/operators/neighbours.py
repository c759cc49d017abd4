"""Exact nearest-neighbour votes between two large tables.

Labelled points are dealt into cells around pivots. A row to label visits only
the cells that can hold one of its nearest points: the triangle inequality
gives the least distance to any point of a cell, and the points nearest to the
pivots bound the distance that has to be beaten. Cells with many points or
visitors are cut into blocks, so no group outgrows a task. Only the pivots and
their cells' radii pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from eventide.functions.hashing import uniform
from eventide.session import cut_lineage, ship_package

CELL_POINTS = 2_000      # points that a cell should hold
MOST_PIVOTS = 2_048
BLOCK_POINTS, BLOCK_VISITORS = 4_000, 20_000
ROUNDING = 1e-12         # relative; more than products of some hundred columns lose
SLACK = 1e-6             # relative; distances to pivots come from products and are rounded


@dataclass(frozen=True)
class Cells:
    """Pivots, and for each cell its number of points and its points' distances to the pivot."""

    pivots: np.ndarray
    points: np.ndarray
    nearest: np.ndarray   # the k least distances, infinite where there are fewer points
    farthest: np.ndarray

    def candidates(self, x: np.ndarray, k: int) -> np.ndarray:
        """Which cells (columns) may hold one of the k nearest points of each row."""
        gap = to_pivots(x, self.pivots)
        slack = SLACK * (1 + np.abs(x).max(initial=0) + np.abs(self.pivots).max(initial=0))
        close = np.argsort(gap, axis=1)[:, :8]
        reach = (np.take_along_axis(gap, close, 1)[:, :, None] + self.nearest[close]).reshape(len(x), -1)
        enough = reach.shape[1] >= k
        bound = np.partition(reach, k - 1, axis=1)[:, k - 1] if enough else np.full(len(x), np.inf)
        least = np.maximum(gap - self.farthest, self.nearest[:, 0] - gap)
        return (least <= bound[:, None] + slack) & (self.points > 0)


def to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact distances, column by column, so that equal points give equal results."""
    return paired_distances(x[:, None], y[None])


def paired_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    total = np.zeros(np.broadcast_shapes(x.shape, y.shape)[:-1])
    for j in range(x.shape[-1]):
        total += (x[..., j] - y[..., j]) ** 2
    return np.sqrt(total)


def _nearest_in_block(points: pd.DataFrame, rows: pd.DataFrame, cols: list[str], k: int) -> pd.DataFrame:
    """For each row the points up to its k-th distance within the block, and any that rounding can't tell from them.

    Products of matrices find these points; only their distances are computed
    exactly, column by column, so that equal points give equal results."""
    y, labels, votes = points[cols].to_numpy(float), points["label"].to_numpy(), points["votes"].to_numpy()
    lengths, k = (y ** 2).sum(1), min(k, len(y))
    found = []
    for at in range(0, len(rows), 256):
        part = rows.iloc[at:at + 256]
        x = part[cols].to_numpy(float)
        near = lengths - 2 * x @ y.T  # squared distances less the squared length of the row
        rounding = ROUNDING * ((x ** 2).sum(1) + lengths.max())
        last = np.partition(near, k - 1, axis=1)[:, k - 1] + rounding
        i, j = np.nonzero(near <= last[:, None])
        found.append(pd.DataFrame({"row": part["row"].to_numpy()[i], "label": labels[j], "votes": votes[j], "distance": paired_distances(x[i], y[j])}))
    return pd.concat(found)


def knn_vote(train: DataFrame, test: DataFrame, cols: list[str], key: str, label: str, k: int = 7) -> DataFrame:
    """The label that most of the ``k`` nearest train rows have, for each test row.

    Returns ``key``, ``label`` and ``share``, the winner's part of the votes.
    Train rows tied with the k-th distance vote too; of labels with equal votes
    the smallest wins. Features must not be null; ``key`` is unique in ``test``.
    An empty ``train`` gives an empty result."""
    spark = train.sparkSession
    ship_package(spark)
    kinds = dict(test.dtypes) | {"label": dict(train.dtypes)[label]}
    # Equal points with one label become one point with several votes.
    points = train.groupBy(*[(F.col(c).cast("double") + 0.0).alias(c) for c in cols], F.col(label).alias("label")).agg(F.count("*").alias("votes"))
    points = cut_lineage(points, "points")
    n = points.count()
    wanted = min(MOST_PIVOTS, max(1, n // CELL_POINTS), n)
    spread = points.withColumn("_u", uniform(F.concat_ws("|", *cols), 42)).orderBy("_u", *cols).limit(wanted)
    pivots = spread.select(*cols).toPandas().to_numpy(float)  # MOST_PIVOTS rows at most
    if not len(pivots):
        return test.select(key, F.lit(None).cast(kinds["label"]).alias(label), F.lit(None).cast("double").alias("share")).limit(0)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gap = to_pivots(batch[cols].to_numpy(float), pivots)
            yield batch.assign(cell=gap.argmin(1), gap=gap.min(1, initial=np.inf))

    shape = ", ".join(f"`{c}` double" for c in cols)
    dealt = cut_lineage(points.mapInPandas(deal, f"{shape}, label {kinds['label']}, votes long, cell int, gap double"), "cells")
    place = F.row_number().over(Window.partitionBy("cell").orderBy("gap"))
    summary = (dealt.select("cell", "gap", place.alias("place")).groupBy("cell")
               .agg(F.count("*").alias("n"), F.max("gap").alias("far"), F.sort_array(F.collect_list(F.when(F.col("place") <= k, F.col("gap")))).alias("near"))
               .toPandas())  # one row per pivot
    cells = Cells(pivots, np.zeros(len(pivots), int), np.full((len(pivots), k), np.inf), np.zeros(len(pivots)))
    for cell, size, far, near in summary.itertuples(index=False):
        cells.points[cell], cells.farthest[cell], cells.nearest[cell, :len(near)] = size, far, near

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, cell = np.nonzero(cells.candidates(batch[cols].to_numpy(float), k))
            yield batch.iloc[row].assign(cell=cell)

    rows = test.select(F.col(key).alias("row"), *[(F.col(c).cast("double") + 0.0).alias(c) for c in cols])
    visits = cut_lineage(rows.mapInPandas(visit, f"row {kinds[key]}, {shape}, cell int"), "visits")
    blocks = (visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VISITORS).cast("int").alias("visitor_blocks"))
              .join(dealt.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_POINTS).cast("int").alias("point_blocks")), "cell"))
    blocks = F.broadcast(blocks)  # one row per pivot

    def own(count: str, of: list[str]):
        return F.pmod(F.xxhash64(*of), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = dealt.join(blocks, "cell").withColumn("p", own("point_blocks", cols)).withColumn("v", every("visitor_blocks"))
    right = visits.join(blocks, "cell").withColumn("v", own("visitor_blocks", ["row"])).withColumn("p", every("point_blocks"))
    where, block = ["cell", "p", "v"], f"row {kinds[key]}, label {kinds['label']}, votes long, distance double"

    def meet(points: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if points.empty or visitors.empty:
            return pd.DataFrame({"row": [], "label": [], "votes": [], "distance": []})
        return _nearest_in_block(points, visitors, cols, k)

    found = (left.select(*where, *cols, "label", "votes").groupBy(*where)
             .cogroup(right.select(*where, "row", *cols).groupBy(*where)).applyInPandas(meet, block))
    by_distance = found.groupBy("row", "distance", "label").agg(F.sum("votes").alias("votes"))
    so_far = F.sum("votes").over(Window.partitionBy("row").orderBy("distance").rangeBetween(Window.unboundedPreceding, 0))
    last = F.min(F.when(F.col("so_far") >= k, F.col("distance"))).over(Window.partitionBy("row"))
    voting = by_distance.withColumn("so_far", so_far).withColumn("last", last).where("last is null or distance <= last")
    votes = voting.groupBy("row", "label").agg(F.sum("votes").alias("votes")).groupBy("row").agg(
        F.sum("votes").alias("all"), F.min(F.struct((-F.col("votes")).alias("less"), "label")).alias("best"))
    return votes.select(F.col("row").alias(key), F.col("best.label").alias(label), (-F.col("best.less") / F.col("all")).alias("share"))
