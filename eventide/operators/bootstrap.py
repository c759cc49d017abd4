"""Bootstrap sums without copying rows.

Resampling with replacement gives each row a Poisson(1) weight per replicate.
Weights come from a hash of the row's key and the replicate, so they do not
depend on the layout. Each task multiplies its rows by all replicates' weights
at once and returns one row of sums per replicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from eventide.session import ship_package

CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
ROWS = 1024  # rows whose weights are held at a time


def poisson_weights(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Keys (64-bit hashes) x replicates: how often a replicate draws a row."""
    with np.errstate(over="ignore"):
        z = keys.astype(np.uint64)[:, None] + (np.arange(replicates, dtype=np.uint64) + np.uint64(seed << 20)) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
        z ^= z >> np.uint64(31)
    return np.searchsorted(CDF, (z >> np.uint64(11)) / 2.0 ** 53, side="right")


def replicate_sums(df: DataFrame, key: str, cols: list[str], replicates: int, seed: int = 42) -> DataFrame:
    """One row per ``replicate`` (from 1): the weighted sum of each column.

    Columns are numbers without nulls; ``key`` tells rows apart."""
    ship_package(df.sparkSession)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((replicates, len(cols)))
        for batch in batches:
            keys, x = batch["_key"].to_numpy(np.int64), batch[cols].to_numpy(float)
            for at in range(0, len(keys), ROWS):
                total += poisson_weights(keys[at:at + ROWS], replicates, seed).T @ x[at:at + ROWS]
        yield pd.DataFrame(total, columns=cols).assign(replicate=np.arange(1, replicates + 1))

    rows = df.select(F.xxhash64(key).alias("_key"), *[F.col(c).cast("double").alias(c) for c in cols])
    parts = rows.mapInPandas(sums, ", ".join(f"`{c}` double" for c in cols) + ", replicate int")
    return parts.groupBy("replicate").agg(*[F.sum(c).alias(c) for c in cols])
