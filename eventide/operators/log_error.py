"""Least squares of ln y on ln(b . x), a nonlinear model with second-order steps.

Each step reads the rows twice: once for the gradient and the exact second
derivatives at b, which give directions with several amounts of damping, and
once for the error at a few lengths of each of them. The best one is taken, so
narrow valleys and the edge where b . x is no longer positive need no long
series of rejected trials.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from eventide.session import ship_package

DAMPING = [0.0, *(10.0 ** -k for k in range(8, -3, -1))]
LENGTHS = (1.0, 0.5, 0.25, 1 / 16, 1 / 256)


def derivatives(x: np.ndarray, log_y: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Error, gradient, J'J and half the second derivatives, in one row of numbers."""
    z = x @ b
    ok = z > 0
    j, r = x[ok] / z[ok, None], log_y[ok] - np.log(z[ok])
    return np.concatenate(([r @ r], j.T @ r, (j.T @ j).ravel(), ((j * (1 + r)[:, None]).T @ j).ravel()))


def errors(x: np.ndarray, log_y: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """The error and the number of rows in the fit for each trial, one after the other."""
    z = x @ trials.T
    ok = z > 0
    r = np.where(ok, log_y[:, None] - np.log(np.where(ok, z, 1.0)), 0.0)
    return np.concatenate(((r ** 2).sum(0), ok.sum(0)))


def directions(gradient: np.ndarray, jj: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Newton steps that go down also where the error curves down, each damping once."""
    scale = np.sqrt(np.diag(jj) + 1e-300)
    curve, axes = np.linalg.eigh(second / np.outer(scale, scale))
    along = axes.T @ (gradient / scale)
    size = np.maximum(np.abs(curve), 1e-14 * np.abs(curve).max())
    return np.array([axes @ (along / (size + d)) / scale for d in DAMPING])


def fit_log_error(df: DataFrame, features: list[str], target: str, steps: int = 200, tolerance: float = 1e-11) -> tuple[np.ndarray, float]:
    """Coefficients and squared error of the local minimum that descent from all ones reaches.

    ``df`` has no nulls and a positive target. Rows whose combination is
    positive at the start stay in the fit. Raises ``RuntimeError`` if the error
    still falls by more than ``tolerance`` after ``steps`` steps."""
    ship_package(df.sparkSession)
    rows = df.select(*features, F.ln(target).alias("_log")).cache()
    p = len(features)

    def total(measure: Callable, at: np.ndarray, width: int) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(width)
            for batch in batches:
                sums += measure(batch[features].to_numpy(float), batch["_log"].to_numpy(float), at)
            yield pd.DataFrame({"sums": [sums.tolist()]})

        found = rows.mapInPandas(part, "sums array<double>").select(F.posexplode("sums").alias("i", "v")).groupBy("i").agg(F.sum("v"))
        out = np.zeros(width)
        for i, value in found.collect():  # ``width`` numbers, summed in the cluster
            out[i] = value
        return out

    b = np.ones(p)
    in_fit = total(errors, b[None], 2)[1]
    try:
        for _ in range(steps):
            now = total(derivatives, b, 1 + p + 2 * p * p)
            error, gradient, (jj, second) = now[0], now[1:p + 1], now[p + 1:].reshape(2, p, p)
            if not error:
                return b, 0.0
            trials = b + (directions(gradient, jj, second)[:, None] * np.array(LENGTHS)[None, :, None]).reshape(-1, p)
            tried, kept = total(errors, trials, 2 * len(trials)).reshape(2, -1)
            tried = np.where(kept >= in_fit, tried, np.inf)
            best = int(tried.argmin())
            if tried[best] >= error * (1 - tolerance):
                return (trials[best], float(tried[best])) if tried[best] < error else (b, float(error))
            b, in_fit = trials[best], kept[best]
        raise RuntimeError(f"the error still falls after {steps} steps")
    finally:
        rows.unpersist()
