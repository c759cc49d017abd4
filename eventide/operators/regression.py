"""Linear models solved from sufficient statistics.

One Spark aggregate gathers n, sums and cross products of the features and
the label (p x p numbers); the penalised least-squares problem is then solved
on that small matrix. Cross-validation reuses the same pass: moments are
grouped by fold, and a fold's training moments are the total minus its own.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, functions as F


def moments(df: DataFrame, features: list[str], label: str, by: str | None = None) -> dict:
    """{group: (n, sx, sy, sxx, sxy, syy)} with numpy arrays (one group when ``by`` is None)."""
    p = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i, j in itertools.combinations_with_replacement(range(p), 2)]
    rows = (df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)).collect()  # one row per group
    out = {}
    for r in rows:
        sxx = np.zeros((p, p))
        for i, j in itertools.combinations_with_replacement(range(p), 2):
            sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        out[r[by] if by else None] = (float(r["n"]), np.array([r[f"sx{i}"] for i in range(p)], float),
                                      float(r["sy"]), sxx, np.array([r[f"sxy{i}"] for i in range(p)], float),
                                      float(r["syy"]))
    return out


def combine(parts) -> tuple:
    n, sx, sy, sxx, sxy, syy = parts[0]
    for q in parts[1:]:
        n, sx, sy, sxx, sxy, syy = n + q[0], sx + q[1], sy + q[2], sxx + q[3], sxy + q[4], syy + q[5]
    return n, sx, sy, sxx, sxy, syy


def elastic_net(m: tuple, lam: float, alpha: float, tol: float = 1e-13, max_iter: int = 100_000):
    """Minimise (1/2n) sum (y - b0 - x.b)^2 + lam * (alpha |g|_1 + (1 - alpha)/2 |g|^2),
    g_j = b_j * sd_j (sample deviation), intercept unpenalised. Returns (b0, b)."""
    n, sx, sy, sxx, sxy, _ = m
    xbar, ybar = sx / n, sy / n
    cov = sxx / n - np.outer(xbar, xbar)
    cxy = sxy / n - xbar * ybar
    sd = np.sqrt(np.maximum(np.diag(cov) * n / (n - 1), 0.0))
    keep = sd > 0
    s = np.where(keep, sd, 1.0)
    c = cov / np.outer(s, s)
    r = cxy / s
    g = np.zeros(len(r))
    for _ in range(max_iter):
        delta = 0.0
        for j in np.nonzero(keep)[0]:
            rho = r[j] - c[j] @ g + c[j, j] * g[j]
            new = np.sign(rho) * max(abs(rho) - lam * alpha, 0.0) / (c[j, j] + lam * (1 - alpha))
            delta = max(delta, abs(new - g[j]))
            g[j] = new
        if delta < tol:
            break
    b = np.where(keep, g / s, 0.0)
    return float(ybar - xbar @ b), b


def ols(m: tuple):
    """Ordinary least squares with intercept from moments."""
    n, sx, sy, sxx, sxy, _ = m
    xbar, ybar = sx / n, sy / n
    cov = sxx - n * np.outer(xbar, xbar)
    cxy = sxy - n * xbar * ybar
    b = np.linalg.lstsq(cov, cxy, rcond=None)[0]
    return float(ybar - xbar @ b), b


def least_squares(m: tuple):
    """Ordinary least squares with intercept from moments, on scaled features.
    A feature that is constant over the rows has no effect."""
    n, sx, sy, sxx, sxy, _ = m
    xbar, ybar = sx / n, sy / n
    cov, cxy = sxx / n - np.outer(xbar, xbar), sxy / n - xbar * ybar
    varied = np.diag(cov) > 1e-12 * np.maximum(np.diag(sxx) / n, 1e-300)
    sd = np.where(varied, np.sqrt(np.where(varied, np.diag(cov), 1.0)), 1.0)
    b = np.zeros(len(sx))
    inner = (cov / np.outer(sd, sd))[np.ix_(varied, varied)]
    b[varied] = np.linalg.lstsq(inner, (cxy / sd)[varied], rcond=1e-12)[0] / sd[varied]
    return float(ybar - xbar @ b), b


def sse(m: tuple, b0: float, b: np.ndarray) -> float:
    """Sum of squared residuals of y - b0 - x.b from the moments of the scored rows."""
    n, sx, sy, sxx, sxy, syy = m
    return float(syy - 2 * b0 * sy - 2 * b @ sxy + n * b0 * b0 + 2 * b0 * (b @ sx) + b @ sxx @ b)


def r2(m: tuple, b0: float, b: np.ndarray) -> float:
    n, _, sy, _, _, syy = m
    sst = syy - sy * sy / n
    return 1.0 - sse(m, b0, b) / sst if sst > 0 else float("nan")
