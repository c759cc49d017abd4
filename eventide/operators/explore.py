"""Exploratory statistics: the tables behind the plots.

Every statistic is an aggregate over the whole table. Exact quartiles, ranks
and cumulative shares count distinct values in sorted runs, see
``eventide.functions.stats``.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.functions.stats import cumulative_counts, exact_quantiles, running_sum

QUARTILES = [0.25, 0.5, 0.75]


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def long_values(df: DataFrame, cols: list[str], *keep: str) -> DataFrame:
    """One row per row and column: ``column`` and ``value`` as double."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), _d(c).alias("value")) for c in cols])
    return df.select(*keep, F.inline(cells))


def summarize(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: rows, missing, min, q1, median, mean, q3, max."""
    values = long_values(df, cols)
    stats = values.groupBy("column").agg(
        F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("missing"), F.min("value").alias("min"),
        F.avg("value").alias("mean"), F.max("value").alias("max"))
    grid = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")  # an empty table has a row per column too
    out = grid.join(stats, "column", "left").join(exact_quantiles(values, ["column"], "value", QUARTILES), "column", "left")
    return out.select("column", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "missing")], "min", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), "mean", F.col("q")[2].alias("q3"), "max")


def grouped_summary(df: DataFrame, by: str, col: str, mean_digits: int = 1) -> DataFrame:
    """Per group: all rows, min, interpolated quartiles, rounded mean, max."""
    stats = df.groupBy(by).agg(F.count("*").alias("rows"), F.min(_d(col)).alias("min"),
                               F.round(F.avg(_d(col)), mean_digits).alias("mean"), F.max(_d(col)).alias("max"))
    quartiles = exact_quantiles(df, [by], col, QUARTILES).withColumnRenamed(by, "_by")
    return (stats.join(quartiles, F.col(by).eqNullSafe(F.col("_by")), "left")
            .select(by, "rows", "min", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "mean", "max"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin and
    empty bins are kept."""
    spark = df.sparkSession
    vals = df.where(F.col(col).isNotNull()).select(_d(col).alias("x"))
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = (vals.crossJoin(F.broadcast(bounds))  # one-row frame
              .select(F.when(F.col("hi") == F.col("lo"), F.lit(1))
                      .otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins)))
                      .cast("int").alias("bin")))
    counts = binned.groupBy("bin").count()
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(bounds)))
    grid = grid.where((F.col("hi") != F.col("lo")) | (F.col("bin") == 1))
    single = F.col("hi") == F.col("lo")
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    F.when(single, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(single, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group."""
    values = df.select(by, _d(col).alias("_x"))
    quartiles = exact_quantiles(values, [by], "_x", QUARTILES)
    sizes = df.groupBy(by).agg(F.count("*").alias("n"))
    quart = sizes.join(quartiles, by, "left").select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    return fences(values, quart, by, "_x")


def fences(values: DataFrame, quart: DataFrame, by: str, x: str) -> DataFrame:
    """Whiskers and outliers from per-group quartiles, in one pass over distinct values.

    Whiskers are the outermost values within 1.5 interquartile ranges of the
    box; all values beyond that are outliers."""
    iqr = F.col("q3") - F.col("q1")
    low, high = F.col(x) < F.col("q1") - 1.5 * iqr, F.col(x) > F.col("q3") + 1.5 * iqr
    counts = values.groupBy(by, x).agg(F.count("*").alias("_n"))
    return counts.join(quart, by).groupBy(*quart.columns).agg(
        F.min(F.when(~low, F.col(x))).alias("low_whisker"), F.max(F.when(~high, F.col(x))).alias("high_whisker"),
        F.sum(F.when(low | high, F.col("_n")).otherwise(0)).alias("outliers"))


def grid_counts(df: DataFrame, x: str, y: str, y_bin: Column, x_bin: Column | None = None) -> DataFrame:
    """2-D bin counts of (x, y) with the R-squared of y on x over all rows."""
    xb = x_bin if x_bin is not None else F.col(x)
    r2 = df.agg(F.regr_r2(_d(y), _d(x)).alias("r2"))
    cells = df.groupBy(xb.alias(x), y_bin.alias("y_bin")).count()
    return cells.crossJoin(F.broadcast(r2))  # one-row frame


def correlation_matrix(df: DataFrame, cols: list[str], out: str = "r", signed_root: bool = True) -> DataFrame:
    """Pearson correlation of every ordered pair over the given rows;
    NULL when a column is constant (min = max, decided exactly rather than
    from a rounded deviation). Computed in one aggregate."""
    aggs = []
    for a, b in itertools.combinations_with_replacement(range(len(cols)), 2):
        ca, cb = _d(cols[a]), _d(cols[b])
        constant = (F.min(ca) == F.max(ca)) | (F.min(cb) == F.max(cb))
        r = F.try_divide(F.covar_samp(ca, cb), F.stddev_samp(ca) * F.stddev_samp(cb))
        aggs.append(F.when(~constant, r).alias(f"c{a}_{b}"))
    wide = df.agg(*aggs)
    cells = []
    for a in range(len(cols)):
        for b in range(len(cols)):
            i, j = min(a, b), max(a, b)
            r = F.col(f"c{i}_{j}")
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            r = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
            fields = [F.lit(cols[a]).alias("x"), F.lit(cols[b]).alias("y"), r.alias(out)]
            if signed_root:
                fields.append((F.signum(r) * F.sqrt(F.abs(r))).alias("signed_root"))
            cells.append(F.struct(*fields))
    return wide.select(F.explode(F.array(*cells)).alias("s")).select("s.*")


def rank_correlation_matrix(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Spearman correlation: Pearson correlation of average ranks.

    All columns are ranked together in one long table of their distinct values."""
    values = long_values(df, cols, key)
    ranks = cumulative_counts(values, ["column"], "value").select(
        "column", "value", (F.col("upto") - (F.col("n") - 1) / 2).alias("rank"))
    ranked = values.join(ranks, ["column", "value"]).groupBy(key).agg(
        *[F.max(F.when(F.col("column") == c, F.col("rank"))).alias(c) for c in cols])
    return correlation_matrix(ranked, cols, out="rho", signed_root=False)


def ecdf(df: DataFrame, col: str) -> DataFrame:
    """Share of non-null values at or below each distinct value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    cum = running_sum(counts, col, ["_n"])
    return (cum.crossJoin(F.broadcast(total))  # one-row frame
            .select(col, (F.col("cum__n") / F.col("_total")).alias("share")))


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value; the total is computed."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))  # one-row frame
            .select(col, "count", (F.col("count") / F.col("_total")).alias("share")))


def information_gain(df: DataFrame, label: Column, features: dict[str, Column]) -> DataFrame:
    """Information gain in bits of each (already binned) feature about a 0/1
    label, using rows where the feature is non-null."""
    long = df.select(label.alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.cast("string").alias("value"))
        for name, expr in features.items()])).alias("_f")).select("_y", "_f.*")
    long = long.where(F.col("value").isNotNull() & F.col("_y").isNotNull())
    cells = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("pos"))

    def h(pos: Column, n: Column) -> Column:
        p = pos / n
        t = lambda q: F.when(q > 0, -q * F.log2(q)).otherwise(F.lit(0.0))
        return t(p) + t(1 - p)

    per_feature = cells.groupBy("feature").agg(
        F.sum("n").alias("N"), F.sum("pos").alias("P"),
        F.sum(F.col("n") * h(F.col("pos"), F.col("n"))).alias("_cond"))
    gains = per_feature.select("feature", (h(F.col("P"), F.col("N")) - F.col("_cond") / F.col("N")).alias("gain"))
    return gains.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("gain").desc(), F.col("feature"))).cast("int"))  # one row per feature


# ---- relative importance: driver-side p x p algebra on moments ----

def moment_sums(cols: list[str]) -> list[Column]:
    """Aggregates giving n, sums and cross-product sums of ``cols``."""
    out = [F.count(F.lit(1)).cast("double").alias("n")]
    out += [F.sum(_d(c)).alias(f"s_{i}") for i, c in enumerate(cols)]
    out += [F.sum(_d(a) * _d(b)).alias(f"p_{i}_{j}") for (i, a), (j, b)
            in itertools.combinations_with_replacement(enumerate(cols), 2)]
    return out


def correlation_from_moments(row, k: int, weight_prefix: str = "") -> np.ndarray:
    n = row[weight_prefix + "n"]
    s = np.array([row[f"{weight_prefix}s_{i}"] for i in range(k)])
    cp = np.zeros((k, k))
    for i, j in itertools.combinations_with_replacement(range(k), 2):
        cp[i, j] = cp[j, i] = row[f"{weight_prefix}p_{i}_{j}"]
    cov = cp / n - np.outer(s, s) / n ** 2
    d = np.sqrt(np.diag(cov))
    return cov / np.outer(d, d)


def _r2(corr: np.ndarray, subset: tuple[int, ...]) -> float:
    if not subset:
        return 0.0
    idx = [i + 1 for i in subset]
    rxx = corr[np.ix_(idx, idx)]
    rxy = corr[idx, 0]
    return float(rxy @ np.linalg.solve(rxx, rxy))


def importance_shares(corr: np.ndarray) -> dict[str, np.ndarray]:
    """lmg, first, last and pratt shares from the correlation matrix whose
    first row/column is the label (N6)."""
    p = corr.shape[0] - 1
    full = tuple(range(p))
    first = np.array([corr[0, i + 1] ** 2 for i in range(p)])
    last = np.array([_r2(corr, full) - _r2(corr, tuple(j for j in full if j != i)) for i in range(p)])
    beta = np.linalg.solve(corr[1:, 1:], corr[1:, 0])
    pratt = beta * corr[1:, 0]
    lmg = np.zeros(p)
    orders = list(itertools.permutations(full))
    cache: dict[tuple[int, ...], float] = {}

    def r2s(sub):
        key = tuple(sorted(sub))
        if key not in cache:
            cache[key] = _r2(corr, key)
        return cache[key]

    for order in orders:
        for pos, f in enumerate(order):
            lmg[f] += r2s(order[:pos + 1]) - r2s(order[:pos])
    lmg /= len(orders)
    return {m: v / v.sum() for m, v in (("lmg", lmg), ("first", first), ("last", last), ("pratt", pratt))}


def relative_importance(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Shares of explained variance per feature by four measures."""
    cols = [label] + features
    row = df.agg(*moment_sums(cols)).first()
    shares = importance_shares(correlation_from_moments(row, len(cols)))
    data = [(m, f, float(v[i])) for m, v in shares.items() for i, f in enumerate(features)]
    return df.sparkSession.createDataFrame(data, "method string, feature string, share double")
