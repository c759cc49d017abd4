"""Order statistics that stay distributed.

Running totals, ranks and weighted quantiles need a global order. A window
without ``partitionBy`` would pull every row into one task, so these helpers
first cut the order key into value ranges whose boundaries come from a small
approximate-quantile pass, run the window inside each range, and add the
totals of the earlier ranges, which form a table with one row per range and
are therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.session import cut_lineage

LEAST_RANGES, MOST_RANGES = 64, 2048
RANGE_ROWS = 1_000_000  # rows that one range should hold


def range_bounds(df: DataFrame, col: str, ranges: int | None = None) -> list[float]:
    """Strictly increasing cut points that split ``col`` into parts of similar
    row counts (one approximate pass). Their number follows the number of rows
    unless ``ranges`` is given."""
    probs = [i / MOST_RANGES for i in range(1, MOST_RANGES)]
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 10000).alias("q"), F.count(col).alias("n")).first()
    parts = ranges or min(MOST_RANGES, max(LEAST_RANGES, row["n"] // RANGE_ROWS))
    cuts = [(row["q"] or [None] * len(probs))[i * MOST_RANGES // parts - 1] for i in range(1, parts)]
    return sorted({float(x) for x in cuts if x is not None})


def with_range(df: DataFrame, col: str, out: str = "_range", ranges: int | None = None,
               bounds: list[float] | None = None) -> DataFrame:
    """Add the index of the value range of ``col`` (0-based, ordered)."""
    cuts = bounds if bounds is not None else range_bounds(df, col, ranges)
    splits = [float("-inf")] + cuts + [float("inf")]
    tmp = "_range_in"
    src = df.withColumn(tmp, F.col(col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(src)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(tmp)


def running_sum(df: DataFrame, order: str, sums: list[str], descending: bool = False,
                tie_break: list[str] | None = None, ranges: int | None = None,
                inclusive_ties: bool = True, prefix: str = "cum_") -> DataFrame:
    """Cumulative sums of ``sums`` in the order of ``order``.

    With ``inclusive_ties`` the running value of a row includes every row with
    the same ``order`` value (RANGE frame); otherwise rows are ranked one by
    one using ``tie_break`` (ROWS frame). Rows with NULL ``order`` get NULL.
    """
    base = df.where(F.col(order).isNotNull())
    ranged = with_range(base, order, ranges=ranges)
    if descending:
        ranged = ranged.withColumn("_range", -F.col("_range"))
    key = F.col(order).desc() if descending else F.col(order).asc()
    ordering = [key] + [F.col(c).asc() for c in (tie_break or [])]
    w = Window.partitionBy("_range").orderBy(*ordering)
    frame = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if inclusive_ties
             else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    wt = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{c}").over(wt), F.lit(0)).alias(f"_o_{c}")
                                        for c in sums])
    out = ranged.join(F.broadcast(offsets), "_range")
    for c in sums:
        out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.sum(c).over(frame))
    return out.drop("_range", *[f"_o_{c}" for c in sums])


def row_positions(df: DataFrame, order: list[Column], range_col: str, descending: bool,
                  ranges: int | None = None, out: str = "position") -> DataFrame:
    """1-based position of each row in a total order whose leading key is
    ``range_col`` (the rest of ``order`` breaks ties)."""
    ranged = with_range(df, range_col, ranges=ranges)
    if descending:
        ranged = ranged.withColumn("_range", -F.col("_range"))
    counts = ranged.groupBy("_range").count()
    wt = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("count").over(wt), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_range").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(out, F.col("_off") + F.row_number().over(w))
            .drop("_range", "_off"))


def weighted_quantiles(df: DataFrame, value: str, weight: str, probs: list[float],
                       by: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """For each group and probability q, the smallest ``value`` whose
    cumulative weight (ascending, equal values together) reaches q * total.

    Pass 1 sums weights per (group, value range); that table has at most
    groups x ranges rows. The crossing range for each q is found there, and
    only the rows of that range are ordered exactly.
    """
    by = list(by or [])
    rows = df.where(F.col(value).isNotNull() & F.col(weight).isNotNull() & (F.col(weight) > 0))
    # One row per distinct (group, value) first: ties move together and a
    # heavily repeated value costs one row.
    per_value = rows.groupBy(*by, value).agg(F.sum(weight).alias("_w"))
    ranged = with_range(per_value, value, ranges=ranges)
    totals = ranged.groupBy(*by, "_range").agg(F.sum("_w").alias("_rw"))
    gw = Window.partitionBy(*by).orderBy("_range")
    cum = (totals
           .withColumn("_cum", F.sum("_rw").over(gw.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_all", F.sum("_rw").over(Window.partitionBy(*by))))
    qs = F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q")
    targets = (cum.select(*by, "_range", "_rw", "_cum", "_all", qs)
               .withColumn("_target", F.col("q") * F.col("_all"))
               .where(F.col("_cum") >= F.col("_target") - 1e-9 * F.abs(F.col("_all")))
               .groupBy(*by, "q").agg(F.min(F.struct("_range", "_cum", "_rw", "_target")).alias("_t"))
               .select(*by, "q", F.col("_t._range").alias("_range"),
                       (F.col("_t._cum") - F.col("_t._rw")).alias("_before"),
                       F.col("_t._target").alias("_target")))
    # targets has groups x len(probs) rows: bounded by the caller's grouping.
    inside = ranged.join(F.broadcast(targets), by + ["_range"])
    wv = Window.partitionBy(*by, "q").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = (inside
              .withColumn("_run", F.col("_before") + F.sum("_w").over(wv))
              .where(F.col("_run") >= F.col("_target") - 1e-9 * F.abs(F.col("_target")))
              .groupBy(*by, "q").agg(F.min(value).alias("value")))
    return picked


def cumulative_counts(values: DataFrame, by: list[str], value: str) -> DataFrame:
    """One row per group and distinct ``value``: its count ``n``, the count of
    values up to and including it (``upto``) and of the whole group (``all``).

    Distinct values are stored in sorted runs over all groups, so no task holds
    the values of a group or column, however many there are. Null values are
    left out; a null group is a group."""
    counts = values.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("n"))
    runs = cut_lineage(counts.repartitionByRange(*by, value).withColumn("_run", F.spark_partition_id()), "sorted-runs")
    sizes = runs.groupBy(*by, "_run").agg(F.sum("n").alias("_size"))
    earlier = F.sum("_size").over(Window.partitionBy(*by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_run").alias("_in"), F.coalesce(earlier, F.lit(0)).alias("_before"),
                          F.sum("_size").over(Window.partitionBy(*by)).alias("all"))
    same = F.col("_run") == F.col("_in")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = F.sum("n").over(Window.partitionBy(*by, "_run").orderBy(value))
    return runs.join(starts, same).select(*by, value, "n", (F.col("_before") + inside).alias("upto"), "all")


def exact_quantiles(values: DataFrame, by: list[str], value: str, probs: list[float]) -> DataFrame:
    """``by`` and ``q``: linearly interpolated quantiles (position p * (n - 1)) of each group."""
    def at(index: Column) -> Column:
        return F.min(F.when(F.col("upto") > index, F.col(value).cast("double")))

    places = [(F.col("all") - 1) * float(p) for p in probs]
    found = cumulative_counts(values, by, value).groupBy(*by).agg(
        F.max("all").alias("all"), *[at(F.floor(x)).alias(f"_l{i}") for i, x in enumerate(places)],
        *[at(F.ceil(x)).alias(f"_h{i}") for i, x in enumerate(places)])
    return found.select(*by, F.array(*[F.col(f"_l{i}") + (x - F.floor(x)) * (F.col(f"_h{i}") - F.col(f"_l{i}"))
                                       for i, x in enumerate(places)]).alias("q"))
