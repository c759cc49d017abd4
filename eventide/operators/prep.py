"""Projections, filters, recodes and sampling.

Sampling and splits draw from a seeded hash of a unique key, so the same seed
selects the same rows on any partitioning and after any task retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.hashing import uniform
from eventide.functions.stats import row_positions
from eventide.session import cut_lineage


def select_features(df: DataFrame, label: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Label first, then every other column not dropped."""
    return df.select(label, *[c for c in df.columns if c != label and c not in drop])


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    out = df
    for p in predicates:
        out = out.where(p)
    return out


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no NULL in ``cols``."""
    return df.dropna(how="any", subset=cols)


def null_if_code(col: str, code: int = 99) -> Column:
    """A sentinel code read as missing."""
    return F.when(F.col(col) != code, F.col(col))


def fill_missing(df: DataFrame, cols: list[str], value=0, codes: dict[str, int] | None = None) -> DataFrame:
    """NULL (and per-column sentinel codes) replaced by ``value``."""
    codes = codes or {}
    out = []
    for c in df.columns:
        if c in cols:
            e = F.col(c)
            if c in codes:
                e = F.when(e == codes[c], F.lit(value)).otherwise(e)
            out.append(F.coalesce(e, F.lit(value)).cast(df.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def as_flag(c: Column) -> Column:
    """Boolean to 1/0 with NULL as 0."""
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def since_year(df: DataFrame, month_col: str, year: int = 2012) -> DataFrame:
    """Rows whose 'yyyy-MM' month text is January of ``year`` or later."""
    return df.where(F.col(month_col) >= F.lit(f"{year:04d}-01"))


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """At most ``n`` rows without replacement, uniform by a seeded hash of a
    unique key. Planned as a per-partition top-n then one merge of n rows
    per partition, so cost is linear in the input."""
    return (df.withColumn("_u", uniform(F.col(key), seed))
            .orderBy(F.col("_u"), F.col(key)).limit(n).drop("_u"))


def sample_by_key(df: DataFrame, key: str, modulus: int = 10, remainder: int = 1) -> DataFrame:
    """Every row of about 1/modulus of the entities; a pushed-down filter."""
    return df.where(F.pmod(F.col(key), F.lit(modulus)) == remainder)


def split_random(df: DataFrame, key: str, train: float = 0.8, seed: int = 42,
                 labels: tuple[str, str] = ("train", "test"), out: str = "split") -> DataFrame:
    """Independent per-row train/test flag from a seeded hash of ``key``."""
    return df.withColumn(out, F.when(uniform(F.col(key), seed) < train, F.lit(labels[0]))
                         .otherwise(F.lit(labels[1])))


def split_at(df: DataFrame, key: str, train: float = 0.8, seed: int = 42,
             labels: tuple[str, str] = ("train", "test"), out: str = "split") -> DataFrame:
    """Shuffle rows by a seeded hash of ``key`` and cut the order at one place.

    ``position`` runs from 1 without gaps; the first floor(train * n) positions
    are the training rows. The same seed gives the same rows on any layout."""
    shuffled = df.withColumn("_u", uniform(F.col(key), seed))
    placed = cut_lineage(row_positions(shuffled, [F.col("_u"), F.col(key)], "_u", descending=False).drop("_u"), "shuffled")
    last = math.floor(round(train * placed.count(), 6))
    return placed.withColumn(out, F.when(F.col("position") <= last, labels[0]).otherwise(labels[1]))


def assign_group(score: Column, threshold: float = 8.0) -> Column:
    """'Control' at or above the threshold, 'Treatment' below, NULL stays NULL."""
    return F.when(score >= threshold, F.lit("Control")).when(score < threshold, F.lit("Treatment"))


def assign_ids(df: DataFrame, key: str, buckets: int = 10, seed: int = 42) -> DataFrame:
    """Dense ids 1..n in seeded random order plus ``partition_id = id % buckets``
   . Positions come from range-partitioned row numbers, never a global
    one-task window."""
    with_u = df.withColumn("_u", uniform(F.col(key), seed))
    ranked = row_positions(with_u, [F.col("_u"), F.col(key)], "_u", descending=False, out="id")
    return (ranked.withColumn("id", F.col("id").cast("bigint"))
            .withColumn("partition_id", F.pmod(F.col("id"), F.lit(buckets)).cast("bigint")).drop("_u"))
