"""Model features derived from a table's schema.

Each entity (say, a game) gets aggregates of its rows, chosen by column type:
moments of numbers and shares of the most frequent texts. A new column of the
table adds its features without a change here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import NumericType, StringType


def frequent_values(rows: DataFrame, column: str, most: int) -> list[str]:
    """The most frequent non-null texts of the whole table; ties to the smaller text."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).count()
    return [r[column] for r in counts.orderBy(F.desc("count"), column).limit(most).collect()]


def number_features(column: str) -> dict[str, Column]:
    """Sum, mean, extremes, sample deviation and adjusted skewness; null and NaN count as 0."""
    x, n = F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0)), F.count("*")
    skew = F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2)
    return {f"sum({column})": F.sum(x), f"mean({column})": F.avg(x), f"min({column})": F.min(x), f"max({column})": F.max(x),
            f"std({column})": F.stddev_samp(x), f"skew({column})": F.when((n > 2) & (F.min(x) < F.max(x)), skew)}


def text_features(column: str, values: list[str]) -> dict[str, Column]:
    """The share of rows with each of ``values``, and of all others; they sum to 1."""
    known = F.coalesce(F.col(column).isin(*values), F.lit(False)) if values else F.lit(False)
    shares = {f"share({column}={v})": F.count_if(F.col(column) == F.lit(v)) / F.count("*") for v in values}
    return shares | {f"other({column})": F.count_if(~known) / F.count("*")}


def synthesize_features(rows: DataFrame, entity: str, skip: tuple[str, ...] = (), most: int = 10) -> DataFrame:
    """One row per entity and feature: ``entity``, ``feature``, ``value``.

    Reads all number and text columns but ``entity`` and ``skip``. Rows are
    aggregated once for all features. A value is null where it is undefined,
    such as the deviation of a single row."""
    features = {"count": F.count("*")}
    for field in rows.schema:
        if field.name == entity or field.name in skip:
            continue
        if isinstance(field.dataType, NumericType):
            features |= number_features(field.name)
        elif isinstance(field.dataType, StringType):
            features |= text_features(field.name, frequent_values(rows, field.name, most))
    names = list(features)
    wide = rows.groupBy(entity).agg(*[features[n].cast("double").alias(f"f{i}") for i, n in enumerate(names)])
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"f{i}").alias("value")) for i, n in enumerate(names)])
    return wide.select(entity, F.inline(cells))
