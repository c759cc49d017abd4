"""Exact quantiles, ranks and bootstrap sums against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.functions.stats import cumulative_counts, exact_quantiles
from eventide.operators import explore as X
from eventide.operators.bootstrap import poisson_weights, replicate_sums


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(9)
    values = [(g, float(v) if v % 5 else None) for g, v in zip(draw.choice([1, 2, None], 3000, p=[0.7, 0.2, 0.1]), draw.integers(0, 900, 3000))]
    return values + [(3, None), (4, 2.5)]


def test_quantiles_equal_numpy_in_every_group(spark, rows):
    table, probs = spark.createDataFrame(rows, "g int, v double").repartition(6), [0.0, 0.25, 0.5, 0.999, 1.0]
    got = {r.g: r.q for r in exact_quantiles(table, ["g"], "v", probs).collect()}
    want = {g: np.quantile([v for h, v in rows if h == g and v is not None], probs) for g in (1, 2, None, 4)}
    assert got == {g: pytest.approx(q.tolist()) for g, q in want.items()}


def test_no_task_holds_a_columns_distinct_values(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counted = cumulative_counts(spark.range(20_000), [], "id")
        assert counted.agg(F.max(F.col("upto") - F.col("id"))).first()[0] == 1
        plan = counted._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert "percentile" not in plan and "_run" in plan


def test_rank_correlations_equal_pearson_of_ranks(spark):
    draw = np.random.default_rng(2)
    x = np.column_stack([draw.integers(0, 5, 400), draw.random(400), np.ones(400)])
    x[:, 1] += x[:, 0]
    got = {(r.x, r.y): r.rho for r in X.rank_correlation_matrix(
        spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id int, a double, b double, c double"), ["a", "b", "c"], "id").collect()}
    ranks = np.array([[(np.sum(c < v) + np.sum(c <= v) + 1) / 2 for v in c] for c in x.T[:2]])
    assert got["a", "b"] == pytest.approx(np.corrcoef(ranks)[0, 1]) and got["a", "a"] == 1 and got["a", "c"] is None


def test_replicates_resample_rows_whatever_the_layout(spark):
    weights = poisson_weights(np.arange(5000) * 7919, 200, 42)
    assert weights.mean() == pytest.approx(1, abs=0.01) and weights.var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(weights[:, :20].T) - np.eye(20)).max() < 0.08
    table = spark.range(500).withColumn("v", F.col("id") * 1.0)
    one, many = ({r.replicate: r.v for r in replicate_sums(t, "id", ["v"], 50).collect()} for t in (table.coalesce(1), table.repartition(9)))
    assert one == pytest.approx(many) and sorted(one) == list(range(1, 51))
    assert np.std(list(one.values())) == pytest.approx(np.sqrt((np.arange(500.0) ** 2).sum()), rel=0.4)
