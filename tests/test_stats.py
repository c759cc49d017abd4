import random

import pytest
from pyspark.sql import functions as F

from eventide.functions.stats import row_positions, running_sum, weighted_quantiles
from eventide.operators import explore as X


def test_weighted_quantile_example(spark):
    df = spark.createDataFrame([(10.0, 0.5), (20.0, 1.0), (30.0, 2.5)], "v double, w double")
    got = {r["q"]: r["value"] for r in weighted_quantiles(df, "v", "w", [0.25, 0.5]).collect()}
    assert got == {0.25: 20.0, 0.5: 30.0}


def test_weighted_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), float(rnd.randint(0, 300)), rnd.random() * 3) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double, w double")
    probs = [0.1, 0.5, 0.9, 0.999]
    got = {(r["g"], r["q"]): r["value"] for r in weighted_quantiles(df, "v", "w", probs, by=["g"], ranges=16).collect()}
    for g in "ab":
        vals = sorted((v, w) for gg, v, w in rows if gg == g)
        total = sum(w for _, w in vals)
        for q in probs:
            cum, want = 0.0, None
            by_value = {}
            for v, w in vals:
                by_value[v] = by_value.get(v, 0.0) + w
            for v in sorted(by_value):
                cum += by_value[v]
                if cum >= q * total - 1e-9 * total:
                    want = v
                    break
            assert got[(g, q)] == want


def test_running_sum_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 50)), rnd.randint(1, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k double, n long")
    got = {r["k"]: r["cum_n"] for r in running_sum(df.groupBy("k").agg(F.sum("n").alias("n")), "k", ["n"],
                                                   ranges=8).collect()}
    for k in got:
        assert got[k] == sum(n for kk, n in rows if kk <= k)


def test_row_positions_are_a_permutation(spark):
    df = spark.range(1000).withColumn("s", (F.col("id") * 7919 % 101).cast("double"))
    pos = row_positions(df, [F.col("s").desc(), F.col("id")], "s", descending=True, ranges=8).collect()
    assert sorted(r["position"] for r in pos) == list(range(1, 1001))
    ordered = sorted(pos, key=lambda r: r["position"])
    keys = [(-r["s"], r["id"]) for r in ordered]
    assert keys == sorted(keys)


def test_summary_of_small_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = X.summarize(df, ["x"]).first()
    assert (r["rows"], r["missing"]) == (5, 1)
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)


def test_histogram_puts_max_in_last_bin_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.0,), (None,)], "x double")
    got = {r["bin"]: r["count"] for r in X.histogram(df, "x", 10).collect()}
    assert got[1] == 1 and got[10] == 2 and sum(got.values()) == 3 and len(got) == 10


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r["x"], r["y"]): r["r"] for r in X.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "b")] is None and got[("b", "b")] is None
