"""Derived features, exact splits and least squares against plain Python and NumPy."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators import prep as P
from eventide.operators import regression as LR
from eventide.operators.features import synthesize_features

PLAYS = "game long, skipped string, x double, kind string"


def test_features_follow_the_schema(spark):
    rows = [(1, "a", 1.0, "Goal"), (1, "b", 2.0, "Hit"), (1, "c", 6.0, None), (1, "d", None, "Hit"), (2, "e", float("nan"), "Shot"), (2, "f", 0.0, "Shot")]
    table = spark.createDataFrame(rows, PLAYS)
    got = {(r.game, r.feature): r.value for r in synthesize_features(table, "game", ("skipped",), most=2).collect()}
    x = [1.0, 2.0, 6.0, 0.0]
    mean, sd = statistics.mean(x), statistics.stdev(x)
    skew = 4 / (3 * 2) * sum(((v - mean) / sd) ** 3 for v in x)
    want = {"count": 4, "sum(x)": 9, "mean(x)": mean, "min(x)": 0, "max(x)": 6, "std(x)": sd, "skew(x)": skew,
            "share(kind=Hit)": 0.5, "share(kind=Shot)": 0, "other(kind)": 0.5}
    assert {f: v for (g, f), v in got.items() if g == 1} == pytest.approx(want)
    assert got[2, "skew(x)"] is None and got[2, "std(x)"] == 0 and got[2, "share(kind=Shot)"] == 1
    more = synthesize_features(table.withColumn("y", F.lit(1)), "game", ("skipped",), most=2)
    assert {r.feature for r in more.select("feature").distinct().collect()} - {f for _, f in got} == {
        f"{n}(y)" for n in ("sum", "mean", "min", "max", "std", "skew")}


def test_split_is_exact_on_any_layout(spark):
    rows = spark.range(1003)
    first, second = ({r.id: (r.position, r.split) for r in P.split_at(f, "id").collect()} for f in (rows.repartition(7), rows.coalesce(1)))
    assert first == second and sorted(p for p, _ in first.values()) == list(range(1, 1004))
    assert all((s == "train") == (p <= math.floor(0.8 * 1003)) for p, s in first.values())


def test_constant_features_have_no_effect(spark):
    rows = spark.createDataFrame([(float(i), 0.1, 3.0 * i + 2) for i in range(9)], "a double, b double, y double")
    b0, b = LR.least_squares(LR.moments(rows, ["a", "b"], "y")[None])
    assert b0 == pytest.approx(2) and b == pytest.approx([3, 0])
