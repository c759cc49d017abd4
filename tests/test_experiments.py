import math

import pytest
from pyspark.sql import functions as F

from eventide.functions.distributions import student_t_quantile
from eventide.operators import experiments as EX
from eventide.plans import rollout


def _users(spark):
    return spark.createDataFrame([("t1", "Test", 10.0, 12.0), ("t2", "Test", 20.0, 24.0),
                                  ("c1", "Control", 10.0, 11.0), ("c2", "Control", 30.0, 33.0)],
                                 "userID string, group string, priorval double, postval double")


def test_ratio_of_ratios(spark):
    r = EX.group_ratios(_users(spark)).first()
    assert r["effect"] == pytest.approx(100 * (1.2 - 1.1) / 1.1, abs=1e-6)


def test_empty_group_gives_null_effect(spark):
    only_test = _users(spark).where(F.col("group") == "Test")
    assert EX.group_ratios(only_test).first()["effect"] is None


def test_bootstrap_interval_brackets_estimate(spark):
    rows = [(f"u{i}", "Test" if i % 2 else "Control", float(5 + i % 7), float(6 + (i * 3) % 11)) for i in range(400)]
    users = spark.createDataFrame(rows, "userID string, group string, priorval double, postval double")
    r = EX.bootstrap_effect(users, replicates=200).first()
    assert r["lower"] < r["estimate"] < r["upper"] and r["replicates"] == 200


def test_density_integrates_to_one(spark):
    vals = spark.createDataFrame([("a", float(x % 9 - 4)) for x in range(50)], "group string, d double")
    pts = sorted((r["x"], r["density"]) for r in EX.kernel_density(vals, "d", "group", 512).collect())
    area = sum((pts[i + 1][0] - pts[i][0]) * (pts[i + 1][1] + pts[i][1]) / 2 for i in range(len(pts) - 1))
    assert len(pts) == 512 and area == pytest.approx(1.0, abs=0.01)


def test_student_t_quantile():
    assert student_t_quantile(0.975, 12) == pytest.approx(2.178813, abs=1e-5)
    assert student_t_quantile(0.5, 3) == pytest.approx(0.0, abs=1e-9)


def test_metric_reads_stored_events_instead_of_parsing_twice(spark, sf001):
    plan = rollout.daily_group_metric(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json" not in plan and "payload#" not in plan
