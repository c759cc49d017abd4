"""Player jobs against NumPy versions and quality bars. Events are made up for the tests."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators import players as P
from eventide.plans import players
from tests.conftest import data_root

EVENTS = "userID string, client_time timestamp, eventType string, deaths long"
START = dt.datetime(2026, 3, 1)


def event(user, hours, kind="Session", deaths=None):
    return user, START + dt.timedelta(hours=hours), kind, deaths


def test_first_week_counts_only_the_first_week(spark):
    week = 7 * 24
    rows = [event("a", 0), event("a", 1, "MatchEnd", 3), event("a", 2, "MatchEnd"), event("a", week - 1, "Purchase"),
            event("a", week, "MatchEnd", 99),                       # the second week: stayed
            event("b", 5), event("b", 5 + 2 * week),                # comes back too late: quit
            event("c", 3 * week), event("late", 9 * week - 13 * 24), event("end", 9 * week)]
    got = {r.userID: tuple(r)[1:] for r in P.first_week(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {"a": (pytest.approx(math.log(4)), 2.0, 1.5, 1.0, 0), "b": (0.0, 0.0, 0.0, 0.0, 1), "c": (0.0, 0.0, 0.0, 0.0, 1)}


def test_odds_ratios_equal_newton_steps_on_all_rows(spark):
    draw = np.random.default_rng(1)
    x = np.column_stack([np.ones(400), draw.normal(5, 2, 400), draw.integers(0, 2, 400)])
    y = (draw.random(400) < 1 / (1 + np.exp(-(x @ [-2.0, 0.5, -1.0])))).astype(float)
    beta = np.zeros(3)
    for _ in range(30):
        q = 1 / (1 + np.exp(-x @ beta))
        information = x.T @ (x * (q * (1 - q))[:, None])
        beta = beta + np.linalg.solve(information, x.T @ (y - q))
    error = np.sqrt(np.diag(np.linalg.inv(information)))
    rows = spark.createDataFrame([(*map(float, r[1:]), int(v)) for r, v in zip(x, y)], "u double, v double, quit int")
    got = {r.factor: tuple(r)[1:] for r in P.logistic_inference(rows, "quit", ["u", "v"]).collect()}
    for name, b, e in zip(("intercept", "u", "v"), beta, error):
        assert got[name] == pytest.approx((b, math.exp(b), math.exp(b - 1.96 * e), math.exp(b + 1.96 * e)), rel=1e-7)
    apart = rows.withColumn("quit", (F.col("u") > 5).cast("int"))  # no finite maximum
    assert all(r.coefficient is None for r in P.logistic_inference(apart, "quit", ["u"]).collect())


def k_means(x, k, draw):
    centres = x[draw.choice(len(x), k, replace=False)]
    labels = None
    while True:
        found = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
        if labels is not None and (found == labels).all():
            return sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in set(labels))
        labels = found
        centres = np.array([x[labels == c].mean(0) if (labels == c).any() else centres[c] for c in range(k)])


def test_archetypes_are_as_tight_as_the_best_of_many_runs(spark):
    draw, kinds = np.random.default_rng(4), ["Login", "Kill", "Purchase", "Never"]
    means = draw.uniform(1, 60, (7, 3))
    counts = np.column_stack([draw.poisson(means[np.arange(500) % 7]), np.zeros(500, int)])
    users = spark.createDataFrame([(f"u{i:03}", *map(int, c)) for i, c in enumerate(counts)], "userID string, " + ", ".join(f"{k} long" for k in kinds))
    got = {r.userID: r.archetype for r in P.archetypes(users, kinds).collect()}
    logs = np.log1p(counts[:, :3])
    x = (logs - logs.mean(0)) / logs.std(0, ddof=1)
    labels = np.array([got[f"u{i:03}"] for i in range(500)])
    sizes = np.bincount(labels)[1:]
    assert len(sizes) == 7 and (np.diff(sizes) <= 0).all()
    cost = sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in range(1, 8))
    assert cost <= 1.05 * min(k_means(x, 7, draw) for _ in range(20))


def test_few_behaviours_are_archetypes_of_their_own(spark):
    users = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2), ("d", 1), ("e", 3)], "userID string, Login long")
    assert {r.userID: r.archetype for r in P.archetypes(users, ["Login"]).collect()} == {"a": 1, "d": 1, "b": 2, "c": 2, "e": 3}
    same = users.withColumn("Login", F.lit(4))
    assert {r.archetype for r in P.archetypes(same, ["Login"]).collect()} == {1}


def auc(scores, labels):
    ranked = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        ranks[ranked[i][0]] = (i + j + 1) / 2
        i = j
    positives = [s for s, y in zip(scores, labels) if y]
    n = len(positives)
    return (sum(ranks[s] for s in positives) - n * (n + 1) / 2) / (n * (len(labels) - n))


def test_purchase_chances_know_nothing_of_the_future_and_rank_buyers(spark):
    events = players.player_events(spark, os.path.join(data_root(), "sf0.1"))
    cutoff = "2026-03-15 00:00:00"
    rows = P.first_purchase_chances(events, cutoff).collect()
    past = events.where(F.col("client_time") < cutoff)
    blind = {r.userID: r.probability for r in P.first_purchase_chances(past, cutoff).collect()}
    assert blind == pytest.approx({r.userID: r.probability for r in rows}, abs=1e-9)
    sizes = {r.userID: r["count"] for r in past.groupBy("userID").count().collect()}
    bought = [r.purchased for r in rows]
    assert sum(bought) >= 100
    assert auc([r.probability for r in rows], bought) >= auc([sizes[r.userID] for r in rows], bought) - 0.02


def test_best_centres_are_weighted_means_of_the_groups(spark):
    draw = np.random.default_rng(2)
    rows = [(float(x), float(y), float(draw.integers(1, 4))) for m in (0, 50, 100) for x, y in draw.normal(m, 1, (40, 2))]
    got = P.best_centres(spark.createDataFrame(rows, "a double, b double, users double").repartition(3), ["a", "b"], "users", 3, 4, 1)
    groups = np.array(rows).reshape(3, 40, 3)
    want = [np.average(g[:, :2], axis=0, weights=g[:, 2]) for g in groups]
    assert np.allclose(got[np.argsort(got[:, 0])], want)
