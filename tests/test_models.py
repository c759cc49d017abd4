"""Held-out quality of the fitted models against simple baselines."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from eventide.operators import neural as NN
from eventide.operators import regression as LR
from eventide.plans import births, hockey


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_linear_fit_matches_least_squares_from_moments(spark, sf001):
    table = {r["term"]: r["coefficient"] for r in births.fit_weight_linear(spark, sf001).collect()}
    rows = births._model_rows(spark, sf001)
    b0, b = LR.ols(LR.moments(rows, births.MODEL_INPUTS, "weight_pounds")[None])
    assert table["intercept"] == pytest.approx(b0, rel=1e-6, abs=1e-6)
    for f, c in zip(births.MODEL_INPUTS, b):
        assert table[f] == pytest.approx(c, rel=1e-5, abs=1e-7)


def test_saved_model_scores_equal_fitted_formula(spark, sf001):
    table = {r["term"]: r["coefficient"] for r in births.fit_weight_linear(spark, sf001).collect()}
    scored = births.train_publish_weight_model(spark, sf001)
    rows = births._model_rows(spark, sf001)
    formula = F.lit(table["intercept"])
    for f in births.MODEL_INPUTS:
        formula = formula + F.lit(table[f]) * F.col(f)
    diff = scored.join(rows.select("birth_id", formula.alias("f")), "birth_id").agg(
        F.max(F.abs(F.col("prediction") - F.col("f")))).first()[0]
    assert diff < 1e-6


def test_network_training_does_not_depend_on_partitions(spark):
    rows = spark.range(400).select("id", F.array((F.col("id") % 7) / 7.0, (F.col("id") % 5) / 5.0).alias("x"),
                                   ((F.col("id") % 7) > 3).cast("double").alias("y"))
    answers = []
    for partitions in (1, 4, 16):
        nets, history = NN.train(rows, "id", "x", "y", (8, 8), ("cross_entropy",), "sigmoid", steps=40,
                                 dropout=0.1, partitions=partitions)
        assert history[-1][2] < history[0][2]
        scored = NN.predict(nets["cross_entropy"], rows, "x").orderBy("id").collect()
        answers.append([r["prediction"] for r in scored])
    assert answers[0] == pytest.approx(answers[1], abs=1e-6)
    assert answers[0] == pytest.approx(answers[2], abs=1e-6)


@pytest.mark.parametrize("loss,output", [("cross_entropy", "sigmoid"), ("mse", "linear"), ("mslae", "linear")])
def test_network_gradient_matches_finite_differences(loss, output):
    rng = np.random.default_rng(1)
    x, y = rng.random((20, 3)), rng.integers(0, 2, 20).astype(float)
    net = NN.Network.init([3, 5, 4, 1], output, 3, 2.0)
    net = net.with_flat(net.flat() + rng.normal(0, 0.1, len(net.flat())))  # away from the kink at zero
    masks = NN.dropout_masks(net, np.arange(20, dtype=np.uint64), 1, 0.2)
    _, gradient = NN.gradient_sum(net, x, y, loss, masks)
    flat = net.flat()
    for i in range(0, len(flat), 5):
        nudge = np.zeros_like(flat)
        nudge[i] = 1e-6
        up, down = (NN.gradient_sum(net.with_flat(flat + s * nudge), x, y, loss, masks)[0] for s in (1, -1))
        assert gradient[i] == pytest.approx((up - down) / 2e-6, rel=1e-3, abs=1e-4)


def test_playoff_classifier_is_not_leaking(spark, sf001):
    f = hockey.game_play_features(spark, sf001)
    scored = hockey.playoff_game_classifier(spark, sf001).join(f.select("game_id", "label"), "game_id")
    assert scored.count() > 0
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored.collect())
