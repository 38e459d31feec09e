"""Laws and quality bars of the fitted models, on the larger tables where a bar needs enough matches."""

import itertools
import json
import os

import numpy as np
import pytest

from pitchspark.models import neural as nn
from pitchspark.models.binned_boosting import boosted_margins, counted_auc
from pitchspark.plans import  goal_model_jobs, model_jobs, neural_jobs
from pitchspark.plans.loaders import matches


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_network_training_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 10))
    y = (x[:, 0] > 0.4).astype(float) + (x[:, 1] > 0)
    rows = spark.createDataFrame([(i, a.tolist(), [float(b)], "train") for i, (a, b) in enumerate(zip(x, y))], "i long, x array<double>, y array<double>, role string")
    chances = []
    for parts in (1, 8):
        net = neural_jobs.outcome_network()
        history = nn.train(net, rows.repartition(parts).cache(), nn.softmax_ce, 25, weight_decay=0.01)
        assert history[-1][1] < 0.5 * history[0][1]
        chances.append(nn.forward(net, x)[0][0])
    assert np.abs(chances[0] - chances[1]).max() < 1e-6


def test_counted_auc_equals_all_pairs():
    rng = np.random.default_rng(2)
    margin, goals, misses = rng.integers(0, 6, 30).astype(float), rng.integers(0, 4, 30), rng.integers(0, 9, 30)
    pairs = [(goals[a] * misses[b], (margin[a] > margin[b]) + 0.5 * (margin[a] == margin[b])) for a, b in itertools.product(range(30), repeat=2)]
    assert counted_auc(margin, goals, misses) == pytest.approx(sum(w * v for w, v in pairs) / sum(w for w, _ in pairs))


def test_boosting_on_cells_finds_an_interaction():
    bins = np.array(list(itertools.product(range(8), range(8))))
    likely = (bins[:, 0] > 3) != (bins[:, 1] > 5)
    goals, misses = np.where(likely, 9.0, 1.0), np.where(likely, 1.0, 9.0)
    *_, margin = boosted_margins(bins, goals, misses, depth=2, rate=0.3, trees=60)
    assert ((margin > 0) == likely).all()


def test_goal_models_beat_the_mean(spark, large_dir):
    board = goal_model_jobs.compare_models(spark, large_dir).toPandas().set_index("model")
    assert (board.test_r2.drop("baseline") > board.test_r2["baseline"]).all()


def test_action_forest_predicts_shots_near_goal(spark, large_dir):
    actions = model_jobs.action_features(spark, large_dir)
    scored = model_jobs.action_choice_forest(spark, large_dir).join(actions, "event_id").toPandas()
    assert (scored.predicted == scored.label).mean() > scored.label.value_counts(normalize=True).max()
    near = scored[scored.predicted == "Shot"]
    assert len(near) and np.hypot(120 - near.x, 40 - near.y).mean() < 20
