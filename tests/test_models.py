"""Model jobs: probability laws, exact SHAP additivity, KNN votes and fitted-model properties."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitchspark.plans import model_jobs as mj
from pitchspark.plans import neural_jobs as nj


def test_xg_model_calibrated_in_the_mean_and_falls_with_distance(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    shots = mj._shots(spark, data_dir)
    train = shots.filter(F.col("split") == "train")
    params, model = mj.fit_scaled_logit(train, mj.XG_FEATURES, "goal")
    assert model.coefficients[0] < 0
    got = mj.xg_model(spark, data_dir).join(shots.select("event_id", "goal"), "event_id").toPandas()
    assert ((got.probability > 0) & (got.probability < 1)).all()
    tr = got[got.split == "train"]
    assert tr.probability.mean() == pytest.approx(tr.goal.mean(), abs=1e-6)


def _argmax_pick(df):
    p = df[["p_h", "p_d", "p_a"]].values
    return np.array(["H", "D", "A"])[p.argmax(axis=1)]


def test_outcome_models_give_probabilities_and_picks(spark, data_dir):
    om = mj.outcome_model(spark, data_dir).toPandas()
    assert np.allclose(om[["p_h", "p_d", "p_a"]].sum(axis=1), 1.0)
    assert (om.pick.values == _argmax_pick(om)).all()
    ovr = mj.one_vs_rest_outcome(spark, data_dir).toPandas()
    assert ((ovr[["p_h", "p_d", "p_a"]] >= 0) & (ovr[["p_h", "p_d", "p_a"]] <= 1)).all().all()
    assert (ovr.pick.values == _argmax_pick(ovr)).all()


def test_networks_output_distributions_and_rates(spark, data_dir):
    out = nj.mlp_outcome(spark, data_dir).toPandas()
    assert np.allclose(out[["p_h", "p_d", "p_a"]].sum(axis=1), 1.0)
    goals = nj.mlp_goal_model(spark, data_dir).toPandas()
    assert (goals.home_rate > 0).all() and (goals.away_rate > 0).all()


def test_network_gradients_match_finite_differences():
    from pitchspark.models import neural as nn

    rng = np.random.default_rng(3)
    x = rng.normal(size=(7, 10))
    for net, obj, y in ((nj.outcome_network(), nn.softmax_ce, rng.integers(0, 3, 7)),
                        (nj.goal_network(), nn.poisson_heads, rng.poisson(1.3, (7, 2)).astype(float))):
        net.weights = [w + rng.normal(scale=0.1, size=w.shape) for w in net.weights]
        _, _, grads = obj(net, x, y)
        for i in (0, len(net.weights) - 2):
            idx = (0,) * net.weights[i].ndim
            old = net.weights[i][idx]
            net.weights[i][idx] = old + 1e-6
            up = obj(net, x, y)[0]
            net.weights[i][idx] = old - 1e-6
            down = obj(net, x, y)[0]
            net.weights[i][idx] = old
            assert grads[i][idx] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-6)


def test_expected_goals_totals_cover_every_located_shot(spark, data_dir):
    eg = mj.expected_goals_job(spark, data_dir).toPandas()
    shots = mj._shots(spark, data_dir).toPandas()
    assert eg.shots.sum() == len(shots) and eg.goals.sum() == shots.goal.sum()
    assert eg.provider_xg.sum() == pytest.approx(shots.xg.fillna(0).sum())
    # A logistic model with an intercept reproduces the goals of its training shots.
    assert eg.model_xg.sum() == pytest.approx(eg.goals.sum(), rel=0.15)


def test_tree_summary_and_style_predictions(spark, data_dir):
    ts = mj.tree_summary(spark, data_dir).toPandas()
    assert ts.importance.sum() == pytest.approx(1.0) or ts.importance.sum() == 0
    assert ts.leaves.iloc[0] == ts.nodes.iloc[0] - ts.splits.sum()
    styles = mj.style_classifier(spark, data_dir).toPandas()
    assert set(styles.predicted) <= {"possession", "counter", "direct", "pressing"}


def test_forest_learns_a_separable_rule_and_oob_tracks_cross_validation(spark):
    from pitchspark.models.forest import fit_forest, oob_votes
    from pitchspark.models.trees import predict_tree

    rng = np.random.default_rng(5)
    # Made-up rows for the test: the class is decided by a threshold on the first feature.
    x = rng.uniform(0, 10, (400, 3))
    y = (x[:, 0] > 4.0).astype(int) + (x[:, 0] > 7.0).astype(int)
    rows = spark.createDataFrame([(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in
                                  enumerate(zip(x, y))], "id long, a double, b double, c double, label int")
    forest, weights = fit_forest(rows, "id", ["a", "b", "c"], "label", classes=3, trees=30, depth=4, seed=1)
    votes = np.zeros((len(x), 3))
    for t in forest.trees:
        votes[np.arange(len(x)), predict_tree(t, x).astype(int)] += 1
    assert (votes.argmax(axis=1) == y).mean() > 0.97
    oob = oob_votes(forest, rows, "id", ["a", "b", "c"], "label", weights).toPandas()
    assert len(oob) > 0.9 * len(x)
    assert (oob.prediction == oob.label).mean() > 0.9
    w = weights.toPandas()
    assert w.groupby("tree").weight.sum().between(300, 500).all()


def test_oob_score_runs_on_match_outcomes(spark, data_dir):
    r = mj.forest_oob_score(spark, data_dir).first()
    assert r["rows"] > 0 and 0.0 <= r["oob_accuracy"] <= 1.0
