"""Count models against NumPy fits on the collected rows."""

import math
import os

import numpy as np
import pytest

from pitchspark.plans import count_jobs as cj
from pitchspark.plans.loaders import stats_rows


@pytest.fixture(scope="module")
def big_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def rows(spark, big_dir):
    return stats_rows(spark, big_dir).toPandas()


def newton_poisson(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(100):
        mu = np.exp(x @ b)
        b = b + np.linalg.solve(x.T @ (mu[:, None] * x), x.T @ (y - mu))
    return b


def test_poisson_matches_newton(spark, big_dir, rows):
    x = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in cj.POISSON_FEATURES])
    y = rows.goals.astype(float).values
    b = newton_poisson(x, y)
    mu = np.exp(x @ b)
    cov = np.linalg.inv(x.T @ (mu[:, None] * x))
    ll = np.sum(y * np.log(mu) - mu - np.array([math.lgamma(v + 1) for v in y]))
    got = cj.poisson_goal_model(spark, big_dir).toPandas().set_index("term")
    for i, t in enumerate(["intercept"] + cj.POISSON_FEATURES):
        assert got.loc[t, "coefficient"] == pytest.approx(b[i], rel=1e-5, abs=1e-7)
        assert got.loc[t, "exp_coefficient"] == pytest.approx(math.exp(b[i]), rel=1e-5)
        assert got.loc[t, "std_error"] == pytest.approx(math.sqrt(cov[i, i]), rel=1e-4)
    assert got.loc["aic", "coefficient"] == pytest.approx(2 * 4 - 2 * ll, rel=1e-6)


def test_negative_binomial_is_at_least_as_likely(spark, big_dir, rows):
    got = cj.negative_binomial_goals(spark, big_dir).toPandas().set_index("model")
    x = np.column_stack([np.ones(len(rows)), rows.shots.astype(float)])
    y = rows.goals.astype(float).values
    b = newton_poisson(x, y)
    mu = np.exp(x @ b)
    ll = np.sum(y * np.log(mu) - mu - np.array([math.lgamma(v + 1) for v in y]))
    assert got.loc["poisson", "log_likelihood"] == pytest.approx(ll, rel=1e-8)
    assert got.loc["negative_binomial", "log_likelihood"] >= ll - 1e-9
    assert got.loc["negative_binomial", "alpha"] > 0
    assert got.best.sum() == 1


def test_hurdle_product_and_cross_validation(spark, big_dir, rows):
    h = cj.hurdle_goals(spark, big_dir).toPandas()
    assert np.allclose(h.expected_goals, h.p_score * h.mu_positive)
    assert ((h.p_score > 0) & (h.p_score < 1) & (h.mu_positive > 0)).all()
    cv = cj.cross_validate(spark, big_dir).toPandas().set_index("fold")
    folds = cv.drop(["mean", "std"])
    assert len(folds) == 5 and np.isfinite(folds.r2).all()
    assert cv.loc["mean", "r2"] == pytest.approx(folds.r2.mean())
    assert cv.loc["std", "mae"] == pytest.approx(folds.mae.std(ddof=0))
    assert cv.loc["mean", "mae"] < np.abs(rows.goals - rows.goals.mean()).mean()
