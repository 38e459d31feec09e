"""OLS diagnostics against direct NumPy computations on the collected model rows."""

import math
import os
from statistics import NormalDist

import numpy as np
import pytest

from pitchspark.operators import linear as ln
from pitchspark.plans import diagnostic_jobs as dj


@pytest.fixture(scope="module")
def big_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def design(spark, big_dir):
    rows = dj.model_rows(spark, big_dir).orderBy("match_id", "team_id").toPandas()
    x = np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in dj.FEATURES])
    y = rows[dj.TARGET].astype(float).values
    return rows, x, y


def ols_np(x, y):
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    e = y - x @ b
    return b, e


def test_coefficients_and_errors(spark, big_dir, design):
    _, x, y = design
    b, e = ols_np(x, y)
    n, p = x.shape
    s2 = e @ e / (n - p)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
    got = dj.coefficient_table(spark, big_dir).toPandas().set_index("term")
    for i, t in enumerate(["intercept"] + dj.FEATURES):
        assert got.loc[t, "coefficient"] == pytest.approx(b[i], rel=1e-6, abs=1e-9)
        assert got.loc[t, "std_error"] == pytest.approx(se[i], rel=1e-6)
    ranks = got.drop("intercept").sort_values("rank")
    assert list(ranks.coefficient.abs()) == sorted(ranks.coefficient.abs(), reverse=True)


def test_influence_against_numpy(spark, big_dir, design):
    rows, x, y = design
    b, e = ols_np(x, y)
    n, p = x.shape
    inv = np.linalg.inv(x.T @ x)
    h = np.einsum("ij,jk,ik->i", x, inv, x)
    mse = e @ e / (n - p)
    cooks = e ** 2 * h / (p * mse * (1 - h) ** 2)
    s_i = np.sqrt((e @ e - e ** 2 / (1 - h)) / (n - p - 1))
    dfb = (x @ inv) * (e / (1 - h))[:, None] / (s_i[:, None] * np.sqrt(np.diag(inv))[None, :])
    got = dj.influence_measures(spark, big_dir).toPandas().set_index(["match_id", "team_id"])
    got = got.loc[list(zip(rows.match_id, rows.team_id))]
    assert np.allclose(got.leverage, h, rtol=1e-6)
    assert got.leverage.sum() == pytest.approx(p, rel=1e-9)
    assert np.allclose(got.cooks, cooks, rtol=1e-6)
    assert np.allclose(got.dfbetas_max, np.abs(dfb).max(axis=1), rtol=1e-6)
    assert got.top5.sum() == 5 and (got.influential == (cooks > 4 / n)).all()


def test_breusch_pagan_vif_and_normality(spark, big_dir, design):
    _, x, y = design
    b, e = ols_np(x, y)
    n = len(y)
    e2 = e ** 2
    _, aux = ols_np(x, e2)
    r2 = 1 - aux @ aux / ((e2 - e2.mean()) @ (e2 - e2.mean()))
    het = dj.heteroscedasticity_tests(spark, big_dir).toPandas().set_index("test")
    assert het.loc["breusch_pagan", "statistic"] == pytest.approx(n * r2, rel=1e-6)
    assert het.loc["breusch_pagan", "df"] == 5
    vif = dj.variance_inflation(spark, big_dir).toPandas().set_index("feature")
    feats = x[:, 1:]
    for j, f in enumerate(dj.FEATURES):
        others = np.delete(feats, j, axis=1)
        coef = np.linalg.lstsq(others, feats[:, j], rcond=None)[0]
        res = feats[:, j] - others @ coef
        want = 1 / (res @ res / (feats[:, j] @ feats[:, j]))
        assert vif.loc[f, "vif"] == pytest.approx(want, rel=1e-6)
    s = ((e - e.mean()) ** 3).mean() / ((e - e.mean()) ** 2).mean() ** 1.5
    k = ((e - e.mean()) ** 4).mean() / ((e - e.mean()) ** 2).mean() ** 2
    jb = n / 6 * (s ** 2 + (k - 3) ** 2 / 4)
    norm = dj.normality_tests(spark, big_dir).toPandas().set_index("test")
    assert norm.loc["jarque_bera", "statistic"] == pytest.approx(jb, rel=1e-6)
    assert norm.loc["jarque_bera", "p_value"] == pytest.approx(math.exp(-jb / 2), rel=1e-6)


def test_qq_positions(spark, big_dir, design):
    _, x, y = design
    _, e = ols_np(x, y)
    qq = dj.qq_table(spark, big_dir).toPandas().sort_values("i")
    n = len(e)
    assert list(qq.i) == list(range(1, n + 1))
    assert np.allclose(qq["sample"], np.sort(e), atol=1e-9)
    want = [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    assert np.allclose(qq.theoretical, want, atol=1e-8)


def test_information_criteria_and_f_test(spark, big_dir, design):
    _, x, y = design
    n = len(y)
    rows = {}
    for name, cols in (("m1", [2]), ("m3", [1, 2, 3, 4, 5])):
        xs = x[:, [0] + cols]
        _, e = ols_np(xs, y)
        rss = e @ e
        ll = -n / 2 * (math.log(2 * math.pi * rss / n) + 1)
        rows[name] = (rss, xs.shape[1], 2 * xs.shape[1] - 2 * ll)
    ic = dj.information_criteria(spark, big_dir).toPandas().set_index("model")
    assert ic.loc["m1", "aic"] == pytest.approx(rows["m1"][2], rel=1e-9)
    assert ic.loc["m3", "aic"] == pytest.approx(rows["m3"][2], rel=1e-9)
    f = ((rows["m1"][0] - rows["m3"][0]) / 4) / (rows["m3"][0] / (n - 6))
    got = dj.nested_f_test(spark, big_dir).first()
    assert got["f_statistic"] == pytest.approx(f, rel=1e-6) and got["df_den"] == n - 6


def test_elastic_net_stationarity(spark, big_dir):
    rows = dj.model_rows(spark, big_dir, dj.REGULARIZED_FEATURES).toPandas()
    xs = rows[dj.REGULARIZED_FEATURES].astype(float).values
    z = (xs - xs.mean(0)) / xs.std(0)
    y = rows[dj.TARGET].astype(float).values
    got = dj.regularized_goal_models(spark, big_dir).toPandas()
    for model, alpha, l1 in dj.REGULARIZED_MODELS:
        c = got[got.model == model].set_index("term").coefficient
        b0, b = c["intercept"], c[dj.REGULARIZED_FEATURES].values
        grad = -z.T @ (y - b0 - z @ b) / len(y) + alpha * (1 - l1) * b
        for j in range(len(b)):
            if abs(b[j]) > 1e-10:
                assert grad[j] + alpha * l1 * np.sign(b[j]) == pytest.approx(0, abs=1e-7)
            else:
                assert abs(grad[j]) <= alpha * l1 + 1e-7
        assert b0 == pytest.approx(y.mean())


def test_feature_selection_f_scores(spark, big_dir):
    rows = dj.model_rows(spark, big_dir, dj.SELECTION_FEATURES).toPandas()
    got = dj.feature_selection(spark, big_dir).toPandas().set_index("feature")
    y = rows[dj.TARGET].astype(float)
    for f in dj.SELECTION_FEATURES:
        r = np.corrcoef(rows[f].astype(float), y)[0, 1]
        assert got.loc[f, "f_score"] == pytest.approx(r * r * (len(y) - 2) / (1 - r * r), rel=1e-6)
    assert sorted(got.rfe_rank) == list(range(1, len(dj.SELECTION_FEATURES) + 1))
