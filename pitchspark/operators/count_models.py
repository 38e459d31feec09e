"""Count models of goals: Poisson, negative binomial (NB2) and hurdle.

Poisson and logistic fits use MLlib's generalised linear models, whose IRLS
steps are distributed aggregates. MLlib has no negative-binomial family, so
NB2 is fitted by maximum likelihood on the table of distinct (feature, goals)
values with their counts: a group-by whose size is bounded by the distinct
values of an integer feature and of the goal count, not by the rows, and the
likelihood of the full data is the count-weighted likelihood of that table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def glm(df: DataFrame, features: list[str], label: str, family: str = "poisson", link: str | None = None):
    """Unpenalised MLlib GLM with intercept; returns the fitted model."""
    va = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="skip")
    glr = GeneralizedLinearRegression(family=family, link=link or ("log" if family == "poisson" else "logit"),
                                      featuresCol="_features", labelCol=label, fitIntercept=True, regParam=0.0,
                                      maxIter=100, tol=1e-10)
    rows = va.transform(df.select(*features, F.col(label).cast("double").alias(label)))
    return glr.fit(rows)


def linear_predictor(intercept: float, coefs, features: list[str]) -> Column:
    expr = F.lit(float(intercept))
    for c, f in zip(coefs, features):
        expr = expr + F.lit(float(c)) * F.col(f).cast("double")
    return expr


def poisson_table(model, features: list[str]) -> list[tuple]:
    """(term, coefficient, exp_coefficient, std_error) rows and an 'aic' row."""
    s = model.summary
    se = list(s.coefficientStandardErrors)
    coefs = [model.intercept] + list(model.coefficients)
    ses = [se[-1]] + se[:-1]
    rows = [(t, float(c), float(math.exp(c)), float(e))
            for t, c, e in zip(["intercept"] + features, coefs, ses)]
    rows.append(("aic", float(s.aic), None, None))
    return rows


def count_table(df: DataFrame, x: str, y: str) -> pd.DataFrame:
    """Distinct (x, y) pairs with their row counts, as a small local table."""
    return (df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")).toPandas())


def _irls(x: np.ndarray, y: np.ndarray, w: np.ndarray, weight_fn, iters: int = 100) -> np.ndarray:
    """Log-link IRLS; ``weight_fn(mu)`` gives the working weight for the family."""
    b = np.zeros(x.shape[1])
    b[0] = math.log(max(np.average(y, weights=w), 1e-8))
    for _ in range(iters):
        eta = x @ b
        mu = np.exp(eta)
        ww = w * weight_fn(mu)
        z = eta + (y - mu) / mu
        new = np.linalg.solve(x.T @ (ww[:, None] * x), x.T @ (ww * z))
        if np.max(np.abs(new - b)) < 1e-12:
            b = new
            break
        b = new
    return b


def _lgamma(v: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(t) for t in v])


def poisson_loglik(b, x, y, w) -> float:
    mu = np.exp(x @ b)
    return float(np.sum(w * (y * np.log(mu) - mu - _lgamma(y + 1))))


def nb2_loglik(b, alpha, x, y, w) -> float:
    mu = np.exp(x @ b)
    r = 1.0 / alpha
    return float(np.sum(w * (_lgamma(y + r) - _lgamma(np.full_like(y, r)) - _lgamma(y + 1)
                             + r * np.log(r / (r + mu)) + y * np.log(mu / (r + mu)))))


def fit_poisson_nb(table: pd.DataFrame) -> dict[str, dict]:
    """Poisson and NB2 maximum-likelihood fits of y on x with intercept, from a count table."""
    x = np.column_stack([np.ones(len(table)), table["x"].values])
    y, w = table["y"].values, table["w"].values
    bp = _irls(x, y, w, lambda mu: mu)
    ll_p = poisson_loglik(bp, x, y, w)

    def profile(log_alpha: float) -> tuple[float, np.ndarray]:
        a = math.exp(log_alpha)
        b = _irls(x, y, w, lambda mu: mu / (1 + a * mu))
        return nb2_loglik(b, a, x, y, w), b

    lo, hi = -12.0, 4.0
    g = (math.sqrt(5) - 1) / 2
    c, d = hi - g * (hi - lo), lo + g * (hi - lo)
    fc, fd = profile(c)[0], profile(d)[0]
    for _ in range(200):
        if fc > fd:
            hi, d, fd = d, c, fc
            c = hi - g * (hi - lo)
            fc = profile(c)[0]
        else:
            lo, c, fc = c, d, fd
            d = lo + g * (hi - lo)
            fd = profile(d)[0]
        if hi - lo < 1e-10:
            break
    log_alpha = (lo + hi) / 2
    ll_nb, bnb = profile(log_alpha)
    return {
        "poisson": {"intercept": bp[0], "slope": bp[1], "alpha": None, "ll": ll_p, "aic": 4 - 2 * ll_p},
        "negative_binomial": {"intercept": bnb[0], "slope": bnb[1], "alpha": math.exp(log_alpha), "ll": ll_nb,
                              "aic": 6 - 2 * ll_nb},
    }
