"""Least squares from one distributed Gram aggregate, and its diagnostics.

Every OLS quantity used here is a function of X'X, X'y, y'y and n, which one
aggregate over the rows produces (a (p+1) x (p+1) matrix of sums, p being a
handful of features). The driver solves the p x p system, and per-row
quantities (fitted values, residuals, leverage, DFBETAS) are column
expressions with the solved numbers as literals, so they run in whole-stage
code generation on the executors. Sub-models (nested tests, candidate models,
VIF, recursive elimination) reuse sub-matrices of the same aggregate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.operators import statistics as st

INTERCEPT = "intercept"


def py(v):
    """A plain Python float for a DataFrame row; NaN and None become None."""
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def gram(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, int]:
    """Matrix of sums of products of ``cols`` (plus a leading column of ones) and the row count."""
    terms = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    k = len(terms)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(terms[i] * terms[j]).alias(f"g_{i}_{j}"))
    row = df.agg(*aggs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"g_{i}_{j}"] or 0.0
            g[i, j] = g[j, i] = v
    return g, int(g[0, 0])


@dataclass
class OlsFit:
    terms: list[str]
    coef: np.ndarray
    xtx: np.ndarray
    n: int
    rss: float
    tss: float

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def sigma2(self) -> float:
        return self.rss / (self.n - self.p) if self.n > self.p else float("nan")

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else float("nan")

    @property
    def adj_r2(self) -> float:
        if self.n <= self.p or self.tss <= 0:
            return float("nan")
        return 1.0 - (1.0 - self.r2) * (self.n - 1) / (self.n - self.p)

    @property
    def log_likelihood(self) -> float:
        return -self.n / 2.0 * (math.log(2 * math.pi * self.rss / self.n) + 1.0)

    @property
    def aic(self) -> float:
        return 2 * self.p - 2 * self.log_likelihood

    @property
    def bic(self) -> float:
        return self.p * math.log(self.n) - 2 * self.log_likelihood

    def xtx_inv(self) -> np.ndarray:
        return np.linalg.pinv(self.xtx)

    def fitted(self) -> Column:
        """Linear predictor as a column expression."""
        expr = F.lit(0.0)
        for t, b in zip(self.terms, self.coef):
            expr = expr + (F.lit(float(b)) if t == INTERCEPT else F.lit(float(b)) * F.col(t).cast("double"))
        return expr


def fit_from_gram(g: np.ndarray, names: list[str], features: list[str], target: str,
                  intercept: bool = True) -> OlsFit:
    """OLS of ``target`` on ``features`` from a Gram matrix over [1] + ``names``.

    Uses the pseudo-inverse, which gives the minimum-norm solution when the
    design is rank-deficient. RSS = y'y - b'X'y at the least-squares solution.
    """
    pos = {c: i + 1 for i, c in enumerate(names)}
    idx = ([0] if intercept else []) + [pos[f] for f in features]
    y = pos[target]
    xtx = g[np.ix_(idx, idx)]
    xty = g[idx, y]
    coef = np.linalg.pinv(xtx) @ xty
    n = int(g[0, 0])
    yty = g[y, y]
    rss = max(float(yty - coef @ xty), 0.0)
    tss = float(yty - g[0, y] ** 2 / n) if n else float("nan")
    terms = ([INTERCEPT] if intercept else []) + list(features)
    return OlsFit(terms, coef, xtx, n, rss, tss)


def ols(df: DataFrame, features: list[str], target: str, intercept: bool = True) -> OlsFit:
    rows = complete_rows(df, features + [target])
    g, _ = gram(rows, features + [target])
    return fit_from_gram(g, features + [target], features, target, intercept)


def coefficient_table(fit: OlsFit) -> list[tuple]:
    """(term, coefficient, std_error, t_value, p_value, rank) rows; rank by |coefficient| without the intercept."""
    cov = fit.sigma2 * fit.xtx_inv()
    rows = []
    for i, t in enumerate(fit.terms):
        se = math.sqrt(cov[i, i]) if cov[i, i] > 0 else float("nan")
        tv = fit.coef[i] / se if se and not math.isnan(se) else float("nan")
        rows.append([t, py(fit.coef[i]), py(se), py(tv), py(st.t_two_sided(tv, fit.n - fit.p))])
    order = sorted([r for r in rows if r[0] != INTERCEPT], key=lambda r: (-abs(r[1]), r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order)}
    return [tuple(r + [ranks.get(r[0])]) for r in rows]


def quadratic_form(a: np.ndarray, terms: list[str]) -> Column:
    """x' A x per row as a column expression (x includes 1 for the intercept)."""
    cols = [F.lit(1.0) if t == INTERCEPT else F.col(t).cast("double") for t in terms]
    expr = F.lit(0.0)
    for i in range(len(terms)):
        for j in range(len(terms)):
            if a[i, j] != 0:
                expr = expr + F.lit(float(a[i, j])) * cols[i] * cols[j]
    return expr


def linear_form(v: np.ndarray, terms: list[str]) -> Column:
    expr = F.lit(0.0)
    for t, c in zip(terms, v):
        expr = expr + F.lit(float(c)) * (F.lit(1.0) if t == INTERCEPT else F.col(t).cast("double"))
    return expr


def normal_ppf_column(p: Column) -> Column:
    """Standard normal quantile as a column expression (Acklam's rational approximation)."""
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]

    def poly(coefs, x):
        out = F.lit(coefs[0])
        for k in coefs[1:]:
            out = out * x + F.lit(k)
        return out

    lo = 0.02425
    q_lo = F.sqrt(-2 * F.ln(p))
    q_hi = F.sqrt(-2 * F.ln(1 - p))
    q_mid = p - 0.5
    r = q_mid * q_mid
    tail_lo = poly(c, q_lo) / (poly(d, q_lo) * q_lo + 1)
    tail_hi = -poly(c, q_hi) / (poly(d, q_hi) * q_hi + 1)
    mid = poly(a, r) * q_mid / (poly(b, r) * r + 1)
    return F.when(p < lo, tail_lo).when(p > 1 - lo, tail_hi).otherwise(mid)


def chi2_p(stat: float, df: int) -> float:
    return st.chi2_sf(stat, df)


def vif(g: np.ndarray, names: list[str], features: list[str]) -> list[tuple[str, float | None]]:
    """1 / (1 - R2_j) with R2_j from regressing feature j on the others without intercept (uncentred)."""
    out = []
    for f in features:
        others = [o for o in features if o != f]
        fit = fit_from_gram(g, names, others, f, intercept=False) if others else None
        total = g[names.index(f) + 1, names.index(f) + 1]
        rss = fit.rss if fit else total
        r2 = 1.0 - rss / total if total > 0 else float("nan")
        out.append((f, None if r2 >= 1.0 - 1e-12 else 1.0 / (1.0 - r2)))
    return out


def vif_band(v: float | None) -> str:
    if v is None or v > 10:
        return "high"
    return "moderate" if v >= 5 else "low"


def correlations(g: np.ndarray) -> np.ndarray:
    """Pearson correlation matrix of the columns behind a Gram matrix (without the ones column)."""
    n = g[0, 0]
    s = g[0, 1:]
    cov = g[1:, 1:] / n - np.outer(s, s) / (n * n)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = cov / np.outer(sd, sd)
    return r


def elastic_net(g: np.ndarray, names: list[str], features: list[str], target: str, alpha: float,
                l1_ratio: float, standardize: bool = False, iters: int = 100000,
                tol: float = 1e-13) -> tuple[float, np.ndarray]:
    """Coordinate descent for (1/2n) RSS + alpha (l1 |b|_1 + (1 - l1)/2 |b|^2), intercept unpenalised.

    Works on centred cross-products taken from the Gram matrix, so the data
    pass is the one aggregate that built it.
    """
    n = g[0, 0]
    idx = [names.index(f) + 1 for f in features]
    y = names.index(target) + 1
    mx = g[0, idx] / n
    my = g[0, y] / n
    cxx = g[np.ix_(idx, idx)] / n - np.outer(mx, mx)
    cxy = g[idx, y] / n - mx * my
    if standardize:
        sd = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
        sd = np.where(sd > 0, sd, 1.0)
        cxx = cxx / np.outer(sd, sd)
        cxy = cxy / sd
        mx = np.zeros(len(idx))
    b = np.zeros(len(idx))
    for _ in range(iters):
        delta = 0.0
        for j in range(len(idx)):
            rho = cxy[j] - cxx[j] @ b + cxx[j, j] * b[j]
            z = cxx[j, j] + alpha * (1 - l1_ratio)
            new = np.sign(rho) * max(abs(rho) - alpha * l1_ratio, 0.0) / z if z > 0 else 0.0
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta < tol:
            break
    return float(my - mx @ b), b
