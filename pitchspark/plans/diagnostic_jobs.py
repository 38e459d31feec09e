"""OLS goal model of team-match goals and its diagnostics.

Goals are regressed on shots on target, xG, possession, pass accuracy and
venue over team-match rows without nulls. One Gram aggregate fits the model;
the residual-based diagnostics (Breusch-Pagan, White, normality, influence)
add one pass each over the rows with the fitted numbers as literals.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.operators import linear as ln
from pitchspark.operators import statistics as st
from pitchspark.operators.ordering import global_rank
from pitchspark.plans.loaders import stats_rows

FEATURES = ["shots_on_target", "xg", "possession", "pass_accuracy", "home"]
TARGET = "goals"
CANDIDATES = {"m1": ["xg"], "m2": ["xg", "shots_on_target"], "m3": FEATURES}
SELECTION_FEATURES = ["shots", "shots_on_target", "xg", "possession", "pass_accuracy", "home", "opponent_xg"]
REGULARIZED_FEATURES = ["shots", "shots_on_target", "xg", "possession", "pass_accuracy", "home"]
REGULARIZED_MODELS = [("ridge", 1.0, 0.0), ("lasso", 0.1, 1.0), ("elastic_net", 0.1, 0.5)]


def model_rows(spark: SparkSession, data_dir: str, features=FEATURES) -> DataFrame:
    s = stats_rows(spark, data_dir).select("match_id", "team_id", TARGET, *[c for c in set(features) if c != TARGET])
    return ln.complete_rows(s, list(features) + [TARGET]).cache()


def _fit(spark, data_dir):
    rows = model_rows(spark, data_dir)
    g, _ = ln.gram(rows, FEATURES + [TARGET])
    return rows, g, ln.fit_from_gram(g, FEATURES + [TARGET], FEATURES, TARGET)


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS coefficients for goals with standard errors, t statistics, p-values and size rank."""
    _, _, fit = _fit(spark, data_dir)
    return spark.createDataFrame(ln.coefficient_table(fit), "term string, coefficient double, std_error double, "
                                 "t_value double, p_value double, rank int")


def _residuals(rows: DataFrame, fit: ln.OlsFit) -> DataFrame:
    s = math.sqrt(fit.sigma2)
    fitted = fit.fitted()
    return rows.select("*", fitted.alias("fitted")).withColumn("residual", F.col(TARGET) - F.col("fitted")) \
        .withColumn("standardized", F.col("residual") / F.lit(s))


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values, residuals, standardised residuals and scale-location values."""
    rows, _, fit = _fit(spark, data_dir)
    r = _residuals(rows, fit)
    return r.select("match_id", "team_id", "fitted", "residual", "standardized",
                    F.sqrt(F.abs("standardized")).alias("scale_location"))


def _qq(rows: DataFrame, fit: ln.OlsFit) -> DataFrame:
    r = _residuals(rows, fit).select("match_id", "team_id", "residual")
    ranked = global_rank(r, ["residual", "match_id", "team_id"], name="i")
    n = fit.n
    p = (F.col("i") - 0.375) / (n + 0.25)
    return ranked.select("i", F.col("residual").alias("sample"), ln.normal_ppf_column(p).alias("theoretical"))


def qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted residuals against standard normal quantiles at Blom positions."""
    rows, _, fit = _fit(spark, data_dir)
    return _qq(rows, fit)


def _influence(rows: DataFrame, fit: ln.OlsFit) -> DataFrame:
    a = fit.xtx_inv()
    terms = fit.terms
    h = ln.quadratic_form(a, terms)
    e = F.col("residual")
    mse = fit.sigma2
    p, n = fit.p, fit.n
    r = _residuals(rows, fit).withColumn("leverage", h)
    cooks = e * e * F.col("leverage") / (F.lit(p * mse) * (1 - F.col("leverage")) * (1 - F.col("leverage")))
    s_i = F.sqrt((F.lit(fit.rss) - e * e / (1 - F.col("leverage"))) / F.lit(n - p - 1))
    dfb = [F.abs(ln.linear_form(a[j], terms) * e / (1 - F.col("leverage")) / (s_i * F.lit(math.sqrt(a[j, j]))))
           for j in range(p) if a[j, j] > 0]
    return r.select("match_id", "team_id", "leverage", cooks.alias("cooks"),
                    F.greatest(*dfb).alias("dfbetas_max") if len(dfb) > 1 else dfb[0].alias("dfbetas_max"))


def influence_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leverage, Cook's distance and largest |DFBETAS| per row; influential and top-5 rows flagged."""
    rows, _, fit = _fit(spark, data_dir)
    inf = _influence(rows, fit).cache()
    top = inf.orderBy(F.col("cooks").desc(), "match_id", "team_id").limit(5).select(
        "match_id", "team_id", F.lit(True).alias("top5"))
    return inf.join(F.broadcast(top), ["match_id", "team_id"], "left").select(
        "match_id", "team_id", "leverage", "cooks", "dfbetas_max",
        (F.col("cooks") > 4.0 / fit.n).alias("influential"),
        F.coalesce("top5", F.lit(False)).alias("top5"))


def _binary_columns(rows: DataFrame, cols: list[str]) -> set[str]:
    r = rows.agg(*[F.max(F.when(~F.col(c).cast("double").isin(0.0, 1.0), 1).otherwise(0)).alias(c)
                   for c in cols]).first()
    return {c for c in cols if not r[c]}


def _aux_r2(rows: DataFrame, regressors: dict[str, F.Column]) -> tuple[float, int]:
    t = rows.select(*[v.alias(k) for k, v in regressors.items()], (F.col("residual") ** 2).alias("_e2"))
    names = list(regressors) + ["_e2"]
    g, n = ln.gram(t, names)
    fit = ln.fit_from_gram(g, names, list(regressors), "_e2")
    return fit.r2, n


def heteroscedasticity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breusch-Pagan and White statistics n R^2 of squared residuals, with chi-square p-values."""
    rows, _, fit = _fit(spark, data_dir)
    r = _residuals(rows, fit).cache()
    bp = {c: F.col(c).cast("double") for c in FEATURES}
    binary = _binary_columns(r, FEATURES)
    white = dict(bp)
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i:]:
            if a == b and a in binary:
                continue
            white[f"{a}*{b}"] = F.col(a).cast("double") * F.col(b).cast("double")
    out = []
    for name, regs in (("breusch_pagan", bp), ("white", white)):
        r2, n = _aux_r2(r, regs)
        stat = n * r2
        out.append((name, ln.py(stat), len(regs), ln.py(st.chi2_sf(stat, len(regs)))))
    return spark.createDataFrame(out, "test string, statistic double, df int, p_value double")


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIF per goal-model feature (no intercept, uncentred R^2) with low, moderate and high bands."""
    _, g, _ = _fit(spark, data_dir)
    rows = [(f, ln.py(v), ln.vif_band(v)) for f, v in ln.vif(g, FEATURES + [TARGET], FEATURES)]
    return spark.createDataFrame(rows, "feature string, vif double, band string")


def _normality(rows: DataFrame, fit: ln.OlsFit) -> list[tuple]:
    r = _residuals(rows, fit)
    m = r.agg(F.count(F.lit(1)).alias("n"), F.skewness("residual").alias("s"),
              F.kurtosis("residual").alias("k")).first()
    jb = m["n"] / 6.0 * (m["s"] ** 2 + m["k"] ** 2 / 4.0)
    corr = _qq(rows, fit).agg(F.corr("sample", "theoretical").alias("c")).first()["c"]
    return [("jarque_bera", ln.py(jb), ln.py(st.chi2_sf(jb, 2))), ("shapiro_francia", ln.py(corr * corr), None)]


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jarque-Bera and Shapiro-Francia statistics of the OLS residuals."""
    rows, _, fit = _fit(spark, data_dir)
    return spark.createDataFrame(_normality(rows, fit), "test string, statistic double, p_value double")


def _candidates(g) -> dict[str, ln.OlsFit]:
    return {name: ln.fit_from_gram(g, FEATURES + [TARGET], feats, TARGET) for name, feats in CANDIDATES.items()}


def information_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """R^2, adjusted R^2, AIC and BIC of three nested OLS goal models; the lowest AIC is marked."""
    _, g, _ = _fit(spark, data_dir)
    fits = _candidates(g)
    best = min(fits, key=lambda k: (fits[k].aic, fits[k].p))
    rows = [(k, ln.py(f.r2), ln.py(f.adj_r2), ln.py(f.aic), ln.py(f.bic), k == best) for k, f in fits.items()]
    return spark.createDataFrame(rows, "model string, r2 double, adj_r2 double, aic double, bic double, best boolean")


def nested_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """F test of the full goal model against the xG-only model."""
    _, g, _ = _fit(spark, data_dir)
    fits = _candidates(g)
    red, full = fits["m1"], fits["m3"]
    dn, dd = full.p - red.p, full.n - full.p
    f = ((red.rss - full.rss) / dn) / (full.rss / dd)
    return spark.createDataFrame([(ln.py(f), dn, dd, ln.py(st.f_sf(f, dn, dd)))],
                                 "f_statistic double, df_num int, df_den bigint, p_value double")


def diagnostic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row fit summary with normality, heteroscedasticity, collinearity and influence flags."""
    rows, g, fit = _fit(spark, data_dir)
    jb_p = _normality(rows, fit)[0][2]
    bp_p = heteroscedasticity_tests(spark, data_dir).filter("test = 'breusch_pagan'").first()["p_value"]
    vifs = [v for _, v in ln.vif(g, FEATURES + [TARGET], FEATURES)]
    collinear = any(v is None or v > 10 for v in vifs)
    share = _influence(rows, fit).agg(F.avg((F.col("cooks") > 4.0 / fit.n).cast("double"))).first()[0]
    return spark.createDataFrame(
        [(fit.n, ln.py(fit.r2), ln.py(fit.adj_r2), bool(jb_p < 0.05), bool(bp_p < 0.05), collinear,
          bool(share > 0.05))],
        "n bigint, r2 double, adj_r2 double, non_normal boolean, heteroscedastic boolean, collinear boolean, "
        "influential boolean")


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate F ranking, recursive elimination rank and collinear pairs of goal-model features."""
    feats = SELECTION_FEATURES
    rows = model_rows(spark, data_dir, feats)
    names = feats + [TARGET]
    g, n = ln.gram(rows, names)
    r = ln.correlations(g)
    k = len(feats)
    fscore = {}
    for i, f in enumerate(feats):
        rt = r[i, k]
        fscore[f] = rt * rt * (n - 2) / (1 - rt * rt) if not math.isnan(rt) and rt * rt < 1 else float("nan")
    f_order = sorted(feats, key=lambda f: (-(fscore[f] if not math.isnan(fscore[f]) else -1.0), f))
    sd = {f: math.sqrt(max(g[i + 1, i + 1] / n - (g[0, i + 1] / n) ** 2, 0.0)) for i, f in enumerate(feats)}
    remaining = list(feats)
    rfe = {}
    while remaining:
        if len(remaining) == 1:
            rfe[remaining[0]] = 1
            break
        fit = ln.fit_from_gram(g, names, remaining, TARGET)
        scaled = {t: abs(b) * (sd[t] if sd[t] > 0 else 1.0) for t, b in zip(fit.terms, fit.coef) if t != ln.INTERCEPT}
        drop = min(remaining, key=lambda t: (scaled[t], t))
        rfe[drop] = len(remaining)
        remaining.remove(drop)
    out = []
    for i, f in enumerate(feats):
        others = [abs(r[i, j]) for j in range(k) if j != i and not math.isnan(r[i, j])]
        mac = max(others) if others else None
        out.append((f, ln.py(fscore[f]), f_order.index(f) + 1, rfe[f], ln.py(mac), bool(mac is not None and mac > 0.8)))
    return spark.createDataFrame(out, "feature string, f_score double, f_rank int, rfe_rank int, "
                                      "max_abs_corr double, collinear boolean")


def regularized_goal_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge, lasso and elastic-net goal models on standardised features (intercept unpenalised)."""
    rows = model_rows(spark, data_dir, REGULARIZED_FEATURES)
    names = REGULARIZED_FEATURES + [TARGET]
    g, _ = ln.gram(rows, names)
    out = []
    for model, alpha, l1 in REGULARIZED_MODELS:
        b0, b = ln.elastic_net(g, names, REGULARIZED_FEATURES, TARGET, alpha, l1, standardize=True)
        out.append((model, ln.INTERCEPT, ln.py(b0)))
        out += [(model, f, float(v)) for f, v in zip(REGULARIZED_FEATURES, b)]
    return spark.createDataFrame(out, "model string, term string, coefficient double")


def regularized_fits(rows: DataFrame, features: list[str]) -> dict[str, tuple[float, np.ndarray, np.ndarray, np.ndarray]]:
    """Per regularised model: intercept, coefficients on standardised features, means and stds (for scoring)."""
    names = features + [TARGET]
    g, n = ln.gram(rows, names)
    means = g[0, 1:len(features) + 1] / n
    sds = np.sqrt(np.clip(np.diag(g)[1:len(features) + 1] / n - means ** 2, 0.0, None))
    sds = np.where(sds > 0, sds, 1.0)
    out = {}
    for model, alpha, l1 in REGULARIZED_MODELS:
        b0, b = ln.elastic_net(g, names, features, TARGET, alpha, l1, standardize=True)
        out[model] = (b0, b, means, sds)
    return out
