"""Team-match goal models: trees, a leaderboard against linear models, and an ensemble.

Linear models (OLS, ridge, lasso, elastic net) come from Gram aggregates, one
per training subset; cross-validation builds every fold's Gram matrix in one
grouped aggregate. Tree models are MLlib estimators.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.models.trees import assemble
from pitchspark.operators import evaluation as ev
from pitchspark.operators import linear as ln
from pitchspark.operators.ordering import hash_fraction
from pitchspark.operators.splits import hash_partition, kfold_assign
from pitchspark.plans.diagnostic_jobs import REGULARIZED_FEATURES, REGULARIZED_MODELS, TARGET, model_rows

SEED = 42
FEATURES = REGULARIZED_FEATURES
TREE_MODELS = ["tree", "forest", "boosting"]
#: Growing the trees takes hundreds of short passes over the rows, whose time depends on the number of tasks.
ROWS_A_TASK = 50_000


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_partition(model_rows(spark, data_dir, FEATURES), "match_id", 0.8, SEED).cache()


def tree_estimator(kind: str):
    # Goals are mostly chance: small leaves learn the noise and lose to the plain mean.
    common = {"featuresCol": "features", "labelCol": TARGET, "seed": SEED, "minInstancesPerNode": 20}
    if kind == "tree":
        return DecisionTreeRegressor(maxDepth=5, **common)
    if kind == "forest":
        return RandomForestRegressor(numTrees=100, maxDepth=5, **common)
    return GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.02, subsamplingRate=0.5, **common)


def packed(rows: DataFrame) -> DataFrame:
    """The same rows in as many partitions as their number asks for, in an order that does not depend on the cluster."""
    count = max(math.ceil(rows.count() / ROWS_A_TASK), 1)
    return rows.repartition(count, "match_id", "team_id").sortWithinPartitions("match_id", "team_id")


def fit_trees(train: DataFrame, kinds=TREE_MODELS) -> dict:
    """Fit the tree models concurrently (each fit is its own set of Spark jobs)."""
    rows = assemble(packed(train), FEATURES).withColumn(TARGET, F.col(TARGET).cast("double")).cache()
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        fitted = list(pool.map(lambda k: tree_estimator(k).fit(rows), kinds))
    return dict(zip(kinds, fitted))


def tree_predictions(models: dict, rows: DataFrame) -> DataFrame:
    """(model, match_id, team_id, prediction) for every model and row."""
    a = assemble(rows, FEATURES)
    out = None
    for k, m in models.items():
        p = m.transform(a).select(F.lit(k).alias("model"), "match_id", "team_id", "prediction")
        out = p if out is None else out.unionByName(p)
    return out


def goal_tree_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree, forest and boosted-tree predictions of goals on the held-out 20% of matches."""
    r = _rows(spark, data_dir)
    models = fit_trees(r.filter(F.col("split") == "train"))
    return tree_predictions(models, r.filter(F.col("split") == "test"))


def _linear_fits(g: np.ndarray) -> dict[str, tuple[float, np.ndarray, np.ndarray, np.ndarray]]:
    """OLS and the regularised models from one Gram matrix, as raw-scale intercept and slopes."""
    names = FEATURES + [TARGET]
    n = g[0, 0]
    means = g[0, 1:len(FEATURES) + 1] / n
    sds = np.sqrt(np.clip(np.diag(g)[1:len(FEATURES) + 1] / n - means ** 2, 0.0, None))
    sds = np.where(sds > 0, sds, 1.0)
    ols = ln.fit_from_gram(g, names, FEATURES, TARGET)
    out = {"ols": (float(ols.coef[0]), ols.coef[1:])}
    for model, alpha, l1 in REGULARIZED_MODELS:
        b0, b = ln.elastic_net(g, names, FEATURES, TARGET, alpha, l1, standardize=True)
        slopes = b / sds
        out[model] = (float(b0 - slopes @ means), slopes)
    return out


def _linear_prediction(b0: float, slopes) -> F.Column:
    expr = F.lit(b0)
    for f, b in zip(FEATURES, slopes):
        expr = expr + F.lit(float(b)) * F.col(f).cast("double")
    return expr


def _grams_by(df: DataFrame, key: str) -> dict:
    """Gram matrix of FEATURES + target per value of ``key``, from one grouped aggregate."""
    cols = FEATURES + [TARGET]
    terms = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    k = len(terms)
    aggs = [F.sum(terms[i] * terms[j]).alias(f"g_{i}_{j}") for i in range(k) for j in range(i, k)]
    out = {}
    for row in df.groupBy(key).agg(*aggs).collect():
        g = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
        out[row[key]] = g
    return out


def compare_models(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Leaderboard of goal models: train, test and 5-fold CV R^2, test RMSE, overfit gap."""
    r = _rows(spark, data_dir)
    train = kfold_assign(r.filter(F.col("split") == "train"), ["match_id", "team_id"], k=folds).cache()
    test = r.filter(F.col("split") == "test")
    preds = {}
    g_all = ln.gram(train, FEATURES + [TARGET])[0]
    mean = g_all[0, len(FEATURES) + 1] / g_all[0, 0]
    preds["baseline"] = F.lit(float(mean))
    for name, (b0, b) in _linear_fits(g_all).items():
        preds[name] = _linear_prediction(b0, b)
    rows = []

    def metrics(expr, df):
        m = ev.regression_metrics(df.select(TARGET, expr.alias("pred")), TARGET, "pred").first()
        return m["r2"], m["rmse"]

    fold_grams = _grams_by(train, "fold")
    total = sum(fold_grams.values())
    cv = {}
    for f, gf in fold_grams.items():
        rest = total - gf
        held = train.filter(F.col("fold") == f)
        fits = _linear_fits(rest)
        rest_mean = rest[0, len(FEATURES) + 1] / rest[0, 0]
        cv.setdefault("baseline", []).append(metrics(F.lit(float(rest_mean)), held)[0])
        for name, (b0, b) in fits.items():
            cv.setdefault(name, []).append(metrics(_linear_prediction(b0, b), held)[0])
    def fold_scores(f):
        fm = fit_trees(train.filter(F.col("fold") != f))
        held = assemble(train.filter(F.col("fold") == f), FEATURES)
        return {k: ev.regression_metrics(m.transform(held), TARGET, "prediction").first()["r2"]
                for k, m in fm.items()}

    with ThreadPoolExecutor(max_workers=len(fold_grams) + 1) as pool:
        whole = pool.submit(fit_trees, train)
        for scores in pool.map(fold_scores, sorted(fold_grams)):
            for k, v in scores.items():
                cv.setdefault(k, []).append(v)
        tree_models = whole.result()
    for name, expr in preds.items():
        tr2, _ = metrics(expr, train)
        te2, rmse = metrics(expr, test)
        rows.append((name, tr2, te2, _mean(cv[name]), rmse))
    for k, m in tree_models.items():
        tr = ev.regression_metrics(m.transform(assemble(train, FEATURES)), TARGET, "prediction").first()
        te = ev.regression_metrics(m.transform(assemble(test, FEATURES)), TARGET, "prediction").first()
        rows.append((k, tr["r2"], te["r2"], _mean(cv[k]), te["rmse"]))
    out = [(n, ln.py(a), ln.py(b), ln.py(c), ln.py(d),
            ln.py(a - b) if a is not None and b is not None else None,
            bool(a is not None and b is not None and a - b > 0.1)) for n, a, b, c, d in rows]
    return spark.createDataFrame(out, "model string, train_r2 double, test_r2 double, cv_r2 double, "
                                      "rmse_test double, gap double, overfit boolean")


def _mean(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) / len(vals) if vals else None


def ensemble_goal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and validation-R^2-weighted means of the tree models' and ridge predictions on test rows.

    Weights come from models fitted on three quarters of the training rows and
    scored on the remaining quarter; the test predictions come from models
    fitted on all training rows.
    """
    r = _rows(spark, data_dir)
    train = r.filter(F.col("split") == "train").withColumn(
        "_part", F.when(hash_fraction(F.col("match_id"), SEED + 7) < 0.75, "fit").otherwise("validate")).cache()
    test = r.filter(F.col("split") == "test")
    names = TREE_MODELS + ["ridge"]
    fit_part, val_part = train.filter(F.col("_part") == "fit"), train.filter(F.col("_part") == "validate")
    weights = {}
    for k, m in fit_trees(fit_part).items():
        weights[k] = ev.regression_metrics(m.transform(assemble(val_part, FEATURES)), TARGET, "prediction").first()["r2"]
    b0, b = _linear_fits(ln.gram(fit_part, FEATURES + [TARGET])[0])["ridge"]
    weights["ridge"] = ev.r2_score(val_part.select(TARGET, _linear_prediction(b0, b).alias("p")), TARGET, "p")
    clipped = {k: max(v or 0.0, 0.0) for k, v in weights.items()}
    total = sum(clipped.values())
    norm = {k: (v / total if total > 0 else 1.0 / len(names)) for k, v in clipped.items()}
    preds = tree_predictions(fit_trees(train), test)
    rb0, rb = _linear_fits(ln.gram(train, FEATURES + [TARGET])[0])["ridge"]
    ridge = test.select(F.lit("ridge").alias("model"), "match_id", "team_id",
                        _linear_prediction(rb0, rb).alias("prediction"))
    allp = preds.unionByName(ridge)
    w = F.create_map(*[x for k in names for x in (F.lit(k), F.lit(float(norm[k])))])
    return allp.groupBy("match_id", "team_id").agg(
        F.avg("prediction").alias("simple"),
        F.sum(F.col("prediction") * F.element_at(w, F.col("model"))).alias("weighted"))
