"""Goal-count model jobs on team-match rows: Poisson, NB2, hurdle and cross-validation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.operators import count_models as cm
from pitchspark.operators import evaluation as ev
from pitchspark.operators import splits as sp
from pitchspark.operators.linear import py
from pitchspark.plans.loaders import stats_rows

POISSON_FEATURES = ["shots_on_target", "xg", "home"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_rows(spark, data_dir).select(
        "match_id", "team_id", "goals", "shots", "shots_on_target", "xg", "home").cache()


def poisson_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-link Poisson regression of goals with multiplicative effects, errors and AIC."""
    model = cm.glm(_rows(spark, data_dir), POISSON_FEATURES, "goals", "poisson")
    return spark.createDataFrame(cm.poisson_table(model, POISSON_FEATURES),
                                 "term string, coefficient double, exp_coefficient double, std_error double")


def negative_binomial_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """NB2 and Poisson models of goals on shots by maximum likelihood, compared by AIC."""
    fits = cm.fit_poisson_nb(cm.count_table(_rows(spark, data_dir), "shots", "goals"))
    best = min(fits, key=lambda k: fits[k]["aic"])
    rows = [(k, py(f["intercept"]), py(f["slope"]), py(f["alpha"]), py(f["ll"]), py(f["aic"]), k == best)
            for k, f in fits.items()]
    return spark.createDataFrame(rows, "model string, intercept double, slope double, alpha double, "
                                       "log_likelihood double, aic double, best boolean")


def hurdle_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of scoring at all (logit on shots) times mean goals when scoring (Poisson on shots)."""
    rows = _rows(spark, data_dir).withColumn("scored", (F.col("goals") > 0).cast("double"))
    logit = cm.glm(rows, ["shots"], "scored", "binomial", "logit")
    pois = cm.glm(rows.filter(F.col("goals") > 0), ["shots"], "goals", "poisson")
    eta_p = cm.linear_predictor(logit.intercept, logit.coefficients, ["shots"])
    eta_m = cm.linear_predictor(pois.intercept, pois.coefficients, ["shots"])
    return rows.select("match_id", "team_id", (1 / (1 + F.exp(-eta_p))).alias("p_score"),
                       F.exp(eta_m).alias("mu_positive")) \
        .withColumn("expected_goals", F.col("p_score") * F.col("mu_positive"))


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per-fold R-squared and MAE of the Poisson goal model, with mean and population std rows."""
    rows = sp.kfold_assign(_rows(spark, data_dir), ["match_id", "team_id"], k=k).cache()
    out = []
    for fold in range(k):
        train = rows.filter(F.col("fold") != fold)
        test = rows.filter(F.col("fold") == fold)
        model = cm.glm(train, POISSON_FEATURES, "goals", "poisson")
        pred = test.select("goals", F.exp(cm.linear_predictor(model.intercept, model.coefficients,
                                                              POISSON_FEATURES)).alias("pred"))
        m = ev.regression_metrics(pred, "goals", "pred").first()
        out.append((str(fold), py(m["r2"]), py(m["mae"])))
    for i, name in ((1, "r2"), (2, "mae")):
        vals = [r[i] for r in out if r[i] is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)) if vals else None
        if name == "r2":
            mean_row, std_row = ["mean", mean, None], ["std", std, None]
        else:
            mean_row[2], std_row[2] = mean, std
    return spark.createDataFrame(out + [tuple(mean_row), tuple(std_row)], "fold string, r2 double, mae double")
