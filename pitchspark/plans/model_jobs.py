"""Classification model jobs: expected goals, pass completion, action choice, style and outcome.

Every model is an MLlib estimator fitted on a seeded hash split of its rows
(stable under repartitioning) and scored on the held-out rows. Jobs that must
keep their model save it under a fresh folder in the shared checkpoint folder.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.functions.expressions import count_if
from pitchspark.models.binned_forest import forest_predictions
from pitchspark.models.boosted import BoostedTrees
from pitchspark.models.forest import fit_forest, oob_votes
from pitchspark.models.trees import assemble, tree_structure
from pitchspark.operators import evaluation as ev
from pitchspark.operators import features as ft
from pitchspark.operators.betting import implied_probabilities
from pitchspark.operators.ordering import hash_fraction
from pitchspark.operators.splits import hash_partition
from pitchspark.plans.betting_jobs import _replay_rows
from pitchspark.plans.feature_jobs import action_features, shot_features
from pitchspark.plans.loaders import events, matches
from pitchspark.operators.matches import match_event_features as match_event_rows
from pitchspark.session import work_dir
from pitchspark.sources.tables import read_table

SEED = 42
XG_FEATURES = ["distance", "angle_open"]
BOOSTED_FEATURES = ["distance", "angle_open", "right_foot", "open_play"]
PASS_TREE_FEATURES = ["x", "y", "end_x", "end_y", "length", "under_pressure"]
ACTION_FEATURES = ["x", "y", "goal_distance", "under_pressure", "minute"]
STYLE_FEATURES = ["mean_pass_length", "pass_completion", "forward_share", "passes_per_match"]
OUTCOME_COUNTS = ["home_shots", "away_shots", "home_passes", "away_passes", "home_tackles", "away_tackles"]
OUTCOMES = ["H", "D", "A"]


def _shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_partition(shot_features(spark, data_dir), "event_id", 0.8, SEED).cache()


def fit_scaled_logit(train: DataFrame, features: list[str], label: str, c: float = 1.0):
    """L2 logistic regression with penalty strength C on population-standardised features.

    The objective sum(log loss) + ||w||^2 / (2C) equals MLlib's mean log loss
    + regParam ||w||^2 / 2 with regParam = 1 / (C n).
    """
    params = ft.fit_standardizer(train, features)
    n = train.count()
    z = [f"{f}_z" for f in features]
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / (c * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-10)
    rows = assemble(train.select("*", *ft.apply_standardizer(train, params)), z).withColumn(
        label, F.col(label).cast("double"))
    return params, lr.fit(rows)


def score_logit(df: DataFrame, params, model, features: list[str]) -> DataFrame:
    z = [f"{f}_z" for f in features]
    scored = model.transform(assemble(df.select("*", *ft.apply_standardizer(df, params)), z))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "prediction", *z)


def _save_logit(spark: SparkSession, name: str, params, model, features: list[str]) -> str:
    path = work_dir(spark, name)
    model.write().overwrite().save(os.path.join(path, "model"))
    coef = {"intercept": model.intercept, "coefficients": dict(zip(features, model.coefficients.toArray().tolist())),
            "standardization": {f: {"mean": m, "std": s} for f, (m, s) in params.items()}}
    spark.createDataFrame([(json.dumps(coef),)], "model string").write.mode("overwrite").text(
        os.path.join(path, "coefficients"))
    return path


def xg_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic xG on distance and opening angle, fitted on 80% of shots and scoring all of them."""
    s = _shots(spark, data_dir)
    params, model = fit_scaled_logit(s.filter(F.col("split") == "train"), XG_FEATURES, "goal")
    _save_logit(spark, "xg_model", params, model, XG_FEATURES)
    return score_logit(s, params, model, XG_FEATURES).select("event_id", "split", "probability")


def expected_goals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots to a fitted xG model (distance, subtended angle) and model vs provider xG per team.

    Saves the model and writes the held-out log loss and AUC of the model and
    of the provider xG next to it.
    """
    feats = ["distance", "angle_subtended"]
    s = _shots(spark, data_dir)
    params, model = fit_scaled_logit(s.filter(F.col("split") == "train"), feats, "goal")
    path = _save_logit(spark, "expected_goals", params, model, feats)
    scored = score_logit(s, params, model, feats).cache()
    test = scored.filter(F.col("split") == "test")
    provider = test.filter(F.col("xg").isNotNull())
    report = {
        "model_log_loss": ev.binary_log_loss(test, "goal", "probability").first()["loss"],
        "provider_log_loss": ev.binary_log_loss(provider, "goal", "xg").first()["loss"],
        "model_auc": ev.binary_auc(test, "goal", "probability"),
        "provider_auc": ev.binary_auc(provider, "goal", "xg"),
        "test_shots": test.count(),
    }
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(
        os.path.join(path, "report"))
    return scored.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("shots"), count_if(F.col("goal") == 1).alias("goals"),
        F.sum("probability").alias("model_xg"), F.coalesce(F.sum("xg"), F.lit(0.0)).alias("provider_xg"))


def fit_boosted_xg(train: DataFrame) -> BoostedTrees:
    """Up to 100 trees of depth 3 at rate 0.1; they end once 10 trees in a row bring no AUC on a tenth of the rows."""
    return BoostedTrees.fit(train, BOOSTED_FEATURES, "goal", "event_id", seed=SEED)


def boosted_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree xG scored on the held-out shots."""
    s = _shots(spark, data_dir)
    model = fit_boosted_xg(s.filter(F.col("split") == "train"))
    return model.score(s.filter(F.col("split") == "test"), ["event_id"])


def _passes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = ft.pass_features(events(spark, data_dir))
    p = p.filter(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("length").isNotNull()).withColumn(
        "under_pressure", ft.flag(F.col("under_pressure")))
    return hash_partition(p, "event_id", 0.8, SEED).withColumn("completed", F.col("completed").cast("double")).cache()


def fit_pass_tree(train: DataFrame, depth: int = 5):
    dt = DecisionTreeClassifier(featuresCol="features", labelCol="completed", maxDepth=depth, impurity="gini",
                                seed=SEED)
    return dt.fit(assemble(train, PASS_TREE_FEATURES))


def pass_completion_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree (depth 5, Gini) for pass completion, scored on held-out passes."""
    p = _passes(spark, data_dir)
    model = fit_pass_tree(p.filter(F.col("split") == "train"))
    test = assemble(p.filter(F.col("split") == "test"), PASS_TREE_FEATURES)
    return model.transform(test).select("event_id", vector_to_array("probability")[1].alias("probability"))


def tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importance, importance rank and split count of the pass-completion tree, with its size."""
    p = _passes(spark, data_dir)
    model = fit_pass_tree(p.filter(F.col("split") == "train"))
    info = tree_structure(model)
    imp = model.featureImportances.toArray().tolist()
    order = sorted(range(len(PASS_TREE_FEATURES)), key=lambda i: (-imp[i], PASS_TREE_FEATURES[i]))
    rows = [(PASS_TREE_FEATURES[i], float(imp[i]), order.index(i) + 1, info["splits"].get(i, 0), info["depth"],
             info["nodes"], info["leaves"]) for i in range(len(PASS_TREE_FEATURES))]
    return spark.createDataFrame(rows, "feature string, importance double, importance_rank int, splits int, "
                                       "depth int, nodes int, leaves int")


def action_choice_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees) of pass, dribble or shot from position, pressure and minute."""
    a = hash_partition(action_features(spark, data_dir), "event_id", 0.8, SEED).cache()
    return forest_predictions(a, "event_id", ACTION_FEATURES, "label", F.col("split") == "train", trees=100, depth=12, seed=SEED)


def style_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing profile per (competition_id, season_id, team_id) with its latest analyst tag."""
    p = ft.pass_features(events(spark, data_dir))
    m = matches(spark, data_dir).select("match_id", "competition_id", "season_id")
    prof = p.join(m, "match_id").groupBy("competition_id", "season_id", "team_id").agg(
        F.avg("length").alias("mean_pass_length"),
        F.avg(F.col("completed").cast("double")).alias("pass_completion"),
        F.avg(F.coalesce((F.col("end_x") > F.col("x")), F.lit(False)).cast("double")).alias("forward_share"),
        (F.count(F.lit(1)) / F.countDistinct("match_id")).alias("passes_per_match"))
    known = read_table(spark, data_dir, "style_tags").where("style is not null")
    tags = known.groupBy("competition_id", "season_id", "team_id").agg(
        F.max_by("style", "tagged_at").alias("style"))
    return prof.join(tags, ["competition_id", "season_id", "team_id"], "left")


def style_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree (depth <= 5) of playing style from the passing profile; predictions for tagged test team seasons."""
    rows = style_rows(spark, data_dir).filter(F.col("style").isNotNull())
    key = F.concat_ws("/", "competition_id", "season_id", "team_id")
    rows = rows.withColumn("split", F.when(hash_fraction(key, SEED) < 0.7, "train").otherwise("test")).cache()
    idx = StringIndexer(inputCol="style", outputCol="style_index", stringOrderType="alphabetAsc")
    train = assemble(rows.filter(F.col("split") == "train"), STYLE_FEATURES)
    indexer = idx.fit(train)
    dt = DecisionTreeClassifier(featuresCol="features", labelCol="style_index", maxDepth=5, seed=SEED)
    model = dt.fit(indexer.transform(train))
    test = model.transform(assemble(rows.filter(F.col("split") == "test"), STYLE_FEATURES))
    pred = F.element_at(F.array(*[F.lit(x) for x in indexer.labels]), F.col("prediction").cast("int") + 1)
    return test.select("competition_id", "season_id", "team_id", pred.alias("predicted"))


def _pick(p_h, p_d, p_a):
    """Most probable outcome; ties go H, then D, then A."""
    return F.when((p_h >= p_d) & (p_h >= p_a), F.lit("H")).when(p_d >= p_a, F.lit("D")).otherwise(F.lit("A"))


#: Weight of the squared coefficients; every team has two of its own and few matches.
OUTCOME_PENALTY = 0.1


def outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial H/D/A model on one-hot teams and standardised implied probabilities and overround."""
    rows = _replay_rows(spark, data_dir)
    imp = implied_probabilities(rows).select("div", "match_date", "home_team", "away_team", "imp_h", "imp_d",
                                             "imp_a", "overround")
    rows = rows.select("div", "match_date", "home_team", "away_team", "ft_result", "split", "kickoff") \
        .join(imp, ["div", "match_date", "home_team", "away_team"]).cache()
    train = rows.filter(F.col("split") == "train")
    num = ["imp_h", "imp_d", "imp_a", "overround"]
    params = ft.fit_standardizer(train, num)
    z = [f"{c}_z" for c in num]
    stages = [
        StringIndexer(inputCols=["home_team", "away_team"], outputCols=["home_i", "away_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["home_i", "away_i"], outputCols=["home_v", "away_v"], dropLast=True,
                      handleInvalid="keep"),
        StringIndexer(inputCol="ft_result", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        VectorAssembler(inputCols=["home_v", "away_v"] + z, outputCol="features"),
        LogisticRegression(family="multinomial", regParam=OUTCOME_PENALTY, elasticNetParam=0.0,
                           standardization=False, maxIter=100, tol=1e-6),
    ]
    model = Pipeline(stages=stages).fit(train.select("*", *ft.apply_standardizer(train, params)))
    labels = model.stages[2].labels
    valid = rows.filter(F.col("split") == "valid")
    scored = model.transform(valid.select("*", *ft.apply_standardizer(valid, params)))
    pr = vector_to_array("probability")
    p = {lab: pr[i] for i, lab in enumerate(labels)}
    zero = F.lit(0.0)
    out = scored.select("div", "match_date", "home_team", "away_team", p.get("H", zero).alias("p_h"),
                        p.get("D", zero).alias("p_d"), p.get("A", zero).alias("p_a"))
    return out.withColumn("pick", _pick(F.col("p_h"), F.col("p_d"), F.col("p_a")))


def _match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_event_rows(matches(spark, data_dir), events(spark, data_dir))


def one_vs_rest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unpenalised logit per outcome on match event counts; the highest probability wins."""
    rows = hash_partition(_match_rows(spark, data_dir), "match_id", 0.7, SEED).cache()
    train = assemble(rows.filter(F.col("split") == "train"), OUTCOME_COUNTS)
    test = assemble(rows.filter(F.col("split") == "test"), OUTCOME_COUNTS)
    out = test.select("match_id", "features")
    for o in OUTCOMES:
        lr = LogisticRegression(featuresCol="features", labelCol="_y", regParam=0.0, maxIter=300, tol=1e-10)
        m = lr.fit(train.withColumn("_y", (F.col("outcome") == o).cast("double")))
        out = m.transform(out).withColumn(f"p_{o.lower()}", vector_to_array("probability")[1]).drop(
            "rawPrediction", "probability", "prediction")
    return out.select("match_id", "p_h", "p_d", "p_a", _pick(F.col("p_h"), F.col("p_d"), F.col("p_a")).alias("pick"))


def forest_oob_score(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Out-of-bag accuracy of a 100-tree forest (depth 5, sqrt features per split) on match outcome.

    Bootstrap weights are Poisson(1) draws hashed from (match_id, tree), so
    each row is scored only by the trees that did not draw it, by majority
    vote.
    """
    rows = _match_rows(spark, data_dir)
    label = F.when(F.col("outcome") == "A", 0).when(F.col("outcome") == "D", 1).otherwise(2)
    rows = rows.withColumn("label", label).cache()
    forest, weights = fit_forest(rows, "match_id", OUTCOME_COUNTS, "label", classes=3, trees=trees, seed=SEED)
    votes = oob_votes(forest, rows, "match_id", OUTCOME_COUNTS, "label", weights)
    return votes.agg(F.count(F.lit(1)).alias("rows"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("oob_accuracy"))
