"""Shot jobs: scoring new shots with a saved xG model, and ways to fit one although goals are rare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.functions.expressions import count_if
from pitchspark.models.logit import Logit
from pitchspark.operators.evaluation import auc_by_group
from pitchspark.operators.features import balanced_weights, shot_features
from pitchspark.operators.ordering import global_rank
from pitchspark.operators.resampling import balanced
from pitchspark.operators.splits import hash_partition
from pitchspark.plans.loaders import events
from pitchspark.session import work_dir
from pitchspark.sources.ingest import clean_fixtures
from pitchspark.sources.matches import played
from pitchspark.sources.tables import read_table

FEATURES = ["distance", "angle_open"]
SEED = 42


def earlier_matches(matches: DataFrame) -> DataFrame:
    """``match_id`` of the first two thirds of the played matches, by kickoff."""
    ranked = global_rank(played(matches).select("match_id", "kickoff"), ["kickoff", "match_id"], name="place").cache()
    return ranked.where(F.col("place") <= ranked.count() * 2 // 3).select("match_id")


def save_xg_model(spark: SparkSession, shots: DataFrame, path: str) -> None:
    """Fit a logistic xG model and store it with its scaling."""
    Logit.fit(shots, FEATURES, "goal").save(spark, path)


def score_shots(spark: SparkSession, shots: DataFrame, path: str) -> DataFrame:
    """``event_id``, ``match_id`` and ``probability`` of a goal by the model stored at ``path``."""
    return shots.select("event_id", "match_id", Logit.load(spark, path).probability().alias("probability"))


def xg_score_new_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an xG model on earlier matches, store it, and score all other shots with the stored model."""
    path = work_dir(spark, "xg_history_model")
    history = earlier_matches(clean_fixtures(read_table(spark, data_dir, "fixtures"))[0]).cache()
    shots = shot_features(events(spark, data_dir)).cache()
    save_xg_model(spark, shots.join(history, "match_id", "left_semi"), path)
    return score_shots(spark, shots.join(history, "match_id", "left_anti"), path)


def class_imbalance_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out precision, recall, F1 and AUC of xG models fitted on plain, weighted, oversampled and undersampled shots.

    The resampled shots are stored and read back, so each model sees one fixed sample.
    """
    folder = work_dir(spark, "class_imbalance_study")
    shots = hash_partition(shot_features(events(spark, data_dir)), "event_id", 0.8, SEED).cache()
    train, test = (shots.where(F.col("split") == part).select("event_id", "goal", *FEATURES) for part in ("train", "test"))
    samples = {"none": train, "weights": balanced_weights(train, "goal")}
    for how in ("over", "under"):
        balanced(train, "goal", "event_id", how, SEED).write.parquet(f"{folder}/{how}")
        samples[how] = spark.read.parquet(f"{folder}/{how}")
    models = {name: Logit.fit(rows, FEATURES, "goal", weight="weight" if name == "weights" else None) for name, rows in samples.items()}
    scored = test.select("goal", F.inline(F.array(*[
        F.struct(F.lit(name).alias("technique"), model.probability().alias("probability")) for name, model in models.items()])))
    hit, goal = F.col("probability") >= 0.5, F.col("goal") == 1
    counts = scored.groupBy("technique").agg(count_if(hit & goal).alias("right"), count_if(hit).alias("called"), count_if(goal).alias("goals"))
    sizes = None
    for name, rows in samples.items():
        size = rows.agg(F.lit(name).alias("technique"), count_if(goal).alias("train_goals"), count_if(~goal).alias("train_others"))
        sizes = size if sizes is None else sizes.union(size)
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    joined = sizes.join(counts, "technique", "left").join(auc_by_group(scored, "technique", "goal", "probability"), "technique", "left")
    return joined.select(
        "technique", "train_goals", "train_others", ratio(F.col("right"), F.col("called")).alias("precision"),
        ratio(F.col("right"), F.col("goals")).alias("recall"), ratio(2 * F.col("right"), F.col("called") + F.col("goals")).alias("f1"), "auc")
