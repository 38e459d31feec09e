"""Forecasts of match results from what was known before kickoff."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.operators.ordering import global_rank
from pitchspark.plans.rating_jobs import prematch_features
from pitchspark.session import cut_lineage
from pitchspark.sources.ingest import clean_fixtures
from pitchspark.sources.tables import read_table

OUTCOMES = ["H", "D", "A"]
FEATURES = ["elo_diff", "colley_diff"] + [
    f"{side}_{name}" for side in ("home", "away") for name in ("goals_last5", "venue_goals", "xg_per_shot", "rest_days")]
PENALTY = 0.05


def with_chronological_split(matches: DataFrame) -> DataFrame:
    """``matches`` with ``split``: 'train' for the earlier two thirds of the played ones, 'valid' for the rest, and 'upcoming'."""
    is_played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    played = matches.where(is_played)
    split = F.when(F.col("place") <= 2 * played.count() // 3, "train").otherwise("valid")
    played = global_rank(played, ["kickoff", "match_id"], name="place").withColumn("split", split).drop("place")
    return played.unionByName(matches.where(~is_played).withColumn("split", F.lit("upcoming")))


def forecast(rows: DataFrame, features: list[str] = FEATURES, penalty: float = PENALTY) -> DataFrame:
    """``match_id``, ``split``, the chances ``p_h``, ``p_d`` and ``p_a``, and the likeliest outcome, of all rows that don't train.

    A multinomial logistic model is fitted on the training rows' z-scores. A
    feature that a match lacks counts as average. Each outcome is added once at
    average features, so none is ever impossible, and without training rows all
    are equally likely.
    """
    train = rows.where("split = 'train'")
    sums = train.agg(*[F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("std")).alias(name) for name in features]).first()
    scores = [F.coalesce((F.col(name) - F.lit(sums[name].mean)) / F.lit(sums[name].std or 1.0), F.lit(0.0)).alias(f"z_{name}") for name in features]
    difference = F.col("home_score") - F.col("away_score")
    label = F.when(difference > 0, 0.0).when(difference == 0, 1.0).otherwise(2.0).alias("label")
    average = rows.sparkSession.range(len(OUTCOMES)).select(F.col("id").cast("double").alias("label"), *[F.lit(0.0).alias(f"z_{name}") for name in features])
    assembler = VectorAssembler(inputCols=[f"z_{name}" for name in features], outputCol="features")
    fitted = LogisticRegression(family="multinomial", regParam=penalty, standardization=False, maxIter=200, tol=1e-10).fit(
        assembler.transform(train.select(label, *scores).unionByName(average)))
    chances = vector_to_array("probability")
    scored = fitted.transform(assembler.transform(rows.where("split != 'train'").select("match_id", "split", *scores)))
    result = scored.select("match_id", "split", *[chances[at].alias(f"p_{outcome.lower()}") for at, outcome in enumerate(OUTCOMES)])
    return result.withColumn("pick", likeliest())


def likeliest() -> Column:
    """The outcome with the highest chance; ties go to H, then D."""
    best = F.greatest("p_h", "p_d", "p_a")
    return F.when(F.col("p_h") == best, "H").when(F.col("p_d") == best, "D").otherwise("A")


def match_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, draw and away chances of every match after the training matches, from strictly earlier dates only."""
    matches = clean_fixtures(read_table(spark, data_dir, "fixtures"))[0].select("match_id", "kickoff", "home_score", "away_score")
    features = prematch_features(spark, data_dir).select("match_id", *FEATURES)
    return forecast(cut_lineage(with_chronological_split(matches).join(features, "match_id", "left")))
