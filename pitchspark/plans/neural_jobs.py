"""Neural outcome and goal models on both sides' match statistics.

Inputs per played match with events: shots, shots on target, xG, possession
and passes of the home and the away side (10 numbers), standardised with the
training rows' mean and population std. The networks train data-parallel
(``models.neural``); stored weights score any number of fixtures in one pass.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.models import neural as nn
from pitchspark.operators import features as ft
from pitchspark.operators.ordering import hash_fraction
from pitchspark.operators.splits import hash_partition
from pitchspark.plans.loaders import stats_rows
from pitchspark.session import work_dir

SEED = 42
STATS = ["shots", "shots_on_target", "xg", "possession", "passes"]
INPUTS = [f"{side}_{s}" for side in ("home", "away") for s in STATS]
LABELS = ["H", "D", "A"]
OUTCOME_EPOCHS = 100
GOAL_EPOCHS = 100
#: Ten inputs explain little of a result: a strong penalty keeps the network near the shares of the outcomes.
OUTCOME_DECAY = 0.1


def match_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per played match with events: the ten side statistics, scores and result."""
    s = stats_rows(spark, data_dir)
    home = F.col("home") == 1
    aggs = []
    for side, cond in (("home", home), ("away", ~home)):
        aggs += [F.max(F.when(cond, F.col(c).cast("double"))).alias(f"{side}_{c}") for c in STATS]
        aggs.append(F.max(F.when(cond, F.col("goals"))).alias(f"{side}_score"))
    m = s.groupBy("match_id").agg(*aggs)
    res = (F.when(F.col("home_score") > F.col("away_score"), "H")
           .when(F.col("home_score") < F.col("away_score"), "A").otherwise("D"))
    return m.withColumn("result", res)


def _prepared(spark: SparkSession, data_dir: str, valid_share: float = 0.0) -> tuple[DataFrame, dict]:
    m = hash_partition(match_inputs(spark, data_dir), "match_id", 0.8, SEED).cache()
    params = ft.fit_standardizer(m.filter(F.col("split") == "train"), INPUTS)
    z = ft.apply_standardizer(m, params)
    role = F.when(F.col("split") == "test", F.lit("test"))
    if valid_share > 0:
        role = role.when(hash_fraction(F.col("match_id"), SEED + 3) < valid_share, F.lit("valid"))
    role = role.otherwise(F.lit("train"))
    label = F.when(F.col("result") == "H", 0.0).when(F.col("result") == "D", 1.0).otherwise(2.0)
    rows = m.select("match_id", "home_score", "away_score", "result", role.alias("role"),
                    F.array(*[F.coalesce(c, F.lit(0.0)) for c in z]).alias("x"),
                    label.alias("_label"))
    return rows.cache(), params


def outcome_network() -> nn.Network:
    return nn.Network(body=[(10, 16, nn.RELU)], heads=[[(16, 3, nn.SOFTMAX)]]).init(SEED)


def train_outcome_network(spark: SparkSession, data_dir: str):
    """Mini-batches of four fifths of the matches, with a penalty on large weights; the others are only measured."""
    rows, params = _prepared(spark, data_dir)
    net = outcome_network()
    role = F.when(F.col("role") == "test", "valid").otherwise(F.col("role"))
    fit_rows = rows.select("x", F.array("_label").alias("y"), role.alias("role"), F.xxhash64("match_id", F.lit(SEED)).alias("shuffle"))
    history = nn.train_in_batches(net, fit_rows, nn.softmax_ce, OUTCOME_EPOCHS, weight_decay=OUTCOME_DECAY)
    return net, rows, history, params


HISTORY_SCHEMA = "epoch int, train_loss double, train_accuracy double, validation_loss double"


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss and accuracy and validation loss of the outcome network after each epoch."""
    return spark.createDataFrame(train_outcome_network(spark, data_dir)[2], HISTORY_SCHEMA)


def mlp_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """ReLU network 10 -> 16 -> 3 for H/D/A; test-match probabilities; per-epoch history saved."""
    net, rows, history, _ = train_outcome_network(spark, data_dir)
    path = work_dir(spark, "mlp_outcome")
    spark.createDataFrame(history, HISTORY_SCHEMA).write.parquet(os.path.join(path, "history"))
    save_weights(spark, net, os.path.join(path, "weights"))
    test = rows.filter(F.col("role") == "test")
    return nn.score(net, test, ["match_id"], [["p_h", "p_d", "p_a"]])


def save_weights(spark: SparkSession, net: nn.Network, path: str) -> None:
    spark.createDataFrame([(bytearray(net.to_bytes()),)], "weights binary").write.mode("overwrite").parquet(path)


def load_weights(spark: SparkSession, net: nn.Network, path: str) -> nn.Network:
    return net.load_bytes(bytes(spark.read.parquet(path).first()["weights"]))


def goal_network() -> nn.Network:
    return nn.Network(body=[(10, 64, nn.RELU), (64, 32, nn.RELU)],
                      heads=[[(32, 1, nn.SOFTPLUS)], [(32, 1, nn.SOFTPLUS)]]).init(SEED)


def mlp_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared 64 -> 32 body with a softplus rate head per side, Poisson loss, early stopping (patience 20)."""
    rows, _ = _prepared(spark, data_dir, valid_share=0.2)
    net = goal_network()
    fit_rows = rows.filter(F.col("role") != "test").withColumn(
        "y", F.array(F.col("home_score").cast("double"), F.col("away_score").cast("double")))
    nn.train(net, fit_rows, nn.poisson_heads, GOAL_EPOCHS, patience=20)
    return nn.score(net, rows.filter(F.col("role") == "test"), ["match_id"], [["home_rate"], ["away_rate"]])


def mlp_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trained outcome network's weights, read them back and score every match in one pass."""
    net, rows, _, _ = train_outcome_network(spark, data_dir)
    path = os.path.join(work_dir(spark, "mlp_batch_score"), "weights")
    save_weights(spark, net, path)
    stored = load_weights(spark, outcome_network(), path)
    scored = nn.score(stored, rows, ["match_id"], [["p_h", "p_d", "p_a"]])
    pick = (F.when((F.col("p_h") >= F.col("p_d")) & (F.col("p_h") >= F.col("p_a")), "H")
            .when(F.col("p_d") >= F.col("p_a"), "D").otherwise("A"))
    return scored.withColumn("pick", pick)


def network_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute input gradient and mean absolute first-layer weight per input of the outcome network."""
    net, rows, _, _ = train_outcome_network(spark, data_dir)
    sal = nn.input_saliency(net, rows.filter(F.col("role") == "test")).toPandas().set_index("j")
    w1 = np.abs(net.weights[0]).mean(axis=1)
    out = []
    order = sorted(range(len(INPUTS)), key=lambda j: (-(sal["saliency"].get(j, 0.0)), INPUTS[j]))
    for j, name in enumerate(INPUTS):
        out.append((name, float(sal["saliency"].get(j, 0.0)), float(w1[j]), order.index(j) + 1))
    return spark.createDataFrame(out, "feature string, saliency double, first_layer_weight double, rank int")
