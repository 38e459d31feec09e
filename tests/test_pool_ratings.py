"""Ratings over one pool against the solvers of single seasons, and training histories against their laws."""

import math

import numpy as np
import pytest

from pitchspark.models import neural as nn
from pitchspark.plans import neural_jobs
from pitchspark.plans.loaders import matches
from pitchspark.sources.matches import played


def test_history_has_every_epoch_and_ends_with_the_models_loss(spark, data_dir):
    history = neural_jobs.model_history(spark, data_dir).toPandas()
    assert history.epoch.tolist() == list(range(1, 101))
    assert history.train_loss.iloc[-1] < min(math.log(3), history.train_loss.iloc[0])
    results = neural_jobs.match_inputs(spark, data_dir).select("match_id", "result")
    scored = neural_jobs.mlp_outcome(spark, data_dir).join(results, "match_id").toPandas()
    chance = [row[f"p_{row.result.lower()}"] for _, row in scored.iterrows()]
    assert -np.log(chance).mean() == pytest.approx(history.validation_loss.iloc[-1], abs=1e-6)


def test_batches_split_the_rows_anew_and_ignore_their_partitions(spark):
    rng = np.random.default_rng(1)
    shuffle = rng.integers(-(2**63), 2**63 - 1, 3000)
    parts = [np.stack([nn.in_batch(shuffle, epoch, 3, number) for number in range(3)]) for epoch in (1, 2)]
    assert all((part.sum(axis=0) == 1).all() and (part.sum(axis=1) > 900).all() for part in parts) and (parts[0] != parts[1]).any()
    x = rng.normal(size=(90, 2))
    # Made-up rows: the label is the sign of the first input.
    rows = [(row.tolist(), [float(row[0] > 0)], "train" if at % 3 else "valid", int(shuffle[at])) for at, row in enumerate(x)]
    df = spark.createDataFrame(rows, "x array<double>, y array<double>, role string, shuffle long")
    histories = []
    for rows in (df.coalesce(1), df.repartition(5)):
        net = nn.Network([(2, 4, nn.RELU)], [[(4, 2, nn.SOFTMAX)]]).init(3)
        histories.append(nn.train_in_batches(net, rows, nn.softmax_ce, epochs=8, rate=0.1))
    np.testing.assert_allclose(histories[0], histories[1], rtol=1e-6)
    assert histories[0][-1][1] < histories[0][0][1] / 2 and histories[0][-1][2] > 0.9
