"""Saved xG models, resampling, early stopping and SHAP values against their definitions."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitchspark.models.logit import Logit
from pitchspark.operators.resampling import balanced, draw, draw_again
from pitchspark.plans import shot_jobs


def made_up_shots(spark, rows=600, features=4, seed=1):
    """Made-up rows: the first two features decide the label, with noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rows, features))
    y = (rng.random(rows) < 1 / (1 + np.exp(1.0 - 2 * x[:, 0] + x[:, 1] * x[:, 0]))).astype(int)
    names = [f"f{at}" for at in range(features)]
    data = [(f"s{at:04d}", *map(float, row), int(label)) for at, (row, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "event_id string, " + ", ".join(f"{name} double" for name in names) + ", goal int"), names


def test_a_loaded_model_scores_like_the_fitted_one(spark, tmp_path):
    shots, names = made_up_shots(spark)
    model = Logit.fit(shots, names, "goal", c=0.5)
    model.save(spark, str(tmp_path / "model"))
    loaded = Logit.load(spark, str(tmp_path / "model"))
    assert loaded == model
    rows = shots.select("*", loaded.probability().alias("p")).toPandas()
    alone = shots.where("event_id = 's0007'").select(loaded.probability()).first()[0]
    assert alone == rows.set_index("event_id").p["s0007"]
    # The loss has its minimum where its slope is zero.
    z = (rows[names] - model.means) / model.deviations
    slope = z.T @ (rows.p - rows.goal) + np.array(model.weights) / 0.5
    assert np.abs(slope).max() < 1e-4 and abs((rows.p - rows.goal).sum()) < 1e-4


def test_models_of_one_class_or_none_are_constant(spark, tmp_path):
    shots, names = made_up_shots(spark, 20)
    for rows, expected in ((shots.where("goal = 1"), 1.0), (shots.where("goal = 0"), 0.0), (shots.limit(0), None)):
        model = Logit.fit(rows, names, "goal")
        model.save(spark, str(tmp_path / str(expected)))
        assert shots.select(Logit.load(spark, str(tmp_path / str(expected))).probability()).first()[0] == expected


def test_new_shots_are_those_after_the_history(spark, data_dir):
    scored = shot_jobs.xg_score_new_shots(spark, data_dir).toPandas()
    shots = shot_jobs.shot_features(shot_jobs.events(spark, data_dir)).toPandas()
    matches = shot_jobs.played(shot_jobs.clean_fixtures(shot_jobs.read_table(spark, data_dir, "fixtures"))[0]).toPandas().sort_values(["kickoff", "match_id"])
    history = set(matches.match_id[: len(matches) * 2 // 3])
    assert set(scored.event_id) == set(shots.event_id[~shots.match_id.isin(history)])
    assert scored.probability.between(0, 1).all()


def test_samples_have_exact_sizes_and_ignore_row_order(spark):
    rows = spark.range(1000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") < 150).cast("int").alias("goal"))
    turned = rows.orderBy(F.desc("key")).repartition(7)
    for sample in (lambda df: draw(df, "key", 300, 1), lambda df: draw_again(df, "key", 2500, 1)):
        first, second = (sorted(row["key"] for row in sample(df).collect()) for df in (rows, turned))
        assert first == second and len(first) in (300, 2500)
        assert len(set(first)) == (300 if len(first) == 300 else pytest.approx(1000 * (1 - math.exp(-2.5)), abs=40))
    sizes = {how: tuple(balanced(rows, "goal", "key", how).groupBy("goal").count().orderBy("goal").toPandas()["count"]) for how in ("over", "under")}
    assert sizes == {"over": (850, 850), "under": (150, 150)}
    assert draw_again(rows.limit(0), "key", 5, 1).count() == 0


def test_class_imbalance_study_keeps_its_laws(spark, data_dir):
    study = shot_jobs.class_imbalance_study(spark, data_dir).toPandas().set_index("technique")
    sizes = study[["train_goals", "train_others"]]
    assert sizes.loc["weights"].equals(sizes.loc["none"].rename("weights"))
    assert set(sizes.loc["over"]) == {sizes.loc["none"].max()} and set(sizes.loc["under"]) == {sizes.loc["none"].min()}
    assert (study.recall >= study.recall["none"]).all()


def expected_output(tree, x, known, node=0):
    """A tree's mean output when only the features ``known`` are given."""
    feature, children = tree.feature[node], (tree.left[node], tree.right[node])
    if feature < 0:
        return tree.value[node]
    if feature in known:
        return expected_output(tree, x, known, children[int(x[feature] > tree.threshold[node])])
    covers = tree.cover[list(children)]
    return sum(cover * expected_output(tree, x, known, child) for cover, child in zip(covers, children)) / covers.sum()
