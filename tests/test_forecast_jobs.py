"""Forecasts cover every later match, use earlier matches only, and are defined without data."""

import numpy as np
from pyspark.sql import functions as F

from pitchspark.plans import forecast_jobs as fj

SCHEMA = "match_id long, split string, home_score long, away_score long, strength double, form double"


def test_every_later_match_has_a_forecast(spark, data_dir, odd_dir):
    for folder in (odd_dir, data_dir):
        got = fj.match_forecast(spark, folder).toPandas().set_index("match_id")
        matches = fj.clean_fixtures(fj.read_table(spark, folder, "fixtures"))[0].toPandas().set_index("match_id")
        played = matches[matches.home_score.notna()].reset_index().sort_values(["kickoff", "match_id"]).match_id
        train = set(played[: 2 * len(played) // 3])
        assert set(got.index) == set(matches.index) - train and got.index.is_unique
        assert (got.split == np.where(matches.home_score.reindex(got.index).notna(), "valid", "upcoming")).all()
        chances = got[["p_h", "p_d", "p_a"]].to_numpy()
        assert chances.min() > 0 and np.allclose(chances.sum(axis=1), 1)
        assert (got.pick == np.array(["H", "D", "A"])[chances.argmax(axis=1)]).all()


def made_up_matches(spark):
    # Made-up matches whose result follows the home side's strength.
    rng = np.random.default_rng(5)
    strength = rng.normal(size=600)
    goals = rng.poisson(np.exp(0.3 + 0.7 * strength)), rng.poisson(np.exp(0.2 - 0.7 * strength))
    rows = [(at, "train" if at < 400 else "valid", int(goals[0][at]), int(goals[1][at]), float(strength[at]), None) for at in range(600)]
    return spark.createDataFrame(rows, SCHEMA)


def chances_of(rows):
    return fj.forecast(rows, ["strength", "form"]).toPandas().sort_values("match_id")[["p_h", "p_d", "p_a"]].to_numpy()


def test_forecasts_beat_equal_chances_and_ignore_later_scores(spark):
    rows = made_up_matches(spark)
    chances, later = chances_of(rows), rows.where("split = 'valid'").toPandas().sort_values("match_id")
    outcome = np.where(later.home_score > later.away_score, 0, np.where(later.home_score == later.away_score, 1, 2))
    assert -np.log(chances[np.arange(len(later)), outcome]).mean() < 0.95  # equal chances have ln 3 = 1.099
    changed = rows.withColumn("home_score", F.when(F.col("split") == "valid", 9).otherwise(F.col("home_score")))
    assert np.allclose(chances_of(changed.repartition(7)), chances, atol=1e-6)


def test_without_training_matches_all_outcomes_are_equally_likely(spark):
    assert np.allclose(chances_of(made_up_matches(spark).where("split = 'valid'")), 1 / 3, atol=1e-6)
