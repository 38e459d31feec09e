"""Feature, split and evaluation jobs against their DuckDB statements, plus split laws."""

import math

import pytest

from pitchspark.plans import evaluation_jobs as evj
from pitchspark.plans import feature_jobs as fj
from tests.conftest import assert_frames_match

CASES = [
    (fj.shot_features, fj.SHOT_FEATURES_SQL),
    (fj.pass_features, fj.PASS_FEATURES_SQL),
    (fj.action_features, fj.ACTION_FEATURES_SQL),
    (fj.interaction_features, fj.INTERACTION_FEATURES_SQL),
    (fj.polynomial_features, fj.POLYNOMIAL_FEATURES_SQL),
    (fj.rebalance_classes, fj.REBALANCE_CLASSES_SQL),
    (fj.chronological_split, fj.CHRONOLOGICAL_SPLIT_SQL),
    (fj.kfold_assign, fj.KFOLD_ASSIGN_SQL),
    (fj.time_series_folds, fj.TIME_SERIES_FOLDS_SQL),
    (evj.xg_roc_curve, evj.XG_ROC_CURVE_SQL),
    (evj.xg_threshold_sweep, evj.XG_THRESHOLD_SWEEP_SQL),
    (evj.prediction_loss, evj.PREDICTION_LOSS_SQL),
    (evj.regression_metrics, evj.REGRESSION_METRICS_SQL),
    (evj.profile_columns, evj.PROFILE_COLUMNS_SQL),
    (evj.count_dispersion_check, evj.COUNT_DISPERSION_CHECK_SQL),
    (evj.goal_frequency_table, evj.GOAL_FREQUENCY_TABLE_SQL),
    (evj.goal_distribution, evj.GOAL_DISTRIBUTION_SQL),
    (evj.correlation_matrix, evj.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, data_dir, duck_sf, job, sql):
    assert_frames_match(job(spark, data_dir), duck_sf, sql)


def test_random_split_exact_sizes_and_stable(spark, data_dir):
    a = {r["match_id"]: r["split"] for r in fj.random_split(spark, data_dir).collect()}
    n = len(a)
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "validation", "test")}
    assert counts["train"] == int(n * 0.7)
    assert counts["validation"] == int(n * 0.15)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["match_id"]: r["split"] for r in fj.random_split(spark, data_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_standardized_train_rows_have_zero_mean_unit_std(spark, data_dir):
    z = fj.standardize_features(spark, data_dir)
    split = fj.random_split(spark, data_dir)
    train = z.join(split.filter("split = 'train'"), "match_id").toPandas()
    for c in ("shots_z", "xg_z", "possession_z"):
        assert abs(train[c].mean()) < 1e-9
        assert math.isclose(train[c].std(ddof=0), 1.0, rel_tol=1e-9)


def test_category_encodings_against_pandas(spark, data_dir):
    from pitchspark.plans.loaders import stats_rows

    enc = fj.category_encodings(spark, data_dir).toPandas().set_index(["match_id", "team_id"])
    split = fj.random_split(spark, data_dir).toPandas()
    stats = stats_rows(spark, data_dir).toPandas().merge(split, on="match_id")
    train = stats[stats.split == "train"]
    team_mean = train.groupby("team_id").goals.mean()
    freq = train.groupby("team_id").size() / len(train)
    for r in stats.itertuples():
        got = enc.loc[(r.match_id, r.team_id)]
        if r.team_id in team_mean.index:
            assert math.isclose(got.team_target, team_mean[r.team_id])
            assert math.isclose(got.team_frequency, freq[r.team_id])
        else:
            assert got.team_frequency == 0.0
        expected = 2 if r.goals > r.goals_against else (1 if r.goals < r.goals_against else 0)
        assert got.result_index == expected
