"""Event metric jobs against their DuckDB statements, on regular and odd tables."""

import pytest

from pitchspark.plans import event_metrics as em
from tests.conftest import assert_frames_match

CASES = [
    (em.team_match_shooting, em.TEAM_MATCH_SHOOTING_SQL),
    (em.xg_performance, em.XG_PERFORMANCE_SQL),
    (em.passing_profile, em.PASSING_PROFILE_SQL),
    (em.defensive_actions, em.DEFENSIVE_ACTIONS_SQL),
    (em.event_pivot, em.EVENT_PIVOT_SQL),
    (em.pass_accuracy, em.PASS_ACCURACY_SQL),
    (em.team_match_averages, em.TEAM_MATCH_AVERAGES_SQL),
    (em.shooting_summary, em.SHOOTING_SUMMARY_SQL),
    (em.set_piece_efficiency, em.SET_PIECE_EFFICIENCY_SQL),
    (em.player_cohorts, em.PLAYER_COHORTS_SQL),
    (em.top_passers, em.TOP_PASSERS_SQL),
    (em.event_type_counts, em.EVENT_TYPE_COUNTS_SQL),
    (em.shot_goal_trend, em.SHOT_GOAL_TREND_SQL),
    (em.shot_time_buckets, em.SHOT_TIME_BUCKETS_SQL),
    (em.xg_histogram, em.XG_HISTOGRAM_SQL),
    (em.team_xg_ranking, em.TEAM_XG_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


SCALE = CASES[:4] + CASES[-1:]


@pytest.mark.parametrize("job,sql", SCALE, ids=[c[0].__name__ for c in SCALE])
def test_matches_sql_at_scale(spark, data_dir, duck_sf, job, sql):
    assert_frames_match(job(spark, data_dir), duck_sf, sql)
