"""Match-level and form jobs against their DuckDB statements."""

import pytest

from pitchspark.plans import match_tables as mt
from tests.conftest import assert_frames_match

CASES = [
    (mt.team_matches, mt.TEAM_MATCHES_OUTPUT_SQL),
    (mt.standings, mt.STANDINGS_SQL),
    (mt.home_away_splits, mt.HOME_AWAY_SPLITS_SQL),
    (mt.team_appearances, mt.TEAM_APPEARANCES_SQL),
    (mt.stage_counts, mt.STAGE_COUNTS_SQL),
    (mt.find_matches, mt.FIND_MATCHES_SQL),
    (mt.match_event_features, mt.MATCH_EVENT_FEATURES_SQL),
    (mt.team_match_log, mt.TEAM_MATCH_LOG_SQL),
    (mt.score_reconciliation, mt.SCORE_RECONCILIATION_SQL),
    (mt.team_match_stats, mt.TEAM_MATCH_STATS_SQL),
    (mt.ppda, mt.PPDA_SQL),
    (mt.rolling_form, mt.ROLLING_FORM_SQL),
    (mt.recent_form, mt.RECENT_FORM_SQL),
    (mt.rest_and_congestion, mt.REST_AND_CONGESTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, data_dir, duck_sf, job, sql):
    assert_frames_match(job(spark, data_dir), duck_sf, sql)


def test_rows_do_not_change_under_repartition(spark, data_dir):
    a = mt.standings(spark, data_dir).orderBy("competition_id", "season_id", "team_id").collect()
    from pitchspark.operators.matches import standings, team_matches
    from pitchspark.plans.loaders import matches

    b = standings(team_matches(matches(spark, data_dir).repartition(7))).orderBy(
        "competition_id", "season_id", "team_id").collect()
    assert a == b
