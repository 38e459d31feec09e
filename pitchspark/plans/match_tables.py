"""Jobs over canonical matches: team-match rows, league tables, form windows.

The ``*_SQL`` constants state each result in DuckDB SQL over views named like
the delivered tables; the test suite compares them with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.operators import form
from pitchspark.operators import matches as mt
from pitchspark.plans.loaders import (
    CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, TEAM_MATCHES_SQL, events, matches, team_match_rows,
)

TEAM_MATCH_LOG_TEAM = 7
FIND_TEAM_FRAGMENT = "marisma"
FIND_STAGES = ["Final", "Semi-finals"]
FIND_MIN_GOALS = 5


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per played match, one per side, with goals and venue."""
    return team_match_rows(spark, data_dir).select(
        "pool_id", "match_id", "kickoff", "team_id", "opponent_id", "venue", "goals_for", "goals_against", "result")


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table per competition season."""
    return mt.standings(team_match_rows(spark, data_dir))


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's scoring and conceding at home versus away."""
    return mt.home_away_splits(team_match_rows(spark, data_dir))


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct teams on either side with match counts and latest name."""
    return mt.team_appearances(matches(spark, data_dir)).select(
        "team_id", "team_name", "matches", "home_matches", "away_matches")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per tournament stage of each cup competition season."""
    return mt.stage_counts(matches(spark, data_dir))


def find_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures matching a team-name fragment, a stage list or a goal total."""
    return mt.find_matches(matches(spark, data_dir), FIND_TEAM_FRAGMENT, FIND_STAGES, FIND_MIN_GOALS)


def match_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away shots, passes and duels per played match, with the result."""
    return mt.match_event_features(matches(spark, data_dir), events(spark, data_dir))


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One team's fixtures with score line and pass accuracy per match."""
    return mt.team_match_log(matches(spark, data_dir), events(spark, data_dir), TEAM_MATCH_LOG_TEAM)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal events against the final score of each played match."""
    return mt.score_reconciliation(matches(spark, data_dir), events(spark, data_dir))


def team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-match modelling table: goals, shots, xG, possession, pass accuracy."""
    return mt.team_match_stats(matches(spark, data_dir), events(spark, data_dir)).select(
        *mt.TEAM_MATCH_STATS_COLUMNS)


def ppda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressing index (passes allowed per defensive action) per match side."""
    return mt.ppda(matches(spark, data_dir), events(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-match values, trailing goal means and momentum."""
    return form.rolling_form(team_match_rows(spark, data_dir))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and win share over the previous 3 and 5 matches."""
    return form.recent_form(team_match_rows(spark, data_dir))


def rest_and_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest days, match number and matches in the last 14 days."""
    return form.rest_and_congestion(team_match_rows(spark, data_dir))


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


TEAM_MATCHES_OUTPUT_SQL = _with(CANONICAL_MATCHES_SQL, TEAM_MATCHES_SQL) + """
SELECT pool_id, match_id, kickoff, team_id, opponent_id, venue, goals_for, goals_against, result FROM tmr
"""

STANDINGS_SQL = _with(CANONICAL_MATCHES_SQL, TEAM_MATCHES_SQL) + """
, s AS (
  SELECT competition_id, season_id, team_id, count(*)::BIGINT AS played,
         count(*) FILTER (WHERE result = 'W')::BIGINT AS wins,
         count(*) FILTER (WHERE result = 'D')::BIGINT AS draws,
         count(*) FILTER (WHERE result = 'L')::BIGINT AS losses,
         sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against
  FROM tmr GROUP BY ALL)
SELECT competition_id, season_id, team_id, played, wins, draws, losses, wins * 3 + draws AS points,
       goals_for, goals_against, goals_for - goals_against AS goal_difference,
       row_number() OVER (PARTITION BY competition_id, season_id
                          ORDER BY wins * 3 + draws DESC, goals_for - goals_against DESC, goals_for DESC, team_id)::INTEGER AS position
FROM s
"""

HOME_AWAY_SPLITS_SQL = _with(CANONICAL_MATCHES_SQL, TEAM_MATCHES_SQL) + """
, s AS (
  SELECT team_id,
         avg(goals_for) FILTER (WHERE venue = 'home') AS hg, stddev_samp(goals_for) FILTER (WHERE venue = 'home') AS hs,
         avg(goals_for) FILTER (WHERE venue = 'away') AS ag, stddev_samp(goals_for) FILTER (WHERE venue = 'away') AS as_,
         avg(goals_against) FILTER (WHERE venue = 'home') AS hc, avg(goals_against) FILTER (WHERE venue = 'away') AS ac,
         count(*) FILTER (WHERE venue = 'home') AS nh, count(*) FILTER (WHERE venue = 'away') AS na
  FROM tmr GROUP BY team_id)
SELECT team_id, hg AS home_goals_mean, hs AS home_goals_std, ag AS away_goals_mean, as_ AS away_goals_std,
       hc AS home_conceded_mean, ac AS away_conceded_mean, hg - ag AS home_advantage, ac - hc AS defensive_advantage
FROM s WHERE nh > 0 AND na > 0
"""

TEAM_APPEARANCES_SQL = _with(CANONICAL_MATCHES_SQL) + """
, r AS (
  SELECT match_id, kickoff, home_team_id AS team_id, home_team AS name, 1 AS h FROM m
  UNION ALL SELECT match_id, kickoff, away_team_id, away_team, 0 FROM m)
SELECT team_id, arg_max(name, (kickoff, match_id)) AS team_name, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE h = 1)::BIGINT AS home_matches, count(*) FILTER (WHERE h = 0)::BIGINT AS away_matches
FROM r GROUP BY team_id
"""

STAGE_COUNTS_SQL = _with(CANONICAL_MATCHES_SQL) + """
, st AS (SELECT * FROM (VALUES ('Group Stage', 1), ('Round of 16', 2), ('Quarter-finals', 3),
                                ('Semi-finals', 4), ('Third Place', 5), ('Final', 6)) v(stage, ordinal)),
mm AS (SELECT competition_id, season_id,
              CASE WHEN stage IN ('3rd Place Final', 'Third-place Play-off') THEN 'Third Place' ELSE stage END AS stage
       FROM m),
c AS (SELECT competition_id, season_id, stage, count(*) AS n FROM mm
      WHERE stage IN (SELECT stage FROM st) GROUP BY ALL),
p AS (SELECT DISTINCT competition_id, season_id FROM c)
SELECT p.competition_id, p.season_id, st.stage, st.ordinal::INTEGER AS ordinal, coalesce(c.n, 0)::BIGINT AS matches
FROM p CROSS JOIN st
LEFT JOIN c ON c.competition_id = p.competition_id AND c.season_id = p.season_id AND c.stage = st.stage
"""

FIND_MATCHES_SQL = _with(CANONICAL_MATCHES_SQL) + """
SELECT match_id, 'team' AS rule FROM m
WHERE contains(lower(home_team), 'marisma') OR contains(lower(away_team), 'marisma')
UNION ALL SELECT match_id, 'stage' FROM m WHERE stage IN ('Final', 'Semi-finals')
UNION ALL SELECT match_id, 'goals' FROM m WHERE home_score + away_score >= 5
"""

_PER_TEAM_EVENTS_SQL = """
pt AS (
  SELECT match_id, team_id,
         count(*) FILTER (WHERE event_type = 'Shot') AS shots,
         count(*) FILTER (WHERE event_type = 'Shot' AND shot_outcome IN ('Goal', 'Saved')) AS sot,
         count(*) FILTER (WHERE event_type = 'Shot' AND shot_outcome = 'Goal') AS goals,
         coalesce(sum(xg) FILTER (WHERE event_type = 'Shot'), 0) AS xg,
         count(*) FILTER (WHERE event_type = 'Pass') AS passes,
         count(*) FILTER (WHERE event_type = 'Pass' AND pass_outcome IS NULL) AS completed,
         count(*) FILTER (WHERE event_type = 'Duel') AS duels,
         count(*) FILTER (WHERE event_type IN ('Duel', 'Interception', 'Ball Recovery')) AS def,
         count(*) FILTER (WHERE event_type = 'Pass' AND coalesce(x, 0) < 40) AS low,
         count(*) FILTER (WHERE event_type = 'Pass' AND coalesce(x, 0) > 80) AS high
  FROM ev GROUP BY match_id, team_id)"""

MATCH_EVENT_FEATURES_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, _PER_TEAM_EVENTS_SQL) + """
SELECT pm.match_id,
       coalesce(sum(shots) FILTER (WHERE team_id = home_team_id), 0)::BIGINT AS home_shots,
       coalesce(sum(shots) FILTER (WHERE team_id = away_team_id), 0)::BIGINT AS away_shots,
       coalesce(sum(passes) FILTER (WHERE team_id = home_team_id), 0)::BIGINT AS home_passes,
       coalesce(sum(passes) FILTER (WHERE team_id = away_team_id), 0)::BIGINT AS away_passes,
       coalesce(sum(duels) FILTER (WHERE team_id = home_team_id), 0)::BIGINT AS home_tackles,
       coalesce(sum(duels) FILTER (WHERE team_id = away_team_id), 0)::BIGINT AS away_tackles,
       CASE WHEN any_value(home_score) > any_value(away_score) THEN 'H'
            WHEN any_value(home_score) < any_value(away_score) THEN 'A' ELSE 'D' END AS outcome
FROM pm JOIN pt ON pt.match_id = pm.match_id GROUP BY pm.match_id
"""

TEAM_MATCH_LOG_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL) + """
, p AS (SELECT match_id, count(*) AS passes, count(*) FILTER (WHERE pass_outcome IS NULL) AS completed
        FROM ev WHERE event_type = 'Pass' AND team_id = 7 GROUP BY match_id)
SELECT m.match_id, m.match_date,
       CASE WHEN home_team_id = 7 THEN away_team ELSE home_team END AS opponent,
       CASE WHEN home_team_id = 7 THEN 'home' ELSE 'away' END AS venue,
       CASE WHEN home_team_id = 7 THEN home_score ELSE away_score END AS goals_for,
       CASE WHEN home_team_id = 7 THEN away_score ELSE home_score END AS goals_against,
       coalesce(p.passes, 0)::BIGINT AS passes, coalesce(p.completed, 0)::BIGINT AS completed,
       p.completed / nullif(p.passes, 0) AS pass_accuracy
FROM m LEFT JOIN p ON p.match_id = m.match_id
WHERE home_team_id = 7 OR away_team_id = 7
"""

SCORE_RECONCILIATION_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, _PER_TEAM_EVENTS_SQL) + """
, s AS (
  SELECT pm.match_id, any_value(home_score) AS home_score, any_value(away_score) AS away_score,
         coalesce(sum(goals) FILTER (WHERE team_id = home_team_id), 0)::BIGINT AS home_goals_events,
         coalesce(sum(goals) FILTER (WHERE team_id = away_team_id), 0)::BIGINT AS away_goals_events
  FROM pm JOIN pt ON pt.match_id = pm.match_id GROUP BY pm.match_id)
SELECT *, home_goals_events = home_score AND away_goals_events = away_score AS agrees FROM s
"""

# Team-match modelling rows as a common table expression ``tms`` (needs m, pm, ev, pt).
TEAM_MATCH_STATS_CTE = """
tms AS (
  WITH w AS (SELECT DISTINCT match_id FROM pt),
  sides AS (
    SELECT pm.match_id, competition_id, season_id, kickoff, home_team_id AS team_id, away_team_id AS opponent_id,
           1 AS home, match_week, home_score AS goals, away_score AS goals_against
    FROM pm JOIN w USING (match_id)
    UNION ALL
    SELECT pm.match_id, competition_id, season_id, kickoff, away_team_id, home_team_id, 0, match_week, away_score,
           home_score
    FROM pm JOIN w USING (match_id)),
  tot AS (SELECT match_id, sum(passes) AS all_passes FROM pt GROUP BY match_id)
  SELECT s.match_id, s.competition_id, s.season_id, s.kickoff, s.team_id, s.opponent_id, s.home, s.match_week,
         s.goals, s.goals_against,
         coalesce(a.shots, 0)::BIGINT AS shots, coalesce(a.sot, 0)::BIGINT AS shots_on_target,
         coalesce(a.xg, 0)::DOUBLE AS xg, coalesce(o.xg, 0)::DOUBLE AS opponent_xg,
         CASE WHEN tot.all_passes > 0 THEN 100.0 * coalesce(a.passes, 0) / tot.all_passes ELSE 50.0 END
           AS possession,
         CASE WHEN a.passes > 0 THEN 100.0 * a.completed / a.passes END AS pass_accuracy,
         coalesce(a.passes, 0)::BIGINT AS passes
  FROM sides s
  LEFT JOIN pt a ON a.match_id = s.match_id AND a.team_id = s.team_id
  LEFT JOIN pt o ON o.match_id = s.match_id AND o.team_id = s.opponent_id
  JOIN tot ON tot.match_id = s.match_id)"""

TEAM_MATCH_STATS_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, _PER_TEAM_EVENTS_SQL,
                             TEAM_MATCH_STATS_CTE) + """
SELECT match_id, team_id, opponent_id, home, match_week, goals, shots, shots_on_target, xg, opponent_xg,
       possession, pass_accuracy
FROM tms
"""

PPDA_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, _PER_TEAM_EVENTS_SQL) + """
SELECT m.match_id,
       (coalesce(sum(low) FILTER (WHERE team_id = away_team_id), 0)
         / (coalesce(sum(def) FILTER (WHERE team_id = home_team_id), 0) + 1))::DOUBLE AS home_ppda,
       (coalesce(sum(high) FILTER (WHERE team_id = home_team_id), 0)
         / (coalesce(sum(def) FILTER (WHERE team_id = away_team_id), 0) + 1))::DOUBLE AS away_ppda
FROM m LEFT JOIN pt ON pt.match_id = m.match_id GROUP BY m.match_id
"""

ROLLING_FORM_SQL = _with(CANONICAL_MATCHES_SQL, TEAM_MATCHES_SQL) + """
SELECT match_id, team_id,
       lag(goals_for) OVER w AS prev_goals_for, lag(goals_against) OVER w AS prev_goals_against,
       avg(goals_for) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS gf_mean_3,
       avg(goals_for) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS gf_mean_5,
       avg(goals_for) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS gf_mean_10,
       avg(goals_against) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS ga_mean_5,
       avg(goals_for) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
         - avg(goals_for) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS momentum
FROM tmr WINDOW w AS (PARTITION BY pool_id, team_id ORDER BY kickoff, match_id)
"""

RECENT_FORM_SQL = _with(CANONICAL_MATCHES_SQL, TEAM_MATCHES_SQL) + """
, p AS (SELECT *, (CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END)::INTEGER AS points,
               CASE result WHEN 'W' THEN 1.0 ELSE 0.0 END AS win FROM tmr)
SELECT match_id, team_id, points,
       coalesce(sum(points) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS points_last_3,
       coalesce(sum(points) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS points_last_5,
       avg(win) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS win_share_last_5
FROM p WINDOW w AS (PARTITION BY pool_id, team_id ORDER BY kickoff, match_id)
"""

REST_AND_CONGESTION_SQL = _with(CANONICAL_MATCHES_SQL, TEAM_MATCHES_SQL) + """
SELECT a.match_id, a.team_id,
       row_number() OVER (PARTITION BY a.team_id ORDER BY a.kickoff, a.match_id)::INTEGER AS match_number,
       (a.match_date - lag(a.match_date) OVER (PARTITION BY a.team_id ORDER BY a.kickoff, a.match_id))::INTEGER AS rest_days,
       (SELECT count(*) FROM tmr b
        WHERE b.team_id = a.team_id AND b.match_date > a.match_date - 14 AND b.match_date <= a.match_date
          AND (b.match_date < a.match_date OR (b.kickoff, b.match_id) <= (a.kickoff, a.match_id)))::BIGINT AS matches_14d
FROM tmr a
"""
