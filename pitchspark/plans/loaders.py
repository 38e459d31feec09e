"""Shared inputs of the jobs: flat events, canonical matches, team-match rows, clean odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchspark.operators.matches import team_match_stats, team_matches
from pitchspark.sources.events import flatten_events
from pitchspark.sources.matches import canonical_matches
from pitchspark.sources.odds import clean_odds
from pitchspark.sources.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered events, flattened (not yet deduplicated)."""
    return flatten_events(read_table(spark, data_dir, "match_events"))


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical matches: latest delivery per match_id."""
    return canonical_matches(read_table(spark, data_dir, "fixtures"))


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per canonical played match."""
    return team_matches(matches(spark, data_dir))


def stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team-match modelling table (played matches with events)."""
    return team_match_stats(matches(spark, data_dir), events(spark, data_dir))


def odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookmaker rows (dated, both teams, three main prices)."""
    return clean_odds(read_table(spark, data_dir, "odds_feed"))


# DuckDB SQL of the same canonical inputs, over views named like the tables.
# Reused as common table expressions by the SQL statements of the jobs.
CANONICAL_MATCHES_SQL = """
m AS (
  SELECT match_id,
         competition.competition_id AS competition_id,
         season.season_id AS season_id,
         competition.competition_id * 100 + season.season_id AS pool_id,
         try_cast(match_date AS DATE) AS match_date,
         kick_off,
         CAST(try_strptime(match_date || ' ' || coalesce(kick_off, '12:00:00.000'), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS kickoff,
         home_team.home_team_id AS home_team_id, trim(home_team.home_team_name) AS home_team,
         away_team.away_team_id AS away_team_id, trim(away_team.away_team_name) AS away_team,
         home_score, away_score, match_status, match_week,
         competition_stage.name AS stage, referee.name AS referee, last_updated
  FROM fixtures
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
),
pm AS (SELECT * FROM m WHERE home_score IS NOT NULL AND away_score IS NOT NULL)"""

DEDUPLICATED_EVENTS_SQL = """
ev AS (
  SELECT id AS event_id, match_id, "index" AS event_index, period, minute, second,
         type.name AS event_type, team.id AS team_id, player.id AS player_id,
         CASE WHEN len(location) >= 2 THEN location[1] END AS x,
         CASE WHEN len(location) >= 2 THEN location[2] END AS y,
         CASE WHEN len(coalesce("pass".end_location, shot.end_location)) >= 2
              THEN coalesce("pass".end_location, shot.end_location)[1] END AS end_x,
         CASE WHEN len(coalesce("pass".end_location, shot.end_location)) >= 2
              THEN coalesce("pass".end_location, shot.end_location)[2] END AS end_y,
         "pass".recipient.id AS pass_recipient_id, "pass".length AS pass_length,
         "pass".outcome.name AS pass_outcome, "pass".goal_assist AS goal_assist,
         shot.xg AS xg, shot.outcome.name AS shot_outcome, shot.body_part.name AS shot_body_part,
         shot.type.name AS shot_type, play_pattern.name AS play_pattern, under_pressure
  FROM match_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at) = 1
)"""

TEAM_MATCHES_SQL = """
tm AS (
  SELECT pool_id, competition_id, season_id, match_id, kickoff, match_date, match_week,
         home_team_id AS team_id, away_team_id AS opponent_id, 'home' AS venue,
         home_score AS goals_for, away_score AS goals_against
  FROM pm
  UNION ALL
  SELECT pool_id, competition_id, season_id, match_id, kickoff, match_date, match_week,
         away_team_id, home_team_id, 'away', away_score, home_score
  FROM pm
),
tmr AS (
  SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L' ELSE 'D' END AS result
  FROM tm
)"""
