"""Jobs over events: team-match, team and player metrics, counts and histograms.

Each job reads the delivered tables from ``data_dir`` and returns one
DataFrame. The ``*_SQL`` constants state the same result in DuckDB SQL over
views named like the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.operators import events as ev
from pitchspark.plans.loaders import CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, events, matches


def team_match_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots, goals and shots on target per team in each match."""
    return ev.team_match_shooting(events(spark, data_dir))


def xg_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-match xG sum/mean/count, goals, goals - xG and goals/(shots+1)."""
    return ev.xg_performance(events(spark, data_dir))


def team_xg_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which teams score more than their chances are worth: goals - xG per team."""
    return ev.team_xg_ranking(events(spark, data_dir))


def passing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-match pass accuracy, length mean and spread, progressive passes, assists."""
    return ev.passing_profile(events(spark, data_dir))


def defensive_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-match duels, interceptions, ball recoveries and their total."""
    return ev.defensive_actions(events(spark, data_dir))


def event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled event type x team counts, long form."""
    return ev.event_pivot(events(spark, data_dir))


def pass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempted, completed and pooled accuracy per team and player."""
    return ev.pass_accuracy(events(spark, data_dir))


def team_match_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, the unweighted mean over its matches of pass accuracy, shots and goals."""
    return ev.team_match_averages(events(spark, data_dir))


def shooting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots, goals, conversion and xG per player."""
    return ev.shooting_summary(events(spark, data_dir))


def set_piece_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """xG and goals of set-piece shots per team and kind, goals / (xG + 0.1)."""
    return ev.set_piece_efficiency(events(spark, data_dir))


def player_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorers, assisters, both, and each alone."""
    return ev.player_cohorts(events(spark, data_dir))


def top_passers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 players overall and top 11 per team by completed passes."""
    return ev.top_passers(events(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of event types, pass outcomes and referees."""
    return ev.event_type_counts(events(spark, data_dir), matches(spark, data_dir))


def xg_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of shot xG and shot distance."""
    return ev.xg_histogram(events(spark, data_dir))


def shot_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots per 15-minute bucket and half; matches per kickoff hour."""
    return ev.shot_time_buckets(events(spark, data_dir), matches(spark, data_dir))


def shot_goal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and correlation of goals on shots across team-matches."""
    return ev.shot_goal_trend(events(spark, data_dir))


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


TEAM_MATCH_SHOOTING_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
SELECT match_id, team_id, count(*)::BIGINT AS shots,
       count(*) FILTER (WHERE shot_outcome = 'Goal')::BIGINT AS goals,
       count(*) FILTER (WHERE shot_outcome IN ('Goal', 'Saved'))::BIGINT AS on_target
FROM ev WHERE event_type = 'Shot' GROUP BY match_id, team_id
"""

XG_PERFORMANCE_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
SELECT match_id, team_id, coalesce(sum(xg), 0)::DOUBLE AS xg_sum, avg(xg) AS xg_mean,
       count(xg)::BIGINT AS xg_count, count(*)::BIGINT AS shots,
       count(*) FILTER (WHERE shot_outcome = 'Goal')::BIGINT AS goals,
       count(*) FILTER (WHERE shot_outcome = 'Goal') - coalesce(sum(xg), 0) AS goals_minus_xg,
       count(*) FILTER (WHERE shot_outcome = 'Goal') / (count(*) + 1) AS shot_efficiency
FROM ev WHERE event_type = 'Shot' GROUP BY match_id, team_id
"""

PASSING_PROFILE_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
SELECT match_id, team_id, count(*)::BIGINT AS passes,
       count(*) FILTER (WHERE pass_outcome IS NULL) / count(*) AS accuracy,
       avg(pass_length) AS length_mean, stddev_samp(pass_length) AS length_std,
       count(*) FILTER (WHERE coalesce(end_x, 0) - coalesce(x, 0) > 10)::BIGINT AS progressive,
       count(*) FILTER (WHERE goal_assist)::BIGINT AS assists
FROM ev WHERE event_type = 'Pass' GROUP BY match_id, team_id
"""

DEFENSIVE_ACTIONS_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
SELECT match_id, team_id,
       count(*) FILTER (WHERE event_type = 'Duel')::BIGINT AS duels,
       count(*) FILTER (WHERE event_type = 'Interception')::BIGINT AS interceptions,
       count(*) FILTER (WHERE event_type = 'Ball Recovery')::BIGINT AS recoveries,
       count(*) FILTER (WHERE event_type IN ('Duel', 'Interception', 'Ball Recovery'))::BIGINT AS total
FROM ev GROUP BY match_id, team_id
"""

EVENT_PIVOT_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
, types AS (SELECT DISTINCT event_type FROM ev WHERE event_type IS NOT NULL),
teams AS (SELECT DISTINCT team_id FROM ev WHERE event_type IS NOT NULL),
c AS (SELECT event_type, team_id, count(*) AS n FROM ev GROUP BY ALL)
SELECT t.event_type, s.team_id, coalesce(c.n, 0)::BIGINT AS events
FROM types t CROSS JOIN teams s
LEFT JOIN c ON c.event_type = t.event_type AND c.team_id IS NOT DISTINCT FROM s.team_id
"""

PASS_ACCURACY_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
SELECT team_id, player_id, count(*)::BIGINT AS attempted,
       count(*) FILTER (WHERE pass_outcome IS NULL)::BIGINT AS completed,
       count(*) FILTER (WHERE pass_outcome IS NULL) / count(*) AS accuracy
FROM ev WHERE event_type = 'Pass' GROUP BY team_id, player_id
"""

TEAM_MATCH_AVERAGES_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
, pm AS (
  SELECT team_id, match_id,
         count(*) FILTER (WHERE event_type = 'Pass' AND pass_outcome IS NULL)
           / nullif(count(*) FILTER (WHERE event_type = 'Pass'), 0) AS acc,
         count(*) FILTER (WHERE event_type = 'Shot') AS shots,
         count(*) FILTER (WHERE event_type = 'Shot' AND shot_outcome = 'Goal') AS goals
  FROM ev GROUP BY team_id, match_id)
SELECT team_id, count(*)::BIGINT AS matches, avg(acc) AS mean_pass_accuracy,
       avg(shots) AS mean_shots, avg(goals) AS mean_goals
FROM pm GROUP BY team_id
"""

SHOOTING_SUMMARY_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
SELECT team_id, player_id, count(*)::BIGINT AS shots,
       count(*) FILTER (WHERE shot_outcome = 'Goal')::BIGINT AS goals,
       count(*) FILTER (WHERE shot_outcome = 'Goal') / count(*) AS conversion,
       coalesce(sum(xg), 0)::DOUBLE AS xg_total,
       coalesce(sum(xg), 0) / greatest(count(*), 1) AS xg_per_shot
FROM ev WHERE event_type = 'Shot' AND player_id IS NOT NULL GROUP BY team_id, player_id
"""

SET_PIECE_EFFICIENCY_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
, k AS (
  SELECT team_id, 'corner' AS kind, shot_outcome, xg FROM ev
  WHERE event_type = 'Shot' AND play_pattern = 'From Corner'
  UNION ALL
  SELECT team_id, 'free_kick', shot_outcome, xg FROM ev
  WHERE event_type = 'Shot' AND (shot_type = 'Free Kick' OR play_pattern = 'From Free Kick')
  UNION ALL
  SELECT team_id, 'penalty', shot_outcome, xg FROM ev
  WHERE event_type = 'Shot' AND shot_type = 'Penalty')
SELECT team_id, kind, count(*)::BIGINT AS shots,
       count(*) FILTER (WHERE shot_outcome = 'Goal')::BIGINT AS goals,
       coalesce(sum(xg), 0)::DOUBLE AS xg_total,
       count(*) FILTER (WHERE shot_outcome = 'Goal') / (coalesce(sum(xg), 0) + 0.1) AS efficiency
FROM k GROUP BY team_id, kind
"""

PLAYER_COHORTS_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
, s AS (SELECT DISTINCT player_id FROM ev WHERE event_type = 'Shot' AND shot_outcome = 'Goal' AND player_id IS NOT NULL),
a AS (SELECT DISTINCT player_id FROM ev WHERE event_type = 'Pass' AND goal_assist AND player_id IS NOT NULL)
SELECT 'either' AS cohort, player_id FROM (SELECT player_id FROM s UNION SELECT player_id FROM a)
UNION ALL SELECT 'both', player_id FROM (SELECT player_id FROM s INTERSECT SELECT player_id FROM a)
UNION ALL SELECT 'scorer_only', player_id FROM (SELECT player_id FROM s EXCEPT SELECT player_id FROM a)
UNION ALL SELECT 'assister_only', player_id FROM (SELECT player_id FROM a EXCEPT SELECT player_id FROM s)
"""

TOP_PASSERS_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
, c AS (SELECT team_id, player_id, count(*) AS completed FROM ev
        WHERE event_type = 'Pass' AND pass_outcome IS NULL AND player_id IS NOT NULL GROUP BY ALL),
o AS (SELECT 'overall' AS scope, team_id, player_id, completed::BIGINT AS completed,
             row_number() OVER (ORDER BY completed DESC, player_id, team_id)::INTEGER AS rank FROM c),
t AS (SELECT 'team' AS scope, team_id, player_id, completed::BIGINT AS completed,
             row_number() OVER (PARTITION BY team_id ORDER BY completed DESC, player_id)::INTEGER AS rank FROM c)
SELECT * FROM o WHERE rank <= 10 UNION ALL SELECT * FROM t WHERE rank <= 11
"""

EVENT_TYPE_COUNTS_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL) + """
, v AS (
  SELECT 'event_type' AS field, event_type AS value, count(*) AS n FROM ev GROUP BY ALL
  UNION ALL
  SELECT 'pass_outcome', coalesce(pass_outcome, 'Complete'), count(*) FROM ev WHERE event_type = 'Pass' GROUP BY ALL
  UNION ALL
  SELECT 'referee', referee, count(*) FROM m GROUP BY ALL)
SELECT field, value, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY field) AS share FROM v
"""

SHOT_GOAL_TREND_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
, t AS (SELECT match_id, team_id, count(*)::DOUBLE AS shots,
               count(*) FILTER (WHERE shot_outcome = 'Goal')::DOUBLE AS goals
        FROM ev WHERE event_type = 'Shot' GROUP BY ALL)
SELECT count(*)::BIGINT AS n,
       CASE WHEN var_pop(shots) > 0 THEN covar_pop(shots, goals) / var_pop(shots) END AS slope,
       CASE WHEN var_pop(shots) > 0 THEN avg(goals) - covar_pop(shots, goals) / var_pop(shots) * avg(shots) END AS intercept,
       CASE WHEN var_pop(shots) > 0 AND var_pop(goals) > 0
            THEN covar_pop(shots, goals) / sqrt(var_pop(shots) * var_pop(goals)) END AS r
FROM t
"""

SHOT_TIME_BUCKETS_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL) + """
, s AS (SELECT least(floor(minute / 15), 6)::INTEGER AS b, CASE WHEN period = 1 THEN 1 ELSE 2 END AS half
        FROM ev WHERE event_type = 'Shot' AND minute IS NOT NULL)
SELECT 'shots' AS family,
       CASE WHEN b = 6 THEN '90+' ELSE (b * 15)::VARCHAR || '-' || ((b + 1) * 15)::VARCHAR END AS label,
       half, count(*)::BIGINT AS count
FROM s GROUP BY ALL
UNION ALL
SELECT 'kickoff_hour', substr(kick_off, 1, 2), NULL::INTEGER, count(*)::BIGINT FROM m
WHERE kick_off IS NOT NULL GROUP BY ALL
"""


def shot_distance_sql_expr() -> str:
    return "sqrt((120 - x) * (120 - x) + (40 - y) * (40 - y))"


XG_HISTOGRAM_SQL = _with(DEDUPLICATED_EVENTS_SQL) + f"""
, s AS (SELECT xg, {shot_distance_sql_expr()} AS distance FROM ev WHERE event_type = 'Shot'),
bins AS (
  SELECT 'xg' AS variable, b AS bin, b * 0.05 AS lower, (b + 1) * 0.05 AS upper FROM range(20) r(b)
  UNION ALL SELECT 'distance', b, b * 5.0, (b + 1) * 5.0 FROM range(12) r(b)),
c AS (
  SELECT 'xg' AS variable, least(floor(xg / 0.05), 19) AS bin, count(*) AS n FROM s
  WHERE xg >= 0 AND xg <= 1 GROUP BY ALL
  UNION ALL
  SELECT 'distance', least(floor(distance / 5.0), 11), count(*) FROM s
  WHERE distance >= 0 AND distance <= 60 GROUP BY ALL)
SELECT bins.variable, bins.bin::INTEGER AS bin, bins.lower::DOUBLE AS lower, bins.upper::DOUBLE AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM bins LEFT JOIN c ON c.variable = bins.variable AND c.bin = bins.bin
"""

TEAM_XG_RANKING_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
, pm AS (
  SELECT match_id, team_id, count(*) AS shots, count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals,
         coalesce(sum(xg), 0)::DOUBLE AS xg
  FROM ev WHERE event_type = 'Shot' GROUP BY match_id, team_id),
t AS (
  SELECT team_id, count(*)::BIGINT AS matches, sum(shots)::BIGINT AS shots, sum(goals)::BIGINT AS goals,
         sum(xg) AS xg, sum(goals - xg) AS goals_minus_xg
  FROM pm GROUP BY team_id)
SELECT *, row_number() OVER (ORDER BY goals_minus_xg DESC, team_id)::BIGINT AS rank FROM t
"""
