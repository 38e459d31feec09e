"""Jobs that prepare model inputs: row features, fitted encodings, splits and folds.

The ``*_SQL`` constants state each result in DuckDB SQL over views named like
the delivered tables; the test suite compares them with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.functions.expressions import result_letter
from pitchspark.operators import features as ft
from pitchspark.operators import splits as sp
from pitchspark.operators.matches import TEAM_MATCH_STATS_COLUMNS
from pitchspark.plans.loaders import (
    CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, TEAM_MATCHES_SQL, events, matches, stats_rows,
)
from pitchspark.plans.match_tables import _PER_TEAM_EVENTS_SQL, TEAM_MATCH_STATS_CTE
from pitchspark.sources.matches import played

SPLIT_SEED = 42


def shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located shots with distance, angles and 0/1 foot, open-play and goal flags."""
    return ft.shot_features(events(spark, data_dir))


def pass_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes with start, end, length, completion and a progressive flag."""
    return ft.pass_features(events(spark, data_dir)).drop("under_pressure")


def action_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, dribble and shot rows with position, goal distance, pressure and minute."""
    return ft.action_features(events(spark, data_dir))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived ratios and products on the team-match modelling table."""
    return ft.interaction_features(stats_rows(spark, data_dir))


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-2 monomials of shot distance and opening angle."""
    return ft.polynomial_features(shot_features(spark, data_dir), "distance", "angle_open",
                                  ("distance_sq", "distance_x_angle", "angle_sq"))


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights for goals among shots."""
    return ft.balanced_weights(shot_features(spark, data_dir).select("event_id", "goal"), "goal") \
        .select("event_id", "goal", "weight")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/15/15 train/validation/test split of played matches with exact sizes."""
    m = played(matches(spark, data_dir)).select("match_id")
    return sp.random_split(m, "match_id", seed=SPLIT_SEED).select("match_id", "hash_rank", "split")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two thirds of each competition season's played matches by kickoff train."""
    return sp.chronological_split(played(matches(spark, data_dir))).select("match_id", "position", "split")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous and goal-stratified 5-fold ids of team-match rows."""
    s = stats_rows(spark, data_dir).select("match_id", "team_id", "goals").cache()
    return sp.kfold_assign(s, ["match_id", "team_id"], k=5, stratify="goals") \
        .select("match_id", "team_id", "fold", "stratified_fold")


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window folds over played matches in kickoff order."""
    m = played(matches(spark, data_dir)).select("match_id", F.unix_micros("kickoff").alias("kickoff_us"))
    return sp.time_series_folds(m, ["kickoff_us", "match_id"], "match_id", k=5)


def _stats_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = random_split(spark, data_dir).select("match_id", "split")
    return stats_rows(spark, data_dir).select(*TEAM_MATCH_STATS_COLUMNS, "goals_against").join(split, "match_id")


STANDARDIZED = ["shots", "xg", "possession", "pass_accuracy"]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of modelling features with the training rows' mean and population std."""
    s = _stats_with_split(spark, data_dir).cache()
    params = ft.fit_standardizer(s.filter(F.col("split") == "train"), STANDARDIZED)
    return s.select("match_id", "team_id", *ft.apply_standardizer(s, params))


def category_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and frequency encodings of team and opponent fitted on training rows; result index."""
    s = _stats_with_split(spark, data_dir).cache()
    train = s.filter(F.col("split") == "train")
    team_t = ft.target_encoding(train, "team_id", "goals", "team_target")
    opp_t = ft.target_encoding(train, "opponent_id", "goals", "opponent_target")
    freq = ft.frequency_encoding(train, "team_id", "team_frequency")
    res = result_letter("goals", "goals_against")
    letter = F.when(res == "H", "W").when(res == "A", "L").when(res == "D", "D")
    return (s.join(team_t, "team_id", "left").join(opp_t, "opponent_id", "left").join(freq, "team_id", "left")
            .select("match_id", "team_id", "team_target", "opponent_target",
                    F.coalesce("team_frequency", F.lit(0.0)).alias("team_frequency"),
                    ft.alphabetical_index(letter, ["D", "L", "W"]).alias("result_index")))


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_GEOMETRY_SQL = """
sh AS (
  SELECT *, 120 - x AS dx, 40 - y AS dy, (120 - x) * (120 - x) + (40 - y) * (40 - y) - 3.66 * 3.66 AS den
  FROM ev WHERE event_type = 'Shot' AND x IS NOT NULL AND y IS NOT NULL),
sf AS (
  SELECT event_id, match_id, team_id,
         sqrt(dx * dx + dy * dy) AS distance,
         CASE WHEN den <> 0 THEN degrees(atan(7.32 * dx / den)) WHEN dx > 0 THEN 90.0 WHEN dx < 0 THEN -90.0 END
           AS angle_subtended,
         degrees(atan2(7.32 * dx, den)) AS angle_open,
         CASE WHEN dx = 0 THEN 90.0 ELSE degrees(abs(atan(dy / dx))) END AS bearing,
         (shot_body_part IS NOT DISTINCT FROM 'Right Foot')::INTEGER AS right_foot,
         (shot_type IS NOT DISTINCT FROM 'Open Play')::INTEGER AS open_play,
         (shot_outcome IS NOT DISTINCT FROM 'Goal')::INTEGER AS goal, xg
  FROM sh)"""

SHOT_FEATURES_SQL = _with(DEDUPLICATED_EVENTS_SQL, _GEOMETRY_SQL) + "SELECT * FROM sf"

PASS_FEATURES_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
SELECT event_id, match_id, team_id, player_id, x, y, end_x, end_y,
       sqrt((end_x - x) * (end_x - x) + (end_y - y) * (end_y - y)) AS length,
       pass_outcome IS NULL AS completed, coalesce(end_x - x > 10, false) AS progressive
FROM ev WHERE event_type = 'Pass'
"""

ACTION_FEATURES_SQL = _with(DEDUPLICATED_EVENTS_SQL) + """
SELECT event_id, x, y, sqrt((120 - x) * (120 - x) + (40 - y) * (40 - y)) AS goal_distance,
       CASE WHEN under_pressure THEN 1 ELSE 0 END AS under_pressure, minute::INTEGER AS minute,
       event_type AS label
FROM ev WHERE event_type IN ('Pass', 'Dribble', 'Shot') AND x IS NOT NULL AND y IS NOT NULL
"""

POLYNOMIAL_FEATURES_SQL = _with(DEDUPLICATED_EVENTS_SQL, _GEOMETRY_SQL) + """
SELECT event_id, distance, angle_open, distance * distance AS distance_sq,
       distance * angle_open AS distance_x_angle, angle_open * angle_open AS angle_sq
FROM sf
"""

REBALANCE_CLASSES_SQL = _with(DEDUPLICATED_EVENTS_SQL, _GEOMETRY_SQL) + """
SELECT event_id, goal,
       (count(*) OVER ())::DOUBLE / (2 * count(*) OVER (PARTITION BY goal)) AS weight
FROM sf
"""

CHRONOLOGICAL_SPLIT_SQL = _with(CANONICAL_MATCHES_SQL) + """
, r AS (
  SELECT match_id,
         row_number() OVER (PARTITION BY competition_id, season_id ORDER BY kickoff, match_id) AS position,
         count(*) OVER (PARTITION BY competition_id, season_id) AS n
  FROM pm)
SELECT match_id, position::BIGINT AS position,
       CASE WHEN position <= floor(n * 2 / 3) THEN 'train' ELSE 'valid' END AS split
FROM r
"""

TIME_SERIES_FOLDS_SQL = _with(CANONICAL_MATCHES_SQL) + """
, r AS (SELECT match_id, row_number() OVER (ORDER BY kickoff, match_id) AS pos, count(*) OVER () AS n FROM pm),
f AS (SELECT r.*, fold, n // 6 AS t, n - (5 - fold + 1) * (n // 6) AS train_end
      FROM r, range(1, 6) g(fold))
SELECT fold::INTEGER AS fold, match_id,
       CASE WHEN pos <= train_end THEN 'train' ELSE 'test' END AS role
FROM f WHERE pos <= train_end + t
"""

INTERACTION_FEATURES_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, _PER_TEAM_EVENTS_SQL,
                                 TEAM_MATCH_STATS_CTE) + """
SELECT match_id, team_id, shots_on_target / (shots + 1) AS sot_ratio,
       possession * pass_accuracy / 100.0 AS possession_quality, xg - opponent_xg AS xg_difference,
       xg / (shots + 1) AS xg_per_shot, (shots_on_target * xg)::DOUBLE AS sot_xg,
       xg / (shots_on_target + 1) AS xg_per_sot, 1.0 / (opponent_xg + 0.1) AS defensive_pressure,
       match_week / 38.0 AS season_progress
FROM tms
"""

KFOLD_ASSIGN_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, _PER_TEAM_EVENTS_SQL,
                         TEAM_MATCH_STATS_CTE) + """
, r AS (SELECT match_id, team_id, goals, row_number() OVER (ORDER BY match_id, team_id) - 1 AS i,
               count(*) OVER () AS n,
               row_number() OVER (PARTITION BY goals ORDER BY match_id, team_id) - 1 AS gi FROM tms),
q AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM r)
SELECT match_id, team_id,
       (CASE WHEN q = 0 THEN i WHEN i < rem * (q + 1) THEN i // (q + 1)
             ELSE rem + (i - rem * (q + 1)) // q END)::INTEGER AS fold,
       (gi % 5)::INTEGER AS stratified_fold
FROM q
"""
