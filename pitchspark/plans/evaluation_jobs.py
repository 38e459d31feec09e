"""Jobs that evaluate scores and describe distributions.

The provider xG is scored as a goal probability (ROC, thresholds, log loss),
team-match goals are checked against a Poisson law, and upcoming fixtures get
a goal-count distribution from each side's scoring rate. The ``*_SQL``
constants state each result in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchspark.operators import evaluation as ev
from pitchspark.operators import statistics as st
from pitchspark.operators.events import shots
from pitchspark.operators.matches import team_matches
from pitchspark.plans.loaders import (
    CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, TEAM_MATCHES_SQL, events, matches, stats_rows,
    team_match_rows,
)
from pitchspark.plans.match_tables import _PER_TEAM_EVENTS_SQL, TEAM_MATCH_STATS_CTE

CORRELATED = ["goals", "shots_on_target", "xg", "opponent_xg", "possession", "pass_accuracy", "home"]
THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def _scored_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    s = shots(events(spark, data_dir), ["shot_outcome", "xg"])
    return s.filter(F.col("xg").isNotNull()).select(
        "event_id", "xg", (F.col("shot_outcome") == "Goal").cast("int").alias("goal"))


def xg_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and area of the provider xG as a goal score."""
    return ev.roc_curve(_scored_shots(spark, data_dir), "goal", "xg")


def xg_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of xG thresholds 0.05..0.95 for calling a goal."""
    return ev.threshold_sweep(_scored_shots(spark, data_dir), "goal", "xg", THRESHOLDS)


def prediction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary log loss of provider xG for goals, Poisson loss of team-match xG as a goal rate."""
    binary = ev.binary_log_loss(_scored_shots(spark, data_dir), "goal", "xg").select(
        F.lit("binary_log_loss").alias("kind"), F.col("n").cast("bigint"), "loss")
    poisson = ev.poisson_loss(stats_rows(spark, data_dir), "goals", "xg").select(
        F.lit("poisson_loss").alias("kind"), F.col("n").cast("bigint"), "loss")
    return binary.unionByName(poisson)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared, MSE, RMSE and MAE of team-match xG as a goal predictor, per competition and overall."""
    return ev.regression_metrics(stats_rows(spark, data_dir), "goals", "xg", by="competition_id")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, std, min, quartiles and max of scores, shot xG and shot location."""
    m = matches(spark, data_dir)
    s = shots(events(spark, data_dir), ["xg", "x", "y"])
    values = m.select(F.inline(F.array(
        F.struct(F.lit("home_score").alias("column_name"), F.col("home_score").cast("double").alias("value")),
        F.struct(F.lit("away_score").alias("column_name"), F.col("away_score").cast("double").alias("value")),
    ))).unionByName(s.select(F.inline(F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in ("xg", "x", "y")]))))
    return st.profile(values)


def count_dispersion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over- or under-dispersion and zero inflation of team-match goals."""
    return st.dispersion_check(team_match_rows(spark, data_dir), "goals_for")


def goal_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against Poisson-expected frequency of each team-match goal count."""
    return st.poisson_frequency_table(team_match_rows(spark, data_dir), "goals_for")


def goal_distribution(spark: SparkSession, data_dir: str, max_goals: int = 5) -> DataFrame:
    """Poisson goal-count probabilities per side of each scheduled fixture.

    A side's rate is the team's mean goals at that venue over its played
    matches of the same competition season (1.0 when it has none).
    """
    m = matches(spark, data_dir)
    rates = team_matches(m).groupBy("pool_id", "team_id", "venue").agg(F.avg("goals_for").alias("_rate"))
    sides = m.filter(F.col("match_status") == "scheduled").select(
        "match_id", "pool_id", F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id")),
            F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id")))))
    with_rate = sides.join(rates, (sides.pool_id == rates.pool_id) & (sides.team_id == rates.team_id)
                           & (sides.side == rates.venue), "left").select(
        sides.match_id, sides.side, F.coalesce(F.col("_rate"), F.lit(1.0)).cast("double").alias("rate"))
    return st.goal_distribution(with_rate, "rate", max_goals)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_SCORED_SQL = """
s AS (SELECT xg, (shot_outcome IS NOT DISTINCT FROM 'Goal')::INTEGER AS goal
      FROM ev WHERE event_type = 'Shot' AND xg IS NOT NULL)"""

XG_ROC_CURVE_SQL = _with(DEDUPLICATED_EVENTS_SQL, _SCORED_SQL) + """
, g AS (SELECT xg AS threshold, sum(goal) AS pos, sum(1 - goal) AS neg FROM s GROUP BY xg),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM g),
c AS (SELECT threshold, pos, neg,
             sum(pos) OVER (ORDER BY threshold DESC) AS cp, sum(neg) OVER (ORDER BY threshold DESC) AS cn,
             row_number() OVER (ORDER BY threshold DESC) AS point FROM g),
a AS (SELECT sum(neg * (cp - pos / 2.0)) / (max(tot.p) * max(tot.n)) AS auc FROM c, tot)
SELECT point::INTEGER AS point, threshold, cn / nullif(tot.n, 0)::DOUBLE AS fpr,
       cp / nullif(tot.p, 0)::DOUBLE AS tpr, a.auc
FROM c, tot, a
UNION ALL SELECT 0, NULL, 0.0, 0.0, a.auc FROM a
"""

XG_THRESHOLD_SWEEP_SQL = _with(DEDUPLICATED_EVENTS_SQL, _SCORED_SQL) + """
, t AS (SELECT round(i * 0.05, 2)::DOUBLE AS threshold FROM range(1, 20) r(i)),
c AS (SELECT threshold, count(*) FILTER (WHERE xg >= threshold AND goal = 1) AS tp,
             count(*) FILTER (WHERE xg >= threshold) AS pp, (SELECT sum(goal) FROM s) AS p
      FROM t, s GROUP BY threshold),
m AS (SELECT threshold, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS precision,
             CASE WHEN p > 0 THEN tp / p ELSE 0 END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
      FROM m)
SELECT threshold, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1,
       row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS best
FROM f
"""

PREDICTION_LOSS_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, _SCORED_SQL, _PER_TEAM_EVENTS_SQL,
                            TEAM_MATCH_STATS_CTE) + """
SELECT 'binary_log_loss' AS kind, count(*)::BIGINT AS n,
       avg(-(goal * ln(least(greatest(xg, 1e-15), 1 - 1e-15))
             + (1 - goal) * ln(1 - least(greatest(xg, 1e-15), 1 - 1e-15)))) AS loss
FROM s
UNION ALL
SELECT 'poisson_loss', count(*)::BIGINT, avg(greatest(xg, 1e-6) - goals * ln(greatest(xg, 1e-6))) FROM tms
"""

REGRESSION_METRICS_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, _PER_TEAM_EVENTS_SQL,
                               TEAM_MATCH_STATS_CTE) + """
SELECT competition_id, count(*)::BIGINT AS n,
       CASE WHEN var_pop(goals) * count(*) > 1e-12
            THEN 1 - sum((goals - xg) * (goals - xg)) / (var_pop(goals) * count(*)) END AS r2,
       avg((goals - xg) * (goals - xg)) AS mse, sqrt(avg((goals - xg) * (goals - xg))) AS rmse,
       avg(abs(goals - xg)) AS mae
FROM tms GROUP BY ROLLUP (competition_id)
"""

COUNT_DISPERSION_CHECK_SQL = _with(CANONICAL_MATCHES_SQL, TEAM_MATCHES_SQL) + """
, a AS (SELECT count(*) AS n, avg(goals_for) AS mean, var_samp(goals_for) AS v,
               count(*) FILTER (WHERE goals_for = 0) AS zeros FROM tm),
b AS (SELECT n, mean, v / mean AS variance_ratio,
             (SELECT sum((goals_for - mean) * (goals_for - mean) / mean) FROM tm) / (n - 1) AS pearson_ratio,
             zeros, n * exp(-mean) AS expected_zeros FROM a)
SELECT n::BIGINT AS n, mean, variance_ratio, pearson_ratio,
       CASE WHEN pearson_ratio > 1.5 THEN 'over' WHEN pearson_ratio < 0.7 THEN 'under' ELSE 'ok' END AS label,
       zeros::BIGINT AS zeros, expected_zeros, zeros > 1.2 * expected_zeros AS zero_inflated
FROM b
"""

GOAL_FREQUENCY_TABLE_SQL = _with(CANONICAL_MATCHES_SQL, TEAM_MATCHES_SQL) + """
, a AS (SELECT count(*) AS n, avg(goals_for) AS m, max(goals_for) AS mx FROM tm),
k AS (SELECT g AS goals FROM a, range(0, a.mx + 1) r(g)),
o AS (SELECT goals_for AS goals, count(*) AS observed FROM tm GROUP BY goals_for)
SELECT k.goals::INTEGER AS goals, coalesce(o.observed, 0)::BIGINT AS observed,
       a.n * exp(-a.m) * pow(a.m, k.goals) / factorial(k.goals::INTEGER) AS expected
FROM k CROSS JOIN a LEFT JOIN o ON o.goals = k.goals
"""

GOAL_DISTRIBUTION_SQL = _with(CANONICAL_MATCHES_SQL, TEAM_MATCHES_SQL) + """
, rates AS (SELECT pool_id, team_id, venue, avg(goals_for) AS rate FROM tm GROUP BY ALL),
sides AS (
  SELECT match_id, pool_id, 'home' AS side, home_team_id AS team_id FROM m WHERE match_status = 'scheduled'
  UNION ALL
  SELECT match_id, pool_id, 'away', away_team_id FROM m WHERE match_status = 'scheduled'),
r AS (
  SELECT s.match_id, s.side, coalesce(rates.rate, 1.0) AS rate
  FROM sides s LEFT JOIN rates ON rates.pool_id = s.pool_id AND rates.team_id = s.team_id AND rates.venue = s.side)
SELECT match_id, side, k::INTEGER AS goals, rate,
       exp(-rate) * pow(rate, k) / factorial(k::INTEGER) AS probability,
       round_even(rate, 0)::INTEGER AS likely_goals
FROM r, range(0, 6) g(k)
"""

PROFILE_COLUMNS_SQL = _with(CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL) + """
, v AS (
  SELECT 'home_score' AS column_name, home_score::DOUBLE AS value FROM m
  UNION ALL SELECT 'away_score', away_score::DOUBLE FROM m
  UNION ALL SELECT 'xg', xg FROM ev WHERE event_type = 'Shot'
  UNION ALL SELECT 'x', x FROM ev WHERE event_type = 'Shot'
  UNION ALL SELECT 'y', y FROM ev WHERE event_type = 'Shot')
SELECT column_name, count(value)::BIGINT AS count, (count(*) - count(value))::BIGINT AS nulls,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM v GROUP BY column_name
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of goals and the team-match features, the table behind a correlation heatmap."""
    return st.correlation_matrix(stats_rows(spark, data_dir), CORRELATED)


CORRELATION_MATRIX_SQL = "WITH " + ", ".join([CANONICAL_MATCHES_SQL, DEDUPLICATED_EVENTS_SQL, _PER_TEAM_EVENTS_SQL, TEAM_MATCH_STATS_CTE]) + f"""
, named AS (
  SELECT row_number() OVER () AS id, unnest({CORRELATED}) AS variable, unnest([{", ".join(f"{name}::DOUBLE" for name in CORRELATED)}]) AS value
  FROM tms)
SELECT a.variable, b.variable AS other, count(*) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) AS n,
       CASE WHEN min(a.value) FILTER (WHERE b.value IS NOT NULL) < max(a.value) FILTER (WHERE b.value IS NOT NULL)
             AND min(b.value) FILTER (WHERE a.value IS NOT NULL) < max(b.value) FILTER (WHERE a.value IS NOT NULL)
            THEN corr(a.value, b.value) END AS correlation
FROM named a JOIN named b USING (id) GROUP BY ALL
"""
