"""Jobs for pitch maps and passing networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchspark.operators import spatial as sp
from pitchspark.plans.loaders import DEDUPLICATED_EVENTS_SQL, events


def shot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located shots with goal flag and xG marker weight, vertical layout."""
    return sp.shot_map(events(spark, data_dir), "vertical")


def pitch_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass starts per 10 x 10 cell, team and 30-minute slot."""
    return sp.pitch_heatmap(events(spark, data_dir))


def pitch_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass starts per hexagon of a 25-wide hexagonal grid."""
    return sp.pitch_hexbin(events(spark, data_dir))


def pitch_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of each team's pass starts on a 5-unit grid."""
    return sp.pitch_density(events(spark, data_dir))


def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passing position per player and match."""
    return sp.player_positions(events(spark, data_dir))


def passing_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passer -> recipient edges (at least 3 completed passes) with positions."""
    return sp.passing_network(events(spark, data_dir))


def network_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of each player in the thresholded passing network."""
    return sp.network_degree(sp.passing_network(events(spark, data_dir))).select(
        "match_id", "team_id", "player_id", "out_degree", "in_degree", "degree")


_W = "WITH " + DEDUPLICATED_EVENTS_SQL

SHOT_MAP_SQL = _W + """
SELECT event_id, team_id, x, y, y AS plot_x, x AS plot_y, coalesce(shot_outcome = 'Goal', false) AS goal,
       greatest(coalesce(xg, 0.01), 0.01) AS weight
FROM ev WHERE event_type = 'Shot' AND x IS NOT NULL AND y IS NOT NULL
"""

PITCH_HEATMAP_SQL = _W + """
SELECT team_id, least(floor(minute / 30), 3)::INTEGER AS slot, least(floor(x / 10), 11)::INTEGER AS cell_x,
       least(floor(y / 10), 7)::INTEGER AS cell_y, count(*)::BIGINT AS passes
FROM ev WHERE event_type = 'Pass' AND x BETWEEN 0 AND 120 AND y BETWEEN 0 AND 80 GROUP BY ALL
"""

PITCH_HEXBIN_SQL = _W + """
, s AS (SELECT x / (120 / 25) AS u, y / (80 / (25 / sqrt(3))) AS v FROM ev
        WHERE event_type = 'Pass' AND x BETWEEN 0 AND 120 AND y BETWEEN 0 AND 80),
c AS (SELECT *, ceil(u - 0.5) AS i1, ceil(v - 0.5) AS j1, ceil(u - 1.0) AS i2, ceil(v - 1.0) AS j2 FROM s),
d AS (SELECT *, (u - i1) * (u - i1) + 3 * (v - j1) * (v - j1) AS d1,
             (u - i2 - 0.5) * (u - i2 - 0.5) + 3 * (v - j2 - 0.5) * (v - j2 - 0.5) AS d2 FROM c),
h AS (SELECT CASE WHEN d1 <= d2 THEN 1 ELSE 2 END AS lattice,
             (CASE WHEN d1 <= d2 THEN i1 ELSE i2 END)::INTEGER AS i,
             (CASE WHEN d1 <= d2 THEN j1 ELSE j2 END)::INTEGER AS j FROM d)
SELECT lattice, i, j, (i + CASE WHEN lattice = 2 THEN 0.5 ELSE 0 END) * (120 / 25) AS center_x,
       (j + CASE WHEN lattice = 2 THEN 0.5 ELSE 0 END) * (80 / (25 / sqrt(3))) AS center_y, count(*)::BIGINT AS count
FROM h GROUP BY ALL
"""

_COMPLETED = """
, cp AS (SELECT * FROM ev WHERE event_type = 'Pass' AND pass_outcome IS NULL AND player_id IS NOT NULL
         AND pass_recipient_id IS NOT NULL),
pos AS (SELECT match_id, team_id, player_id, count(*)::BIGINT AS passes, avg(x) AS mean_x, avg(y) AS mean_y
        FROM cp WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
edges AS (SELECT match_id, team_id, player_id AS passer_id, pass_recipient_id AS recipient_id, count(*)::BIGINT AS passes
          FROM cp GROUP BY ALL HAVING count(*) >= 3)"""

PLAYER_POSITIONS_SQL = _W + _COMPLETED + """
SELECT match_id, team_id, player_id, passes, mean_x, mean_y FROM pos
"""

PASSING_NETWORK_SQL = _W + _COMPLETED + """
SELECT e.match_id, e.team_id, e.passer_id, e.recipient_id, e.passes, a.mean_x AS passer_x, a.mean_y AS passer_y,
       b.mean_x AS recipient_x, b.mean_y AS recipient_y
FROM edges e
LEFT JOIN pos a ON a.match_id = e.match_id AND a.team_id = e.team_id AND a.player_id = e.passer_id
LEFT JOIN pos b ON b.match_id = e.match_id AND b.team_id = e.team_id AND b.player_id = e.recipient_id
"""

NETWORK_DEGREE_SQL = _W + _COMPLETED + """
, o AS (SELECT match_id, team_id, passer_id AS player_id, count(DISTINCT recipient_id) AS n FROM edges GROUP BY ALL),
i AS (SELECT match_id, team_id, recipient_id AS player_id, count(DISTINCT passer_id) AS n FROM edges GROUP BY ALL),
p AS (SELECT match_id, team_id, player_id FROM o UNION SELECT match_id, team_id, player_id FROM i)
SELECT p.match_id, p.team_id, p.player_id, coalesce(o.n, 0)::BIGINT AS out_degree, coalesce(i.n, 0)::BIGINT AS in_degree,
       (coalesce(o.n, 0) + coalesce(i.n, 0))::BIGINT AS degree
FROM p LEFT JOIN o USING (match_id, team_id, player_id) LEFT JOIN i USING (match_id, team_id, player_id)
"""
