"""Canonical matches from raw nested fixture deliveries.

A match may be delivered more than once; the delivery with the latest
``last_updated`` is authoritative (exact copies collapse). The canonical table
is flat, one row per match, and carries ``pool_id`` (a competition season, the
unit that ratings and splits work within).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions.expressions import kickoff


def pool_id(competition_id="competition_id", season_id="season_id"):
    """Competition season as one key: competition_id * 100 + season_id."""
    return F.col(competition_id) * 100 + F.col(season_id)


def flatten_fixtures(fixtures: DataFrame) -> DataFrame:
    """Flat fixture rows (one per delivery), names trimmed, kickoff parsed."""
    return fixtures.select(
        "match_id",
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id"),
        (F.col("competition.competition_id") * 100 + F.col("season.season_id")).alias("pool_id"),
        F.trim("competition.competition_name").alias("competition_name"),
        F.col("season.season_name").alias("season_name"),
        F.col("match_date").alias("match_date_text"),
        F.col("kick_off"),
        F.try_to_date("match_date", "yyyy-MM-dd").alias("match_date"),
        kickoff("match_date", "kick_off").alias("kickoff"),
        F.col("home_team.home_team_id").alias("home_team_id"),
        F.trim("home_team.home_team_name").alias("home_team"),
        F.col("away_team.away_team_id").alias("away_team_id"),
        F.trim("away_team.away_team_name").alias("away_team"),
        "home_score",
        "away_score",
        "match_status",
        "match_week",
        F.col("competition_stage.name").alias("stage"),
        F.col("referee.name").alias("referee"),
        "last_updated",
    )


def latest_delivery(df: DataFrame, key: str = "match_id", order: str = "last_updated") -> DataFrame:
    """Keep the row with the latest ``order`` per ``key``.

    ``row_number() = 1`` lets Spark insert a per-partition group limit before
    the shuffle, so at most one row per key and map task crosses the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def canonical_matches(fixtures: DataFrame) -> DataFrame:
    """One row per match_id: the latest delivery, flattened."""
    return latest_delivery(flatten_fixtures(fixtures))


def played(matches: DataFrame) -> DataFrame:
    """Matches with both scores known."""
    return matches.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
