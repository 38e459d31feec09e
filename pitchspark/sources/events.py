"""Canonical events from raw nested event deliveries.

``flatten_events`` maps the nested provider record to flat, canonically named
columns. It is a single projection, so when a job uses a handful of columns
Catalyst reads only those nested fields from Parquet and pushes type filters
into the scan. Repeated deliveries of one event id are identical, so
``dedup_events`` keeps one row per id after the job has projected what it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.functions.expressions import point_x, point_y


def _end_location() -> Column:
    return F.coalesce(F.col("pass.end_location"), F.col("shot.end_location"))


def flatten_events(raw: DataFrame) -> DataFrame:
    """Flat event rows with canonical names (one row per delivered row)."""
    end = _end_location()
    return raw.select(
        F.col("id").alias("event_id"),
        "match_id",
        F.col("index").alias("event_index"),
        "period",
        "timestamp",
        "minute",
        "second",
        F.col("type.name").alias("event_type"),
        F.col("team.id").alias("team_id"),
        F.col("team.name").alias("team"),
        F.col("player.id").alias("player_id"),
        F.col("player.name").alias("player"),
        point_x("location").alias("x"),
        point_y("location").alias("y"),
        point_x(end).alias("end_x"),
        point_y(end).alias("end_y"),
        F.col("pass.recipient.id").alias("pass_recipient_id"),
        F.col("pass.recipient.name").alias("pass_recipient"),
        F.col("pass.length").alias("pass_length"),
        F.col("pass.outcome.name").alias("pass_outcome"),
        F.col("pass.type.name").alias("pass_type"),
        F.col("pass.goal_assist").alias("goal_assist"),
        F.col("shot.xg").alias("xg"),
        F.col("shot.outcome.name").alias("shot_outcome"),
        F.col("shot.body_part.name").alias("shot_body_part"),
        F.col("shot.type.name").alias("shot_type"),
        F.col("duel.type.name").alias("duel_type"),
        F.col("play_pattern.name").alias("play_pattern"),
        "under_pressure",
        "ingested_at",
    )


# Columns of the canonical event table, in order.
CANONICAL_EVENT_COLUMNS = [
    "event_id", "match_id", "event_index", "period", "minute", "second", "event_type",
    "team_id", "team", "player_id", "player", "x", "y", "end_x", "end_y",
    "pass_recipient", "pass_outcome", "pass_type", "goal_assist", "xg", "shot_outcome",
    "shot_body_part", "shot_type", "play_pattern", "under_pressure", "ingested_at",
]


def dedup_events(events: DataFrame, types: list[str] | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """One row per event id, optionally only the given types and columns.

    Filter and projection come first so the shuffle moves only what the job
    needs. Copies of an event share its match, so rows are dealt out by match,
    and sums per match need no second shuffle.
    """
    df = events
    if types is not None:
        df = df.filter(F.col("event_type").isin(list(types)))
    if columns is not None:
        df = df.select(*dict.fromkeys(["event_id", "match_id", *columns]))
    return df.repartition("match_id").dropDuplicates(["match_id", "event_id"])


def has_location() -> Column:
    """Both coordinates of the start location are known."""
    return F.col("x").isNotNull() & F.col("y").isNotNull()
