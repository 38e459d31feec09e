"""Possessions of a match, and the threat that moving the ball adds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions.expressions import count_if, sum_or_zero
from pitchspark.sources.events import dedup_events, has_location

#: Events with which a team has the ball.
ON_BALL = ["Pass", "Carry", "Dribble", "Shot", "Ball Recovery", "Interception"]
ZONE_COLUMNS, ZONE_ROWS, ZONE_SIZE = 12, 8, 10


def possession_chains(events: DataFrame) -> DataFrame:
    """One row per possession: the longest run of on-ball events by one team within a period.

    Events of other types, and those without a team, neither end nor lengthen a
    possession. Windows hold the events of one match, over the partitioning that
    the removal of repeated deliveries already made.
    """
    columns = ["event_type", "team_id", "period", "event_index", "minute", "second", "pass_outcome", "shot_outcome", "xg"]
    rows = dedup_events(events.where("team_id is not null"), ON_BALL, columns)
    order = Window.partitionBy("match_id").orderBy("period", "event_index", "event_id")
    before = F.lag(F.struct("period", "team_id")).over(order)
    rows = rows.withColumn("turn", F.when(before == F.struct("period", "team_id"), 0).otherwise(1))
    rows = rows.withColumn("possession", F.sum("turn").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    is_pass, is_shot = F.col("event_type") == "Pass", F.col("event_type") == "Shot"
    clock = F.struct("event_index", "event_id", (60 * F.col("minute") + F.col("second")).alias("clock"))
    chains = rows.groupBy("match_id", "possession", "period", "team_id").agg(
        F.min(clock).alias("first"), F.max(clock).alias("last"), F.count(F.lit(1)).alias("actions"),
        count_if(is_pass).alias("passes"), count_if(is_pass & F.col("pass_outcome").isNull()).alias("completed"),
        count_if(is_shot).alias("shots"), count_if(is_shot & (F.col("shot_outcome") == "Goal")).alias("goals"),
        sum_or_zero(F.when(is_shot, F.col("xg"))).alias("xg_total"))
    return chains.select(
        "match_id", "possession", "period", "team_id", F.col("first.event_index").alias("start_index"), F.col("last.event_index").alias("end_index"),
        "actions", "passes", "completed", "shots", "goals", "xg_total", (F.col("last.clock") - F.col("first.clock")).cast("int").alias("seconds"))


def zone(x: str, y: str) -> Column:
    """The number of the pitch zone that holds a point; points off the pitch belong to the nearest zone."""
    column = F.greatest(F.lit(0), F.least(F.lit(ZONE_COLUMNS - 1), F.floor(F.col(x) / ZONE_SIZE)))
    row = F.greatest(F.lit(0), F.least(F.lit(ZONE_ROWS - 1), F.floor(F.col(y) / ZONE_SIZE)))
    return (column * ZONE_ROWS + row).cast("int")


def located_actions(events: DataFrame) -> DataFrame:
    """Passes and shots with the zones where they start and, for passes, end."""
    usable = has_location() & ((F.col("event_type") == "Shot") | (F.col("end_x").isNotNull() & F.col("end_y").isNotNull()))
    rows = dedup_events(events.where(usable), ["Pass", "Shot"], ["event_type", "player_id", "x", "y", "end_x", "end_y", "pass_outcome", "shot_outcome"])
    is_pass = F.col("event_type") == "Pass"
    return rows.select(
        "player_id", is_pass.alias("is_pass"), (is_pass & F.col("pass_outcome").isNull()).alias("completed"),
        F.coalesce(~is_pass & (F.col("shot_outcome") == "Goal"), F.lit(False)).alias("goal"),
        zone("x", "y").alias("zone"), F.when(is_pass, zone("end_x", "end_y")).alias("end_zone"))


def zone_values(actions: DataFrame) -> DataFrame:
    """``zone`` and ``value``: the chance that a team with the ball there scores before it loses it.

    In a zone a team shoots, and scores at the zone's rate, or passes into another
    zone and goes on from there. The counts of zone pairs are summed by Spark; at
    most 96 x 96 of them reach the driver, where the linear system is solved.
    """
    count = ZONE_COLUMNS * ZONE_ROWS
    shots, goals, passes, moves = np.zeros(count), np.zeros(count), np.zeros(count), np.zeros((count, count))
    sums = actions.groupBy("zone", "end_zone").agg(
        count_if(~F.col("is_pass")).alias("shots"), count_if(F.col("goal")).alias("goals"),
        count_if(F.col("is_pass")).alias("passes"), count_if(F.col("completed")).alias("completed"))
    for row in sums.collect():
        shots[row.zone] += row.shots
        goals[row.zone] += row.goals
        passes[row.zone] += row.passes
        if row.end_zone is not None:
            moves[row.zone, row.end_zone] += row.completed
    # (1 - s) * t is completed passes over all actions, and s * g is goals over all actions.
    actions_in = np.maximum(shots + passes, 1)
    scored, moved = goals / actions_in, moves / actions_in[:, None]
    live = reaches(moved > 0, scored > 0)
    values = np.zeros(count)
    values[live] = np.linalg.solve(np.eye(live.sum()) - moved[np.ix_(live, live)], scored[live])
    return actions.sparkSession.createDataFrame([(at, float(value)) for at, value in enumerate(values)], "zone int, value double")


def reaches(links: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """The places from which links lead to a goal.

    Elsewhere the smallest solution is 0, also in a group of zones that keeps the
    ball for ever, where the full system would have many solutions.
    """
    while True:
        more = goals | (links & goals).any(axis=1)
        if (more == goals).all():
            return goals
        goals = more


def threat_added(actions: DataFrame, values: DataFrame) -> DataFrame:
    """Per player: passes, completed passes and the value that the completed ones added. ``values`` has a row per zone."""
    start, end = (values.select(F.col("zone").alias(name), F.col("value").alias(f"{name}_value")) for name in ("zone", "end_zone"))
    passes = actions.where(F.col("is_pass") & F.col("player_id").isNotNull())
    # One row per player and pair of zones is left to join.
    pairs = passes.groupBy("player_id", "zone", "end_zone").agg(F.count(F.lit(1)).alias("passes"), count_if(F.col("completed")).alias("completed"))
    gain = F.col("completed") * (F.col("end_zone_value") - F.col("zone_value"))
    return pairs.join(F.broadcast(start), "zone").join(F.broadcast(end), "end_zone").groupBy("player_id").agg(
        F.sum("passes").alias("passes"), F.sum("completed").alias("completed"), F.sum(gain).alias("threat_added"))
