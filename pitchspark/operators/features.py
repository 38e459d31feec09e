"""Feature preparation: model inputs from events and team-match rows.

Row-level features are column expressions over deduplicated events, so they
stay inside whole-stage code generation and read only the nested fields they
use. Fitted transforms (scaling, encodings) follow the estimator pattern: the
fit is one aggregate whose small result (a few numbers, or one row per
category) is applied back to every row, on the training rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.functions.expressions import (
    angle_open, angle_subtended, bearing, goal_distance,
)
from pitchspark.sources.events import dedup_events, has_location

SHOT_COLUMNS = ["match_id", "team_id", "player_id", "x", "y", "shot_outcome", "shot_body_part",
                "shot_type", "xg", "under_pressure", "minute", "play_pattern"]


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when false or null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def located_shots(events: DataFrame) -> DataFrame:
    """Deduplicated Shot events whose location has two elements.

    Repeated deliveries of an event are identical, so the location filter runs
    before the deduplication shuffle and unlocated rows never cross it.
    """
    return dedup_events(events.filter(has_location()), ["Shot"], SHOT_COLUMNS)


def shot_features(events: DataFrame) -> DataFrame:
    """Shots with goal distance, three angles and 0/1 foot, open-play and goal flags."""
    s = located_shots(events)
    return s.select(
        "event_id", "match_id", "team_id",
        goal_distance().alias("distance"),
        angle_subtended().alias("angle_subtended"),
        angle_open().alias("angle_open"),
        bearing().alias("bearing"),
        flag(F.col("shot_body_part") == "Right Foot").alias("right_foot"),
        flag(F.col("shot_type") == "Open Play").alias("open_play"),
        flag(F.col("shot_outcome") == "Goal").alias("goal"),
        "xg",
    )


#: The values of a shot's situation that have a 0/1 feature of their own, named like them.
SITUATIONS = {
    "shot_body_part": ["Right Foot", "Left Foot", "Head"],
    "shot_type": ["Open Play", "Free Kick", "Penalty", "Corner"],
    "play_pattern": ["Regular Play", "From Throw In", "From Corner", "From Free Kick", "From Goal Kick", "From Counter", "From Kick Off"],
}
SITUATION_FEATURES = ["distance", "angle_open", "x", "y", "minute", "under_pressure", *[value for values in SITUATIONS.values() for value in values]]


def shot_situations(events: DataFrame) -> DataFrame:
    """Shots with place, time, pressure, and 0/1 features for body part, kind of shot and build-up."""
    flags = [flag(F.col(name) == value).alias(value) for name, values in SITUATIONS.items() for value in values]
    return located_shots(events).select(
        "event_id", "match_id", goal_distance().alias("distance"), angle_open().alias("angle_open"), "x", "y", "minute",
        flag(F.col("under_pressure")).alias("under_pressure"), *flags, flag(F.col("shot_outcome") == "Goal").alias("goal"), "xg")


def pass_features(events: DataFrame, progressive_gain: float = 10.0) -> DataFrame:
    """Passes with start, end, Euclidean length, completion and a progressive flag.

    ``completed`` means the provider left the outcome empty. ``progressive``
    is a forward gain above ``progressive_gain``, false when unknown.
    """
    p = dedup_events(events, ["Pass"], ["match_id", "team_id", "player_id", "x", "y", "end_x", "end_y",
                                        "pass_outcome", "under_pressure"])
    gain = F.col("end_x") - F.col("x")
    return p.select(
        "event_id", "match_id", "team_id", "player_id", "x", "y", "end_x", "end_y",
        F.hypot(F.col("end_x") - F.col("x"), F.col("end_y") - F.col("y")).alias("length"),
        F.col("pass_outcome").isNull().alias("completed"),
        F.coalesce(gain > progressive_gain, F.lit(False)).alias("progressive"),
        "under_pressure",
    )


ACTION_TYPES = ["Pass", "Dribble", "Shot"]


def action_features(events: DataFrame) -> DataFrame:
    """Pass, dribble and shot rows with position, goal distance, pressure and minute."""
    a = dedup_events(events.filter(has_location()), ACTION_TYPES, ["x", "y", "under_pressure", "minute", "event_type"])
    return a.select(
        "event_id", "x", "y",
        goal_distance().alias("goal_distance"),
        flag(F.col("under_pressure")).alias("under_pressure"),
        F.col("minute").cast("int").alias("minute"),
        F.col("event_type").alias("label"),
    )


SEASON_WEEKS = 38


def interaction_features(stats: DataFrame, season_weeks: int = SEASON_WEEKS) -> DataFrame:
    """Ratios and products on the team-match modelling table; null inputs give null."""
    c = F.col
    return stats.select(
        "match_id", "team_id",
        (c("shots_on_target") / (c("shots") + 1)).alias("sot_ratio"),
        (c("possession") * c("pass_accuracy") / 100.0).alias("possession_quality"),
        (c("xg") - c("opponent_xg")).alias("xg_difference"),
        (c("xg") / (c("shots") + 1)).alias("xg_per_shot"),
        (c("shots_on_target") * c("xg")).cast("double").alias("sot_xg"),
        (c("xg") / (c("shots_on_target") + 1)).alias("xg_per_sot"),
        (F.lit(1.0) / (c("opponent_xg") + 0.1)).alias("defensive_pressure"),
        (c("match_week") / float(season_weeks)).alias("season_progress"),
    )


def polynomial_features(df: DataFrame, a: str, b: str, names: tuple[str, str, str] | None = None) -> DataFrame:
    """Degree-2 monomials of two columns, named, without a bias term."""
    sq_a, ab, sq_b = names or (f"{a}_sq", f"{a}_x_{b}", f"{b}_sq")
    return df.select(
        "event_id", a, b,
        (F.col(a) * F.col(a)).alias(sq_a),
        (F.col(a) * F.col(b)).alias(ab),
        (F.col(b) * F.col(b)).alias(sq_b),
    )


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Adds ``weight`` = n / (classes * n_class) for the row's class.

    The class counts are one small aggregate (one row per class); joining it
    back is a broadcast of that table, whose size is the number of classes.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    n_classes = counts.count()
    n = counts.agg(F.sum("_n_c")).first()[0] or 0
    weights = counts.select(label, (F.lit(float(n)) / (F.lit(float(n_classes)) * F.col("_n_c"))).alias("weight"))
    return df.join(F.broadcast(weights), label, "left")


def fit_standardizer(train: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float]]:
    """Population mean and std per column over ``train`` (std 0 or null gives 1)."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], s if s not in (None, 0.0) else 1.0)
    return out


def apply_standardizer(df: DataFrame, params: dict[str, tuple[float | None, float]], suffix: str = "_z") -> list[Column]:
    """Z-score columns from fitted parameters; null stays null."""
    out = []
    for c, (m, s) in params.items():
        mean = F.lit(m).cast("double")
        out.append(((F.col(c).cast("double") - mean) / F.lit(s)).alias(f"{c}{suffix}"))
    return out


def target_encoding(train: DataFrame, key: str, target: str, name: str) -> DataFrame:
    """Mean target per category over training rows (one row per category)."""
    return train.groupBy(key).agg(F.avg(F.col(target).cast("double")).alias(name))


def frequency_encoding(train: DataFrame, key: str, name: str) -> DataFrame:
    """Each category's share of training rows."""
    counts = train.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    total = train.count()
    return counts.select(key, (F.col("_c") / F.lit(float(max(total, 1)))).alias(name))


def alphabetical_index(c: Column, labels: list[str]) -> Column:
    """Index of a label in sorted order (A..Z); null for an unknown label."""
    expr = None
    for i, lab in enumerate(sorted(labels)):
        expr = F.when(c == lab, F.lit(i)) if expr is None else expr.when(c == lab, F.lit(i))
    return expr.cast("int")
