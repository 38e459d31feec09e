"""Match-level operators: team-match rows, tables, splits, fixture search.

They start from canonical matches (``sources.matches.canonical_matches``).
Where events are needed they are aggregated to (match_id, team_id) first, so a
join only ever sees one row per team-match, never raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.functions.expressions import count_if, ratio, result_letter, sum_or_zero
from pitchspark.operators.events import GOAL, ON_TARGET, PASS, SHOT
from pitchspark.sources.events import dedup_events
from pitchspark.sources.matches import played


def team_matches(matches: DataFrame) -> DataFrame:
    """Two rows per played match, one per side, from a single scan.

    ``inline`` of a two-element array of structs replaces a self-union.
    """
    m = played(matches)

    def side(venue, team, opp, gf, ga):
        return F.struct(
            F.col(team).alias("team_id"), F.col(opp).alias("opponent_id"), F.lit(venue).alias("venue"),
            F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"))

    rows = m.select(
        "pool_id", "competition_id", "season_id", "match_id", "kickoff", "match_date", "match_week",
        F.inline(F.array(
            side("home", "home_team_id", "away_team_id", "home_score", "away_score"),
            side("away", "away_team_id", "home_team_id", "away_score", "home_score"),
        )),
    )
    res = (F.when(F.col("goals_for") > F.col("goals_against"), "W")
           .when(F.col("goals_for") < F.col("goals_against"), "L").otherwise("D"))
    return rows.withColumn("result", res)


def standings(tm: DataFrame) -> DataFrame:
    """League table per competition season with position (points, GD, GF, team_id)."""
    agg = tm.groupBy("competition_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        count_if(F.col("result") == "W").alias("wins"),
        count_if(F.col("result") == "D").alias("draws"),
        count_if(F.col("result") == "L").alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    )
    agg = (agg.withColumn("points", F.col("wins") * 3 + F.col("draws"))
           .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")))
    w = Window.partitionBy("competition_id", "season_id").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team_id").asc())
    return agg.withColumn("position", F.row_number().over(w)).select(
        "competition_id", "season_id", "team_id", "played", "wins", "draws", "losses", "points",
        "goals_for", "goals_against", "goal_difference", "position")


def home_away_splits(tm: DataFrame) -> DataFrame:
    """Scoring and conceding at home versus away, and home advantage.

    One conditional aggregate per team; teams seen at only one venue drop.
    """
    home = F.col("venue") == "home"
    away = F.col("venue") == "away"
    gf, ga = F.col("goals_for").cast("double"), F.col("goals_against").cast("double")
    agg = tm.groupBy("team_id").agg(
        count_if(home).alias("_h"), count_if(away).alias("_a"),
        F.avg(F.when(home, gf)).alias("home_goals_mean"),
        F.stddev_samp(F.when(home, gf)).alias("home_goals_std"),
        F.avg(F.when(away, gf)).alias("away_goals_mean"),
        F.stddev_samp(F.when(away, gf)).alias("away_goals_std"),
        F.avg(F.when(home, ga)).alias("home_conceded_mean"),
        F.avg(F.when(away, ga)).alias("away_conceded_mean"),
    ).filter((F.col("_h") > 0) & (F.col("_a") > 0))
    return agg.select(
        "team_id", "home_goals_mean", "home_goals_std", "away_goals_mean", "away_goals_std",
        "home_conceded_mean", "away_conceded_mean",
        (F.col("home_goals_mean") - F.col("away_goals_mean")).alias("home_advantage"),
        (F.col("away_conceded_mean") - F.col("home_conceded_mean")).alias("defensive_advantage"),
    )


def team_appearances(matches: DataFrame) -> DataFrame:
    """Distinct teams on either side, match counts, and the name of the latest match."""
    rows = matches.select(
        "match_id", "kickoff",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("name"), F.lit(1).alias("h")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("name"), F.lit(0).alias("h")),
        )),
    )
    return rows.groupBy("team_id").agg(
        F.max_by("name", F.struct("kickoff", "match_id")).alias("team_name"),
        F.count(F.lit(1)).alias("matches"),
        count_if(F.col("h") == 1).alias("home_matches"),
        count_if(F.col("h") == 0).alias("away_matches"),
    )


# Tournament stages in order; both spellings of the third-place round map to one.
STAGE_ORDER = ["Group Stage", "Round of 16", "Quarter-finals", "Semi-finals", "Third Place", "Final"]
STAGE_ALIASES = {"3rd Place Final": "Third Place", "Third-place Play-off": "Third Place"}


def stage_counts(matches: DataFrame, order: list[str] = STAGE_ORDER,
                 aliases: dict[str, str] = STAGE_ALIASES) -> DataFrame:
    """Matches per stage of each cup competition season, in tournament order.

    A competition season is a cup when any of its matches has a listed stage.
    Every listed stage is output, 0 when empty; unlisted stages are not.
    """
    mapped = F.col("stage")
    for src, dst in aliases.items():
        mapped = F.when(F.col("stage") == src, F.lit(dst)).otherwise(mapped)
    m = matches.select("competition_id", "season_id", mapped.alias("stage")).filter(F.col("stage").isin(order))
    counts = m.groupBy("competition_id", "season_id", "stage").agg(F.count(F.lit(1)).alias("matches"))
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("ordinal")) for i, s in enumerate(order)])
    grid = counts.select("competition_id", "season_id").distinct().select(
        "competition_id", "season_id", F.inline(stages))
    return (grid.join(counts, ["competition_id", "season_id", "stage"], "left")
            .select("competition_id", "season_id", "stage", F.col("ordinal").cast("int"),
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))


def find_matches(matches: DataFrame, team_fragment: str | None = None, stages: list[str] | None = None,
                 min_goals: int | None = None) -> DataFrame:
    """Matches satisfying each search rule, one row per (match_id, rule)."""
    rules = []
    if team_fragment is not None:
        frag = team_fragment.lower()
        hit = F.lower("home_team").contains(frag) | F.lower("away_team").contains(frag)
        rules.append(F.when(hit, F.lit("team")))
    if stages is not None:
        rules.append(F.when(F.col("stage").isin(list(stages)), F.lit("stage")))
    if min_goals is not None:
        total = F.col("home_score") + F.col("away_score")
        rules.append(F.when(total >= min_goals, F.lit("goals")))
    if not rules:
        raise ValueError("give at least one rule")
    return matches.select("match_id", F.explode(F.array_compact(F.array(*rules))).alias("rule"))


def _team_match_event_counts(events: DataFrame) -> DataFrame:
    """Per (match_id, team_id): shots, on-target, goals, xG, passes, completed, duels."""
    e = dedup_events(events, None, ["match_id", "team_id", "event_type", "shot_outcome", "xg", "pass_outcome"])
    shot = F.col("event_type") == SHOT
    pas = F.col("event_type") == PASS
    return e.groupBy("match_id", "team_id").agg(
        count_if(shot).alias("shots"),
        count_if(shot & F.col("shot_outcome").isin(ON_TARGET)).alias("shots_on_target"),
        count_if(shot & (F.col("shot_outcome") == GOAL)).alias("goals_events"),
        sum_or_zero(F.when(shot, F.col("xg"))).alias("xg"),
        count_if(pas).alias("passes"),
        count_if(pas & F.col("pass_outcome").isNull()).alias("completed"),
        count_if(F.col("event_type") == "Duel").alias("duels"),
    )


def _sides(matches: DataFrame, per_team: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Match rows with home_<c> and away_<c> for each per-team count.

    One join on match_id, then one conditional aggregate per match; teams
    other than the two sides contribute nothing.
    """
    j = matches.join(per_team, "match_id", how)
    is_home = F.col("team_id") == F.col("home_team_id")
    is_away = F.col("team_id") == F.col("away_team_id")
    aggs = []
    for c in cols:
        aggs.append(F.coalesce(F.sum(F.when(is_home, F.col(c))), F.lit(0)).alias(f"home_{c}"))
        aggs.append(F.coalesce(F.sum(F.when(is_away, F.col(c))), F.lit(0)).alias(f"away_{c}"))
    keys = [c for c in matches.columns]
    return j.groupBy(*keys).agg(*aggs, F.count("team_id").alias("_event_teams"))


def match_event_features(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Home and away shots, passes and duels per played match with events."""
    m = played(matches).select("match_id", "home_team_id", "away_team_id", "home_score", "away_score")
    per_team = _team_match_event_counts(events).select("match_id", "team_id", "shots", "passes", "duels")
    s = _sides(m, per_team, ["shots", "passes", "duels"])
    return s.select(
        "match_id",
        F.col("home_shots").cast("bigint").alias("home_shots"), F.col("away_shots").cast("bigint").alias("away_shots"),
        F.col("home_passes").cast("bigint").alias("home_passes"), F.col("away_passes").cast("bigint").alias("away_passes"),
        F.col("home_duels").cast("bigint").alias("home_tackles"), F.col("away_duels").cast("bigint").alias("away_tackles"),
        result_letter().alias("outcome"),
    )


def team_match_log(matches: DataFrame, events: DataFrame, team_id: int) -> DataFrame:
    """A team's fixtures (played or not) with score line and per-match pass accuracy."""
    m = matches.filter((F.col("home_team_id") == team_id) | (F.col("away_team_id") == team_id))
    home = F.col("home_team_id") == team_id
    p = dedup_events(events.filter(F.col("team_id") == team_id), [PASS], ["match_id", "pass_outcome"])
    per_match = p.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("passes"), count_if(F.col("pass_outcome").isNull()).alias("completed"))
    out = m.select(
        "match_id", "match_date",
        F.when(home, F.col("away_team")).otherwise(F.col("home_team")).alias("opponent"),
        F.when(home, F.lit("home")).otherwise(F.lit("away")).alias("venue"),
        F.when(home, F.col("home_score")).otherwise(F.col("away_score")).alias("goals_for"),
        F.when(home, F.col("away_score")).otherwise(F.col("home_score")).alias("goals_against"),
    ).join(per_match, "match_id", "left")
    return out.select(
        "match_id", "match_date", "opponent", "venue", "goals_for", "goals_against",
        F.coalesce("passes", F.lit(0)).cast("bigint").alias("passes"),
        F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
        ratio("completed", "passes").alias("pass_accuracy"),
    )


def score_reconciliation(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Goals recorded as events against the final score, per played match with events."""
    m = played(matches).select("match_id", "home_team_id", "away_team_id", "home_score", "away_score")
    e = dedup_events(events, None, ["match_id", "team_id", "event_type", "shot_outcome"])
    per_team = e.groupBy("match_id", "team_id").agg(
        count_if((F.col("event_type") == SHOT) & (F.col("shot_outcome") == GOAL)).alias("goals"))
    s = _sides(m, per_team, ["goals"])
    return s.select(
        "match_id", "home_score", "away_score",
        F.col("home_goals").cast("bigint").alias("home_goals_events"),
        F.col("away_goals").cast("bigint").alias("away_goals_events"),
        ((F.col("home_goals") == F.col("home_score")) & (F.col("away_goals") == F.col("away_score"))).alias("agrees"),
    )


def team_match_stats(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Modelling table: two rows per played match that has events.

    goals from the score; shots, shots on target, xG and opponent xG; possession
    as the share of the match's passes (50 when none); pass accuracy in percent.
    """
    m = played(matches).select("match_id", "pool_id", "competition_id", "season_id", "kickoff", "match_week",
                               "home_team_id", "away_team_id", "home_score", "away_score")
    cols = ["shots", "shots_on_target", "xg", "passes", "completed"]
    per_team = _team_match_event_counts(events).select("match_id", "team_id", *cols)
    s = _sides(m, per_team, cols)

    def side(prefix, opp, team, opp_team, goals, against, home_flag):
        total_passes = F.col("home_passes") + F.col("away_passes")
        return F.struct(
            F.col(team).alias("team_id"), F.col(opp_team).alias("opponent_id"), F.lit(home_flag).alias("home"),
            F.col(goals).alias("goals"), F.col(against).alias("goals_against"),
            F.col(f"{prefix}_passes").cast("bigint").alias("passes"),
            F.col(f"{prefix}_shots").cast("bigint").alias("shots"),
            F.col(f"{prefix}_shots_on_target").cast("bigint").alias("shots_on_target"),
            F.col(f"{prefix}_xg").cast("double").alias("xg"),
            F.col(f"{opp}_xg").cast("double").alias("opponent_xg"),
            F.when(total_passes > 0, F.col(f"{prefix}_passes") * 100.0 / total_passes)
            .otherwise(F.lit(50.0)).alias("possession"),
            F.when(F.col(f"{prefix}_passes") > 0,
                   F.col(f"{prefix}_completed") * 100.0 / F.col(f"{prefix}_passes")).alias("pass_accuracy"),
        )

    return s.select(
        "match_id", "pool_id", "competition_id", "season_id", "kickoff", "match_week",
        F.inline(F.array(
            side("home", "away", "home_team_id", "away_team_id", "home_score", "away_score", 1),
            side("away", "home", "away_team_id", "home_team_id", "away_score", "home_score", 0),
        )),
    )


TEAM_MATCH_STATS_COLUMNS = ["match_id", "team_id", "opponent_id", "home", "match_week", "goals", "shots",
                            "shots_on_target", "xg", "opponent_xg", "possession", "pass_accuracy"]


def ppda(matches: DataFrame, events: DataFrame, low_zone: float = 40.0, high_zone: float = 80.0) -> DataFrame:
    """Passes allowed per defensive action, per match side.

    home_ppda = away passes with x < 40 / (home defensive actions + 1);
    away_ppda = home passes with x > 80 / (away defensive actions + 1).
    A null x counts as 0. Matches without events give 0 and 0.
    """
    e = dedup_events(events, None, ["match_id", "team_id", "event_type", "x"])
    x0 = F.coalesce(F.col("x"), F.lit(0.0))
    pas = F.col("event_type") == PASS
    per_team = e.groupBy("match_id", "team_id").agg(
        count_if(F.col("event_type").isin(["Duel", "Interception", "Ball Recovery"])).alias("def"),
        count_if(pas & (x0 < low_zone)).alias("low"),
        count_if(pas & (x0 > high_zone)).alias("high"),
    )
    m = matches.select("match_id", "home_team_id", "away_team_id")
    s = _sides(m, per_team, ["def", "low", "high"], how="left")
    return s.select(
        "match_id",
        (F.col("away_low") / (F.col("home_def") + 1)).cast("double").alias("home_ppda"),
        (F.col("home_high") / (F.col("away_def") + 1)).cast("double").alias("away_ppda"),
    )
