"""Event-level metrics: per team-match, per team and per player.

Every operator takes the flat event table (``sources.events.flatten_events``),
keeps one row per event id, and aggregates with built-in expressions. Each
aggregation is a hash aggregate with a map-side partial step, so a team that
owns a large share of all events never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.functions.expressions import count_if, goal_distance, ratio, sum_or_zero
from pitchspark.operators.ordering import global_rank
from pitchspark.sources.events import dedup_events

SHOT = "Shot"
PASS = "Pass"
GOAL = "Goal"
ON_TARGET = ["Goal", "Saved"]
# Defensive event types counted per team-match.
DEFENSIVE_TYPES = {"duels": "Duel", "interceptions": "Interception", "recoveries": "Ball Recovery"}


def shots(events: DataFrame, columns: list[str]) -> DataFrame:
    return dedup_events(events, [SHOT], columns)


def passes(events: DataFrame, columns: list[str]) -> DataFrame:
    return dedup_events(events, [PASS], columns)


def team_match_shooting(events: DataFrame) -> DataFrame:
    """Shots, goals and shots on target per (match_id, team_id) with a shot."""
    s = shots(events, ["match_id", "team_id", "shot_outcome"])
    return s.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("shots"),
        count_if(F.col("shot_outcome") == GOAL).alias("goals"),
        count_if(F.col("shot_outcome").isin(ON_TARGET)).alias("on_target"),
    )


def xg_performance(events: DataFrame) -> DataFrame:
    """Per team-match xG sum, mean and count, goals, goals - xG, goals/(shots+1)."""
    s = shots(events, ["match_id", "team_id", "shot_outcome", "xg"])
    agg = s.groupBy("match_id", "team_id").agg(
        sum_or_zero("xg").alias("xg_sum"),
        F.avg("xg").alias("xg_mean"),
        F.count("xg").alias("xg_count"),
        F.count(F.lit(1)).alias("shots"),
        count_if(F.col("shot_outcome") == GOAL).alias("goals"),
    )
    return agg.select(
        "match_id", "team_id", "xg_sum", "xg_mean", "xg_count", "shots", "goals",
        (F.col("goals") - F.col("xg_sum")).alias("goals_minus_xg"),
        (F.col("goals") / (F.col("shots") + 1)).alias("shot_efficiency"),
    )


def team_xg_ranking(events: DataFrame) -> DataFrame:
    """Teams ranked by how far their goals exceed their chances (goals - xG)."""
    per_match = xg_performance(events)
    teams = per_match.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("shots").alias("shots"),
        F.sum("goals").alias("goals"),
        F.sum("xg_sum").alias("xg"),
        F.sum("goals_minus_xg").alias("goals_minus_xg"),
    )
    ranked = global_rank(teams.withColumn("_order", -F.col("goals_minus_xg")), ["_order", "team_id"], name="rank")
    return ranked.select("team_id", "matches", "shots", "goals", "xg", "goals_minus_xg", "rank")


def passing_profile(events: DataFrame) -> DataFrame:
    """Per team-match pass accuracy, length mean/std, progressive passes, assists.

    A pass is progressive when it gains more than 10 units towards goal, with
    a missing start or end x counted as 0.
    """
    p = passes(events, ["match_id", "team_id", "pass_outcome", "pass_length", "x", "end_x", "goal_assist"])
    gain = F.coalesce(F.col("end_x"), F.lit(0.0)) - F.coalesce(F.col("x"), F.lit(0.0))
    agg = p.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("passes"),
        count_if(F.col("pass_outcome").isNull()).alias("_completed"),
        F.avg("pass_length").alias("length_mean"),
        F.stddev_samp("pass_length").alias("length_std"),
        count_if(gain > 10).alias("progressive"),
        count_if(F.col("goal_assist")).alias("assists"),
    )
    return agg.select(
        "match_id", "team_id", "passes",
        ratio("_completed", "passes").alias("accuracy"),
        "length_mean", "length_std", "progressive", "assists",
    )


def defensive_actions(events: DataFrame) -> DataFrame:
    """Per team-match counts of duels, interceptions and ball recoveries."""
    e = dedup_events(events, None, ["match_id", "team_id", "event_type"])
    counts = [count_if(F.col("event_type") == t).alias(name) for name, t in DEFENSIVE_TYPES.items()]
    agg = e.groupBy("match_id", "team_id").agg(*counts)
    return agg.withColumn("total", F.col("duels") + F.col("interceptions") + F.col("recoveries"))


def event_pivot(events: DataFrame) -> DataFrame:
    """Zero-filled event type x team count matrix, in long form.

    ``pivot`` turns the small set of event types into columns of one
    aggregation per team; ``unpivot`` returns the long form with zeros kept.
    """
    e = dedup_events(events, None, ["team_id", "event_type"]).filter(F.col("event_type").isNotNull())
    types = sorted(r[0] for r in e.select("event_type").distinct().collect())
    if not types:
        return e.sparkSession.createDataFrame([], "event_type string, team_id bigint, events bigint")
    wide = e.groupBy("team_id").pivot("event_type", types).count().fillna(0, subset=types)
    aliases = [f"_t{i}" for i in range(len(types))]
    wide = wide.select("team_id", *[F.col(f"`{t}`").cast("bigint").alias(a) for t, a in zip(types, aliases)])
    long = wide.unpivot(["team_id"], aliases, "_slot", "events")
    names = F.create_map(*[x for a, t in zip(aliases, types) for x in (F.lit(a), F.lit(t))])
    return long.select(names[F.col("_slot")].alias("event_type"), "team_id", "events")


def pass_accuracy(events: DataFrame) -> DataFrame:
    """Attempted and completed passes and their pooled ratio per team and player."""
    p = passes(events, ["team_id", "player_id", "pass_outcome"])
    agg = p.groupBy("team_id", "player_id").agg(
        F.count(F.lit(1)).alias("attempted"),
        count_if(F.col("pass_outcome").isNull()).alias("completed"),
    )
    return agg.withColumn("accuracy", ratio("completed", "attempted"))


def team_match_averages(events: DataFrame) -> DataFrame:
    """Per team, the unweighted mean over its matches of pass accuracy, shots, goals."""
    e = dedup_events(events, None, ["match_id", "team_id", "event_type", "pass_outcome", "shot_outcome"])
    is_pass = F.col("event_type") == PASS
    per_match = e.groupBy("team_id", "match_id").agg(
        count_if(is_pass).alias("_passes"),
        count_if(is_pass & F.col("pass_outcome").isNull()).alias("_completed"),
        count_if(F.col("event_type") == SHOT).alias("_shots"),
        count_if((F.col("event_type") == SHOT) & (F.col("shot_outcome") == GOAL)).alias("_goals"),
    )
    return per_match.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(ratio("_completed", "_passes")).alias("mean_pass_accuracy"),
        F.avg("_shots").alias("mean_shots"),
        F.avg("_goals").alias("mean_goals"),
    )


def shooting_summary(events: DataFrame) -> DataFrame:
    """Shots, goals, conversion and xG per player (shots with a known player)."""
    s = shots(events, ["team_id", "player_id", "shot_outcome", "xg"]).filter(F.col("player_id").isNotNull())
    agg = s.groupBy("team_id", "player_id").agg(
        F.count(F.lit(1)).alias("shots"),
        count_if(F.col("shot_outcome") == GOAL).alias("goals"),
        sum_or_zero("xg").alias("xg_total"),
    )
    return agg.select(
        "team_id", "player_id", "shots", "goals",
        ratio("goals", "shots").alias("conversion"),
        "xg_total",
        (F.col("xg_total") / F.greatest(F.col("shots"), F.lit(1))).alias("xg_per_shot"),
    )


def set_piece_efficiency(events: DataFrame) -> DataFrame:
    """xG and goals of set-piece shots per team and kind; goals / (xG + 0.1).

    A shot that matches several kinds counts in each.
    """
    s = shots(events, ["team_id", "shot_outcome", "xg", "play_pattern", "shot_type"])
    kinds = F.array_compact(F.array(
        F.when(F.col("play_pattern") == "From Corner", F.lit("corner")),
        F.when((F.col("shot_type") == "Free Kick") | (F.col("play_pattern") == "From Free Kick"), F.lit("free_kick")),
        F.when(F.col("shot_type") == "Penalty", F.lit("penalty")),
    ))
    exploded = s.select("team_id", "shot_outcome", "xg", F.explode(kinds).alias("kind"))
    agg = exploded.groupBy("team_id", "kind").agg(
        F.count(F.lit(1)).alias("shots"),
        count_if(F.col("shot_outcome") == GOAL).alias("goals"),
        sum_or_zero("xg").alias("xg_total"),
    )
    return agg.withColumn("efficiency", F.col("goals") / (F.col("xg_total") + 0.1))


def player_cohorts(events: DataFrame) -> DataFrame:
    """Set logic over scorers and assisters: either, both, scorer_only, assister_only.

    One aggregation per player id replaces separate union, intersect and
    except shuffles.
    """
    e = dedup_events(events, [SHOT, PASS], ["player_id", "event_type", "shot_outcome", "goal_assist"])
    e = e.filter(F.col("player_id").isNotNull())
    scorer = (F.col("event_type") == SHOT) & (F.col("shot_outcome") == GOAL)
    assister = (F.col("event_type") == PASS) & F.coalesce(F.col("goal_assist"), F.lit(False))
    flags = e.groupBy("player_id").agg(
        F.max(scorer).alias("s"), F.max(assister).alias("a")
    ).filter("s OR a")
    cohorts = F.array_compact(F.array(
        F.lit("either"),
        F.when(F.col("s") & F.col("a"), F.lit("both")),
        F.when(F.col("s") & ~F.col("a"), F.lit("scorer_only")),
        F.when(~F.col("s") & F.col("a"), F.lit("assister_only")),
    ))
    return flags.select(F.explode(cohorts).alias("cohort"), "player_id")


def top_passers(events: DataFrame, overall_k: int = 10, team_k: int = 11) -> DataFrame:
    """Leaders by completed passes: top ``overall_k`` overall and ``team_k`` per team.

    The overall list is a distributed top-k (each partition keeps k rows);
    the per-team list is ``row_number() <= k``, which Spark limits per
    partition before the shuffle.
    """
    from pyspark.sql import Window

    p = passes(events, ["team_id", "player_id", "pass_outcome"])
    p = p.filter(F.col("pass_outcome").isNull() & F.col("player_id").isNotNull())
    per_player = p.groupBy("team_id", "player_id").agg(F.count(F.lit(1)).alias("completed"))
    order = [F.col("completed").desc(), F.col("player_id").asc(), F.col("team_id").asc()]
    top = per_player.orderBy(*order).limit(overall_k)
    overall = top.select(
        F.lit("overall").alias("scope"), "team_id", "player_id", "completed",
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).alias("rank"),
    )
    w = Window.partitionBy("team_id").orderBy(*order)
    team = (per_player.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= team_k)
            .select(F.lit("team").alias("scope"), "team_id", "player_id", "completed", "rank"))
    return overall.unionByName(team)


def event_type_counts(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Value counts with shares: event types, pass outcomes ('Complete' for null), referees."""
    from pyspark.sql import Window

    e = dedup_events(events, None, ["event_type", "pass_outcome"])
    types = e.groupBy(F.col("event_type").alias("value")).count().withColumn("field", F.lit("event_type"))
    outcomes = (e.filter(F.col("event_type") == PASS)
                .groupBy(F.coalesce("pass_outcome", F.lit("Complete")).alias("value")).count()
                .withColumn("field", F.lit("pass_outcome")))
    refs = matches.groupBy(F.col("referee").alias("value")).count().withColumn("field", F.lit("referee"))
    allv = types.unionByName(outcomes).unionByName(refs)
    total = F.sum("count").over(Window.partitionBy("field"))
    return allv.select("field", "value", F.col("count").alias("n"), (F.col("count") / total).alias("share"))


def histogram(df: DataFrame, value: str, variable: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width bins on [lo, hi], closed left, the last bin also holds ``hi``.

    Values outside the range are left out; empty bins are kept (count 0).
    """
    width = (hi - lo) / bins
    v = F.col(value)
    idx = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = (df.filter(v.isNotNull() & (v >= lo) & (v <= hi))
              .groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select(F.lit(variable).alias("variable"), "bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def xg_histogram(events: DataFrame) -> DataFrame:
    """Histograms of shot xG (20 bins on [0, 1]) and shot distance (12 on [0, 60])."""
    s = shots(events, ["xg", "x", "y"]).withColumn("distance", goal_distance())
    return histogram(s, "xg", "xg", 0.0, 1.0, 20).unionByName(
        histogram(s, "distance", "distance", 0.0, 60.0, 12))


def shot_time_buckets(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Shots per 15-minute bucket and half, and matches per kickoff hour."""
    s = shots(events, ["minute", "period"])
    bucket = F.least(F.floor(F.col("minute") / 15), F.lit(6)).cast("int")
    label = F.when(bucket == 6, F.lit("90+")).otherwise(
        F.concat((bucket * 15).cast("string"), F.lit("-"), ((bucket + 1) * 15).cast("string")))
    half = F.when(F.col("period") == 1, F.lit(1)).otherwise(F.lit(2))
    shot_rows = (s.filter(F.col("minute").isNotNull())
                 .groupBy(label.alias("label"), half.alias("half")).agg(F.count(F.lit(1)).alias("count"))
                 .withColumn("family", F.lit("shots")))
    hour = F.substring(F.col("kick_off"), 1, 2)
    ko = (matches.filter(F.col("kick_off").isNotNull())
          .groupBy(hour.alias("label")).agg(F.count(F.lit(1)).alias("count"))
          .select(F.lit("kickoff_hour").alias("family"), "label", F.lit(None).cast("int").alias("half"), "count"))
    return shot_rows.select("family", "label", "half", "count").unionByName(ko)


def shot_goal_trend(events: DataFrame) -> DataFrame:
    """Least-squares line goals = intercept + slope * shots over team-matches, and r."""
    tm = team_match_shooting(events)
    x, y = F.col("shots").cast("double"), F.col("goals").cast("double")
    agg = tm.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return agg.select("n", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"), r.alias("r"))
