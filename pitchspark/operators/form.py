"""Form features over a team's sequence of matches (window functions).

The order inside a team is (kickoff, match_id), so two matches on one day are
still ordered. Windows only look backwards, so a row never sees its own or a
later result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _team_window(by: list[str]):
    return Window.partitionBy(*by).orderBy("kickoff", "match_id")


def rolling_form(tm: DataFrame, windows=(3, 5, 10), by=("pool_id", "team_id")) -> DataFrame:
    """Previous-match values and trailing goal means over earlier matches.

    Partial windows are averaged (at least one earlier match); the first match
    of a team gets null. momentum = 3-match mean - 5-match mean.
    """
    w = _team_window(list(by))
    out = tm.select(
        "match_id", "team_id",
        F.lag("goals_for").over(w).alias("prev_goals_for"),
        F.lag("goals_against").over(w).alias("prev_goals_against"),
        *[F.avg("goals_for").over(w.rowsBetween(-n, -1)).alias(f"gf_mean_{n}") for n in windows],
        F.avg("goals_against").over(w.rowsBetween(-5, -1)).alias("ga_mean_5"),
    )
    return out.withColumn("momentum", F.col("gf_mean_3") - F.col("gf_mean_5"))


def recent_form(tm: DataFrame, by=("pool_id", "team_id")) -> DataFrame:
    """Points, points over the previous 3 and 5 matches, and win share of the last 5."""
    w = _team_window(list(by))
    pts = (F.when(F.col("result") == "W", 3).when(F.col("result") == "D", 1).otherwise(0)).cast("int")
    win = F.when(F.col("result") == "W", 1.0).otherwise(0.0)
    t = tm.withColumn("points", pts).withColumn("_win", win)
    return t.select(
        "match_id", "team_id", "points",
        F.coalesce(F.sum("points").over(w.rowsBetween(-3, -1)), F.lit(0)).cast("bigint").alias("points_last_3"),
        F.coalesce(F.sum("points").over(w.rowsBetween(-5, -1)), F.lit(0)).cast("bigint").alias("points_last_5"),
        F.avg("_win").over(w.rowsBetween(-5, -1)).alias("win_share_last_5"),
    )


def rest_and_congestion(tm: DataFrame, days: int = 14, by=("team_id",)) -> DataFrame:
    """Match number, rest days and matches within the last ``days`` days.

    The congestion window is (date - days, date]: a range frame of
    ``days - 1`` days back on the day number. Same-day matches after the
    current one (in kickoff, match_id order) are subtracted, so a team's
    second match of a day counts the first but not the other way round.
    """
    w = _team_window(list(by))
    day = F.datediff(F.col("match_date"), F.lit("1970-01-01").cast("date"))
    t = tm.withColumn("_day", day)
    range_w = Window.partitionBy(*by).orderBy("_day").rangeBetween(-(days - 1), 0)
    same_day = Window.partitionBy(*by, "_day")
    same_day_ordered = same_day.orderBy("kickoff", "match_id")
    later_same_day = F.count(F.lit(1)).over(same_day) - F.row_number().over(same_day_ordered)
    return t.select(
        "match_id", "team_id",
        F.row_number().over(w).cast("int").alias("match_number"),
        F.datediff(F.col("match_date"), F.lag("match_date").over(w)).cast("int").alias("rest_days"),
        (F.count(F.lit(1)).over(range_w) - later_same_day).cast("bigint").alias("matches_14d"),
    )
