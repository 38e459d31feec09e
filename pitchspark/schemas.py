"""Fixed schemas of the delivered tables.

Providers deliver nested records whose keys vary by event type. Reading with a
fixed schema keeps every job's columns stable, lets Catalyst prune nested
fields and push filters into the Parquet scan, and turns an absent key into a
null instead of a missing column.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _named() -> T.StructType:
    return T.StructType([T.StructField("name", T.StringType())])


def _id_name() -> T.StructType:
    return T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


_LOCATION = T.ArrayType(T.DoubleType())

FIXTURES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_date", T.StringType()),
    T.StructField("kick_off", T.StringType()),
    T.StructField("competition", T.StructType([
        T.StructField("competition_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("competition_name", T.StringType()),
    ])),
    T.StructField("season", T.StructType([
        T.StructField("season_id", T.LongType()),
        T.StructField("season_name", T.StringType()),
    ])),
    T.StructField("home_team", T.StructType([
        T.StructField("home_team_id", T.LongType()),
        T.StructField("home_team_name", T.StringType()),
    ])),
    T.StructField("away_team", T.StructType([
        T.StructField("away_team_id", T.LongType()),
        T.StructField("away_team_name", T.StringType()),
    ])),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("match_status", T.StringType()),
    T.StructField("match_week", T.IntegerType()),
    T.StructField("competition_stage", _named()),
    T.StructField("referee", _id_name()),
    T.StructField("last_updated", T.TimestampType()),
])

MATCH_EVENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("second", T.IntegerType()),
    T.StructField("type", _named()),
    T.StructField("team", _id_name()),
    T.StructField("player", _id_name()),
    T.StructField("play_pattern", _named()),
    T.StructField("location", _LOCATION),
    T.StructField("under_pressure", T.BooleanType()),
    T.StructField("pass", T.StructType([
        T.StructField("recipient", _id_name()),
        T.StructField("length", T.DoubleType()),
        T.StructField("angle", T.DoubleType()),
        T.StructField("end_location", _LOCATION),
        T.StructField("height", _named()),
        T.StructField("body_part", _named()),
        T.StructField("type", _named()),
        T.StructField("outcome", _named()),
        T.StructField("goal_assist", T.BooleanType()),
    ])),
    T.StructField("shot", T.StructType([
        T.StructField("xg", T.DoubleType()),
        T.StructField("outcome", _named()),
        T.StructField("body_part", _named()),
        T.StructField("type", _named()),
        T.StructField("end_location", _LOCATION),
    ])),
    T.StructField("duel", T.StructType([
        T.StructField("type", _named()),
        T.StructField("outcome", _named()),
    ])),
    T.StructField("ingested_at", T.TimestampType()),
])

# Bookmaker export columns, in file order.
ODDS_FEED = T.StructType([
    T.StructField("div", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("home_name", T.StringType()),
    T.StructField("away_name", T.StringType()),
    T.StructField("home_goals", T.IntegerType()),
    T.StructField("away_goals", T.IntegerType()),
    T.StructField("ft_result", T.StringType()),
    T.StructField("referee_name", T.StringType()),
    T.StructField("b365_home", T.DoubleType()),
    T.StructField("b365_draw", T.DoubleType()),
    T.StructField("b365_away", T.DoubleType()),
    T.StructField("bw_home", T.DoubleType()),
    T.StructField("bw_draw", T.DoubleType()),
    T.StructField("bw_away", T.DoubleType()),
    T.StructField("avg_home", T.DoubleType()),
    T.StructField("avg_draw", T.DoubleType()),
    T.StructField("avg_away", T.DoubleType()),
    T.StructField("b365_over_2_5", T.DoubleType()),
    T.StructField("b365_under_2_5", T.DoubleType()),
])

PLAYERS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("position", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("market_value_eur", T.DoubleType()),
    T.StructField("value_date", T.DateType()),
])

STYLE_TAGS = T.StructType([
    T.StructField("competition_id", T.LongType()),
    T.StructField("season_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("style", T.StringType()),
    T.StructField("tagged_at", T.TimestampType()),
    T.StructField("tagged_by", T.StringType()),
])

TEAMS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("team_gender", T.StringType()),
    T.StructField("founded", T.IntegerType()),
])

COMPETITIONS = T.StructType([
    T.StructField("competition_id", T.LongType()),
    T.StructField("season_id", T.LongType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("season_name", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("competition_gender", T.StringType()),
    T.StructField("competition_format", T.StringType()),
    T.StructField("match_updated", T.TimestampType()),
])

BY_TABLE = {
    "fixtures": FIXTURES,
    "match_events": MATCH_EVENTS,
    "odds_feed": ODDS_FEED,
    "players": PLAYERS,
    "style_tags": STYLE_TAGS,
    "teams": TEAMS,
    "competitions": COMPETITIONS,
}
