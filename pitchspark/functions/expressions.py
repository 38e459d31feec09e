"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Division goes through ``try_divide`` (ANSI mode raises on a
zero divisor) and array access through ``get`` (null when out of range).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch geometry: a 120 x 80 grid, every team attacks towards x = 120, and the
# goal centre is at y = 40. The goal mouth is 7.32 wide (posts 3.66 either side).
PITCH_LENGTH = 120.0
PITCH_WIDTH = 80.0
GOAL_X = 120.0
GOAL_Y = 40.0
GOAL_WIDTH = 7.32
HALF_GOAL_WIDTH = 3.66


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double; null on a zero or null denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, 0 when none (never null)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def sum_or_zero(c) -> Column:
    """pandas-style sum: an all-null or empty group sums to 0."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def point_x(arr: str | Column) -> Column:
    """First element of a two-element location; null if shorter or null."""
    a = col(arr)
    return F.when(F.size(a) >= 2, F.get(a, 0))


def point_y(arr: str | Column) -> Column:
    a = col(arr)
    return F.when(F.size(a) >= 2, F.get(a, 1))


def goal_distance(x="x", y="y") -> Column:
    return F.hypot(F.lit(GOAL_X) - col(x), F.lit(GOAL_Y) - col(y))


def angle_subtended(x="x", y="y") -> Column:
    """Degrees of atan(7.32 dx / (dx^2 + dy^2 - 3.66^2)).

    Negative within 3.66 of the goal centre. A zero denominator gives 90 with
    the sign of dx, and null when dx is zero too.
    """
    dx = F.lit(GOAL_X) - col(x)
    dy = F.lit(GOAL_Y) - col(y)
    den = dx * dx + dy * dy - F.lit(HALF_GOAL_WIDTH * HALF_GOAL_WIDTH)
    num = F.lit(GOAL_WIDTH) * dx
    return (
        F.when(den != 0, F.degrees(F.atan(num / den)))
        .when(dx > 0, F.lit(90.0))
        .when(dx < 0, F.lit(-90.0))
    )


def angle_open(x="x", y="y") -> Column:
    """Degrees of atan2(7.32 dx, dx^2 + dy^2 - 3.66^2): the true opening angle."""
    dx = F.lit(GOAL_X) - col(x)
    dy = F.lit(GOAL_Y) - col(y)
    den = dx * dx + dy * dy - F.lit(HALF_GOAL_WIDTH * HALF_GOAL_WIDTH)
    return F.degrees(F.atan2(F.lit(GOAL_WIDTH) * dx, den))


def bearing(x="x", y="y") -> Column:
    """Degrees of |atan(dy/dx)|; 90 when dx = 0."""
    dx = F.lit(GOAL_X) - col(x)
    dy = F.lit(GOAL_Y) - col(y)
    return F.when(dx == 0, F.lit(90.0)).otherwise(F.degrees(F.abs(F.atan(dy / dx))))


def kickoff(date_col="match_date", time_col="kick_off", default_time: str = "12:00:00.000") -> Column:
    """UTC instant of a match: ``yyyy-MM-dd`` date plus ``HH:mm:ss.SSS`` time.

    A missing time means noon. Parsed with an explicit zone so the result does
    not depend on the session time zone.
    """
    t = F.coalesce(col(time_col), F.lit(default_time))
    stamp = F.concat(col(date_col), F.lit("T"), t, F.lit("Z"))
    return F.coalesce(
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mmX")),
    )


def day_first_date(text="date_text") -> Column:
    """``dd/MM/yyyy`` or ``dd/MM/yy`` (yy means 20yy)."""
    c = F.trim(col(text))
    return F.coalesce(F.try_to_date(c, "dd/MM/yyyy"), F.try_to_date(c, "dd/MM/yy"))


def day_first_kickoff(date_text="date_text", time_text="time_text") -> Column:
    """UTC instant from a day-first date and an ``HH:mm`` time (midnight when null)."""
    d = day_first_date(date_text)
    t = F.coalesce(F.trim(col(time_text)), F.lit("00:00"))
    stamp = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T"), t, F.lit("Z"))
    return F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mmX"))


def result_letter(home_goals="home_score", away_goals="away_score") -> Column:
    """H, D or A from the home side's point of view; null when a score is null."""
    h, a = col(home_goals), col(away_goals)
    return F.when(h > a, "H").when(h < a, "A").when(h == a, "D")
