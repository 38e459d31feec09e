"""Pitch maps and passing networks: the tables behind the pictures.

Grids and lattices are computed with column arithmetic (cell ids, nearest
hexagon centre), so binning is a plain hash aggregate. The kernel density
evaluates a fixed grid for every pass start by exploding the grid inside the
task and aggregating map-side; only per-(team, grid point) partial sums move.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.functions.expressions import PITCH_LENGTH, PITCH_WIDTH
from pitchspark.operators.events import GOAL, PASS, SHOT
from pitchspark.sources.events import dedup_events, has_location


def shot_map(events: DataFrame, orientation: str = "vertical") -> DataFrame:
    """Located shots with goal flag and marker weight max(xG, 0.01) (null xG -> 0.01).

    ``orientation='vertical'`` swaps the plotting axes (plot_x = y, plot_y = x).
    """
    s = dedup_events(events, [SHOT], ["team_id", "x", "y", "xg", "shot_outcome"]).filter(has_location())
    if orientation == "vertical":
        px, py = F.col("y"), F.col("x")
    elif orientation == "horizontal":
        px, py = F.col("x"), F.col("y")
    else:
        raise ValueError("orientation must be 'horizontal' or 'vertical'")
    return s.select(
        "event_id", "team_id", "x", "y", px.alias("plot_x"), py.alias("plot_y"),
        F.coalesce(F.col("shot_outcome") == GOAL, F.lit(False)).alias("goal"),
        F.greatest(F.coalesce(F.col("xg"), F.lit(0.01)), F.lit(0.01)).alias("weight"),
    )


def _on_pitch() -> F.Column:
    return (F.col("x") >= 0) & (F.col("x") <= PITCH_LENGTH) & (F.col("y") >= 0) & (F.col("y") <= PITCH_WIDTH)


def pitch_heatmap(events: DataFrame, cell: float = 10.0, slot_minutes: int = 30, slots: int = 4) -> DataFrame:
    """Pass starts per (team, 30-minute slot, 10 x 10 cell); empty cells are not output."""
    nx, ny = int(PITCH_LENGTH // cell), int(PITCH_WIDTH // cell)
    p = dedup_events(events, [PASS], ["team_id", "x", "y", "minute"]).filter(has_location() & _on_pitch())
    cx = F.least(F.floor(F.col("x") / cell), F.lit(nx - 1)).cast("int")
    cy = F.least(F.floor(F.col("y") / cell), F.lit(ny - 1)).cast("int")
    slot = F.least(F.floor(F.col("minute") / slot_minutes), F.lit(slots - 1)).cast("int")
    return p.groupBy("team_id", slot.alias("slot"), cx.alias("cell_x"), cy.alias("cell_y")).agg(
        F.count(F.lit(1)).alias("passes"))


def pitch_hexbin(events: DataFrame, gridsize: int = 25) -> DataFrame:
    """Pass starts per hexagon of two offset lattices covering the pitch.

    Lattice 1 centres sit at (i*sx, j*sy), lattice 2 at ((i+0.5)*sx, (j+0.5)*sy).
    Each point goes to the nearer of its nearest centre in each lattice under
    the scaled distance ((x-cx)/sx)^2 + 3((y-cy)/sy)^2; ties go to lattice 1,
    then the lower i, then the lower j.
    """
    sx = PITCH_LENGTH / gridsize
    sy = PITCH_WIDTH / (gridsize / math.sqrt(3.0))
    p = dedup_events(events, [PASS], ["x", "y"]).filter(has_location() & _on_pitch())
    u, v = F.col("x") / sx, F.col("y") / sy
    i1, j1 = F.ceil(u - 0.5), F.ceil(v - 0.5)
    i2, j2 = F.ceil(u - 1.0), F.ceil(v - 1.0)
    d1 = (u - i1) * (u - i1) + 3 * (v - j1) * (v - j1)
    d2 = (u - i2 - 0.5) * (u - i2 - 0.5) + 3 * (v - j2 - 0.5) * (v - j2 - 0.5)
    first = d1 <= d2
    cells = p.select(
        F.when(first, F.lit(1)).otherwise(F.lit(2)).alias("lattice"),
        F.when(first, i1).otherwise(i2).cast("int").alias("i"),
        F.when(first, j1).otherwise(j2).cast("int").alias("j"),
    )
    agg = cells.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("count"))
    off = F.when(F.col("lattice") == 2, F.lit(0.5)).otherwise(F.lit(0.0))
    return agg.select("lattice", "i", "j", ((F.col("i") + off) * sx).alias("center_x"),
                      ((F.col("j") + off) * sy).alias("center_y"), "count")


def pitch_density(events: DataFrame, step: float = 5.0, min_points: int = 3) -> DataFrame:
    """Gaussian kernel density of each team's pass starts on a fixed grid.

    Bandwidth matrix H = n^(-1/3) * S (Scott's rule in two dimensions, S the
    sample covariance). Teams with fewer than ``min_points`` points or a
    singular S are left out.
    """
    p = dedup_events(events, [PASS], ["team_id", "x", "y"]).filter(has_location()).select("team_id", "x", "y")
    stats = p.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("n"), F.var_samp("x").alias("sxx"), F.var_samp("y").alias("syy"),
        F.covar_samp("x", "y").alias("sxy"))
    h = F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    det_s = F.col("sxx") * F.col("syy") - F.col("sxy") * F.col("sxy")
    stats = stats.filter((F.col("n") >= min_points) & (det_s > 1e-12 * F.col("sxx") * F.col("syy")))
    stats = stats.select(
        "team_id", "n",
        (h * F.col("sxx")).alias("hxx"), (h * F.col("syy")).alias("hyy"), (h * F.col("sxy")).alias("hxy"))
    det_h = F.col("hxx") * F.col("hyy") - F.col("hxy") * F.col("hxy")
    stats = stats.withColumn("det", det_h)
    # Identical locations collapse to one weighted point first: locations come
    # on a 0.1 grid, so the kernel work per team is bounded by the distinct
    # locations on the pitch, not by the number of passes. One stats row per
    # team; Spark broadcasts it when its measured size is under the broadcast
    # threshold and falls back to a shuffle join otherwise.
    points = p.groupBy("team_id", "x", "y").agg(F.count(F.lit(1)).alias("w"))
    joined = points.join(stats, "team_id")
    gx = [float(k * step) for k in range(int(PITCH_LENGTH / step) + 1)]
    gy = [float(k * step) for k in range(int(PITCH_WIDTH / step) + 1)]
    grid = F.array(*[F.struct(F.lit(a).alias("grid_x"), F.lit(b).alias("grid_y")) for a in gx for b in gy])
    g = joined.select("team_id", "n", "hxx", "hyy", "hxy", "det", "x", "y", "w", F.inline(grid))
    dx = F.col("grid_x") - F.col("x")
    dy = F.col("grid_y") - F.col("y")
    q = (F.col("hyy") * dx * dx - 2 * F.col("hxy") * dx * dy + F.col("hxx") * dy * dy) / F.col("det")
    kern = F.exp(-0.5 * q) / (2 * math.pi * F.sqrt(F.col("det")))
    agg = g.groupBy("team_id", "grid_x", "grid_y").agg(F.sum(kern * F.col("w")).alias("_s"),
                                                       F.first("n").alias("_n"))
    return agg.select("team_id", "grid_x", "grid_y", (F.col("_s") / F.col("_n")).alias("density"))


def _completed_passes(events: DataFrame) -> DataFrame:
    p = dedup_events(events, [PASS], ["match_id", "team_id", "player_id", "pass_recipient_id", "pass_outcome", "x", "y"])
    return p.filter(F.col("pass_outcome").isNull() & F.col("player_id").isNotNull()
                    & F.col("pass_recipient_id").isNotNull())


def player_positions(events: DataFrame) -> DataFrame:
    """Mean start position and count per passer per match (completed passes to a known recipient)."""
    p = _completed_passes(events).filter(has_location())
    return p.groupBy("match_id", "team_id", "player_id").agg(
        F.count(F.lit(1)).alias("passes"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"))


def passing_network(events: DataFrame, min_passes: int = 3) -> DataFrame:
    """Directed passer -> recipient edges with at least ``min_passes`` completed passes.

    Both ends carry their mean position in that match; a player who only
    receives has a null position but keeps the edge.
    """
    c = _completed_passes(events)
    edges = c.groupBy("match_id", "team_id", F.col("player_id").alias("passer_id"),
                      F.col("pass_recipient_id").alias("recipient_id")).agg(F.count(F.lit(1)).alias("passes"))
    edges = edges.filter(F.col("passes") >= min_passes)
    pos = player_positions(events).select("match_id", "team_id", "player_id", "mean_x", "mean_y")
    a = pos.select("match_id", "team_id", F.col("player_id").alias("passer_id"),
                   F.col("mean_x").alias("passer_x"), F.col("mean_y").alias("passer_y"))
    b = pos.select("match_id", "team_id", F.col("player_id").alias("recipient_id"),
                   F.col("mean_x").alias("recipient_x"), F.col("mean_y").alias("recipient_y"))
    out = (edges.join(a, ["match_id", "team_id", "passer_id"], "left")
           .join(b, ["match_id", "team_id", "recipient_id"], "left"))
    return out.select("match_id", "team_id", "passer_id", "recipient_id", "passes",
                      "passer_x", "passer_y", "recipient_x", "recipient_y")


def network_degree(edges: DataFrame) -> DataFrame:
    """Out-degree (distinct recipients), in-degree (distinct passers) and their sum.

    Each edge is unique per (passer, recipient), so degrees are edge counts:
    every edge becomes one out-row and one in-row, aggregated once.
    """
    rows = edges.select("match_id", "team_id", F.inline(F.array(
        F.struct(F.col("passer_id").alias("player_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("recipient_id").alias("player_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )))
    agg = rows.groupBy("match_id", "team_id", "player_id").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"))
    return agg.withColumn("degree", F.col("out_degree") + F.col("in_degree"))
