"""Pitch map and passing network jobs against SQL; kernel density against NumPy."""

import numpy as np
import pytest

from pitchspark.plans import spatial_jobs as sj
from tests.conftest import assert_frames_match

CASES = [
    (sj.shot_map, sj.SHOT_MAP_SQL),
    (sj.pitch_heatmap, sj.PITCH_HEATMAP_SQL),
    (sj.pitch_hexbin, sj.PITCH_HEXBIN_SQL),
    (sj.player_positions, sj.PLAYER_POSITIONS_SQL),
    (sj.passing_network, sj.PASSING_NETWORK_SQL),
    (sj.network_degree, sj.NETWORK_DEGREE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, data_dir, duck_sf, job, sql):
    assert_frames_match(job(spark, data_dir), duck_sf, sql)


def test_hexbin_assigns_nearest_centre(spark):
    # Points made up for the test, placed on both lattices and between them.
    from pitchspark.operators.spatial import pitch_hexbin

    pts = [(0.0, 0.0), (4.8, 5.5), (2.4, 2.77), (119.9, 79.9), (60.0, 40.0), (2.0, 1.0)]
    rows = [(f"e{k}", 1, "Pass", x, y) for k, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "event_id string, match_id long, event_type string, x double, y double")
    got = pitch_hexbin(df).collect()
    sx, sy = 120 / 25, 80 / (25 / np.sqrt(3))
    assert sum(r["count"] for r in got) == len(pts)
    for (x, y) in pts:
        best = None
        for lat, off in ((1, 0.0), (2, 0.5)):
            for i in range(-1, 27):
                for j in range(-1, 17):
                    d = ((x - (i + off) * sx) / sx) ** 2 + 3 * ((y - (j + off) * sy) / sy) ** 2
                    key = (round(d, 12), lat, i, j)
                    if best is None or key < best:
                        best = key
        assert any(r["lattice"] == best[1] and r["i"] == best[2] and r["j"] == best[3] for r in got)


def test_density_matches_numpy(spark, odd_dir):
    from pitchspark.plans.loaders import events

    ev = events(spark, odd_dir).dropDuplicates(["event_id"]).filter("event_type = 'Pass' AND x IS NOT NULL AND y IS NOT NULL")
    team = ev.groupBy("team_id").count().orderBy("count").first()["team_id"]
    pts = np.array([(r["x"], r["y"]) for r in ev.filter(f"team_id = {team}").select("x", "y").collect()])
    got = {(r["grid_x"], r["grid_y"]): r["density"] for r in sj.pitch_density(spark, odd_dir)
           .filter(f"team_id = {team}").collect()}
    n = len(pts)
    h = np.cov(pts.T, ddof=1) * n ** (-1 / 3)
    inv, det = np.linalg.inv(h), np.linalg.det(h)
    for (gx, gy) in [(0.0, 0.0), (60.0, 40.0), (115.0, 75.0), (30.0, 10.0)]:
        d = np.array([gx, gy]) - pts
        q = np.einsum("ij,jk,ik->i", d, inv, d)
        want = np.mean(np.exp(-0.5 * q) / (2 * np.pi * np.sqrt(det)))
        assert got[(gx, gy)] == pytest.approx(want, rel=1e-9, abs=1e-15)
    assert len(got) == 25 * 17
