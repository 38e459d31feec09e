"""Possessions and projected tables against their SQL, zone values by repeated play, and shots against all others."""

import numpy as np
import pyarrow as pa
import pytest

from pitchspark.operators import alike, possessions


def test_zones_that_keep_the_ball_for_ever_are_worth_nothing(spark):
    # Made-up play: zones 1 and 2 pass to each other only, zone 3 scores with every second shot.
    rows = [(1, True, True, False, 1, 2), (1, True, True, False, 2, 1), (1, False, False, True, 3, None), (1, False, False, False, 3, None)]
    actions = spark.createDataFrame(rows, "player_id long, is_pass boolean, completed boolean, goal boolean, zone int, end_zone int")
    values = {row.zone: row.value for row in possessions.zone_values(actions).collect()}
    assert len(values) == 96 and {zone: value for zone, value in values.items() if value} == {3: 0.5}


def brute_gaps(ids, groups, vectors, k):
    for at, own in enumerate(ids):
        gaps = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))[groups != groups[at]]
        yield own, np.sort(gaps)[:k]


def test_alike_rows_are_found(spark):
    # Made-up points: a third of them are the same one, and one group holds another third.
    rng, count = np.random.default_rng(3), 6000
    vectors = np.stack([rng.exponential(1, count), rng.normal(0, 1, count), rng.integers(0, 2, count) * 2.2], axis=1)
    vectors[::3] = vectors[0]
    groups = np.where(np.arange(count) % 3 == 1, 0, rng.integers(1, 60, count))
    rows = [(f"p{at}", int(groups[at]), vectors[at].tolist()) for at in range(count)]
    points = spark.createDataFrame(rows, "id string, group long, vector array<double>").repartition(5)
    found = alike.most_alike(points).cache()
    got = found.toPandas().sort_values(["id", "rank"])
    assert len(got) == 5 * count and (got.groupby("id").other_id.nunique() == 5).all()
    place = {row[0]: at for at, row in enumerate(rows)}
    first, second = got.id.map(place).to_numpy(), got.other_id.map(place).to_numpy()
    assert (groups[first] != groups[second]).all()
    assert np.allclose(got.gap, np.sqrt(((vectors[first] - vectors[second]) ** 2).sum(axis=1)), atol=1e-12)
    limits = {own: gaps[-1] for own, gaps in brute_gaps([row[0] for row in rows], groups, vectors, 5)}
    right = (got.gap.to_numpy() <= got.id.map(limits).to_numpy() + 1e-9).mean()
    assert right >= 0.9 and abs(alike.share_right(points, found) - right) < 0.05


def test_large_batches_are_compared_in_parts():
    batches = [pa.RecordBatch.from_arrays([pa.array(range(start, start + size), pa.int64())], ["at"]) for start, size in [(0, 2 * alike.BLOCK + 7), (5000, 3), (6000, 0)]]
    parts = list(alike.slices_of(batches))
    assert [part.num_rows for part in parts] == [alike.BLOCK, alike.BLOCK, 7, 3]
    assert pa.Table.from_batches(parts) == pa.Table.from_batches(batches)


def test_few_others_are_all_listed(spark):
    rows = [("a", 1, [0.0]), ("b", 1, [1.0]), ("c", 2, [3.0]), ("d", 3, [3.0])]
    points = spark.createDataFrame(rows, "id string, group long, vector array<double>")
    got = sorted((row.id, row.rank, row.other_id, row.gap) for row in alike.most_alike(points).collect())
    assert got == [
        ("a", 1, "c", 3.0), ("a", 2, "d", 3.0), ("b", 1, "c", 2.0), ("b", 2, "d", 2.0),
        ("c", 1, "d", 0.0), ("c", 2, "b", 2.0), ("c", 3, "a", 3.0), ("d", 1, "c", 0.0), ("d", 2, "b", 2.0), ("d", 3, "a", 3.0)]
    assert alike.most_alike(points.where("id = 'a'")).count() == 0 and alike.most_alike(points.where("id = ''")).count() == 0
    assert alike.share_right(points.where("id = ''"), alike.most_alike(points)) is None
