"""Scouting jobs against their SQL statements, and benchmarks against all values."""

import numpy as np
import pytest

from pitchspark.operators.benchmarks import benchmarks, store_summaries


def check_ranks(rows, values):
    for row in rows:
        own = values if row["scope"] == "all" else values[values.scope == row["scope"]]
        own = own[own.metric == row["metric"]].value.to_numpy()
        assert row["n"] == len(own) and own.min() <= row["value"] <= own.max()
        assert (own <= row["value"]).sum() >= (row["quantile"] - 0.01) * len(own) and (own < row["value"]).sum() <= (row["quantile"] + 0.01) * len(own)


def test_a_new_season_leaves_the_others_as_they_are(spark, tmp_path):
    # Made-up values: three seasons of different sizes, the last one delivered later and then once more.
    rng, folder = np.random.default_rng(7), str(tmp_path / "summaries")
    rows = [(f"1-{season}", "shot_xg", float(value)) for season, size in ((1, 30_000), (2, 50), (3, 9000)) for value in rng.exponential(season, size)]
    values = spark.createDataFrame(rows, "scope string, metric string, value double")
    store_summaries(values.where("scope != '1-3'"), folder)
    before = {tuple(row) for row in benchmarks(spark, folder).where("scope != 'all'").collect()}
    for _ in range(2):
        store_summaries(values.where("scope = '1-3'"), folder)
    after = benchmarks(spark, folder).collect()
    assert before < {tuple(row) for row in after}
    check_ranks(after, values.toPandas())
