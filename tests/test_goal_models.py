"""The tree models of goals, on made-up rows."""

import numpy as np

from pitchspark.plans import goal_model_jobs as jobs


def test_trees_do_not_depend_on_how_the_rows_are_spread(spark):
    rng = np.random.default_rng(5)
    rows = [(at // 2, at % 2, int(rng.poisson(1.4)), *rng.random(len(jobs.FEATURES)).tolist()) for at in range(300)]
    columns = ", ".join(f"{name} double" for name in jobs.FEATURES)
    table = spark.createDataFrame(rows, f"match_id long, team_id long, {jobs.TARGET} int, {columns}")
    assert jobs.packed(table.repartition(40)).rdd.getNumPartitions() == 1
    found = [jobs.tree_predictions(jobs.fit_trees(spread, ["forest"]), table).toPandas().sort_values(["match_id", "team_id"]).prediction.to_numpy()
             for spread in (table.coalesce(1), table.repartition(7))]
    assert np.allclose(*found)
