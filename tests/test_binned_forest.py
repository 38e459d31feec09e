"""The forest on binned rows: it learns a rule, and equal rows cost nothing more."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pitchspark.models import binned_forest as bf


def test_forest_learns_a_rule_from_few_cells(spark):
    rng = np.random.default_rng(4)
    # Made-up rows for the test: the label depends on two of three features, and every row comes many times.
    x = rng.integers(0, 12, (600, 3))
    labels = np.where(x[:, 0] > 7, "far", np.where(x[:, 1] > 5, "high", "low"))
    rows = pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "label": labels})
    many = spark.createDataFrame(rows).crossJoin(spark.range(50)).withColumn("key", F.monotonically_increasing_id()).cache()
    got = bf.forest_predictions(many, "key", ["a", "b", "c"], "label", F.col("key") % 5 != 0, trees=20, depth=6, seed=1)
    scored = got.join(many, "key").toPandas()
    assert len(scored) == many.where("key % 5 = 0").count()
    assert (scored.predicted == scored.label).mean() > 0.99
    assert scored.probability.between(1 / 3, 1 + 1e-9).all()
    assert scored.groupby(["a", "b", "c"]).probability.nunique().max() == 1


def test_one_tree_without_depth_gives_the_class_shares():
    counts = np.array([[3000, 1000], [3000, 1000]])
    chances = bf.tree_chances(np.array([[0], [1]]), counts, 0, np.random.default_rng(0))
    assert np.allclose(chances, [0.75, 0.25], atol=0.03)
