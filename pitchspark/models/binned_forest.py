"""Random forest on a table of feature bins with class counts.

Rows that fall into the same bins are one cell, and a tree cannot tell them apart.
The cells are bounded by the bins, however many rows they sum up, so each tree grows
in one task. A bootstrap that draws every row Poisson(1) times draws a cell of n rows
Poisson(n) times, so the trees are those of a forest on the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchspark.functions.expressions import count_if

BINS = 32
#: Trees that one task grows, and whose chances it adds up.
TREES_A_TASK = 4


def impurity(counts: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows, of class counts along the last axis."""
    total = counts.sum(axis=-1)
    return total - (counts**2).sum(axis=-1) / np.maximum(total, 1)


def tree_chances(bins: np.ndarray, counts: np.ndarray, depth: int, random: np.random.Generator) -> np.ndarray:
    """The class chances that one tree gives every cell; ``bins`` is (cells, features), ``counts`` (cells, classes)."""
    features, classes = bins.shape[1], counts.shape[1]
    drawn = random.poisson(counts).astype(float)
    node, nodes = np.zeros(len(bins), np.int64), 1

    def per_node(place: np.ndarray, width: int) -> np.ndarray:
        return np.stack([np.bincount(place, drawn[:, at], nodes * width).reshape(nodes, width) for at in range(classes)], axis=-1)

    for _ in range(depth):
        whole = per_node(node, 1)
        gain = np.zeros((features, nodes))
        cut = np.zeros((features, nodes), np.int64)
        for at in range(features):
            left = per_node(node * BINS + bins[:, at], BINS).cumsum(axis=1)
            gains = impurity(whole) - impurity(left) - impurity(whole - left)
            cut[at] = gains.argmax(axis=1)
            gain[at] = gains.max(axis=1)
        # Each node may split by a few features only, drawn anew.
        gain[random.random(gain.shape).argsort(axis=0).argsort(axis=0) >= math.ceil(math.sqrt(features))] = 0
        feature = gain.argmax(axis=0)
        splits = gain.max(axis=0) > 1e-9
        if not splits.any():
            break
        right = splits[node] & (bins[np.arange(len(bins)), feature[node]] > cut[feature, np.arange(nodes)][node])
        # Numbers only for nodes that exist, so that their count is at most that of the cells.
        kept, node = np.unique(2 * node + right, return_inverse=True)
        nodes = len(kept)
    leaves = per_node(node, 1)[:, 0]
    return (leaves / np.maximum(leaves.sum(axis=1, keepdims=True), 1))[node]


def cell_of(rows: DataFrame, features: list[str]) -> Column:
    """One number for the bins of a row; the bins of a feature hold about equally many rows."""
    shares = [at / BINS for at in range(1, BINS)]
    cuts = rows.agg(*[F.percentile_approx(name, shares, 10000).alias(name) for name in features]).first()
    above = lambda name: sum([(F.col(name) > cut).cast("long") for cut in sorted(set(cuts[name] or []))], F.lit(0).cast("long"))
    return sum([above(name) * BINS**at for at, name in enumerate(features)], F.lit(0).cast("long"))


def forest_predictions(rows: DataFrame, key: str, features: list[str], label: str, is_train: Column, trees: int, depth: int, seed: int) -> DataFrame:
    """``key``, ``predicted`` and ``probability`` of the rows that are not for training.

    The forest is fitted on the rows for training. Its chances are the mean of those
    of its trees, and the most probable label is predicted. Rows without a value of
    some feature are left out.
    """
    known = rows.select(key, label, is_train.alias("is_train"), *[F.col(name).cast("double").alias(name) for name in features]).dropna(subset=features)
    train = known.where("is_train")
    labels = sorted(row[0] for row in train.select(label).distinct().collect())
    placed = known.withColumn("cell", cell_of(train, features))
    counted = placed.groupBy("cell").agg(*[count_if(F.col("is_train") & (F.col(label) == name)).alias(f"n{at}") for at, name in enumerate(labels)])
    cells = counted.toPandas().sort_values("cell").to_numpy(np.int64)  # bounded by the bins
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(cells)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, counts = shared.value[:, 0], shared.value[:, 1:]
        bins = numbers[:, None] // BINS ** np.arange(len(features)) % BINS
        total = np.zeros(counts.shape)
        for batch in batches:
            for tree in batch["id"]:
                total += tree_chances(bins, counts, depth, np.random.default_rng([seed, tree]))
        yield pd.DataFrame({"cell": numbers} | {f"p{at}": total[:, at] / trees for at in range(len(labels))})

    chances = [f"p{at}" for at in range(len(labels))]
    grown = spark.range(0, trees, 1, math.ceil(trees / TREES_A_TASK)).mapInPandas(grow, ", ".join(["cell long", *[f"{name} double" for name in chances]]))
    mean = grown.groupBy("cell").agg(*[F.sum(name).alias(name) for name in chances])
    best = F.array_max(F.array(*[F.struct(F.col(name).alias("probability"), F.lit(value).alias("predicted")) for name, value in zip(chances, labels)]))
    scored = mean.select("cell", best.alias("best"))
    return placed.where("not is_train").join(scored, "cell").select(key, "best.predicted", "best.probability")
