"""Random forest with known bootstrap weights, grown level by level for all trees at once.

An out-of-bag score needs to know which rows each tree did not draw, which
MLlib's forest does not expose. Here every (row, tree) pair gets a Poisson(1)
bootstrap weight from a hash of the row key and the tree number, so the draw
is reproducible and independent of partitioning. All trees grow together: at
each depth one grouped aggregate sums the bootstrap weights per (tree, node,
feature, bin, class) over the rows, the driver picks each node's Gini-best
split among a hashed subset of features, and one column expression moves
every (row, tree) pair to its child. A forest of depth d costs d aggregates,
whatever the number of trees; the statistics collected are model-sized
(trees x nodes x features x bins x classes), never row-sized.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.models.trees import TreeArrays, predict_tree
from pitchspark.operators.ordering import hash_fraction
from pitchspark.session import cut_lineage


def poisson_weight(key, tree: F.Column, seed: int, cap: int = 12) -> F.Column:
    """Poisson(1) draw from a hash of (key, tree, seed): how often tree's bootstrap takes the row."""
    u = hash_fraction(F.concat_ws("#", key.cast("string"), tree.cast("string")), seed)
    cdf, expr = 0.0, None
    for k in range(cap):
        cdf += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u < F.lit(cdf), F.lit(float(k))) if expr is None else expr.when(u < F.lit(cdf), F.lit(float(k)))
    return expr.otherwise(F.lit(float(cap)))


@dataclass
class Forest:
    trees: list[TreeArrays]
    thresholds: list[np.ndarray]
    classes: int


def _split_features(tree: int, node: int, n_features: int, k: int, seed: int) -> list[int]:
    rng = np.random.default_rng([seed, tree, node])
    return sorted(rng.choice(n_features, size=k, replace=False).tolist())


def _gini(counts: np.ndarray) -> np.ndarray:
    tot = counts.sum(axis=-1)
    with np.errstate(divide="ignore", invalid="ignore"):
        p = counts / tot[..., None]
    return np.where(tot > 0, 1.0 - (p * p).sum(axis=-1), 0.0)


def fit_forest(rows: DataFrame, key: str, features: list[str], label: str, classes: int, trees: int = 100,
               depth: int = 5, bins: int = 32, seed: int = 42) -> tuple[Forest, DataFrame]:
    """Grow ``trees`` bootstrap trees; returns the forest and the (key, tree, weight) bootstrap table."""
    nf = len(features)
    probs = [i / bins for i in range(1, bins)]
    q = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, 10000).alias(f) for f in features]).first()
    thresholds = [np.array(sorted({float(v) for v in (q[f] or [])})) for f in features]
    bin_cols = []
    for f, thr in zip(features, thresholds):
        b = F.lit(0)
        for t in thr:
            b = b + (F.col(f).cast("double") > F.lit(float(t))).cast("int")
        bin_cols.append(b.alias(f"_b_{f}"))
    base = rows.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_y"), *bin_cols)
    exploded = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("_tree"))
    exploded = exploded.withColumn("_w", poisson_weight(F.col("_key"), F.col("_tree"), seed)).filter("_w > 0")
    work = exploded.withColumn("_node", F.lit(1)).cache()
    k_sub = max(1, int(math.sqrt(nf)))
    # node id -> (feature, bin) for splits, class counts for leaves; heap numbering from 1
    splits: dict[tuple[int, int], tuple[int, int]] = {}
    leaves: dict[tuple[int, int], np.ndarray] = {}
    for level in range(depth + 1):
        stats = work.select("_tree", "_node", "_y", "_w", F.posexplode(F.array(*[F.col(f"_b_{f}") for f in features]))
                            .alias("_f", "_bin")).groupBy("_tree", "_node", "_f", "_bin", "_y").agg(
            F.sum("_w").alias("_s")).toPandas()
        if stats.empty:
            break
        next_split = {}
        for (t, node), g in stats.groupby(["_tree", "_node"]):
            first = g[g["_f"] == 0]
            counts = np.zeros(classes)
            np.add.at(counts, first["_y"].to_numpy(), first["_s"].to_numpy())
            if level == depth or (counts > 0).sum() <= 1:
                leaves[(t, node)] = counts
                continue
            best = (0.0, None)
            parent = _gini(counts) * counts.sum()
            for f in _split_features(int(t), int(node), nf, k_sub, seed):
                gf = g[g["_f"] == f]
                nb = len(thresholds[f]) + 1
                table = np.zeros((nb, classes))
                np.add.at(table, (gf["_bin"].to_numpy(), gf["_y"].to_numpy()), gf["_s"].to_numpy())
                left = np.cumsum(table, axis=0)[:-1]
                right = counts[None, :] - left
                nl, nr = left.sum(axis=1), right.sum(axis=1)
                ok = (nl > 0) & (nr > 0)
                if not ok.any():
                    continue
                impurity = _gini(left) * nl + _gini(right) * nr
                gain = np.where(ok, parent - impurity, -np.inf)
                b = int(np.argmax(gain))
                if gain[b] > best[0] + 1e-12:
                    best = (float(gain[b]), (f, b))
            if best[1] is None:
                leaves[(t, node)] = counts
            else:
                next_split[(int(t), int(node))] = best[1]
        splits.update(next_split)
        if not next_split or level == depth:
            break
        table = pd.DataFrame([(t, n, f, b) for (t, n), (f, b) in next_split.items()],
                             columns=["_tree", "_node", "_sf", "_sb"])
        split_df = rows.sparkSession.createDataFrame(table)
        moved = work.join(F.broadcast(split_df), ["_tree", "_node"], "inner")
        chosen = F.element_at(F.array(*[F.col(f"_b_{f}") for f in features]), F.col("_sf").cast("int") + 1)
        work = cut_lineage(moved.withColumn("_node", F.col("_node") * 2 + (chosen > F.col("_sb")).cast("int"))
                           .drop("_sf", "_sb"))
    forest = Forest(_to_arrays(splits, leaves, thresholds, trees, classes), thresholds, classes)
    weights = exploded.select(F.col("_key").alias(key), F.col("_tree").alias("tree"), F.col("_w").alias("weight"))
    return forest, weights


def _to_arrays(splits, leaves, thresholds, trees, classes) -> list[TreeArrays]:
    out = []
    for t in range(trees):
        feat, thr, left, right, value, cover = [], [], [], [], [], []
        index = {}

        def walk(node):
            i = len(feat)
            index[node] = i
            feat.append(-1)
            thr.append(0.0)
            left.append(-1)
            right.append(-1)
            counts = leaves.get((t, node))
            value.append(float(np.argmax(counts)) if counts is not None and counts.sum() > 0 else 0.0)
            cover.append(float(counts.sum()) if counts is not None else 0.0)
            if (t, node) in splits:
                f, b = splits[(t, node)]
                feat[i] = f
                thr[i] = float(thresholds[f][b])
                left[i] = walk(2 * node)
                right[i] = walk(2 * node + 1)
            return i

        walk(1)
        out.append(TreeArrays(np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(value),
                              np.array(cover)))
    return out


def oob_votes(forest: Forest, rows: DataFrame, key: str, features: list[str], label: str,
              weights: DataFrame) -> DataFrame:
    """Per row, the majority class among trees whose bootstrap left it out (weight 0), with its label."""
    trees = forest.trees
    drawn = weights.groupBy(key).agg(F.collect_list("tree").alias("_in"))
    data = rows.select(F.col(key), F.col(label).cast("double").alias("label"),
                       F.array(*[F.col(f).cast("double") for f in features]).alias("x")).join(drawn, key, "left")

    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.stack(pdf["x"].to_numpy())
            votes = np.zeros((len(pdf), forest.classes))
            inbag = [set(v) if v is not None else set() for v in pdf["_in"]]
            for t, tree in enumerate(trees):
                out = np.array([t not in s for s in inbag])
                if not out.any():
                    continue
                pred = predict_tree(tree, x[out]).astype(int)
                votes[np.where(out)[0], pred] += 1
            scored = votes.sum(axis=1) > 0
            yield pd.DataFrame({key: pdf[key][scored].to_numpy(), "label": pdf["label"][scored].to_numpy(),
                                "prediction": votes.argmax(axis=1)[scored].astype(float)})
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, label double, prediction double"
    return data.mapInPandas(run, schema)
