"""Helpers around MLlib models: assembling features, scoring, tree structure.

Fits are MLlib estimators (distributed over the rows). Tree structure is read
from the fitted JVM model once on the driver; it is model-sized (a few
thousand nodes at most) and is what explanation jobs broadcast.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Adds a vector column of ``features`` (cast to double)."""
    casted = df.withColumns({f"_f_{c}": F.col(c).cast("double") for c in features})
    va = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol=out, handleInvalid="skip")
    return va.transform(casted).drop(*[f"_f_{c}" for c in features])


def probability_of(pred: DataFrame, index: int = 1, name: str = "probability_1") -> DataFrame:
    """Adds the probability of class ``index`` from an MLlib prediction table."""
    return pred.withColumn(name, vector_to_array("probability")[index])


@dataclass
class TreeArrays:
    """One regression or classification tree as flat arrays (node i's children, split and value)."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def tree_arrays(java_tree) -> TreeArrays:
    """Flatten a fitted MLlib tree (continuous splits; left when x <= threshold)."""
    feats, thr, left, right, value, cover = [], [], [], [], [], []

    def walk(node) -> int:
        i = len(feats)
        feats.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(float(node.prediction()))
        cover.append(float(node.impurityStats().rawCount()))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            feats[i] = int(split.featureIndex())
            thr[i] = float(split.threshold())
            left[i] = walk(node.leftChild())
            right[i] = walk(node.rightChild())
        return i

    walk(java_tree.rootNode())
    return TreeArrays(np.array(feats), np.array(thr), np.array(left), np.array(right), np.array(value),
                      np.array(cover))


def ensemble_arrays(model) -> tuple[list[TreeArrays], list[float]]:
    """Trees and weights of a fitted MLlib tree ensemble."""
    trees = [tree_arrays(t._java_obj) for t in model.trees]
    return trees, [float(w) for w in model.treeWeights]


def tree_structure(model) -> dict:
    """Depth, node count, leaf count and the number of splits on each feature index."""
    text = model.toDebugString
    splits: dict[int, int] = {}
    for m in re.finditer(r"If \(feature (\d+) ", text):
        f = int(m.group(1))
        splits[f] = splits.get(f, 0) + 1
    nodes = int(model.numNodes)
    internal = sum(splits.values())
    return {"depth": int(model.depth), "nodes": nodes, "leaves": nodes - internal, "splits": splits}


def predict_tree(tree: TreeArrays, x: np.ndarray) -> np.ndarray:
    """Leaf value of every row of ``x`` (rows x features), walking all rows level by level."""
    node = np.zeros(len(x), dtype=int)
    while True:
        internal = tree.feature[node] >= 0
        if not internal.any():
            return tree.value[node]
        idx = np.where(internal)[0]
        f = tree.feature[node[idx]]
        go_left = x[idx, f] <= tree.threshold[node[idx]]
        node[idx] = np.where(go_left, tree.left[node[idx]], tree.right[node[idx]])
