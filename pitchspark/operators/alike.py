"""Approximate nearest neighbours from other groups, for many rows in dense data.

Rows are sorted along a few space-filling curves, each with its own origin, and
compared within blocks of the sorted rows. Rows that are close in space are close on
most curves. Blocks have a fixed size however many rows are alike, so the work
grows in proportion to the rows. ``operators.neighbors`` is the exact way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchspark.session import cut_lineage

BLOCK = 1024
#: Rows of a block that are compared with the next one too.
OVERLAP = 256
#: The origin of each curve, as parts of the data's extent.
ORIGINS = (0.0, 0.37, 0.71)
CURVE_BITS = 60


def standardized(df: DataFrame, features: list[str]) -> Column:
    """The features as an array of z-scores over all rows; a feature without spread counts as 0."""
    sums = df.agg(*[F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("std")).alias(name) for name in features]).first()
    return F.array(*[(F.col(name) - F.lit(sums[name].mean or 0.0)) / F.lit(sums[name].std or 1.0) for name in features])


def curve_place(vector: str, dimensions: int, low: float, extent: float, origin: float) -> Column:
    """The place of a vector on a Z-order curve, which takes one bit of each dimension in turn."""
    bits = CURVE_BITS // dimensions
    scale = ((1 << bits) - 1) / (2 * extent)
    cells = [((F.col(vector)[at] - F.lit(low) + F.lit(origin * extent)) * F.lit(scale)).cast("long") for at in range(dimensions)]
    taken = [F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), bit * dimensions + at) for at, cell in enumerate(cells) for bit in range(bits)]
    return reduce(Column.bitwiseOR, taken)


def gaps(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices."""
    total = np.zeros((len(first), len(second)))
    for one, other in zip(first.T, second.T):
        total += (one[:, None] - other) ** 2
    return np.sqrt(total)


def vectors_of(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts of at most ``BLOCK``, so that a matrix of distances to them stays small whatever the size of the batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def guests_of(rows: DataFrame, k: int) -> list:
    """Up to ``k`` rows of each of ``k`` + 1 groups: at least ``k`` of them, or all there are, are of another group than any row."""
    groups = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("size"), "group").limit(k + 1)
    first = F.row_number().over(Window.partitionBy("group").orderBy("id"))
    return rows.join(F.broadcast(groups.select("group")), "group").withColumn("place", first).where(F.col("place") <= k).collect()


def most_alike(points: DataFrame, k: int = 5) -> DataFrame:
    """``id``, ``rank``, ``other_id`` and ``gap`` of about the ``k`` nearest rows of other groups.

    ``points`` has ``id`` (string, unique), ``group`` (long) and ``vector``
    (array of doubles without nulls, all of one length). ``gap`` is the exact
    Euclidean distance; equal gaps are ranked by ``other_id``. Every row gets
    ``k`` others, or all that other groups have. No rows give no result.
    """
    rows = cut_lineage(points.select("id", "group", "vector"))
    shape = rows.agg(F.max(F.size("vector")).alias("size"), F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")).first()
    if shape.size is None:
        return rows.sparkSession.createDataFrame([], "id string, rank int, other_id string, gap double")
    dimensions, extent = shape.size, max(shape.high - shape.low, 1e-9)
    guests = guests_of(rows, k)  # at most k * (k + 1) rows
    guest_ids, guest_groups = np.array([row.id for row in guests], object), np.array([row.group for row in guests], np.int64)
    guest_vectors = np.array([row.vector for row in guests], float)

    def nearest(ids: np.ndarray, groups: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """The best others of each row of a block, among the block and the guests."""
        other_ids, other_groups = np.concatenate([ids, guest_ids]), np.concatenate([groups, guest_groups])
        distance = gaps(vectors, np.concatenate([vectors, guest_vectors]))
        distance[groups[:, None] == other_groups] = np.inf
        # A guest from the block itself must not count twice.
        present = set(ids)
        distance[:, [len(ids) + at for at, guest in enumerate(guest_ids) if guest in present]] = np.inf
        best = np.argpartition(distance, min(k, distance.shape[1]) - 1, axis=1)[:, :k]
        found = np.take_along_axis(distance, best, axis=1)
        owner, place = np.nonzero(np.isfinite(found))
        columns = [pa.array(ids[owner], pa.string()), pa.array(other_ids[best[owner, place]], pa.string()), pa.array(found[owner, place])]
        return pa.RecordBatch.from_arrays(columns, names=["id", "other_id", "gap"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # rows not yet compared with all of their block
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            new = (ids, batch.column(1).to_numpy(), vectors_of(batch.column(2), dimensions))
            kept = new if kept is None else tuple(np.concatenate(pair) for pair in zip(kept, new))
            while len(kept[0]) >= BLOCK + OVERLAP:
                yield nearest(*[part[:BLOCK] for part in kept])
                kept = tuple(part[BLOCK - OVERLAP :] for part in kept)
        if kept is not None and len(kept[0]):
            yield nearest(*kept)

    def along(origin: float) -> DataFrame:
        placed = rows.withColumn("place", curve_place("vector", dimensions, shape.low, extent, origin)).withColumn("tie", F.xxhash64("id"))
        ordered = placed.repartitionByRange("place", "tie").sortWithinPartitions("place", "tie")
        return ordered.select("id", "group", "vector").mapInArrow(run, "id string, other_id string, gap double")

    found = reduce(DataFrame.unionAll, [along(origin) for origin in ORIGINS])
    # A row has a few candidates per curve, so its list stays short.
    best = found.groupBy("id").agg(F.slice(F.array_sort(F.collect_set(F.struct("gap", "other_id"))), 1, k).alias("best"))
    listed = best.select("id", F.posexplode("best").alias("at", "other"))
    return listed.select("id", (F.col("at") + 1).cast("int").alias("rank"), "other.other_id", "other.gap")


def share_right(points: DataFrame, found: DataFrame, k: int = 5, sample: int = 500) -> float | None:
    """The share of rows of ``found`` whose gap is at most the true ``k``-th smallest one.

    The true gaps are measured for ``sample`` rows, chosen by the hash of their id,
    against all rows. None without rows.
    """
    asked = points.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "group", "vector").collect()
    if not asked:
        return None
    ids, groups, vectors = [row.id for row in asked], np.array([row.group for row in asked]), np.array([row.vector for row in asked], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full((len(ids), k), np.inf)
        for part in slices_of(batches):
            distance = gaps(vectors, vectors_of(part.column(1), vectors.shape[1]))
            distance[groups[:, None] == part.column(0).to_numpy()] = np.inf
            least = np.partition(np.concatenate([least, distance], axis=1), k - 1, axis=1)[:, :k]
        owner, place = np.nonzero(np.isfinite(least))
        yield pa.RecordBatch.from_arrays([pa.array([ids[at] for at in owner], pa.string()), pa.array(least[owner, place])], names=["id", "true_gap"])

    true = points.select("group", "vector").mapInArrow(run, "id string, true_gap double")
    limit = true.groupBy("id").agg(F.array_max(F.slice(F.array_sort(F.collect_list("true_gap")), 1, k)).alias("limit"))
    return found.join(F.broadcast(limit), "id").agg(F.avg((F.col("gap") <= F.col("limit") + 1e-9).cast("int"))).first()[0]
