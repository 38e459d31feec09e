"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

Spark sums the covariance of the distinct vectors. Its leading eigenvalues are
then isolated by counting: the signs of the pivots of a shifted matrix tell how
many eigenvalues lie above the shift. Rayleigh quotient iteration converges from
there, and two more counts prove which number the eigenvalue has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchspark.session import work_dir

#: Pivots of two rows are taken where no pivot of one row is at least this share of the largest entry.
SINGLE_PIVOT = 0.64


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``: the positive pivots of an LDL' factorisation."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        beside = np.abs(rest - np.diag(rest.diagonal()))
        row, column = np.unravel_index(beside.argmax(), beside.shape)
        one = int(diagonal.argmax())
        if diagonal[one] >= SINGLE_PIVOT * beside[row, column]:
            if diagonal[one] == 0:
                break
            pivot = [one]
            positive += int(rest[one, one] > 0)
        else:
            pivot = [row, column]  # its determinant is negative: one eigenvalue of each sign
            positive += 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return positive


def iterate(matrix: np.ndarray, shift: float, start: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``start``, apart from the eigenvectors ``found``."""
    scale = np.abs(matrix).sum(axis=1).max()
    vector = start
    for turn in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 4 * np.spacing(scale)) * np.eye(len(matrix)), vector)
        vector = vector / np.abs(vector).max()
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 8 * len(matrix) * np.finfo(float).eps * scale:
            break
        if turn >= 2:  # the first turns keep to the isolated eigenvalue
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their eigenvectors as rows.

    Eigenvalues that are zero to working precision are left out. Equal ones get
    orthogonal vectors.
    """
    size = len(matrix)
    top = np.abs(matrix).sum(axis=1).max() if size else 0.0
    least = 8 * size * np.finfo(float).eps * top
    values, vectors = [], np.empty((0, size))
    starts = np.random.default_rng(0).standard_normal((count, size))
    for number in range(1, min(count, eigenvalues_above(matrix, least) if top else 0) + 1):
        low, high, above_low, above_high = least, top * (1 + 1e-12), size, 0
        while True:
            while (above_low != number or above_high != number - 1) and high - low > least:
                middle = (low + high) / 2
                above = eigenvalues_above(matrix, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
            value, vector = iterate(matrix, (low + high) / 2, starts[number - 1], vectors)
            near = least + 1e-12 * value
            if eigenvalues_above(matrix, value - near) >= number > eigenvalues_above(matrix, value + near):
                break
            if high - low <= least:
                raise ArithmeticError(f"eigenvalue {number} was not found between {low} and {high}")
            middle = (low + high) / 2  # the iteration went to a neighbour: come closer first
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def entries(column: pa.Array, size: int) -> np.ndarray:
    """Arrays of ``size`` numbers as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(-1, size)


def summed(df: DataFrame, size: int, sums_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all tasks of the flat array that ``sums_of`` makes of the vectors ``x``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = sums_of(entries(batch.column(0), size))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "sum"])

    rows = df.select("x").mapInArrow(run, f"at long, sum {kind}").groupBy("at").agg(F.sum("sum").alias("sum")).toPandas()
    return rows.sort_values("at")["sum"].to_numpy()


def whiten(df: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", components: int = 4, steps: int = 256) -> DataFrame:
    """One row for each vector and leading component: where the vector lies along it, in standard deviations.

    Entries are rounded down to multiples of 1 / ``steps`` and counted in these
    steps, so equal vectors are equal. Mean, covariance and components are those
    of the distinct vectors. Columns: ``vec_id``; ``component`` from 1, by falling
    variance; ``n``, the distinct vectors; ``deviation``, the exact sum over the
    dimensions of (n * entry - sum of entries) squared, null if it exceeds a long;
    ``whitened``; ``explained``, the component's share of the variance; and
    ``identity_error``, how far the covariance of all ``whitened`` columns is from
    the identity matrix.

    Vectors that are null or hold a null or a number that is not finite have no
    rows, nor have those whose length is not the commonest one (of equally common
    ones, the largest). Components without variance are left out, so vectors that
    are all equal give no rows. Other columns are not read.
    """
    spark = df.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    finite = lambda entry: entry.isNotNull() & (F.abs(entry) < float("inf"))  # NaN is greater than infinity
    entry = F.col(f"`{vector}`").cast("array<double>")
    in_steps = F.transform(entry, lambda value: F.floor(value * steps).cast("long"))
    rows = df.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), entry.alias("entry"), in_steps.alias("x"))
    rows = rows.where(F.col("entry").isNotNull() & F.forall("entry", finite)).drop("entry")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None or common["size"] == 0:
        return spark.createDataFrame([], schema)
    size = common["size"]
    rows = rows.where(F.size("x") == size)
    folder = work_dir(spark, "distinct_vectors")
    rows.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)

    n = distinct.count()
    sums = summed(distinct, size, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = summed(distinct, size, products, "double").reshape(size, size) / n
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = vectors / np.sqrt(values)[:, None]

    def squares(x: np.ndarray) -> np.ndarray:
        whitened = (x - mean) @ scaled.T
        return np.append(whitened.sum(axis=0), (whitened.T @ whitened).ravel())

    moments = summed(distinct, size, squares, "double") / n
    centre, square = moments[: len(values)], moments[len(values) :].reshape(len(values), -1)
    error = float(np.abs(square - np.outer(centre, centre) - np.eye(len(values))).max())
    explained = values / covariance.trace()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = len(values)
        for batch in batches:
            x = entries(batch.column(1), size)
            apart = n * x - sums
            fits = (np.square(n * x.astype(float) - sums).sum(axis=1) < 2.0**63).repeat(times)
            columns = [
                batch.column(0).take(pa.array(np.arange(len(x)).repeat(times))),
                pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * times, n)),
                pa.array(np.square(apart).sum(axis=1).repeat(times), mask=~fits),
                pa.array(((x - mean) @ scaled.T).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * times, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in schema.split(", ")])

    return rows.select("vec_id", "x").mapInArrow(run, schema)
