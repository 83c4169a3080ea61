"""Whitening of embeddings: their main components, each scaled to a variance of one.

The components come from the triangular factor of the centred vectors, which shifted
CholeskyQR finds in a few passes. A pass only sums up products of dimensions, so
what reaches the driver depends on the number of dimensions and not of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.vectors import finite
from exomelake.session import ship_package
from exomelake.sources.tables import read_table

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
#: Whole numbers stand for the components: floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Vectors with a component of this size or more take no part, so that sums stay exact.
LARGEST = float(1 << 30)
#: Vectors worked on at once.
ROWS = 4096


def whole_numbers(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors of a batch, a bounded number at a time."""
    for at in range(0, batch.num_rows, ROWS):
        some = batch.slice(at, ROWS)
        rows = some["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(some.num_rows, -1)
        yield some["vec_id"], np.floor(SCALE * rows).astype(np.int64) + OFFSET


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the exact sum of each dimension's whole numbers, as Python numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in whole_numbers(batch):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1] + 1), pa.int32()), pa.array(np.append(x.sum(0), len(x)))], ["at", "value"])

    found = vectors.mapInArrow(add, "at int, value long").groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    sums = [int(r.value) for r in found.orderBy("at").collect()]
    return (sums[-1], np.array(sums[:-1], object)) if sums else (0, np.empty(0, object))


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``, rounded only once: the difference is taken between whole numbers."""
    whole = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([int(s) % n / n for s in sums])
    return (x - whole) - rest


def gram(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of products of all pairs of columns of ``change(whole numbers)``, over all vectors."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, x in whole_numbers(batch):
                rows = change(x)
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.reshape(-1))], ["at", "value"])

    found = vectors.mapInArrow(multiply, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    flat = np.zeros(found.num_rows)
    flat[found["at"].to_numpy()] = found["value"].to_numpy()
    return flat.reshape(int(np.sqrt(len(flat))), -1)


def shifted_cholesky(products: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular root of ``products`` plus ``shift`` times its trace on the diagonal.

    The shift keeps the root real where rounding, or dimensions that depend on each
    other, leave the smallest eigenvalues at or below zero.
    """
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.trace(products) * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift *= 100


def triangular_factor(vectors: DataFrame, n: int, sums: np.ndarray, passes: int = 3) -> np.ndarray:
    """``R`` of the centred vectors' QR decomposition.

    Each pass sums the products of all columns and divides the rows by their root,
    which leaves columns closer to orthonormal; ``R`` is the product of the roots. The
    first pass works on columns that may be nearly parallel and needs the larger shift.
    """
    dims, tiny = len(sums), np.finfo(float).eps
    roots: list[np.ndarray] = []

    def rows(x: np.ndarray) -> np.ndarray:
        left = centred(x, n, sums).T
        for root in roots:
            left = np.linalg.solve(root.T, left)
        return left.T

    for number in range(passes):
        shift = min(1e-8, 11 * tiny * dims * (n + dims + 1)) if not number else tiny * dims
        products = gram(vectors, rows)
        if not products.any():  # all vectors are equal
            return products
        roots.append(shifted_cholesky(products, shift))
    whole = np.eye(dims)
    for root in roots:
        whole = root @ whole
    return whole


def exact_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sums of ``(n * x - sums) ** 2`` over the dimensions; None beyond a long's range."""
    far = float(n) * np.abs(centred(x, n, sums)).max() if len(x) else 0.0
    if far**2 * x.shape[1] < 2.0**62 and n * float(np.abs(x).max(initial=0)) < 2.0**62:
        return ((n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
    found = ((n * x.astype(object) - sums) ** 2).sum(1)
    return [int(d) if d < 1 << 63 else None for d in found]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and main component.

    A vector takes part if all its numbers are finite and of a size below 2**30,
    and if it has as many as most others; repeated rows and those without an id
    do too. ``deviation`` is the exact squared distance from the mean, times
    the squared number of vectors ``n``; null if a long can't hold it. ``explained`` is
    the component's share of the variance, ``identity_error`` how far the result's
    covariances are from those of independent columns of variance one. Components
    without variance are left out: equal vectors, or a single one, give no rows.
    """
    ship_package(vectors.sparkSession)
    rows = finite(vectors, LARGEST)
    n, sums = column_sums(rows)
    empty = vectors.sparkSession.createDataFrame([], WHITENED)
    if n < 2:
        return empty
    _, size, axes = np.linalg.svd(triangular_factor(rows, n, sums))
    # What rounding leaves in a direction without variance.
    kept = min(components, int((size > 1e-7 * size[0]).sum())) if size[0] > 1e-6 else 0
    if not kept:
        return empty
    to_white = axes[:kept].T * (np.sqrt(n) / size[:kept])
    explained = size**2 / (size**2).sum()
    error = float(np.abs(gram(rows, lambda x: centred(x, n, sums) @ to_white) / n - np.eye(kept)).max())

    names = empty.columns

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in whole_numbers(batch):
                times = np.repeat(np.arange(len(x)), kept)
                made = [
                    ids.take(pa.array(times)),
                    pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                    pa.array(np.full(len(times), n)),
                    pa.array(exact_deviation(x, n, sums), pa.int64()).take(pa.array(times)),
                    pa.array((centred(x, n, sums) @ to_white).reshape(-1)),
                    pa.array(np.tile(explained[:kept], len(x))),
                    pa.array(np.full(len(times), error)),
                ]
                yield pa.RecordBatch.from_arrays(made, names)

    return rows.mapInArrow(project, empty.schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight main components of all ``embeddings``, whitened."""
    return whiten(read_table(spark, folder, "embeddings"))
