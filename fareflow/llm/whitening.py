"""Whitening: embedding vectors turned and scaled so that their components are uncorrelated and have variance 1.

Entries are taken as whole numbers of 1/1024. Their sums and products are added up
exactly, so the covariance depends neither on how rows are dealt out nor on how far
the vectors lie from 0. Only it is gathered, a square as wide as the vectors.

The eigenvectors come from the covariance's pivoted Cholesky factor. A one-sided Jacobi
iteration turns the factor's columns until they are orthogonal. Their squared lengths
are the eigenvalues, and the columns themselves, scaled to length 1, the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table

UNITS = 1024
COMPONENTS = 8
# Larger entries, in units, have no whole number of their own in a double.
LARGEST = 1 << 53
# Tasks that add up what all others have found.
ADDING = 32
EPSILON = np.finfo(np.float64).eps


class Whitening(NamedTuple):
    """A fitted transformation: number of vectors, their sums in units, components as rows, eigenvalues and total variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def _units(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a batch in units, and their places: ``width`` entries, all of them finite and below ``LARGEST``."""
    place = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False).to_numpy(zero_copy_only=False))
    entries = vectors.take(pa.array(place)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.floor(entries * UNITS).reshape(len(place), width)
    good = (np.abs(values) < LARGEST).all(axis=1)
    return values[good], place[good]


def _exact_products(values: np.ndarray) -> np.ndarray:
    """The sum over rows of all products of two entries, as whole numbers of any size."""
    top = np.abs(values).max(axis=1, initial=0)
    small = top * top * max(1, len(values)) < 2.0**53
    plain = values[small]
    found = (plain.T @ plain).astype(np.int64).astype(object)
    large = values[~small].astype(np.int64).astype(object)
    return found + large.T @ large if len(large) else found


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all rows of whole numbers, written out as they may pass 64 bits."""
    total = 0
    for batch in batches:
        for row in batch["numbers"].to_pylist():
            total = total + np.array([int(x) for x in row], dtype=object)
    if not isinstance(total, int):
        yield pa.RecordBatch.from_arrays([pa.array([[str(x) for x in total]])], names=["numbers"])


def exact_moments(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and sums of products of the usable vectors in the only column of ``vectors``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + width + width * width, dtype=object)
        for batch in batches:
            values, _ = _units(batch.column(0), width)
            sums = values.astype(np.int64).astype(object).sum(axis=0) if np.abs(values).sum() >= 2.0**53 else values.sum(axis=0).astype(np.int64)
            total = total + np.concatenate([[len(values)], sums, _exact_products(values).ravel()]).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array([[str(x) for x in total]])], names=["numbers"])

    found = vectors.mapInArrow(find, "numbers array<string>").repartition(ADDING).mapInArrow(_added, "numbers array<string>")
    total = sum((np.array([int(x) for x in row], dtype=object) for row in found.toArrow()["numbers"].to_pylist()), np.zeros(1 + width + width * width, dtype=object))
    return int(total[0]), total[1 : width + 1], total[width + 1 :].reshape(width, width)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix`` for a positive semidefinite matrix, one column for each of its rank.

    In the order in which pivots were taken the factor's rows are triangular.
    """
    left, n = matrix.astype(np.float64), len(matrix)
    factor, open_rows = np.zeros((n, n)), np.ones(n, dtype=bool)
    limit = n * EPSILON * np.max(np.diag(left), initial=0.0)
    for k in range(n):
        pivot = int(np.argmax(np.where(open_rows, np.diag(left), -np.inf)))
        if left[pivot, pivot] <= limit:
            return factor[:, :k]
        column = np.where(open_rows, left[:, pivot], 0.0) / np.sqrt(left[pivot, pivot])
        factor[:, k] = column
        left -= np.outer(column, column)
        open_rows[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns turned in pairs until all are orthogonal, the longest first.

    Each step turns disjoint pairs together; the steps of a sweep meet every pair once.
    """
    out = np.array(factor, dtype=np.float64)
    n = out.shape[1]
    seats = np.arange(n + n % 2)
    while n > 1:
        turned = False
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            both = (a < n) & (b < n)
            a, b = a[both], b[both]
            x, y = out[:, a], out[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(xy) > len(out) * EPSILON * np.sqrt(xx * yy)
            if turn.any():
                turned = True
                slope = (yy - xx)[turn] / (2 * xy[turn])
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                sine = cosine * tangent
                x, y = x[:, turn], y[:, turn]
                out[:, a[turn]], out[:, b[turn]] = cosine * x - sine * y, sine * x + cosine * y
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if not turned:
            break
    return out[:, np.argsort(-(out * out).sum(axis=0), kind="stable")]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[int, Whitening] | None:
    """The width of the vectors in the only column of ``vectors``, and what whitens them.

    The most frequent width counts, of equally frequent ones the largest. There are at
    most as many components as the vectors have directions in which they differ. Without
    any vector there is no result.
    """
    name = vectors.columns[0]
    width = vectors.select(F.size(name).alias("width")).where("width > 0").groupBy("width").count()
    width = width.orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return None
    n, sums, products = exact_moments(vectors, width["width"])
    if n == 0:
        return None
    scatter = n * products - np.outer(sums, sums)
    covariance = np.array([[int(x) / n**2 for x in row] for row in scatter])
    turned = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    lengths = np.sqrt((turned * turned).sum(axis=0))
    found = (turned / lengths).T
    if len(found):
        found = found * np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])[:, None]
    return width["width"], Whitening(n, [int(s) for s in sums], found, lengths**2, float(np.trace(covariance)))


def _projected(values: np.ndarray, fit: Whitening) -> np.ndarray:
    mean = np.array([s / fit.n for s in fit.sums])
    return (values - mean) @ (fit.components / np.sqrt(fit.eigenvalues)[:, None]).T


def _deviations(values: np.ndarray, fit: Whitening) -> pa.Array:
    """The sum of squares of ``n * entry - sum`` over each vector's entries; null where it passes 64 bits.

    Arithmetic modulo 2**64 gives all results below that exactly.
    """
    about = ((values - np.array([s / fit.n for s in fit.sums])) ** 2).sum(axis=1) * float(fit.n) ** 2
    wrap = lambda x: np.uint64(x % (1 << 64))
    apart = values.astype(np.int64).view(np.uint64) * wrap(fit.n) - np.array([wrap(s) for s in fit.sums], dtype=np.uint64)
    exact = (apart * apart).sum(axis=1, dtype=np.uint64).view(np.int64)
    return pa.array(exact, mask=(about > 1.001 * 2.0**63) | (exact < 0))


def identity_error(vectors: DataFrame, width: int, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute entry of the difference."""
    k = len(fit.components)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k + k * k)
        for batch in batches:
            found = _projected(_units(batch.column(0), width)[0], fit)
            total += np.concatenate([found.sum(axis=0), (found.T @ found).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "x"])

    found = vectors.mapInArrow(find, "place long, x double").groupBy("place").agg(F.sum("x").alias("x"))
    total = found.toArrow().sort_by("place")["x"].to_numpy() / fit.n
    return float(np.abs(total[k:].reshape(k, k) - np.outer(total[:k], total[:k]) - np.eye(k)).max(initial=0.0))


def whitened(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: the column ``key``, the ``component`` from 1 on, and the vector's ``whitened`` value in it.

    ``n`` counts the vectors. ``deviation`` is the squared distance of a vector from
    their mean in units, times n squared, exactly; null where it passes 64 bits.
    ``explained`` is the component's share of the variance, and ``identity_error`` tells
    how far the whitened values' covariance is from the identity.

    Vectors that are null, hold a null, infinite or undefined entry, or have another
    width than most are left out. If all vectors are equal there is no component and no row.
    """
    vectors = rows.select(vector)
    kind = rows.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(vectors, components)
    if fitted is None or not len(fitted[1].components):
        return rows.sparkSession.createDataFrame([], schema)
    width, fit = fitted
    error, k = identity_error(vectors, width, fit), len(fit.components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, place = _units(batch.column(1), width)
            each = pa.array(np.repeat(np.arange(len(values)), k))
            columns = [
                batch.column(0).take(pa.array(place)).take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(values))),
                pa.array(np.full(len(each), fit.n, dtype=np.int64)),
                _deviations(values, fit).take(each),
                pa.array(_projected(values, fit).ravel()),
                pa.array(np.tile(fit.eigenvalues / fit.trace, len(values))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(key, vector).mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first whitened components of every embedding."""
    return whitened(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
