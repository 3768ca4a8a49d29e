"""Whitening embeddings: projections on the principal components, each scaled to unit variance.

Tasks sum the products of their centred vectors, so only one matrix of dimensions by
dimensions reaches the driver. There eigenvectors in single precision are corrected in
extended precision by the iterations of Ogita and Aishima, which need matrix products alone.
Eigenvalues too close for a correction form clusters, and each cluster's own small matrix,
shifted by its mean so that the differences show, is solved before the next iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entiflow.llm.nearest import whole_vectors
from entiflow.session import discard, materialize
from entiflow.tables import read_table

COMPONENTS = 4
#: Most corrections in one precision. Each doubles the correct digits; clusters within clusters take a few more.
STEPS = 8
#: Share of the total variance below which a component has none but rounding errors.
NO_VARIANCE = 1e-13
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of each length as a matrix, with their places in the batch. Empty vectors are left out."""
    vector = batch.column("vector")
    ends, values = vector.offsets.to_numpy(), vector.values.to_numpy()
    lengths = np.diff(ends)
    for dims in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == dims)
        yield dims, own, values[ends[own][:, None] + np.arange(dims)]


def _exact(values: np.ndarray, factor: int) -> np.ndarray:
    """The whole numbers as they are if sums of their products with ``factor`` fit 64 bits, else as Python's."""
    largest = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))), 1)
    return values if largest * factor < 2**62 else values.astype(object)


def column_sums(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors of each length and the exact sum of each dimension."""
    def run(batches):
        sums = {}
        for batch in batches:
            for dims, own, values in by_length(batch):
                n, total = sums.get(dims, (0, 0))
                sums[dims] = n + len(own), total + _exact(values, len(own)).sum(axis=0).astype(object)
        for dims, (n, total) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([dims] * dims, pa.int32()), pa.array(range(dims), pa.int32()), pa.array([n] * dims, pa.int64()),
                 pa.array(list(total), pa.decimal128(38, 0))], ["dims", "place", "n", "total"])

    parts = vectors.mapInArrow(run, "dims int, place int, n long, total decimal(38,0)")
    out: dict[int, tuple[int, np.ndarray]] = {}
    for r in parts.groupBy("dims", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        out.setdefault(r.dims, (r.n, np.zeros(r.dims, object)))[1][r.place] = int(r.total)
    return out


@dataclass
class Centre:
    """The mean of n vectors as ``whole`` plus ``rest`` / n, all whole numbers."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, n: int, total: np.ndarray) -> Centre:
        whole = (2 * total + n) // (2 * n)
        return cls(n, whole.astype(np.int64), (total - n * whole).astype(np.int64))

    def centred(self, values: np.ndarray) -> np.ndarray:
        """Differences from the mean. Whole numbers are subtracted first, so a mean of any size costs no digits."""
        return (values - self.whole).astype(np.float64) - self.rest / self.n

    def deviation(self, values: np.ndarray) -> list[int]:
        """Exact sum of the squared differences of each vector, times n squared."""
        own = _exact(values - self.whole, 1 << 31)
        rest = self.rest.astype(object)
        squares = (own * own).sum(axis=1).astype(object)
        crossed = (own * self.rest).sum(axis=1).astype(object) if self.n < 1 << 30 else (own.astype(object) * rest).sum(axis=1)
        return list(self.n * self.n * squares - 2 * self.n * crossed + (rest * rest).sum())


def mean_products(vectors: DataFrame, prepare: dict[int, Callable], n: dict[int, int]) -> dict[int, np.ndarray]:
    """For each length the mean outer product of the prepared vectors with themselves."""
    def run(batches):
        sums = {}
        for batch in batches:
            for dims, _, values in by_length(batch):
                own = prepare[dims](values)
                sums[dims] = sums.get(dims, 0) + own.T @ own
        for dims, total in sums.items():
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), dims, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                ["dims", "i", "j", "total"])

    summed = vectors.mapInArrow(run, "dims int, i int, j int, total double").groupBy("dims", "i", "j").agg(F.sum("total").alias("total")).toPandas()
    out = {}
    for dims, own in summed.groupby("dims"):
        i, j = own["i"].to_numpy(), own["j"].to_numpy()
        out[dims] = np.zeros((j.max() + 1,) * 2)
        out[dims][i, j] = out[dims][j, i] = own["total"].to_numpy() / n[dims]
    return out


def _norm(matrix: np.ndarray) -> np.floating:
    return np.sqrt((matrix * matrix).sum())


def _correction(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The correction of near eigenvectors x as shares of each other, their eigenvalues, and the least gap it can tell apart."""
    lack, s = np.eye(len(a)) - x.T @ x, x.T @ (a @ x)
    s = (s + s.T) / 2
    value = np.diag(s) / (1 - np.diag(lack))
    tolerance = 2 * (_norm(s - np.diag(value)) + _norm(a) * _norm(lack))
    gap = value - value[:, None]
    apart = np.abs(gap) > tolerance
    return np.where(apart, (s + value * lack) / np.where(apart, gap, 1), lack / 2), value, tolerance


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns, to double precision."""
    size = np.abs(matrix).max()
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    x = np.linalg.eigh((matrix / size).astype(np.float32))[1]
    # Extended precision has no fast products, so it only takes the last steps.
    for kind, enough in ((np.float64, 1e-6), (np.longdouble, 1e-9)):
        a, x = matrix.astype(kind) / size, x.astype(kind)
        for _ in range(STEPS):
            correction, value, tolerance = _correction(a, x)
            x = x + x @ correction
            order = np.argsort(value)
            for own in np.split(order, np.flatnonzero(np.diff(value[order]) > tolerance) + 1):
                if len(own) > 1:
                    near = x[:, own].T @ (a @ x[:, own] - value[own].mean() * x[:, own])
                    if near.any():
                        x[:, own] = x[:, own] @ np.linalg.eigh((near / np.abs(near).max()).astype(np.float64))[1]
            if np.abs(correction).max() < enough:
                break
    order = np.argsort(-value)
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    x *= np.where(x[np.abs(x).argmax(axis=0), np.arange(len(x))] < 0, -1, 1)
    return (value[order] * size).astype(np.float64), x.astype(np.float64)


@dataclass
class Whitening:
    """The leading components of vectors of one length."""

    centre: Centre
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, values: np.ndarray) -> np.ndarray:
        """Each vector's places on the components with any variance, in units of their deviation."""
        return self.centre.centred(values) @ self.directions / np.sqrt(self.variances)


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> tuple[dict[int, Whitening], float | None]:
    """The whitening for vectors of each length, learnt from every distinct vector once.

    Also returns the largest difference between the covariance of the whitened vectors and
    the identity, or None if there is nothing to whiten.
    """
    distinct = materialize(vectors.select("vector").distinct(), "vectors")
    centres = {dims: Centre.of(*own) for dims, own in column_sums(distinct).items()}
    n = {dims: c.n for dims, c in centres.items()}
    models = {}
    for dims, covariance in mean_products(distinct, {dims: c.centred for dims, c in centres.items()}, n).items():
        values, directions = eigenvectors(covariance)
        total = float(np.trace(covariance))
        used = int((values[:components] > NO_VARIANCE * total).sum())
        models[dims] = Whitening(centres[dims], directions[:, :used], values[:used], total)
    errors = [np.abs(m - np.eye(len(m))).max() for m in mean_products(distinct, {dims: m.project for dims, m in models.items()}, n).values()]
    discard(distinct)
    return models, float(max(errors)) if errors else None


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and ``vector`` as one row for each of the leading ``components``, numbered from 1.

    ``n`` is the number of distinct vectors, ``deviation`` the squared distance from their mean
    times n squared, ``whitened`` the place on the component, ``explained`` its share of all
    variance and ``identity_error`` how far the whitened covariance is from the identity at
    most. A component without variance has no scale: ``whitened`` is null there, and
    ``explained`` is zero, or null if no component has any. Vectors of different lengths are
    whitened apart. Empty vectors have no components, and short ones have as many as dimensions.
    """
    models, identity_error = fitted(vectors, components)

    def run(batches):
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            for dims, own, values in by_length(batch):
                model, shown = models[dims], min(components, dims)
                used = len(model.variances)
                whitened = np.full((len(own), shown), np.nan)
                whitened[:, :used] = model.project(values)
                explained = np.zeros(shown)
                explained[:used] = model.variances / (model.total or 1)
                flat = np.tile(np.arange(shown), len(own))
                deviation = pa.array(model.centre.deviation(values), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[own], shown)), pa.array((flat + 1).astype(np.int32)), pa.array(np.full(len(flat), model.centre.n)),
                     deviation.take(pa.array(np.repeat(np.arange(len(own)), shown))), pa.array(whitened.reshape(-1), mask=flat >= used),
                     pa.array(explained[flat], mask=np.full(len(flat), model.total == 0))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return vectors.mapInArrow(run, RESULT).withColumn("identity_error", F.lit(identity_error).cast("double"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the leading components of all, with components in whole steps of 1/256."""
    return whiten(whole_vectors(read_table(spark, data_dir, "embeddings"))).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
