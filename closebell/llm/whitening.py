"""Whitening of embeddings: uncorrelated components of variance one, largest first.

Every task turns its centred vectors into a spectrum by rank-one updates. Spectra are
combined by adding the eigenvectors of one, scaled, to the other. The result is the
basis for a last pass, which projects all vectors on it and solves the small
projected problem (Rayleigh-Ritz), so that the components are right to double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.rank_one import add_vector
from closebell.llm.task_fold import fold_tasks

# Eigenvalues below this share of the largest are rounding errors of zero.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """`rows` vectors with these `sums` per dimension; `components` are columns, by falling `variances`."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        return _centred(matrix, self.rows, self.sums)

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) @ self.components / np.sqrt(self.variances)


def _centred(matrix: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """`matrix` less the mean, whose whole part is taken off first: exact for whole numbers of any size."""
    whole = sums // rows
    return (matrix - whole).astype(np.float64) - (sums - whole * rows) / rows


def _matrices(batches: Iterator[pa.RecordBatch], dims: int, column: int = 0) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _add_spectra(spectra: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    spectra = iter(spectra)
    values, vectors = next(spectra)
    for more_values, more_vectors in spectra:
        for value, vector in zip(more_values, more_vectors.T, strict=True):
            if value > 0:
                values, vectors = add_vector(values, vectors, np.sqrt(value) * vector)
    return values, vectors


def _gram(matrices: Iterable[np.ndarray]) -> np.ndarray | None:
    """The sum of all rows' products with themselves."""
    total = None
    for m in matrices:
        total = m.T @ m if total is None else total + m.T @ m
    return total


def fit_whitening(vectors: DataFrame, column: str, most: int) -> Whitening | None:
    """Learn at most `most` components from the arrays in `column` of all rows.

    They hold numbers without nulls, NaN or infinity; sums of whole numbers are exact.
    Arrays of another length than most take no part, null and empty ones neither.
    Components without variance are left out, so a table of equal vectors has none.
    None stands for a table without vectors. Memory grows with the square of the
    dimensions, not with the rows.
    """
    size = F.size(column)
    usual = vectors.filter(size > 0).groupBy(size.alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return None
    dims = usual["dims"]
    rows = vectors.filter(size == dims).select(column)

    def add_up(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray] | None:
        parts = [(len(m), m.sum(axis=0)) for m in _matrices(batches, dims)]
        return _totals(parts) if parts else None

    count, sums = fold_tasks(rows, add_up, _totals)

    def spectrum(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray] | None:
        # a triangle of at most `dims` rows has the same products as all rows so far
        triangle = np.empty((0, dims))
        for matrix in _matrices(batches, dims):
            triangle = np.linalg.qr(np.vstack([triangle, _centred(matrix, count, sums)]), mode="r")
        if not len(triangle):
            return None
        values, basis = np.zeros(dims), np.eye(dims)
        for vector in triangle:
            values, basis = add_vector(values, basis, vector)
        return values, basis

    _, basis = fold_tasks(rows, spectrum, _add_spectra)

    def projected(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        return _gram(_centred(m, count, sums) @ basis for m in _matrices(batches, dims))

    variances, turns = np.linalg.eigh(fold_tasks(rows, projected, sum) / count)
    order = np.argsort(-variances, kind="stable")
    kept = [i for i in order[:most] if variances[i] > LEAST_SHARE * variances[order[0]]]
    return Whitening(count, sums, variances[kept], basis @ turns[:, kept], float(variances.sum()))


def _totals(parts: Iterable[tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
    counts, sums = zip(*parts, strict=True)
    return sum(counts), np.sum(sums, axis=0)


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add `whitened` to every row of `vectors`: its components, or null where `column` isn't as long as the model's.

    A column of that name is replaced.
    """
    vectors = vectors.drop("whitened")
    names, dims = vectors.columns, len(model.sums)
    place = names.index(column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column(place)), dims), False)
            rows = [model.apply(m) for m in _matrices(iter([batch.filter(fits)]), dims, place)]
            values = iter(rows[0]) if rows else iter(())
            lists = [next(values) if fit else None for fit in fits.to_pylist()]
            added = pa.array(lists, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, added], [*names, "whitened"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(apply, f"{schema}, whitened array<double>")


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of `whitened` is from the identity at most, over all its entries."""

    def moments(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray] | None:
        parts = [(m.shape[0], np.vstack([m.sum(axis=0), m.T @ m])) for b in batches if b.num_rows for m in [_square(b)]]
        return _totals(parts) if parts else None

    found = fold_tasks(whitened.filter(F.size("whitened") > 0).select("whitened"), moments, _totals)
    if found is None:
        return None
    count, (sums, *products) = found
    mean = sums / count
    return float(np.abs(np.array(products) / count - np.outer(mean, mean) - np.eye(len(mean))).max())


def _square(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
