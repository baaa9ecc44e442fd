"""Whitening of embeddings: uncorrelated components of variance one, by shifted CholeskyQR.

The centred vectors, one per row, are factored into orthonormal rows Q and a small triangle R. A pass over the
data adds up Q'Q, whose Cholesky factor makes Q more orthonormal in the next pass by a triangular solve. The first
factor is shifted, so that nearly dependent dimensions don't break it. R is the product of all factors, and its
singular value decomposition gives the components. Squares of the data are never decomposed themselves, so small
components keep their digits. Only matrices of the dimensions' size reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelstats.session import ship_library

_MAX_PASSES = 5
_ROUNDING = np.finfo(np.float64).eps


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """A vector in whole numbers: ``floor(scale * entry) + offset`` (array of long).

    Null if the vector is null or holds an entry that is null or not finite.
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * scale).cast("long") + offset))


@dataclass(frozen=True)
class _Centre:
    """The number of vectors and the exact sum of each dimension."""

    n: int
    sums: tuple[int, ...]

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector less the sums, exactly: as integers of 64 bits if they fit, else of any size."""
        near = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n for s in self.sums], dtype=np.int64)
        offsets = vectors - near
        if (int(np.abs(offsets).max(initial=0)) + 1) * self.n >= 1 << 62:
            offsets = offsets.astype(object)
        return offsets * self.n - rest

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.scaled(vectors) / self.n).astype(np.float64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``X`` with ``X @ upper = rows``, column by column."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _gram(vectors: DataFrame, size: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``Y'Y`` over all vectors, where ``Y = of_rows(vectors)`` has ``size`` columns."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = of_rows(_matrix(batch["x"]))
                total += y.T @ y
        yield pa.record_batch({"row": np.arange(size, dtype=np.int32), "cells": list(total)})

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"row": rows["row"][:1], "cells": [_matrix(rows["cells"].combine_chunks()).sum(axis=0)]})

    shape = "row int, cells array<double>"
    rows = vectors.select("x").mapInArrow(part, shape).groupBy("row").applyInArrow(add, shape).toArrow()
    return _matrix(rows.sort_by("row")["cells"].combine_chunks())


def _centre(vectors: DataFrame) -> _Centre:
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _matrix(batch["x"]).sum(axis=0)
                yield pa.record_batch({"n": [batch.num_rows], "sums": [total]})

    parts = vectors.select("x").mapInArrow(part, "n long, sums array<long>").select("n", F.posexplode("sums"))
    sums = parts.groupBy("pos").agg(F.sum("n"), F.sum(F.col("col").cast("decimal(38,0)"))).orderBy("pos").collect()
    if len({n for _, n, _ in sums}) > 1:
        raise ValueError("the vectors differ in length")
    return _Centre(sums[0][1] if sums else 0, tuple(int(s) for *_, s in sums))


def _triangle(gram: np.ndarray, n: int) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix of n rows, shifted if it isn't safely positive."""
    size = len(gram)
    least, *_, most = np.linalg.eigvalsh(gram)
    shift = 11 * (n * size + size * (size + 1)) * _ROUNDING * most
    return np.linalg.cholesky(gram + (least <= shift) * shift * np.eye(size)).T


def _factor(vectors: DataFrame, centre: _Centre) -> np.ndarray:
    """``R`` with ``R'R = Y'Y`` for the centred vectors ``Y``."""
    size, factors = len(centre.sums), []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        rows = centre.centred(x)
        for upper in factors:
            rows = _solve_rows(rows, upper)
        return rows

    for _ in range(_MAX_PASSES):
        gram = _gram(vectors, size, orthogonalised)
        weights, axes = np.linalg.eigh(gram)
        if factors and np.minimum(np.abs(weights), np.abs(weights - 1)).max() < 1e-12 * size:
            break  # orthonormal, but for directions in which no vector extends
        if not gram.any():
            break
        factors.append(_triangle(gram, centre.n))
    composed = (axes * np.sqrt(weights.clip(0))).T  # what the last pass still found off
    for upper in reversed(factors):
        composed = composed @ upper
    return composed


def whiten(vectors: DataFrame, id_column: str, vector: str, components: int = 32) -> DataFrame:
    """``(<id_column>, component, n, deviation, whitened, explained, identity_error)`` for each vector and component.

    ``vector`` holds whole numbers (see ``fixed_point``), so means are exact; rows where it is null are left
    out. Components are the unit eigenvectors of the ``n`` vectors' covariance (divisor n), from 1 in falling order of
    their share of the variance, ``explained``. ``whitened`` is the centred vector along the component, over its
    standard deviation. ``deviation`` sums the squares of n times the vector less all vectors' sum; it is exact, and
    null beyond 64 bits. ``identity_error`` is how far the covariance of all whitened values is from the identity at most.

    Vectors of fewer dimensions have as many components as dimensions. Where no variance is left, ``whitened`` is
    null. Repeated rows count each time. Vectors of different lengths are an error.
    """
    ship_library(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("x")).where("x is not null")
    centre = _centre(rows)
    size = min(components, len(centre.sums))
    if size:
        _, spread, axes = np.linalg.svd(_factor(rows, centre))
        shares = (spread**2 / (np.sum(spread**2) or 1))[:size]
        real = int(np.sum(spread[:size] > len(spread) * 10 * _ROUNDING * spread[0]))
        to_whitened = axes[:real].T / spread[:real] * np.sqrt(centre.n)
        covariance = _gram(rows, real, lambda x: centre.centred(x) @ to_whitened) / centre.n if real else np.zeros((0, 0))
        error = float(np.abs(covariance - np.eye(real)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows * bool(size), 4096):
                part = batch.slice(start, 4096)
                scaled = centre.scaled(_matrix(part["x"]))
                most = int(np.abs(scaled).max(initial=0))
                exact = scaled if most**2 * scaled.shape[1] < 1 << 63 else scaled.astype(object)
                deviation = [d if d < 1 << 63 else None for d in (exact**2).sum(axis=1).tolist()]
                whitened = np.full((len(scaled), size), np.nan)
                whitened[:, :real] = (scaled / centre.n).astype(np.float64) @ to_whitened
                each = np.repeat(np.arange(len(scaled)), size)
                yield pa.record_batch({
                    id_column: part["id"].take(pa.array(each)),
                    "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(scaled)),
                    "n": np.full(len(each), centre.n),
                    "deviation": pa.array(deviation, pa.int64()).take(pa.array(each)),
                    "whitened": pa.array(whitened.ravel(), from_pandas=True),
                    "explained": np.tile(shares, len(scaled)),
                    "identity_error": np.full(len(each), error),
                })

    names = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    own = StructType([StructField(id_column, rows.schema["id"].dataType)])
    return rows.mapInArrow(project, StructType(own.fields + StructType.fromDDL(names).fields))
