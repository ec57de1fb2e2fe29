"""Whitening embeddings: principal components of equal variance, to double precision.

Entries are taken as whole numbers of 1/``scale``. Sums of whole numbers are exact, so the
covariance is the same for every order and partitioning of the rows, also where
the mean is far larger than the spread. Tasks multiply their rows in blocks small enough for exact
products of doubles, and Spark adds up the blocks.

The covariance matrix, whose size depends on the vectors' length alone, is solved on the driver:
eigenvectors in single precision are the start, and matrix multiplications in extended precision
correct them (Ogita and Aishima's iteration), which doubles the right digits each time. Eigenvalues too
close to be told apart at the start are solved again inside the space that they span, where their
differences are no longer small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.blocks import packed
from pitwall.workspace import materialize, new_work_dir

#: Vectors with an entry of this size or more, in units of 1/scale, are left out like infinite ones.
TOO_LARGE = 2.0**40
#: Entries handled at a time.
SLICE = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of all vectors: their count, exact sums and components."""

    scale: int
    n: int
    sums: list[int]
    #: One column for each component, largest variance first.
    components: np.ndarray
    variances: np.ndarray
    #: Share of the total variance of each component; empty if nothing varies.
    explained: list[float]
    #: Largest entry of the whitened vectors' covariance that is off the identity.
    identity_error: float | None = None

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Whitened rows; components without variance give NaN."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        part = np.array([(s % self.n) / self.n for s in self.sums])
        spread = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return ((grid - whole) - part) @ self.components / spread


def whole_numbers(vectors: pa.Array, scale: int, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors as rows of whole numbers, by length, with their places in ``vectors``."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0))
    for d in np.unique(lengths[lengths > 0]):
        if length in (None, d):
            places = np.flatnonzero(lengths == d)
            step = max(1, SLICE // int(d))
            for start in range(0, len(places), step):
                at = places[start : start + step]
                values = vectors.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
                grid = np.floor(values.reshape(-1, d) * scale)
                good = (np.abs(grid) < TOO_LARGE).all(axis=1)  # false for NaN, which stands for NULL too
                yield at[good], grid[good].astype(np.int64)


def _pack(scale: int):
    """Each vector in the fewest bytes an entry that hold it, so equal vectors have equal bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grid in whole_numbers(batch["vector"], scale):
                size = np.maximum(grid.max(axis=1), -1 - grid.min(axis=1))
                widths = np.searchsorted([1 << 7, 1 << 15, 1 << 31], size, side="right")
                d = grid.shape[1]
                for w in np.unique(widths):
                    rows = grid[widths == w].astype(f"i{1 << w}")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), d, dtype=np.int32)), packed(rows.ravel(), np.arange(len(rows) + 1) * d)],
                        ["length", "vector"])

    return run


def _unpack(vectors: pa.Array, length: int) -> Iterator[np.ndarray]:
    sizes = np.asarray(pc.binary_length(vectors)) // length
    for width in np.unique(sizes):
        same = vectors.filter(pa.array(sizes == width))
        step = max(1, SLICE // length)
        for at in range(0, len(same), step):
            raw = b"".join(v.as_buffer() for v in same.slice(at, step))
            yield np.frombuffer(raw, dtype=f"i{width}").reshape(-1, length).astype(np.int64)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as Python integers. Products of doubles are exact below 2**53."""
    largest = max(int(np.abs(rows).max(initial=0)), 1)
    if largest >= 1 << 26:
        return rows.astype(object).T @ rows.astype(object)
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    step = (1 << 53) // largest**2
    for at in range(0, len(rows), step):
        part = rows[at : at + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _moments(length: int):
    """Sums of all products of two entries; an entry 1 in front adds the sums and the count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1,) * 2, dtype=object)
        for batch in batches:
            for grid in _unpack(batch["vector"], length):
                total += exact_products(np.column_stack([np.ones(len(grid), dtype=np.int64), grid]))
        i, j = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "value"])

    return run


def _spread(model: Whitening):
    """Sums of all products of two whitened entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.variances),) * 2)
        for batch in batches:
            for grid in _unpack(batch["vector"], len(model.sums)):
                white = model.project(grid)
                total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    return run


def refine(matrix: np.ndarray, vectors: np.ndarray, turns: int = 20) -> tuple[np.ndarray, np.ndarray, float]:
    """Correct approximate eigenvectors of a symmetric matrix by matrix multiplications.

    Returns the vectors, their eigenvalues, and the distance below which two eigenvalues
    could not be told apart; vectors of such eigenvalues only span the right space together.
    """
    n, eps = len(matrix), np.finfo(matrix.dtype).eps
    unit, size = np.eye(n, dtype=matrix.dtype), np.sqrt((matrix**2).sum())
    for _ in range(turns):
        skew = unit - vectors.T @ vectors
        image = vectors.T @ matrix @ vectors
        skew, image = (skew + skew.T) / 2, (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(skew))
        off = image - np.diag(values)
        close = 10 * (np.sqrt((off**2).sum()) + size * np.sqrt((skew**2).sum()))
        gap = values - values[:, None]
        apart = np.abs(gap) > close
        step = np.where(apart, (image + values * skew) / np.where(apart, gap, 1), skew / 2)
        vectors = vectors + vectors @ step
        rounding = n * eps * max(1, size / np.abs(gap[apart]).min(initial=size))
        if np.abs(step).max() <= 4 * rounding:
            break
    return vectors, values, close


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in extended precision, largest first, and unit eigenvectors as columns."""
    n = len(matrix)
    middle = np.trace(matrix) / n
    centred = matrix - middle * np.eye(n, dtype=matrix.dtype)
    size = np.abs(centred).max()
    if size <= n * np.finfo(matrix.dtype).eps * abs(middle) or n == 1:
        return np.full(n, middle), np.eye(n, dtype=matrix.dtype)
    centred = centred / size
    vectors = np.linalg.eigh(centred.astype(np.float32))[1].astype(matrix.dtype)
    vectors, values, close = refine(centred, vectors)
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1)
    groups = [g for g in groups if 1 < len(g) < n]
    for group in groups:
        span = vectors[:, group]
        inside = span.T @ (centred - values[group].mean() * np.eye(n, dtype=matrix.dtype)) @ span
        vectors[:, group] = span @ eigenvectors((inside + inside.T) / 2)[1]
    if groups:
        vectors, values, _ = refine(centred, vectors)
    vectors = vectors + vectors @ (np.eye(n, dtype=matrix.dtype) - vectors.T @ vectors) / 2  # turns of close vectors leave a trace
    order = np.argsort(-values, kind="stable")
    return values[order] * size + middle, vectors[:, order]


def _extended(value: int) -> np.longdouble:
    high = float(value)
    return np.longdouble(high) + np.longdouble(float(value - int(high)))


def fit_whitening(rows: DataFrame, vector_column: str = "embedding", components: int = 4, scale: int = 256) -> Whitening | None:
    """Learn the whitening of the distinct vectors in ``rows``; None if there is no usable vector.

    NULL and empty vectors, and those with NULL, infinite or huge entries, are left out. So are vectors
    of another length than most distinct vectors have (the greater length in a tie). A vector that many rows
    repeat counts once. Components beyond the vectors' length do not exist.
    """
    folder = new_work_dir(rows.sparkSession, "whitening")
    vectors = rows.select(F.col(vector_column).alias("vector"))
    fit = materialize(vectors.mapInArrow(_pack(scale), "length int, vector binary").distinct(), folder, "distinct")
    most = fit.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return None
    d = most["length"]
    fit = fit.where(F.col("length") == d).select("vector")
    found = fit.mapInArrow(_moments(d), "i bigint, j bigint, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    total = np.zeros((d + 1, d + 1), dtype=object)
    for row in found.collect():  # one row for each pair of dimensions
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = int(row["value"])
    n, sums = total[0, 0], total[0, 1:]
    products = n * total[1:, 1:] - np.outer(sums, sums)  # n * n times the covariance
    covariance = np.array([[_extended(v) for v in row] for row in products], dtype=np.longdouble) / _extended(n * n)
    values, vectors_ = eigenvectors(covariance)
    trace = _extended(int(np.trace(products))) / _extended(n * n)
    values = np.where(values > 1000 * d * np.finfo(np.longdouble).eps * trace, values, 0)[:components]
    model = Whitening(
        scale, n, [int(s) for s in sums], vectors_[:, :components].astype(np.float64), values.astype(np.float64),
        [float(v / trace) for v in values] if trace else [])
    varied = np.flatnonzero(model.variances > 0)
    if not len(varied):
        return model
    spread = fit.mapInArrow(_spread(model), "i bigint, j bigint, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    error = max(abs(r["value"] / n - (r["i"] == r["j"])) for r in spread.collect() if r["i"] in varied and r["j"] in varied)
    return Whitening(**{**model.__dict__, "identity_error": error})


def _whiten(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(model.sums)
        sums = np.array(model.sums, dtype=object)
        furthest = max(abs(s) for s in model.sums)
        for batch in batches:
            for at, grid in whole_numbers(batch["vector"], model.scale, d):
                largest = model.n * int(np.abs(grid).max(initial=0)) + furthest
                if d * largest**2 < 1 << 63:
                    away = ((model.n * grid - sums.astype(np.int64)) ** 2).sum(axis=1)
                    away = pa.array(away).cast(pa.decimal128(38, 0))
                else:
                    whole = ((model.n * grid.astype(object) - sums) ** 2).sum(axis=1)
                    away = pa.array([Decimal(v) if v < 10**38 else None for v in whole], pa.decimal128(38, 0))
                white = model.project(grid)
                bounds = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
                values = pa.array(white.ravel(), from_pandas=True)  # NaN becomes NULL
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(at)), away, pa.ListArray.from_arrays(bounds, values)], ["id", "deviation", "whitened"])

    return run


def whiten(rows: DataFrame, model: Whitening | None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whiten each usable vector: its id, ``deviation`` and ``whitened``, one entry for each component.

    ``deviation`` is the exact squared distance from the mean in whole numbers, times n * n; it is NULL from 10**38.
    An entry of ``whitened`` is NULL where a component has no variance. Rows that the model left out give no row;
    ids may be NULL or repeated. Without a model no row is returned.
    """
    source = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    kind = source.schema["id"].dataType.simpleString()
    run = _whiten(model) if model else lambda batches: iter(())
    return source.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", id_column)
