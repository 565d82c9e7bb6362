"""Whitening of embeddings: uncorrelated components of equal variance, largest first.

Spark sums up the covariance exactly, in whole numbers. Its eigenvectors are found in single
precision, which is quick, and then corrected by matrix products in extended precision (Ogita
and Aishima, "Iterative refinement for symmetric eigenvalue decomposition", 2018 and 2019).
Where eigenvalues lie too close together for that to part their vectors, the small matrix of
the cluster alone is solved again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = 1024
OFFSET = 100_000
COMPONENTS = 8
# Larger entries count as this, so that sums of squares stay whole numbers of 38 digits.
LARGEST = 1 << 40
MAX_PASSES = 30


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a small symmetric matrix.

    Starts from single precision; each pass about doubles the number of right digits.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).max(initial=0.0)) or 1.0
    exact = np.asarray(matrix, dtype=np.longdouble) / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(size, dtype=np.longdouble)
    values, change = np.zeros(size, dtype=np.longdouble), np.inf
    # The matrix itself is known to double precision; closer eigenvalues than that are equal.
    rounding = 4 * size * np.finfo(float).eps
    for _ in range(MAX_PASSES):
        slack = one - vectors.T @ vectors
        turned = vectors.T @ (exact @ vectors)
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(slack))
        off = np.abs(turned - np.diag(values)).max(initial=0.0)
        near = max(2 * size * (off + np.abs(slack).max(initial=0.0)), rounding)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        fix = np.where(apart, (turned + values[None, :] * slack) / np.where(apart, gaps, 1), slack / 2)
        vectors = vectors + vectors @ fix
        if off > rounding:
            vectors = _part_clusters(exact, vectors, values, near)
        before, change = change, np.abs(fix).max(initial=0.0)
        if off <= rounding and change >= before / 2:
            break
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


def _part_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, near: float) -> np.ndarray:
    """Turn the vectors of eigenvalues closer than ``near`` by the solution of their own small matrix."""
    order = np.argsort(values, kind="stable")
    ends = np.flatnonzero(np.diff(values[order]) > near) + 1
    out = vectors.copy()
    for cluster in np.split(order, ends):
        if len(cluster) > 1:
            # Less their common value, so that the small differences keep all their digits.
            part = vectors[:, cluster]
            inner = part.T @ (matrix @ part) - values[cluster].mean() * (part.T @ part)
            size = float(np.abs(inner).max())
            if size:
                turn = np.linalg.eigh((inner / size).astype(float))[1].astype(np.longdouble)
                out[:, cluster] = part @ (turn @ (3 * np.eye(len(cluster)) - turn.T @ turn) / 2)
    return out


def _usable(vector: str) -> Column:
    """True for vectors whose entries are all finite numbers."""
    bad = F.exists(F.col(vector), lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length in whole units, one per line."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    units = np.clip(np.floor(entries * UNITS), -LARGEST, LARGEST) + OFFSET
    return units.reshape(len(column), -1)


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], exact: bool) -> list:
    """Sum ``measure`` of the vectors, element by element, over all rows.

    Each task adds up its own rows; Spark adds up the tasks' sums per element, so the driver
    gets one number per element however many tasks there are.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_matrix(batch.column(0)))
                part = np.array([int(v) for v in part], dtype=object) if exact else part
                total = part if total is None else total + part
        if total is not None:
            kind = pa.decimal128(38, 0) if exact else pa.float64()
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), kind)], ["at", "value"])

    kind = "decimal(38,0)" if exact else "double"
    sums = rows.select("vector").mapInArrow(add_up, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return [r.value for r in sorted(sums.collect())]


@dataclass
class Whitening:
    """Fitted whitening: ``centre`` per entry, ``vectors`` with one column per component."""

    rows: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    @property
    def centre(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])

    def project(self, units: np.ndarray) -> np.ndarray:
        """Components of vectors in units; not a number for a component without variance."""
        spread = np.where(self.values > 0, self.values, np.nan)
        return (units - self.centre) @ self.vectors / np.sqrt(spread)


def _products(vectors: np.ndarray) -> np.ndarray:
    """Sums of the products of every two entries, the upper half of their matrix."""
    return (vectors.T @ vectors)[np.triu_indices(vectors.shape[1])]


def _square(upper: list[float], size: int) -> np.ndarray:
    out = np.zeros((size, size))
    out[np.triu_indices(size)] = upper
    return out + np.triu(out, 1).T


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to ``rows`` with usable vectors of one length in column ``vector``; None without rows.

    Products are summed about the rounded mean, so they are small whole numbers and exact.
    """
    first = _total(rows, lambda x: np.append(x.sum(axis=0), len(x)), exact=True)
    if not first:
        return None
    *sums, n = (int(v) for v in first)
    middle = np.array([round(s / n) for s in sums], dtype=float)
    left = np.array([(s - n * int(m)) / n for s, m in zip(sums, middle, strict=True)])
    products = _total(rows, lambda x: _products(x - middle), exact=True)
    covariance = _square([int(p) / n for p in products], len(sums)) - np.outer(left, left)
    values, vectors = symmetric_eigen(covariance)
    trace, kept = float(np.trace(covariance)), min(components, len(values))
    # Rounding leaves tiny values, of either sign, where there is no variance at all.
    values = np.where(values > trace * 1e-14, values, 0.0)
    model = Whitening(n, sums, vectors[:, :kept], values[:kept], values[:kept] / trace if trace else np.zeros(kept))
    live = model.values > 0
    if live.any():
        white = _total(rows, lambda x: _products(model.project(x)[:, live]), exact=False)
        size = int(live.sum())
        model.identity_error = float(np.abs(_square([w / n for w in white], size) - np.eye(size)).max())
    return model


def whiten(vectors: DataFrame, key: str = "id", vector: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: its whitened value, and figures of the fit.

    An entry c counts as the whole number floor(1024 c) + 100000. Vectors that are null, empty
    or hold null or non-finite entries are left out, and so are those whose length isn't the most
    frequent one (of equally frequent ones, the longest). The fit is over all others, repeated
    rows included. ``deviation`` is the exact squared distance from the mean times the squared
    number of rows. A component without variance has a null ``whitened``. Without usable rows the
    result is empty. Null and repeated keys are kept as they are; other columns are dropped.
    """
    entries = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).alias("id"), entries.alias("vector")).where(_usable("vector") & (F.size("vector") > 0))
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width"))
    width = widths.first()
    rows = rows.where(F.size("vector") == (width.width if width else 0))
    model = fit(rows, components)
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units = _matrix(batch.column(1))
            white, kept = model.project(units), len(model.values)
            deviation = _deviations(units, model)
            rows_at = np.repeat(np.arange(len(batch)), kept)
            flat = white.ravel()
            yield pa.record_batch([
                batch.column(0).take(pa.array(rows_at)), pa.array(np.tile(np.arange(1, kept + 1), len(batch)), pa.int32()),
                pa.array(np.full(len(flat), model.rows), pa.int64()),
                pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(rows_at)),
                pa.array(flat, pa.float64(), mask=np.isnan(flat)), pa.array(np.tile(model.explained, len(batch)), pa.float64()),
                pa.array([model.identity_error] * len(flat), pa.float64()),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, schema)


def _deviations(units: np.ndarray, model: Whitening) -> list[int]:
    """Exact squared distances from the mean, times the squared number of rows."""
    bound = model.rows * (np.abs(units).max() + np.abs(model.centre).max() + 1)
    if bound * bound * units.shape[1] < 2**63:
        away = units.astype(np.int64) * model.rows - np.array(model.sums, dtype=np.int64)
        return (away * away).sum(axis=1).tolist()
    away = units.astype(np.int64).astype(object) * model.rows - np.array(model.sums, dtype=object)
    return (away * away).sum(axis=1).tolist()
