"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first rounded to a grid of whole numbers, so their sums are exact and do
not depend on how rows are spread over tasks.

The eigenvectors of the covariance come in three steps. Every task keeps the spectrum
of the rows it has seen: each row, centred, changes it by one rank-one update, whose
new eigenvalues are the roots of a secular equation; directions that the row leaves
alone are deflated. Spectra of tasks are then combined, a few at a time, by adding the
eigenvectors of one to the other, again as rank-one updates. The outcome is close, but
carries the rounding of all updates. A last pass over all rows projects their exact
covariance on it and solves that small problem (Rayleigh-Ritz).

What is sent about is one spectrum a task, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.session import staged

STEPS = 64  # grid steps in a unit
ORIGIN = 1_000_000  # grid value of 0
COMPONENTS = 32
FAN_IN = 16  # spectra that one task combines
_ROWS = 4096  # rows of one matrix product
_EPS = np.finfo(float).eps
_CLOSE = 1e-12  # a root is found when the terms of its equation cancel to this part of their size


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Roots of 1 + sum(weights / (poles - x)), as a matrix: row i holds poles minus root i.

    Poles rise and differ, weights are positive. Each root lies between its pole and
    the next. It is sought as a distance from the nearer of both, so that differences
    to the poles keep their digits.
    """
    k = len(poles)
    right = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + right) / 2
    near_left = 1 + (weights / (poles - middle[:, None])).sum(axis=1) >= 0
    near_left[-1] = True
    origin = np.where(near_left, poles, right)
    gaps = poles - origin[:, None]
    half = (right - poles) / 2
    low, high = np.where(near_left, 0, -half), np.where(near_left, half, 0)
    high[-1] = right[-1] - poles[-1]
    own, following = np.arange(k), np.minimum(np.arange(k) + 1, k - 1)
    left_side = np.tri(k)
    x = (low + high) / 2
    for _ in range(80):
        distance = gaps - x[:, None]
        terms = weights / distance
        whole = terms.sum(axis=1)
        value = 1 + whole
        settled = np.abs(value) <= _CLOSE * (1 + whole - 2 * np.vecdot(terms, left_side))  # terms left of a root are negative
        if settled.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value > 0, x, high)
        # The sum is replaced by two fractions, one at each neighbouring pole, with the same value and slopes.
        slopes = terms / distance
        slope_left, slope = np.vecdot(slopes, left_side), slopes.sum(axis=1)
        to_left, to_right = distance[own, own], distance[own, following]
        c = value - to_left * slope_left - to_right * (slope - slope_left)
        a = (to_left + to_right) * value - to_left * to_right * slope
        b = to_left * to_right * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = to_left[-1] + to_left[-1] ** 2 * slope[-1] / (value[-1] - to_left[-1] * slope[-1])
            moved = x + step
            inside = (moved > low) & (moved < high)
        x = np.where(settled, x, np.where(inside, moved, (low + high) / 2))
    return gaps - x[:, None]


def add_outer_product(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of ``basis @ diag(values) @ basis.T + outer(vector, vector)``; values rise in both."""
    along = basis.T @ vector
    size = along @ along
    if not size:
        return values, basis
    small = 8 * _EPS * max(values[-1], size)
    # Equal eigenvalues leave their directions free: turn them so that the vector has a share in one only.
    edges = np.flatnonzero(np.diff(values) > small) + 1
    if len(edges) + 1 < len(values):
        basis = basis.copy()
        for first, last in zip([0, *edges], [*edges, len(values)], strict=True):
            length = np.sqrt(along[first:last] @ along[first:last])
            if last - first > 1 and length:
                mirror = along[first:last].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                part = basis[:, first:last]
                part -= np.outer(part @ mirror, mirror * (2 / (mirror @ mirror)))
                along[first: last - 1], along[last - 1] = 0, -np.copysign(length, along[last - 1])
    moving = np.flatnonzero(np.abs(along) * np.sqrt(size) > small)
    if not len(moving):
        return values, basis
    poles, share = values[moving], along[moving]
    distance = _secular_roots(poles, share * share)  # row: new eigenvalue, column: old one
    # Shares for which the roots found are exact, so that the new eigenvectors are orthogonal.
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, -1)
    exact = np.copysign(np.sqrt(np.abs(np.prod(distance / apart, axis=0))), share)
    turn = exact / distance
    turn /= np.sqrt((turn * turn).sum(axis=1, keepdims=True))
    new_values, new_basis = values.copy(), basis.copy()
    new_values[moving] = poles - np.diagonal(distance)
    new_basis[:, moving] = basis[:, moving] @ turn.T
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_basis[:, order]


@dataclass
class Spectrum:
    """Number and sums of grid vectors, and eigenvalues and eigenvectors of their scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Take in ``n`` vectors that all lie at their mean."""
        if self.n:
            apart = (sums - ORIGIN * n) / n - (self.sums - ORIGIN * self.n) / self.n
            self.values, self.basis = add_outer_product(self.values, self.basis, apart * np.sqrt(self.n / (self.n + n) * n))
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, vector: np.ndarray) -> None:
        self._shift(1, vector)

    def merge(self, other: Spectrum) -> None:
        for value, direction in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                self.values, self.basis = add_outer_product(self.values, self.basis, direction * np.sqrt(value))
        self._shift(other.n, other.sums)


_SPECTRA = "task long, n long, sums array<long>, eigenvalues array<double>, basis array<double>"


def _row(task: int, s: Spectrum) -> dict:
    return {"task": task, "n": s.n, "sums": s.sums, "eigenvalues": s.values, "basis": s.basis.ravel()}


def _record(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([("task", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())),
                        ("eigenvalues", pa.list_(pa.float64())), ("basis", pa.list_(pa.float64()))])
    return pa.RecordBatch.from_pylist(rows, schema)


def _spectrum(row: dict) -> Spectrum:
    width = len(row["sums"])
    return Spectrum(row["n"], np.array(row["sums"]), np.array(row["eigenvalues"]), np.array(row["basis"]).reshape(width, width))


def _task_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = None
    for batch in batches:
        for vector in _matrix(batch.column("x")):
            seen = seen or Spectrum.empty(len(vector))
            seen.add(vector)
        task = batch.column("task")[0].as_py() if len(batch) else 0
    if seen:
        yield _record([_row(task, seen)])


def _combine(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: r["task"])
    total = _spectrum(rows[0])
    for row in rows[1:]:
        total.merge(_spectrum(row))
    return pa.Table.from_batches([_record([_row(rows[0]["task"] // FAN_IN, total)])])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def on_grid(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Key and grid vector ``x`` of every usable row.

    A vector that is null or empty, or holds null or a non-finite number, is left out,
    as is one whose length is not the most frequent one of the table (the greatest of these).
    """
    entry = F.col(vector).cast("array<double>")
    finite = F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    rows = embeddings.select(F.col(key), entry.alias("entries")).where((F.size("entries") > 0) & finite)
    rows = staged(rows.select(key, F.transform("entries", lambda c: F.floor(c * STEPS) + ORIGIN).alias("x")), "grid-vectors")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("x") == (usual["width"] if usual else 0))


@dataclass
class Whitener:
    """Mean as n and sums, then for each component its direction, variance, and share in the whole variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Components of grid vectors; those without variance are 0."""
        scale = np.divide(1, np.sqrt(self.variances), out=np.zeros_like(self.variances), where=self.variances > 0)
        return self.centred(x) @ self.directions * scale


def _covariance(grid: DataFrame, n: int, width: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of what ``project`` makes of centred rows, added up by the cluster."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                made = project(_matrix(batch.column("x").slice(first, _ROWS)))
                total += made.T @ made
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "total"])

    cells = grid.select("x").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(width * width)
    out[cells.column("cell").to_numpy()] = cells.column("total").to_numpy()
    return out.reshape(width, width) / n


def fit(grid: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Principal components of all vectors of ``grid`` (column ``x``), by falling variance; None if there are no rows."""
    spectra = staged(grid.select("x", F.spark_partition_id().cast("long").alias("task")).mapInArrow(_task_spectra, _SPECTRA), "spectra")
    last = spectra.agg(F.max("task")).first()[0]
    if last is None:
        return None
    while True:
        spectra = staged(spectra.groupBy(F.floor(F.col("task") / FAN_IN)).applyInArrow(_combine, _SPECTRA), "spectra")
        last //= FAN_IN
        if not last:
            break
    rough = _spectrum(spectra.toArrow().to_pylist()[0])
    mean = Whitener(rough.n, rough.sums, rough.basis, rough.values, rough.values)
    values, turn = np.linalg.eigh(_covariance(grid, rough.n, len(rough.sums), lambda x: mean.centred(x) @ mean.directions))
    order = np.argsort(-values, kind="stable")
    variances = np.where(values > len(values) * _EPS * values.max(), values, 0)[order]
    explained = variances / (variances.sum() or 1)
    kept = slice(0, components)
    return Whitener(rough.n, rough.sums, (rough.basis @ turn[:, order])[:, kept], variances[kept], explained[kept])


def identity_error(grid: DataFrame, model: Whitener) -> float:
    """How far the whitened vectors' covariance is from the identity, at its worst entry; components without variance are left out."""
    found = _covariance(grid, model.n, len(model.variances), model.whitened)
    return float(np.abs(found - np.diag((model.variances > 0).astype(float))).max())


def _squared_distance(apart: np.ndarray) -> pa.Array:
    """Exact sums of squares of whole numbers; fails where one needs more than 64 bits."""
    if (apart.astype(float) ** 2).sum(axis=1).max(initial=0) > 2.0**62:
        apart = apart.astype(object)
    return pa.array((apart * apart).sum(axis=1).tolist(), pa.int64())


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened components of every usable vector of ``embeddings``, one row each.

    Columns: the key, component (from 1, by falling variance), n (vectors used),
    deviation (squared distance of the vector from the mean, times n squared, exact),
    whitened, explained (the component's share in the whole variance) and
    identity_error. ``on_grid`` says which vectors are left out; repeated rows count as
    often as they occur. A component without any variance is 0 in all rows. Other
    columns are ignored.
    """
    grid = on_grid(embeddings, key, vector)
    kind = embeddings.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(grid, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(grid, model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                x = _matrix(part.column("x"))
                values = model.whitened(x)
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1])
                yield pa.record_batch([part.column(key), _squared_distance(model.n * x - model.sums),
                                       pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], names=[key, "deviation", "parts"])

    rows = grid.mapInArrow(whiten, f"`{key}` {kind}, deviation long, parts array<double>")
    share = F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("place") + 1)
    return (rows.select(key, "deviation", F.posexplode("parts").alias("place", "whitened"))
            .select(key, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    share.alias("explained"), F.lit(error).alias("identity_error")))
