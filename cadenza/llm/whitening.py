"""Whitened leading components of embeddings, without forming their covariance matrix.

Entries are taken as whole steps of 1/256. The components are the covariance's leading eigenvectors over
the distinct vectors, found by Chebyshev-filtered subspace iteration:

1. A pass over the stored vectors multiplies their covariance with a narrow block of columns. Each task
   adds up its own rows, so what is shuffled does not grow with the vectors.
2. A short Lanczos run brackets the spectrum. Ritz values of the block then say where its unwanted part ends.
3. Each round applies a Chebyshev polynomial of the covariance to the block, one pass a degree. It stays
   small on the unwanted part and grows fast above it. QR and a Rayleigh-Ritz step follow.
4. The rounds end when the residuals of all wanted components certify them. If they don't in
   ``ROUNDS`` rounds, the block is doubled; a block as wide as the vectors needs no filter.

Defined results: vectors that are NULL or hold a NULL, NaN or infinite entry are left out; shorter vectors
are filled up with zeros; repeated rows are all returned but count once in the covariance; components
without variance are not returned, so equal vectors have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import Scratch

STEPS = 256
BLOCK = 16
DEGREE = 10
ROUNDS = 12
LANCZOS = 10
# Largest residual of a certified component, as a share of the largest eigenvalue.
TOLERANCE = 2e-14
# Eigenvalues below this share of the whole variance are rounding errors.
NO_VARIANCE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """``directions`` holds a unit eigenvector in each column, ``variances`` their eigenvalues."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whole_steps(vector: str | Column) -> Column:
    """Entries rounded down to steps of 1/256, as long numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def is_finite(vector: str | Column) -> Column:
    """True for vectors of finite entries only."""
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.coalesce(~F.exists(vector, odd), F.lit(False))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], kind: str) -> np.ndarray:
    """The sum of ``part(matrix)`` over all vectors, as a matrix of the given shape."""
    names = [f"c{j}" for j in range(shape[1])]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(batch)) for batch in batches if batch.num_rows), np.zeros(shape, kind))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0])), *map(pa.array, total.T)], ["dimension", *names])

    sql_kind = {"int64": "long", "float64": "double"}[kind]
    parts = vectors.select("x").mapInArrow(add_up, "dimension long, " + ", ".join(f"{n} {sql_kind}" for n in names))
    rows = parts.groupBy("dimension").agg(*[F.sum(n).alias(n) for n in names]).collect()
    return np.array([row[1:] for row in sorted(rows)], kind).reshape(shape)


def _spectrum_bounds(product: Product, start: np.ndarray) -> tuple[float, float]:
    """The least and largest Ritz value of a short Lanczos run."""
    basis = [start / np.linalg.norm(start)]
    images = []
    while True:
        images.append(product(basis[-1][:, None])[:, 0])
        known = np.array(basis).T
        rest = images[-1] - known @ (known.T @ images[-1])
        rest -= known @ (known.T @ rest)
        size = np.linalg.norm(rest)
        if len(basis) == min(LANCZOS, len(start)) or size <= NO_VARIANCE * np.linalg.norm(images[-1]):
            projected = known.T @ np.array(images).T
            values = np.linalg.eigvalsh((projected + projected.T) / 2)
            return max(0.0, float(values[0])), float(values[-1])
        basis.append(rest / size)


def _filtered(product: Product, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times the block: at most 1 in size for eigenvalues in [low, high]."""
    centre, half = (high + low) / 2, (high - low) / 2
    before, now = block, (product(block) - centre * block) / half
    for _ in range(DEGREE - 1):
        before, now = now, 2 * (product(now) - centre * now) / half - before
    return now


def leading_eigenvectors(product: Product, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of the symmetric matrix that ``product`` multiplies with."""
    random = np.random.default_rng(7)
    width, rounds = min(dimensions, max(BLOCK, 2 * wanted)), 0
    block = np.linalg.qr(random.standard_normal((dimensions, width)))[0]
    low, top = _spectrum_bounds(product, random.standard_normal(dimensions)) if width < dimensions else (0.0, 0.0)
    while True:
        image = product(block)
        projected = block.T @ image
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if width == dimensions or residuals.max() <= TOLERANCE * max(top, values[0]):
            return values[:wanted], block[:, :wanted]
        if rounds == ROUNDS:
            more = min(width, dimensions - width)
            block, width, rounds = np.hstack([block, random.standard_normal((dimensions, more))]), width + more, 0
            block = np.linalg.qr(block)[0]
            continue
        high = max(values[-1], low + NO_VARIANCE * values[0])
        block = np.linalg.qr(_filtered(product, block, low, high))[0]
        rounds += 1


def fit_whitening(distinct: DataFrame, dimensions: int, components: int) -> Whitening:
    """The whitening of a stored table of distinct vectors ``x`` of equal length."""
    count = distinct.count()
    if not count or not dimensions:
        return Whitening(count, np.zeros(dimensions, np.int64), np.zeros((dimensions, 0)), np.zeros(0), 0.0, 0.0)
    sums, squares = _summed(distinct, lambda x: np.stack([x.sum(0), (x * x).sum(0)], 1), (dimensions, 2), "int64").T
    spread = count * sum(map(int, squares)) - sum(int(s) ** 2 for s in sums)
    total, mean = spread / count**2, sums / count

    def product(columns: np.ndarray) -> np.ndarray:
        part = lambda x: (x - mean).T @ ((x - mean) @ columns)
        return _summed(distinct, part, columns.shape, "float64") / count

    variances, directions = leading_eigenvectors(product, dimensions, min(components, dimensions))
    real = variances > NO_VARIANCE * total
    variances, directions = variances[real], directions[:, real]
    found = len(variances)
    error = 0.0
    if found:
        scaled = directions / np.sqrt(variances)
        covariance = _summed(distinct, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), (found, found), "float64") / count
        error = float(np.abs(covariance - np.eye(found)).max())
    return Whitening(count, sums, directions, variances, total, error)


def whiten(vectors: DataFrame, scratch: Scratch, id_column: str, vector: str, components: int = 4) -> tuple[DataFrame, Whitening]:
    """(id, deviation, whitened) for every finite vector, and the whitening itself.

    ``whitened`` lists the vector's value on each component, the one with most variance first.
    ``deviation`` is the exact sum of squares of count * x - sums, a decimal of 38 digits.
    """
    steps = vectors.where(is_finite(vector)).select(F.col(id_column).alias("id"), whole_steps(vector).alias("x"))
    stored = scratch.store(steps, "steps")
    dimensions = stored.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("x")))
    every = stored.select("id", filled.alias("x"))
    fit = fit_whitening(scratch.store(every.select("x").distinct(), "distinct"), dimensions, components)
    mean, scaled = fit.sums / max(fit.count, 1), fit.directions / np.sqrt(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                values = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
                columns = [batch.column("id"), pa.array((x * x).sum(1)), pa.array(x @ fit.sums), values]
                yield pa.RecordBatch.from_arrays(columns, ["id", "squares", "with_sums", "whitened"])

    kind = stored.schema["id"].dataType.simpleString()
    exact = lambda value: F.lit(str(value)).cast("decimal(38,0)") if isinstance(value, int) else F.col(value).cast("decimal(20,0)")
    deviation = (
        exact(fit.count**2) * exact("squares") - exact(2 * fit.count) * exact("with_sums") + exact(sum(int(s) ** 2 for s in fit.sums))
    )
    projected = every.mapInArrow(project, f"id {kind}, squares long, with_sums long, whitened array<double>")
    return projected.select(F.col("id").alias(id_column), deviation.cast("decimal(38,0)").alias("deviation"), "whitened"), fit
