"""Array-of-double vector expressions: dot products, norms and cosine similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: str | Column, b: str | Column) -> Column:
    """Sum of element products, added left to right in vector order."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a: str | Column) -> Column:
    """L2 norm: square root of the left-to-right sum of squares."""
    squares = F.aggregate(_col(a), F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)
    return F.sqrt(squares)


def cosine(a: str | Column, b: str | Column, norm_a: Column | None = None, norm_b: Column | None = None) -> Column:
    """dot(a, b) / (|a| * |b|); 0.0 when either norm is zero; unequal lengths fail the job.

    Pass precomputed norms to avoid recomputing them for every pair.
    """
    va, vb = _col(a), _col(b)
    na = norm(va) if norm_a is None else norm_a
    nb = norm(vb) if norm_b is None else norm_b
    mismatch = F.raise_error(F.lit("feature vectors differ in length")).cast("double")
    return (
        F.when(F.size(va) != F.size(vb), mismatch)
        .when((na == 0) | (nb == 0) | na.isNull() | nb.isNull(), F.lit(0.0))
        .otherwise(dot(va, vb) / (na * nb))
    )
