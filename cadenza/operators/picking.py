"""Keeping one row per key without a per-key sort.

A window ``row_number() == 1`` sorts every row of a key inside one task, so a key that
holds a third of the table becomes one huge task. Taking the minimum of a struct whose
leading fields are the ordering is an aggregation instead: Spark combines rows on the
map side first, so each task sends at most one row per key into the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``order`` lists ascending sort expressions; negate a numeric column to prefer high
    values. ``columns`` are the columns to keep (default: every non-key column). Keys
    come first in the result, then ``columns`` in the given order.
    """
    keep = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_fields = [expr.alias(f"__order{i}") for i, expr in enumerate(order)]
    payload = F.struct(*order_fields, *[F.col(c).alias(c) for c in keep])
    best = df.groupBy(*keys).agg(F.min(payload).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in keep])
