"""Joining many rows with a few rows per key when one key may hold a large part of the many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 16

# A key with at least this many rows is dealt over several partitions; at most so many such keys are.
HOT_ROWS = 20000
MOST_HOT_KEYS = 1000


def hot_keys(many: DataFrame, key: str, rows: int = HOT_ROWS) -> list:
    """The keys that hold at least ``rows`` rows, the largest ones if there are more than ``MOST_HOT_KEYS``."""
    counts = many.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= rows)
    return [row[0] for row in counts.orderBy(F.desc("__n"), key).limit(MOST_HOT_KEYS).collect()]


def spread_join(
    many: DataFrame, few: DataFrame, key: str, row_id: str, how: str = "inner", spread: int = SPREAD, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """``many.join(few, key, how)`` with the rows of a hot key dealt over ``spread`` partitions.

    Each row of ``many`` with a hot key draws a share of it from ``row_id``; the rows of ``few`` with that key
    are copied to every share. All other rows are sent once. ``how`` may be inner, left, left_semi or left_anti.
    ``many`` is read once more to find its hot keys.

    ``few`` is never broadcast: Spark's size estimate leaves the copies out, so even a large ``few`` looks small
    enough to be gathered on the driver.
    """
    hot = F.coalesce(F.col(key).isin(hot_keys(many, key, hot_rows)), F.lit(False))
    share = F.when(hot | F.col(key).isNull(), F.pmod(F.xxhash64(row_id), F.lit(spread)).cast("int")).otherwise(F.lit(0))
    shares = F.when(hot, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    copied = few.withColumn("__share", F.explode(shares)).hint("merge")
    return many.withColumn("__share", share).join(copied, [key, "__share"], how).drop("__share")
