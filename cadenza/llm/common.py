"""Shared pieces of the corpus jobs: words, intermediate tables, size-checked joins and label folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import fresh_work_path

# Words are runs of characters other than the space and the ASCII controls 9 to 13.
WORD_GAP = r"[\x20\x09-\x0D]+"

# Largest table, in rows of a few fixed-width columns, that a join sends to every executor.
MAX_BROADCAST_ROWS = 500_000


def words_of(text: str | Column) -> Column:
    """The words of a text in order; none for NULL."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(column, F.lit("")), WORD_GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often a lambda inside reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def window_hashes(words: Column, width: int) -> Column:
    """A hash of every run of ``width`` neighbouring words, in order."""

    def runs(h: Column) -> Column:
        hashed = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))
        return F.slice(hashed, F.lit(1), F.greatest(F.lit(0), F.size(h) - (width - 1)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


class Scratch:
    """Intermediate tables of one job, below the cluster's shared work folder.

    A stored table cuts the lineage: when executors are lost, later stages read its files again
    instead of repeating the job. ``clear`` removes the folder that this object made.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = fresh_work_path(spark, label)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def part(self, name: str) -> Scratch:
        """A folder of its own below this one, for a step that runs several times."""
        inner = Scratch(self._spark, name)
        inner._folder = f"{self._folder}/{name}"
        return inner

    def clear(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def sized_join(large: DataFrame, stored: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a stored table of narrow rows: broadcast up to a fixed number of rows, else shuffled.

    Both sides of the shuffled join come straight from their exchange, so adaptive execution can
    split a key that holds a large part of the rows.
    """
    small = stored.count() <= MAX_BROADCAST_ROWS
    return large.join(F.broadcast(stored) if small else stored, on, how)


def small_slices(column: pd.Series, rows: int = 200) -> Iterator[pd.Series]:
    """Parts of a batch, so that what a task holds per word stays small beside the texts."""
    for start in range(0, len(column), rows):
        yield column.iloc[start : start + rows]


def is_held_out(doc_id: str | Column) -> Column:
    """True for the third of documents, by checksum of the id, whose labels no model may see."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of the key; all rows of smaller tables."""
    rows = df.count()
    if rows <= max_rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_003)) < int(1_000_003 * max_rows / rows))
