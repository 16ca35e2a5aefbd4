"""Endless play: each track the most similar to the one before it, over a catalog kept in memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.similarity import pair_similarity, scoring_view

QUEUE = "position int, row_no bigint, title string, artist string, similarity double"


@contextmanager
def catalog_in_memory(catalog: DataFrame) -> Iterator[DataFrame]:
    """What similarity needs of a catalog, read once and held by the executors until the block ends."""
    view = scoring_view(catalog).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield view
    finally:
        view.unpersist()


def radio_queue(catalog: DataFrame, title: str, length: int) -> DataFrame:
    """(position, row_no, title, artist, similarity): up to ``length`` tracks, no title twice, the first one's included.

    Every step depends on the one before, so the steps follow each other; each is one scan of the catalog in
    memory, and brings a single row back.
    """
    spark = catalog.sparkSession
    order = [F.desc("popularity"), F.asc("row_no")]
    queue: list[tuple] = []
    with catalog_in_memory(catalog) as view:
        last = view.where(F.col("title") == F.lit(title)).orderBy(*order).limit(1).collect()
        played = [title]
        while last and len(queue) < length:
            seed = spark.createDataFrame(last, view.schema).select([F.col(c).alias(f"s_{c}") for c in view.columns])
            fresh = view.where(~F.array_contains(F.lit(played), F.col("title")))
            scored = fresh.join(F.broadcast(seed), F.col("title") != F.col("s_title")).withColumn("similarity", pair_similarity())
            found = scored.orderBy(F.desc("similarity"), *order).limit(1).select(*view.columns, "similarity").collect()
            queue += [(len(queue) + 1, r.row_no, r.title, r.artist, r.similarity) for r in found]
            last = [r[:-1] for r in found]
            played += [r.title for r in found]
    return spark.createDataFrame(queue, QUEUE)
