"""Connected components of an undirected graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import Scratch, sized_join


def connected_classes(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(id, class_id) for every id that ``links(a, b)`` names; the class is its smallest id.

    Each pass gives an id the smallest label among its neighbours, then follows that label to its own
    label, so even long chains settle in a number of passes that grows with their logarithm. Minima
    are combined before the shuffle, so an id with very many links stays cheap.
    """
    both = scratch.store(links.select("a", "b").union(links.select("b", "a")), f"{name}-links")
    labels = scratch.store(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("label")), f"{name}-0")
    step = 0
    while True:
        step += 1
        offered = (
            sized_join(both, labels.select(F.col("id").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        lowered = scratch.store(
            sized_join(offered, labels, "id").select("id", "label", F.least("label", "offer").alias("next")), f"{name}-{step}a"
        )
        target = lowered.select(F.col("id").alias("next"), F.col("next").alias("jump"))
        labels_next = scratch.store(
            sized_join(lowered, target, "next").select(
                "id", F.least("next", "jump").alias("label"), (F.least("next", "jump") != F.col("label")).alias("moved")
            ),
            f"{name}-{step}",
        )
        labels = labels_next.select("id", "label")
        if labels_next.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "class_id")
