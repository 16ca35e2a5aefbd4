"""Mixing sources to target weights by repeating documents.

Sources in code-point order, the missing source last, weigh 5, 2, 1, 5, 2, 1 and so on, and share a
budget of 150 % of all words. A source may give twice its words at most; what it cannot take is shared
again by weight among the others. A document is emitted ``floor(rate)`` times, plus once more with a
probability equal to the fraction, decided by a hash of its id: reruns agree.

Defined results: NULL or empty texts have size 0 and take part with no words; a source without words
has target 0 and its documents appear once; extra columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.common import Scratch, sized_join, words_of

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_RATE = 2.0
SEED = "mix"


def text_size(text: str) -> Column:
    return F.size(words_of(text)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target, rate) from rows of (source, size).

    A level L gives every source the smaller of ``weight * L`` and its own cap. Sources reach their caps
    in order of cap / weight. Taking the first ones as capped leaves a level for the rest; the highest
    of these levels is the one that spends the budget. Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS))).withColumn(
        "cap", MAX_RATE * F.col("source_size")
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = ranked.select(
        "*",
        (
            (BUDGET * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / F.sum("weight").over(onward)
        ).alias("level"),
    )
    return levels.select(
        "source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target")
    ).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))


def copies_of(doc_id: str | Column, rate: str | Column) -> Column:
    """How often a document is emitted."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    draw = F.pmod(F.xxhash64(F.lit(SEED), doc_id), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def _rated(docs: DataFrame, columns: list[Column], scratch: Scratch) -> DataFrame:
    """The given columns beside ``source_key`` and their source's target and rate."""
    sizes = docs.select("source", text_size("text").alias("size"))
    targets = scratch.store(source_targets(sizes), "targets").select(
        F.concat(F.lit("="), "source").alias("source_key"), "source_size", "target", "rate"
    )
    # The missing source is a key of its own, which a plain equality would never match.
    keyed = docs.select(*columns, F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"))
    return sized_join(keyed, targets.fillna("", "source_key"), "source_key")


def mixing_plan(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per document: its size, its source's size and target, and the copies the mix takes."""
    rated = _rated(docs, [F.col("doc_id"), text_size("text").alias("size")], scratch)
    return rated.select("doc_id", "size", "source_size", "target", copies_of("doc_id", "rate").alias("copies"))


def mix_sources(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The mixed corpus: every document with all its columns, as often as the mix takes it."""
    rated = _rated(docs, [F.struct("*").alias("document")], scratch)
    copies = F.array_repeat(F.lit(1), copies_of("document.doc_id", "rate"))
    return rated.select("document", F.explode(copies)).select("document.*")
