"""Prepares a text corpus for training: filter, deduplicate, decontaminate, redact, mix.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the columns of
``documents``; the last one returns the training mix. ``run`` writes every stage's result as Parquet
below the cluster's shared work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import decontamination, mixing, near_duplicates, quality_rules, secret_scan
from cadenza.llm.common import Scratch
from cadenza.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.drop_low_quality(docs, Scratch(spark, "quality"))


def near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return near_duplicates.keep_first_of_each_class(docs, Scratch(spark, "near-duplicate"))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that leak a benchmark item go."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.drop_leaking_documents(docs, benchmark, Scratch(spark, "decontaminate"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets in the texts are replaced by their kind."""
    return secret_scan.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeat, or not, by the target weight of their source."""
    return mixing.mix_sources(docs, Scratch(spark, "mix"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scan", redact),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in a folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "pipeline")
    for step, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, sf_dir), f"stage-{step}")
    return docs
