"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (
    decontamination,
    language_id,
    licences,
    main_text,
    mixing,
    near_duplicates,
    piece_tokens,
    quality_model,
    quality_rules,
    ranked_search,
    secret_scan,
    toxicity,
    whitening,
)
from cadenza.llm.common import Scratch, sized_join
from cadenza.sources.tables import read_table


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to and that class's size."""
    scratch = Scratch(spark, "near-duplicates")
    classes = scratch.store(near_duplicates.duplicate_classes(read_table(spark, folder, "documents"), scratch), "classes")
    sizes = scratch.store(classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size")).where("class_size > 1"), "sizes")
    return sized_join(classes, sizes, "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets found in it: counts and a digest of the three base kinds, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_scan.secrets_in("text").alias("secrets"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.BASE_KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.joined_spans(base), 256).alias("base_sha256"),
        secret_scan.joined_spans("secrets").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its word statistics and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"), Scratch(spark, "quality-rules"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, copied or with other numbers and names."""
    return decontamination.benchmark_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), Scratch(spark, "leaks")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it."""
    plan = mixing.mixing_plan(read_table(spark, folder, "documents"), Scratch(spark, "mix"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that is, or holds a line that is, a known licence or licence notice."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade: 0 poor, 1 sound but toxic, 2 sound."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    ratings = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return quality_model.grade_documents(read_table(spark, folder, "documents"), ratings)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language."""
    return language_id.predict_languages(read_table(spark, folder, "documents"), language_id.vocabulary_bytes())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every sound embedding's whitened value on each of the four leading components."""
    rows, fit = whitening.whiten(read_table(spark, folder, "embeddings"), Scratch(spark, "whitening"), "vec_id", "embedding")
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    values = rows.select("vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return values.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def piece_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text decoded from them."""
    encode, decode = piece_tokens.piece_codec(spark, language_id.vocabulary_bytes())
    encoded = read_table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    items = read_table(spark, folder, "benchmark").select(F.col("item_id").alias("query"), "text")
    found = ranked_search.rank_documents(docs, items, Scratch(spark, "ranked-search"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
