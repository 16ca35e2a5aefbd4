"""Jobs over the raw and prepared catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.operators import cleaning, features, profiling
from cadenza.operators.similarity import seed_scores
from cadenza.operators.sound_groups import group_by_sound
from cadenza.plans.catalog import deduplicated_lines, write_prepared
from cadenza.plans.inputs import prepared, track_rows
from cadenza.sources.tables import fresh_work_path, number_records, read_csv_catalog

DEFAULT_SEED_TITLE = "Velvet Lantern Parade"


def validate_catalog_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Which required columns the raw catalog has; preparation itself fails naming the missing ones."""
    return cleaning.schema_report(track_rows(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete(track_rows(spark, folder))


def numeric_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.numeric_rejects(track_rows(spark, folder))


def cast_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    raw = track_rows(spark, folder)
    return cleaning.cast_numeric(raw.select(spec.LINE_ID, *spec.NUMERIC_COLUMNS))


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    columns = [spec.LINE_ID, spec.TRACK_ID, spec.TITLE, spec.ARTIST, spec.GENRE, *spec.NUMERIC_COLUMNS]
    return cleaning.clean_catalog(track_rows(spark, folder)).select(*columns)


def title_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.title_duplicates(track_rows(spark, folder))


def catalog_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.catalog_quality(track_rows(spark, folder))


def track_listing_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.listing_conflicts(track_rows(spark, folder))


def tokenize_genres(spark: SparkSession, folder: str) -> DataFrame:
    raw = track_rows(spark, folder).where(F.col(spec.GENRE).isNotNull())
    return features.tokenize(raw, spec.GENRE, "tokens").select(spec.LINE_ID, "tokens")


def catalog_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder).vocabulary


def listed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared catalog's rows without feature vectors, for jobs that compare no tracks."""
    return deduplicated_lines(track_rows(spark, folder))


def prepared_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared catalog, computed lazily from the raw lines."""
    return prepared(spark, folder).catalog


def prepare_catalog(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepare the raw catalog and write it (and its vocabulary) below ``output``; returns the written table.

    Without ``output`` the job writes to a new folder below the shared work folder.
    """
    root = (output or fresh_work_path(spark, "prepared")).rstrip("/")
    return write_prepared(track_rows(spark, folder), f"{root}/catalog", f"{root}/vocabulary")


def prepare_catalog_from_csv(spark: SparkSession, csv_path: str, output: str | None = None) -> DataFrame:
    """Prepare a CSV export of the raw catalog, whose record numbers take the place of line numbers.

    Fails before anything is prepared when the header lacks required columns. Writes as ``prepare_catalog`` does.
    """
    root = (output or fresh_work_path(spark, "prepared")).rstrip("/")
    lines = number_records(cleaning.require_columns(read_csv_catalog(spark, csv_path)), spec.LINE_ID)
    if "explicit" in lines.columns:
        lines = lines.withColumn("explicit", F.col("explicit").try_cast("boolean"))
    return write_prepared(lines, f"{root}/catalog", f"{root}/vocabulary")


def group_tracks_by_sound(spark: SparkSession, folder: str) -> DataFrame:
    """Every prepared track with one of 20 groups of similar sound and its distance from the group's centre."""
    return group_by_sound(listed_catalog(spark, folder))


def genre_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    p = prepared(spark, folder)
    return features.sparse_token_counts(p.catalog, p.vocabulary)


def numeric_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    catalog = prepared(spark, folder).catalog
    return catalog.select(spec.LINE_ID, features.numeric_vector().alias("numeric_features"))


def trimmed_title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.trimmed_title_collisions(listed_catalog(spark, folder))


def genre_token_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.genre_token_summary(listed_catalog(spark, folder))


def genre_charts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.genre_charts(listed_catalog(spark, folder))


def artist_catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.artist_counts(listed_catalog(spark, folder))


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.feature_statistics(listed_catalog(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_quantiles(listed_catalog(spark, folder))


def popularity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.popularity_histogram(listed_catalog(spark, folder))


def popularity_chart(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.popularity_chart(listed_catalog(spark, folder))


def seed_similarity_scores(spark: SparkSession, folder: str, title: str = DEFAULT_SEED_TITLE) -> DataFrame:
    return seed_scores(prepared_catalog(spark, folder), title)
