"""Jobs over the catalog change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.operators import changes, history
from cadenza.operators.cleaning import clean_lines
from cadenza.plans.catalog import PreparedCatalog, featurize, prepare, read_vocabulary_tokens
from cadenza.plans.inputs import prepared, track_changes, track_rows
from cadenza.sources.published import publish, read_published
from cadenza.sources.tables import fresh_work_path
from cadenza.sources.versioned import commit_version, read_current

# The label under which a store keeps its only catalog.
_CURRENT = "current"

_HISTORY = ["source", "line_no", "track_id", "valid_from", "valid_to", "track_name", "artists", "album_name", "track_genre", "popularity", "explicit"]
_APPLIED = ["track_id", "source", "change_id", "track_name", "artists", "album_name", "track_genre", "popularity", "explicit"]


def latest_track_versions(spark: SparkSession, folder: str) -> DataFrame:
    w = changes.winning_changes(track_changes(spark, folder))
    return w.select("track_id", "change_id", "changed_at", "op", "track_name", "artists", "popularity", "track_genre", "n_changes")


def deleted_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return changes.deleted_tracks(track_rows(spark, folder), track_changes(spark, folder))


def new_tracks_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.new_tracks(track_rows(spark, folder), track_changes(spark, folder))


def change_time_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return changes.time_conflicts(track_changes(spark, folder))


def change_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return changes.change_rejects(track_changes(spark, folder))


def applied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines after the change feed, every raw column kept."""
    return changes.apply_changes(track_rows(spark, folder), track_changes(spark, folder))


def apply_track_changes(spark: SparkSession, folder: str) -> DataFrame:
    return applied_lines(spark, folder).select(*_APPLIED)


def upsert_stored_catalog(stored_root: str, feed: DataFrame) -> DataFrame:
    """Merge the feed into the raw catalog stored at ``stored_root`` and commit it as a new version.

    Applying a feed twice leaves the same lines, so a rerun after a failure changes nothing.
    """
    spark = feed.sparkSession
    current = read_current(spark, stored_root)
    merged = changes.apply_changes(current, feed)
    path = commit_version(merged, stored_root)
    return spark.read.parquet(path)


def track_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every past state of the raw catalog, stored with all raw columns; returns the columns that identify a state.

    ``history.catalog_as_of`` reads the catalog of any moment from ``output``, by default a new folder
    below the shared work folder.
    """
    output = output or fresh_work_path(spark, "track-history")
    history.catalog_history(track_rows(spark, folder), track_changes(spark, folder)).write.parquet(output)
    return spark.read.parquet(output).select(*_HISTORY)


def refreshed_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Applied lines with all raw columns; change lines carry row_no = -change_id."""
    return applied_lines(spark, folder).drop("source", "change_id")


def refresh_catalog(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rebuild the prepared catalog from the applied lines and store it with its refitted vocabulary.

    Readers of ``store`` see the new catalog and vocabulary together, once both are complete. By default the
    store is a new folder below the shared work folder. Returns the stored catalog.
    """
    return _stored(prepare(refreshed_raw(spark, folder)), store or fresh_work_path(spark, "refreshed-catalog"))


def _stored(p: PreparedCatalog, store: str) -> DataFrame:
    ordered = p.catalog.orderBy(F.desc(spec.POPULARITY), F.asc(spec.LINE_ID))
    publish({"catalog": ordered, "vocabulary": p.vocabulary}, store, _CURRENT)
    return read_published(p.catalog.sparkSession, store, "catalog")


def catalog_title_diff(spark: SparkSession, folder: str) -> DataFrame:
    before = prepared(spark, folder).catalog
    after = refresh_catalog(spark, folder)
    return changes_by_title(before, after)


def changes_by_title(before: DataFrame, after: DataFrame) -> DataFrame:
    """Titles added, removed or changed (popularity, artist or features) between two prepared catalogs."""
    from cadenza.operators.picking import first_per_key

    def side(df: DataFrame, tag: str) -> DataFrame:
        best = first_per_key(
            df, [spec.TITLE], [-F.col(spec.POPULARITY), F.col(spec.LINE_ID)], [spec.POPULARITY, spec.ARTIST, "features_list"]
        )
        return best.select(
            F.col(spec.TITLE).alias("title"),
            F.col(spec.POPULARITY).alias(f"popularity_{tag}"),
            F.col(spec.ARTIST).alias(f"artist_{tag}"),
            F.col("features_list").alias(f"features_{tag}"),
        )

    joined = side(before, "before").join(side(after, "after"), "title", "full_outer")
    change = (
        F.when(F.col("popularity_before").isNull(), F.lit("added"))
        .when(F.col("popularity_after").isNull(), F.lit("removed"))
        .when(
            (F.col("popularity_before") != F.col("popularity_after"))
            | ~F.col("artist_before").eqNullSafe(F.col("artist_after"))
            | ~F.col("features_before").eqNullSafe(F.col("features_after")),
            F.lit("changed"),
        )
    )
    return joined.select("title", change.alias("change"), "popularity_before", "popularity_after").where(F.col("change").isNotNull())


def featurize_with_saved_vocabulary(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Vectors for the feed's upserted tracks, by the vocabulary stored with a catalog.

    ``store`` is a store that ``refresh_catalog`` wrote. Without one, the folder's catalog is stored first.
    """
    if store is None:
        store = fresh_work_path(spark, "saved-vocabulary")
        _stored(prepared(spark, folder), store)
    tokens = read_vocabulary_tokens(read_published(spark, store, "vocabulary"))
    winners = changes.winning_changes(track_changes(spark, folder)).where(F.col("op") == "upsert")
    raw_columns = track_rows(spark, folder).columns
    lines = winners.select(
        *[F.col(c) if c in winners.columns else (-F.col("change_id")).alias(c) for c in raw_columns]
    )
    cleaned = clean_lines(lines)
    from cadenza.operators.features import strip_names, tokenize

    return featurize(tokenize(strip_names(cleaned)), tokens).select("track_id", "features_list")
