"""Each job against DuckDB SQL that states its result, on the sf0.01 tables."""

import pytest

from cadenza.plans import catalog_jobs, change_jobs, reference_sql, serving_jobs
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_dir

CASES = {
    "drop_incomplete_rows": (catalog_jobs.drop_incomplete_rows, reference_sql.DROP_INCOMPLETE_ROWS_SQL),
    "numeric_rejects": (catalog_jobs.numeric_rejects, reference_sql.NUMERIC_REJECTS_SQL),
    "cast_numeric_columns": (catalog_jobs.cast_numeric_columns, reference_sql.CAST_NUMERIC_COLUMNS_SQL),
    "clean_catalog": (catalog_jobs.clean_catalog, reference_sql.CLEAN_CATALOG_SQL),
    "title_duplicates": (catalog_jobs.title_duplicates, reference_sql.TITLE_DUPLICATES_SQL),
    "track_listing_conflicts": (catalog_jobs.track_listing_conflicts, reference_sql.TRACK_LISTING_CONFLICTS_SQL),
    "catalog_vocabulary": (catalog_jobs.catalog_vocabulary, reference_sql.CATALOG_VOCABULARY_SQL),
    "popularity_histogram": (catalog_jobs.popularity_histogram, reference_sql.POPULARITY_HISTOGRAM_SQL),
    "popularity_chart": (catalog_jobs.popularity_chart, reference_sql.POPULARITY_CHART_SQL),
    "genre_token_summary": (catalog_jobs.genre_token_summary, reference_sql.GENRE_TOKEN_SUMMARY_SQL),
    "artist_catalog_counts": (catalog_jobs.artist_catalog_counts, reference_sql.ARTIST_CATALOG_COUNTS_SQL),
    "trimmed_title_collisions": (catalog_jobs.trimmed_title_collisions, reference_sql.TRIMMED_TITLE_COLLISIONS_SQL),
    "search_titles": (serving_jobs.search_titles, reference_sql.SEARCH_TITLES_SQL),
    "dedupe_request_log": (serving_jobs.dedupe_request_log, reference_sql.DEDUPE_REQUEST_LOG_SQL),
    "route_hourly_counts": (serving_jobs.route_hourly_counts, reference_sql.ROUTE_HOURLY_COUNTS_SQL),
    "late_arrivals": (serving_jobs.late_arrivals, reference_sql.LATE_ARRIVALS_SQL),
    "latest_track_versions": (change_jobs.latest_track_versions, reference_sql.LATEST_TRACK_VERSIONS_SQL),
    "deleted_tracks": (change_jobs.deleted_tracks, reference_sql.DELETED_TRACKS_SQL),
    "new_tracks_from_changes": (change_jobs.new_tracks_from_changes, reference_sql.NEW_TRACKS_FROM_CHANGES_SQL),
    "change_time_conflicts": (change_jobs.change_time_conflicts, reference_sql.CHANGE_TIME_CONFLICTS_SQL),
    "change_rejects": (change_jobs.change_rejects, reference_sql.CHANGE_REJECTS_SQL),
    "apply_track_changes": (change_jobs.apply_track_changes, reference_sql.APPLY_TRACK_CHANGES_SQL),
    "client_daily_volume": (serving_jobs.client_daily_volume, reference_sql.CLIENT_DAILY_VOLUME_SQL),
    "genre_charts": (catalog_jobs.genre_charts, reference_sql.GENRE_CHARTS_SQL),
    "feature_statistics": (catalog_jobs.feature_statistics, reference_sql.FEATURE_STATISTICS_SQL),
    "catalog_quality_report": (catalog_jobs.catalog_quality_report, reference_sql.CATALOG_QUALITY_REPORT_SQL),
    "parse_request_log": (serving_jobs.parse_request_log, reference_sql.PARSE_REQUEST_LOG_SQL),
    "popular_search_texts": (serving_jobs.popular_search_texts, reference_sql.POPULAR_SEARCH_TEXTS_SQL),
    "search_match_counts": (serving_jobs.search_match_counts, reference_sql.SEARCH_MATCH_COUNTS_SQL),
    "zero_result_queries": (serving_jobs.zero_result_queries, reference_sql.ZERO_RESULT_QUERIES_SQL),
    "search_request_log": (serving_jobs.search_request_log, reference_sql.SEARCH_REQUEST_LOG_SQL),
    "search_with_stored_index": (serving_jobs.search_with_stored_index, reference_sql.SEARCH_REQUEST_LOG_SQL),
    "search_result_labels": (serving_jobs.search_result_labels, reference_sql.SEARCH_RESULT_LABELS_SQL),
    "search_titles_literal": (serving_jobs.search_titles_literal, reference_sql.SEARCH_TITLES_LITERAL_SQL),
    "seed_resolution": (serving_jobs.seed_resolution, reference_sql.SEED_RESOLUTION_SQL),
    "resolve_labels": (serving_jobs.resolve_labels, reference_sql.RESOLVE_LABELS_SQL),
    "request_outcomes": (serving_jobs.request_outcomes, reference_sql.REQUEST_OUTCOMES_SQL),
    "daily_outcome_counts": (serving_jobs.daily_outcome_counts, reference_sql.DAILY_OUTCOME_COUNTS_SQL),
    "tokenize_genres": (catalog_jobs.tokenize_genres, reference_sql.TOKENIZE_GENRES_SQL),
    "genre_count_vectors": (catalog_jobs.genre_count_vectors, reference_sql.GENRE_COUNT_VECTORS_SQL),
    "numeric_feature_vectors": (catalog_jobs.numeric_feature_vectors, reference_sql.NUMERIC_FEATURE_VECTORS_SQL),
    "seed_similarity_scores": (catalog_jobs.seed_similarity_scores, reference_sql.SEED_SIMILARITY_SCORES_SQL),
    "recommend_for_title": (serving_jobs.recommend_for_title, reference_sql.RECOMMEND_FOR_TITLE_SQL),
    "item_neighbours": (serving_jobs.item_neighbours, reference_sql.ITEM_NEIGHBOURS_SQL),
    "recommend_request_log": (serving_jobs.recommend_request_log, reference_sql.RECOMMEND_REQUEST_LOG_SQL),
    "search_then_recommend": (serving_jobs.search_then_recommend, reference_sql.SEARCH_THEN_RECOMMEND_SQL),
    "validate_catalog_schema": (catalog_jobs.validate_catalog_schema, reference_sql.VALIDATE_CATALOG_SCHEMA_SQL),
    "prepare_catalog": (catalog_jobs.prepare_catalog, reference_sql.PREPARE_CATALOG_SQL),
    "track_history": (change_jobs.track_history, reference_sql.TRACK_HISTORY_SQL),
    "refresh_catalog": (change_jobs.refresh_catalog, reference_sql.REFRESH_CATALOG_SQL),
    "catalog_title_diff": (change_jobs.catalog_title_diff, reference_sql.CATALOG_TITLE_DIFF_SQL),
    "featurize_with_saved_vocabulary": (change_jobs.featurize_with_saved_vocabulary, reference_sql.FEATURIZE_WITH_SAVED_VOCABULARY_SQL),
    "session_funnels": (serving_jobs.session_funnels, reference_sql.SESSION_FUNNELS_SQL),
    "titles_requested_next": (serving_jobs.titles_requested_next, reference_sql.TITLES_REQUESTED_NEXT_SQL),
    "track_exposure": (serving_jobs.track_exposure, reference_sql.TRACK_EXPOSURE_SQL),
    "scaled_recommendations": (serving_jobs.scaled_recommendations, reference_sql.SCALED_RECOMMENDATIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    result = job(spark, folder)
    con = duckdb_over(folder)
    duck = con.execute(sql).fetchall()
    assert_same_rows(result.collect(), duck)
