"""Jobs answering searches and playlists: one request, the whole request log, or every title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.functions.text import display_label, strip_whitespace
from cadenza.functions.times import utc_day
from cadenza.operators import requests as req
from cadenza.operators import radio, search, sessions, similarity, suggestions, title_index, traffic
from cadenza.operators.hot_keys import spread_join
from cadenza.operators.picking import first_per_key
from cadenza.plans.catalog_jobs import DEFAULT_SEED_TITLE, listed_catalog, popularity_chart, prepared_catalog
from cadenza.plans.inputs import api_requests, parsed_requests, playlist_requests_of, search_requests_of, served_catalog, stored_requests, stored_searches
from cadenza.sources.tables import fresh_work_path, materialize, store


def parse_request_log(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_requests(spark, folder).drop("body")


def malformed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: malformed search and playlist requests with their raw body."""
    parsed = parsed_requests(spark, folder)
    return parsed.where("malformed").select("request_id", "received_at", "client_id", "route", "body")


def dedupe_request_log(spark: SparkSession, folder: str) -> DataFrame:
    return req.dedupe_log(api_requests(spark, folder))


def write_deduped_log(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the deduplicated log partitioned by UTC day of received_at; returns the written table."""
    from cadenza.sources.tables import write_parquet

    deduped = dedupe_request_log(spark, folder).withColumn("day", utc_day("received_at"))
    write_parquet(deduped, output, partition_by=["day"])
    return spark.read.parquet(output).drop("day")


def search_titles(spark: SparkSession, folder: str, query: str = "love", k: int = 10, catalog: DataFrame | None = None) -> DataFrame:
    """One search, over a stored catalog if given, else over the raw lines of the folder."""
    return search.search_title(listed_catalog(spark, folder) if catalog is None else catalog, query, k)


def _search_answers(spark: SparkSession, folder: str, literal: bool = False, catalog: DataFrame | None = None) -> DataFrame:
    catalog = served_catalog(spark, folder) if catalog is None else catalog
    return search.search_requests(catalog, stored_searches(spark, folder), 10, literal)


def search_request_log(spark: SparkSession, folder: str, catalog: DataFrame | None = None) -> DataFrame:
    return _search_answers(spark, folder, catalog=catalog)


def search_with_stored_index(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Every logged search, answered from a title index that is stored once.

    ``index`` is the folder of an index written before; without it, the folder's catalog is indexed first.
    """
    if index is None:
        index = fresh_work_path(spark, "title-index")
        title_index.write_title_index(served_catalog(spark, folder), index)
    return title_index.search_index(spark, index, stored_searches(spark, folder))


def search_titles_literal(spark: SparkSession, folder: str) -> DataFrame:
    return _search_answers(spark, folder, literal=True)


def search_result_labels(spark: SparkSession, folder: str) -> DataFrame:
    answers = _search_answers(spark, folder)
    return answers.select("request_id", "rank", display_label("title", "artist").alias("label"))


def search_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return search.match_counts(served_catalog(spark, folder), stored_searches(spark, folder))


def _failed_searches(spark: SparkSession, folder: str, catalog: DataFrame) -> DataFrame:
    searches = stored_searches(spark, folder, ("request_id", "text", "client_id", "received_at", "blank")).where(~F.col("blank"))
    return traffic.zero_result_texts(searches, search.match_counts(catalog, searches))


def zero_result_queries(spark: SparkSession, folder: str) -> DataFrame:
    return _failed_searches(spark, folder, served_catalog(spark, folder))


def suggest_titles_for_failed_searches(spark: SparkSession, folder: str) -> DataFrame:
    """For every search text that found nothing, the catalog title that was most likely meant."""
    catalog = served_catalog(spark, folder)
    return suggestions.nearest_titles(catalog, materialize(_failed_searches(spark, folder, catalog).select("text")))


def recommend_request_log(spark: SparkSession, folder: str, catalog: DataFrame | None = None) -> DataFrame:
    catalog = prepared_catalog(spark, folder) if catalog is None else catalog
    return similarity.recommend_requests(catalog, playlist_requests_of(stored_requests(spark, folder)))


def recommend_for_title(
    spark: SparkSession, folder: str, title: str = DEFAULT_SEED_TITLE, k: int = 10, catalog: DataFrame | None = None
) -> DataFrame:
    """One playlist, over a stored catalog if given, else over the raw lines of the folder."""
    catalog = prepared_catalog(spark, folder) if catalog is None else catalog
    return similarity.similar_to_title(catalog, F.nullif(strip_whitespace(F.lit(title)), F.lit("")), k)


def radio_queue(
    spark: SparkSession, folder: str, title: str = DEFAULT_SEED_TITLE, length: int = 50, catalog: DataFrame | None = None
) -> DataFrame:
    """Tracks for endless play from one song, over a stored catalog if given, else over the raw lines of the folder."""
    catalog = prepared_catalog(spark, folder) if catalog is None else catalog
    return radio.radio_queue(catalog, title.strip(), length) if title.strip() else spark.createDataFrame([], radio.QUEUE)


def seed_resolution(spark: SparkSession, folder: str) -> DataFrame:
    catalog = prepared_catalog(spark, folder)
    resolved = similarity.resolve_seeds(catalog, playlist_requests_of(parsed_requests(spark, folder)))
    return resolved.select("request_id", "seed_row_no", "n_candidates")


def resolve_label_texts(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, matched_by, title): an exact title wins; else the best row whose 'title - artist' equals text."""
    titles = catalog.select(F.col(spec.TITLE).alias("t_title")).distinct()
    labelled = catalog.select(
        display_label(spec.TITLE, spec.ARTIST).alias("label"),
        F.col(spec.TITLE).alias("l_title"),
        F.col(spec.POPULARITY).alias("popularity"),
        F.col(spec.LINE_ID).alias("row_no"),
    )
    labels = first_per_key(labelled, ["label"], [-F.col("popularity"), F.col("row_no")], ["l_title"])
    joined = (
        spread_join(requests.select("request_id", "text"), titles.withColumn("text", F.col("t_title")), "text", "request_id", "left")
        .transform(lambda found: spread_join(found, labels.withColumnRenamed("label", "text"), "text", "request_id", "left"))
    )
    matched_by = F.when(F.col("t_title").isNotNull(), F.lit("title")).when(F.col("l_title").isNotNull(), F.lit("label"))
    return joined.select("request_id", matched_by.alias("matched_by"), F.coalesce("t_title", "l_title").alias("title")).where(
        F.col("matched_by").isNotNull()
    )


def resolve_labels(spark: SparkSession, folder: str) -> DataFrame:
    catalog = prepared_catalog(spark, folder)
    return resolve_label_texts(catalog, playlist_requests_of(parsed_requests(spark, folder)))


def search_then_recommend(spark: SparkSession, folder: str) -> DataFrame:
    catalog = prepared_catalog(spark, folder)
    resolved = store(resolve_label_texts(catalog, playlist_requests_of(stored_requests(spark, folder))), "resolved")
    return similarity.recommend_requests(catalog, resolved.select("request_id", F.col("title").alias("text")))


def scaled_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    catalog = similarity.standardize_numeric(prepared_catalog(spark, folder))
    return similarity.recommend_requests(catalog, playlist_requests_of(stored_requests(spark, folder)))


def _answers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    catalog = prepared_catalog(spark, folder)
    parsed = stored_requests(spark, folder)
    searches = search.search_requests(catalog, search_requests_of(parsed))
    playlists = similarity.recommend_requests(catalog, playlist_requests_of(parsed))
    return parsed, searches, playlists, catalog


def _stored_answers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parsed requests, search answers and playlists, for jobs that read the answers more than once."""
    parsed, searches, playlists, _ = _answers(spark, folder)
    return parsed, store(searches, "searches"), store(playlists, "playlists")


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    parsed, searches, playlists, _ = _answers(spark, folder)
    both = searches.select("request_id", "rank").unionByName(playlists.select("request_id", "rank"))
    return req.outcomes(parsed, both)


def response_documents(spark: SparkSession, folder: str) -> DataFrame:
    parsed, searches, playlists = _stored_answers(spark, folder)
    both = searches.select("request_id", "rank").unionByName(playlists.select("request_id", "rank"))
    return req.response_documents(req.outcomes(parsed, both), searches, playlists)


def chart_request_answers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Start-page requests per UTC day with the chart document that each of them gets.

    The answers, (request_id, day, document), are written to ``output`` first: by default a new folder
    below the shared work folder.
    """
    output = output or fresh_work_path(spark, "chart-answers")
    asked = req.dedupe_log(api_requests(spark, folder).where(F.col("route") == spec.CHART_ROUTE))
    document = req.chart_document(popularity_chart(spark, folder))
    asked.select("request_id", utc_day("received_at").alias("day")).crossJoin(F.broadcast(document)).write.parquet(output)
    answers = spark.read.schema("request_id bigint, day date, document string").parquet(output)
    return answers.groupBy("day").agg(F.count(F.lit(1)).alias("n_requests"), F.first("document").alias("document"))


def daily_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    parsed, searches, playlists, _ = _answers(spark, folder)
    both = searches.select("request_id", "rank").unionByName(playlists.select("request_id", "rank"))
    return traffic.daily_outcome_counts(parsed, req.outcomes(parsed, both))


def item_neighbours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    catalog = prepared_catalog(spark, folder)
    seeds = similarity.best_row_per_title(catalog)
    neighbours = similarity.neighbours_of(similarity.scoring_view(catalog), seeds.select("seed_row_no"), k)
    return neighbours.select("seed_title", "rank", "row_no", "title", "similarity")


def write_item_neighbours(spark: SparkSession, folder: str, output: str, buckets: int = 64) -> DataFrame:
    """Write the neighbour table in ``buckets`` hash folders of seed_title, sorted by seed_title.

    A lookup filters on ``seed_bucket`` (pruning all other folders) and then on seed_title,
    which Parquet row-group statistics narrow further.
    """
    from cadenza.sources.tables import write_parquet

    table = item_neighbours(spark, folder).withColumn("seed_bucket", F.pmod(F.xxhash64("seed_title"), F.lit(buckets)))
    write_parquet(table.repartition(buckets, "seed_bucket").sortWithinPartitions("seed_title", "rank"), output, ["seed_bucket"])
    return spark.read.parquet(output)


def route_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.route_hourly_counts(req.dedupe_log(api_requests(spark, folder)))


def approx_hourly_clients(spark: SparkSession, folder: str) -> DataFrame:
    # Repeated records cannot change how many clients differ.
    return traffic.approx_hourly_clients(api_requests(spark, folder))


def client_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.client_daily_volume(req.dedupe_log(api_requests(spark, folder)))


def session_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Searches and playlists per client session, and whether a search led on to a playlist."""
    return sessions.session_funnels(req.dedupe_log(api_requests(spark, folder)))


def titles_requested_next(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, the titles that most clients asked a playlist for next."""
    playlists = playlist_requests_of(parsed_requests(spark, folder))
    titles = resolve_label_texts(listed_catalog(spark, folder), playlists).select("request_id", "title")
    asked = playlists.select("request_id", "client_id", "received_at").join(titles, "request_id")
    # Stored, since the search for each client's next request reads these rows several times.
    return sessions.followed_titles(materialize(asked))


def track_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How often each prepared track appears in search answers and playlists, those never shown included."""
    _, searches, playlists, catalog = _answers(spark, folder)
    shown = searches.select("row_no", F.lit(1).alias("s"), F.lit(0).alias("p")).unionByName(
        playlists.select("row_no", F.lit(0).alias("s"), F.lit(1).alias("p"))
    )
    counts = shown.groupBy("row_no").agg(F.sum("s").alias("s"), F.sum("p").alias("p"))
    return catalog.select(F.col(spec.LINE_ID).alias("row_no"), F.col(spec.TITLE).alias("title")).join(counts, "row_no", "left").select(
        "row_no", "title", F.coalesce("s", F.lit(0)).alias("n_in_searches"), F.coalesce("p", F.lit(0)).alias("n_in_playlists")
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return req.dedupe_log(traffic.late_arrivals(api_requests(spark, folder)))


def popular_search_texts(spark: SparkSession, folder: str) -> DataFrame:
    searches = search_requests_of(parsed_requests(spark, folder)).where(~F.col("blank"))
    return traffic.popular_texts(searches)


def approximate_neighbours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    from cadenza.operators.approximate import approximate_neighbours as approx

    return approx(prepared_catalog(spark, folder), k)


def _judged(spark: SparkSession, folder: str) -> DataFrame:
    from cadenza.operators.relevance import judge_requests

    parsed, searches, playlists = _stored_answers(spark, folder)
    both = searches.select("request_id", "rank", "title").unionByName(playlists.select("request_id", "rank", "title"))
    return judge_requests(parsed, req.outcomes(parsed, both.select("request_id", "rank")), both)


def search_relevance_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Every answered search and playlist request, judged by the client's next request."""
    return _judged(spark, folder)


def daily_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Satisfaction per UTC day and route, from the judged requests."""
    from cadenza.operators.relevance import daily_relevance as summarize

    return summarize(_judged(spark, folder))
