"""The request log: deduplication, body parsing, outcomes and response documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.functions.text import strip_whitespace

# Request field each answering route reads from the JSON body.
ROUTE_FIELDS = {spec.SEARCH_ROUTE: "query", spec.PLAYLIST_ROUTE: "song"}

# Top-level key of an answer document, per route.
ANSWER_KEYS = {spec.SEARCH_ROUTE: "songs", spec.PLAYLIST_ROUTE: "playlist", spec.CHART_ROUTE: "recommended_songs"}


def dedupe_log(log: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; repeated shipping records are identical, so any copy will do."""
    return log.dropDuplicates([key])


def parse_body(body: str = "body", field: str = "field") -> tuple:
    """(text, malformed) expressions for the JSON body and the per-row field name.

    A body is well formed when it parses as a JSON object whose field is absent (text
    becomes '') or a string (stripped of outer whitespace). Anything else, an object with a
    repeated key included, is malformed and gets a NULL text.

    The parser stops after the first complete value. So the body is also parsed as the one element
    of an array and as the value of a field: text after the object breaks at least one of them.
    """
    doc = F.try_parse_json(F.col(body))
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"b":'), F.col(body), F.lit("}")))
    alone = (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1) & held.isNotNull()
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<") & alone, F.lit(False))
    value = F.try_variant_get(doc, "$", "map<string,variant>")
    raw_value = F.try_element_at(value, F.col(field))
    kind = F.schema_of_variant(raw_value)
    missing = raw_value.isNull()
    is_string = kind == F.lit("STRING")
    malformed = ~is_object | (~missing & ~F.coalesce(is_string, F.lit(False)))
    text = F.when(~malformed, F.when(missing, F.lit("")).otherwise(strip_whitespace(F.try_variant_get(raw_value, "$", "string"))))
    return text, malformed


def parse_log(log: DataFrame) -> DataFrame:
    """Typed search and playlist requests, one per request id.

    Columns: request_id, received_at, client_id, route, text, malformed, blank, body.
    Other routes are left out. ``body`` is kept so malformed requests can be quarantined
    with what was sent.
    """
    routes = list(ROUTE_FIELDS)
    field = F.when(F.col("route") == spec.SEARCH_ROUTE, F.lit("query")).otherwise(F.lit("song"))
    requests = dedupe_log(log.where(F.col("route").isin(routes))).withColumn("field", field)
    text, malformed = parse_body("body", "field")
    parsed = requests.select("request_id", "received_at", "client_id", "route", "body", text.alias("text"), malformed.alias("malformed"))
    return parsed.select(
        "request_id",
        "received_at",
        "client_id",
        "route",
        "text",
        "malformed",
        F.coalesce(F.col("text") == F.lit(""), F.lit(False)).alias("blank"),
        "body",
    )


def answerable(parsed: DataFrame, route: str, allow_blank: bool) -> DataFrame:
    """Well-formed requests of one route, blank ones only when ``allow_blank``."""
    keep = (F.col("route") == route) & ~F.col("malformed")
    if not allow_blank:
        keep = keep & ~F.col("blank")
    return parsed.where(keep)


def outcomes(parsed: DataFrame, answers: DataFrame) -> DataFrame:
    """Label each parsed request malformed, invalid (blank), ok (has answers) or not_found.

    ``answers`` holds (request_id, rank, ...) rows of both routes; n_results counts them.
    """
    counts = answers.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    joined = parsed.select("request_id", "route", "malformed", "blank").join(counts.hint("merge"), "request_id", "left")
    status = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("blank"), F.lit("invalid"))
        .when(F.coalesce(F.col("n"), F.lit(0)) > 0, F.lit("ok"))
        .otherwise(F.lit("not_found"))
    )
    return joined.select(
        "request_id",
        "route",
        status.alias("status"),
        F.when(status == "ok", F.col("n")).otherwise(F.lit(0)).cast("int").alias("n_results"),
    )


ERROR_MESSAGES = {
    "malformed": "request body must be a JSON object with a text field",
    "invalid": "empty request",
    "not_found": "no matching songs",
}


def response_documents(outcome: DataFrame, search_answers: DataFrame, playlist_answers: DataFrame) -> DataFrame:
    """The JSON body answering each request: songs, playlist or an error message.

    Items are gathered per request and sorted by rank; a request has at most k items.
    """
    songs = search_answers.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "title", "artist", "popularity"))).alias("items")
    ).select("request_id", F.to_json(F.struct(F.transform("items", lambda i: i.dropFields("rank")).alias(ANSWER_KEYS[spec.SEARCH_ROUTE]))).alias("doc"))
    playlist = playlist_answers.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "title", "artist"))).alias("items")
    ).select("request_id", F.to_json(F.struct(F.transform("items", lambda i: i.dropFields("rank")).alias(ANSWER_KEYS[spec.PLAYLIST_ROUTE]))).alias("doc"))
    docs = songs.unionByName(playlist)
    error = F.create_map(*[x for k, v in ERROR_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    joined = outcome.join(docs, "request_id", "left")
    document = F.when(F.col("status") == "ok", F.col("doc")).otherwise(
        F.to_json(F.struct(F.element_at(error, F.col("status")).alias("error")))
    )
    return joined.select("request_id", "status", document.alias("document"))


def chart_document(chart: DataFrame) -> DataFrame:
    """One row, ``document``: the chart as the JSON answer of the start page; an empty list without tracks."""
    items = F.array_sort(F.collect_list(F.struct("rank", "title", "artist", "popularity")))
    songs = F.transform(items, lambda i: i.dropFields("rank")).alias(ANSWER_KEYS[spec.CHART_ROUTE])
    return chart.agg(F.to_json(F.struct(songs)).alias("document"))
