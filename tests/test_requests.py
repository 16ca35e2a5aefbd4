"""Parsing request bodies, labelling outcomes and building response documents."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cadenza.operators import requests as req

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Made-up request records, including a repeated shipping record and broken bodies.
LOG = [
    (1, "/search_song", '{"query": " Love "}'),
    (1, "/search_song", '{"query": " Love "}'),
    (2, "/search_song", "{}"),
    (3, "/search_song", '{"query": null}'),
    (4, "/search_song", '{"query": 5}'),
    (5, "/search_song", '{"query": "cut'),
    (6, "/search_song", "not json"),
    (7, "/search_song", None),
    (8, "/generate_playlist", '{"song": "\\u017c\\u00f3\\u0142w"}'),
    (9, "/generate_playlist", '{"query": "wrong field"}'),
    (10, "/generate_playlist", '{"song": " \\t "}'),
    (11, "/recommend_initial", None),
    (12, "/generate_playlist", "[1, 2]"),
]


def _log(spark):
    rows = [(rid, T0, T0, 100 + rid, None, route, body) for rid, route, body in LOG]
    return spark.createDataFrame(
        rows, "request_id bigint, received_at timestamp, logged_at timestamp, client_id bigint, user_agent string, route string, body string"
    )


def test_parse_log(spark):
    parsed = {r.request_id: r for r in req.parse_log(_log(spark)).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12]
    assert (parsed[1].text, parsed[1].malformed, parsed[1].blank) == ("Love", False, False)
    assert (parsed[2].text, parsed[2].malformed, parsed[2].blank) == ("", False, True)
    for rid in (3, 4, 5, 6, 7, 12):
        assert parsed[rid].malformed and parsed[rid].text is None, rid
    assert parsed[8].text == "żółw"
    assert (parsed[9].text, parsed[9].blank) == ("", True)
    assert (parsed[10].text, parsed[10].blank) == ("", True)


def test_outcomes_and_documents(spark):
    parsed = req.parse_log(_log(spark))
    answers = spark.createDataFrame(
        [(1, 1, "Love", "Ana", 80.0), (1, 2, "Love Me", "Bo", 70.0)],
        "request_id bigint, rank int, title string, artist string, popularity float",
    )
    playlist = spark.createDataFrame([], "request_id bigint, rank int, title string, artist string")
    outcome = req.outcomes(parsed, answers.select("request_id", "rank"))
    status = {r.request_id: (r.status, r.n_results) for r in outcome.collect()}
    assert status[1] == ("ok", 2)
    assert status[2] == ("invalid", 0)
    assert status[4] == ("malformed", 0)
    assert status[8] == ("not_found", 0)
    docs = {r.request_id: json.loads(r.document) for r in req.response_documents(outcome, answers, playlist).collect()}
    assert docs[1] == {"songs": [{"title": "Love", "artist": "Ana", "popularity": 80.0}, {"title": "Love Me", "artist": "Bo", "popularity": 70.0}]}
    assert set(docs[8]) == {"error"}


def test_dedupe_keeps_one_record_per_request(spark):
    assert req.dedupe_log(_log(spark)).where(F.col("request_id") == 1).count() == 1
