"""Tables that grow with the catalog or the log take few bytes when stored, and must still never be broadcast."""

from cadenza.operators import search, similarity
from cadenza.sources.tables import store

CATALOG = "row_no bigint, track_name string, artists string, popularity float, features_list array<double>"
PARSED = "request_id bigint, received_at timestamp, client_id string, route string, text string, malformed boolean, blank boolean"


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def _catalog(spark):
    rows = [(i, f"Title {i}", "artist", float(i), [float(i % 3)] + [float(i * j % 7) for j in range(11)]) for i in range(30)]
    return store(spark.createDataFrame(rows, CATALOG), "catalog")


def test_seeds_are_not_broadcast(spark, capsys):
    asked = spark.createDataFrame([(1, "Title 3"), (2, "Title 4"), (3, "no such title")], "request_id bigint, text string")
    answers = similarity.recommend_requests(_catalog(spark), asked)
    seeds = similarity.neighbours_of(similarity.scoring_view(_catalog(spark)), spark.range(5).withColumnRenamed("id", "seed_row_no"))
    assert "Broadcast" not in _plan(answers, capsys) + _plan(seeds, capsys)
    assert answers.count() == 20 and seeds.count() == 50


def test_artists_are_not_broadcast(spark, capsys):
    answers = search.search_texts(_catalog(spark), spark.createDataFrame([("Title 2",)], "text string"))
    assert "BroadcastHashJoin [row_no" not in _plan(answers, capsys)
    assert answers.count() == 10
