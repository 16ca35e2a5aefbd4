"""Preparing a small hand-written catalog end to end, then recommending from it."""

import pytest
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.operators.cleaning import MissingColumnsError, require_columns
from cadenza.operators.similarity import recommend_requests
from cadenza.plans.catalog import prepare, write_prepared

COLUMNS = ["row_no", "track_id", "track_name", "artists", "album_name", "explicit", "track_genre",
           "popularity", "duration_ms", "danceability", "energy", "key", "loudness", "mode", "speechiness",
           "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature"]

# Made-up tracks; row 6 lacks an artist, row 7 has text in a feature, row 2 repeats a title.
ROWS = [
    (1, "t1", "Blue Hour", "Ana", "A", False, "Indie Pop", "80", "200000", "0.75", "0.5", "5", "-6", "1", "0.0625", "0.25", "0", "0.125", "0.5", "120", "4"),
    (2, "t2", "Blue Hour", "Bo", "A", False, "rock", "40", "210000", "0.5", "0.75", "2", "-5", "1", "0.0625", "0.125", "0", "0.25", "0.5", "130", "4"),
    (3, "t3", "Blue Moon", "Cy", "A", True, "indie pop", "80", "400000", "0.75", "0.5", "5", "-6", "1", "0.0625", "0.25", "0", "0.125", "0.5", "120", "4"),
    (4, "t4", "Iron Gate", "Di", "A", False, "metal", "80", "200000", "0.25", "1", "5", "-6", "0", "0.125", "0", "0.5", "0.5", "0.125", "180", "4"),
    (5, "t5", " Slow Tide ", "Ed", "A", False, "pop", "20", "300000", "0.25", "0.125", "9", "-18", "0", "0.0625", "0.875", "0.75", "0.125", "0.25", "70", "3"),
    (6, "t6", "No Artist", None, "A", False, "pop", "55", "190000", "0.5", "0.5", "0", "-7", "1", "0.0625", "0.5", "0", "0.125", "0.5", "100", "4"),
    (7, "t7", "Bad Energy", "Fay", "A", False, "pop", "65", "195000", "0.5", "high", "0", "-7", "1", "0.0625", "0.5", "0", "0.125", "0.5", "100", "4"),
    (8, "t8", "100% Blue", "Gus", "A", False, "hip-hop", "60", "180000", "0.875", "0.75", "1", "-4", "1", "0.25", "0.125", "0", "0.125", "0.75", "fast", "4"),
]


@pytest.fixture()
def raw(spark):
    schema = ", ".join(f"{c} {'bigint' if c == 'row_no' else 'boolean' if c == 'explicit' else 'string'}" for c in COLUMNS)
    return spark.createDataFrame(ROWS, schema)


def test_prepare_keeps_clean_unique_titles(raw):
    p = prepare(raw)
    rows = {r.row_no: r for r in p.catalog.collect()}
    assert sorted(rows) == [1, 3, 4, 5, 8]
    assert rows[5].track_name == "Slow Tide"
    assert rows[8].tempo is None
    assert p.tokens == ("pop", "indie", "hip-hop", "metal")
    assert rows[1].features_list == [1, 1, 0, 0, 80, 200000, 0.75, 0.5, 5, -6, 1, 0.0625, 0.25, 0.125, 0.5]


def test_vocabulary_counts_and_positions(raw):
    vocab = {r.token: (r.term_count, r.position) for r in prepare(raw).vocabulary.collect()}
    assert vocab == {"pop": (3, 0), "indie": (2, 1), "hip-hop": (1, 2), "metal": (1, 3)}


def test_recommend_from_mini_catalog(spark, raw):
    catalog = prepare(raw).catalog
    request = spark.createDataFrame([(1, "Blue Hour")], "request_id bigint, text string")
    got = [(r.rank, r.title, r.similarity) for r in recommend_requests(catalog, request).orderBy("rank").collect()]
    assert [(rank, title) for rank, title, _ in got] == [(1, "Iron Gate"), (2, "100% Blue"), (3, "Blue Moon"), (4, "Slow Tide")]
    assert [s for _, _, s in got] == pytest.approx(
        [0.9999999999394044, 0.9999999975137708, 0.9999999797964273, 0.9999999439463346], rel=1e-15
    )


def test_missing_columns_are_all_named(raw):
    with pytest.raises(MissingColumnsError) as err:
        require_columns(raw.drop("tempo", "artists"))
    assert err.value.missing == ["artists", "tempo"]


def test_written_catalog_is_sorted_and_has_vocabulary(spark, raw, workdir):
    table = write_prepared(raw, f"{workdir}/catalog")
    rows = [(r.popularity, r.row_no) for r in table.collect()]
    assert rows == sorted(rows, key=lambda x: (-x[0], x[1]))
    assert spark.read.parquet(f"{workdir}/catalog_vocabulary").count() == 4
    assert table.schema[spec.POPULARITY].dataType.simpleString() == "float"
