"""Request bodies, hot keys and single requests served from a stored catalog."""

import pytest
from pyspark.sql import functions as F

from cadenza.operators.hot_keys import SPREAD, spread_join
from cadenza.operators.requests import chart_document, parse_body
from cadenza.operators.search import search_title, search_requests
from cadenza.operators.similarity import recommend_requests
from cadenza.plans import serving_jobs
from cadenza.plans.catalog import write_prepared

from .conftest import data_dir

# Made-up request bodies: text, or None where the body is not one complete object with a text field.
BODIES = {
    '{"query": " a "}': "a",
    "{}": "",
    '{"query":"a"} xyz': None,
    '{"query":"a"}]': None,
    '{"query":"a"}}': None,
    '{"query":"a"}, {"query":"b"}': None,
    '{"query":"a","query":"b"}': None,
    '[{"query":"a"}]': None,
    '{"query": null}': None,
    "": None,
    None: None,
}


def test_only_complete_objects_are_well_formed(spark):
    rows = spark.createDataFrame([(b, "query") for b in BODIES], "body string, field string")
    text, malformed = parse_body("body", "field")
    got = {r.body: None if r.malformed else r.text for r in rows.select("body", text.alias("text"), malformed.alias("malformed")).collect()}
    assert got == BODIES


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/track_rows.parquet")
    return write_prepared(raw, str(tmp_path_factory.mktemp("stored") / "catalog"))


@pytest.mark.parametrize("query", ["love", " an ", "a%e", "_", "\\", ""])
def test_one_search_equals_the_log_search(spark, stored, query):
    one = search_title(stored, query)
    asked = spark.createDataFrame([(1, query.strip())], "request_id bigint, text string")
    assert sorted(one.collect()) == sorted(search_requests(stored, asked).drop("request_id").collect())


def test_one_playlist_equals_the_log_playlist(spark, stored):
    title = "Velvet Lantern Parade"
    one = serving_jobs.recommend_for_title(spark, "no such folder", f" {title} ", catalog=stored)
    asked = spark.createDataFrame([(1, title)], "request_id bigint, text string")
    assert sorted(one.collect()) == sorted(recommend_requests(stored, asked).drop("request_id").collect())
    assert one.count() == 10
    assert serving_jobs.recommend_for_title(spark, "no such folder", "  ", catalog=stored).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_hot_key_is_spread(spark, how):
    many = spark.range(2000).select(F.col("id").alias("request_id"), F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    few = spark.createDataFrame([("hot", 1), ("hot", 2), ("7", 3)], "text string, answer int")
    joined = spread_join(many, few.hint("shuffle_hash"), "text", "request_id", how)
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, many.join(few, "text", how).collect()))
    shares = many.where("text = 'hot'").select(F.pmod(F.xxhash64("request_id"), F.lit(SPREAD))).distinct().count()
    assert shares == SPREAD


def test_chart_of_an_empty_catalog_is_an_empty_list(spark):
    chart = spark.createDataFrame([], "rank int, title string, artist string, popularity float")
    assert chart_document(chart).first().document == '{"recommended_songs":[]}'
