"""Indexed title search against testing every (text, title) pair, over every logged search text."""

import pytest
from pyspark.sql import functions as F

from cadenza.functions.text import has_wildcard, title_like_pattern
from cadenza.operators import search
from cadenza.plans.inputs import parsed_requests, prepared, search_requests_of
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indexed_search_equals_full_scan(spark, scale):
    folder = data_dir(scale)
    catalog = prepared(spark, folder).catalog.cache()
    texts = search_requests_of(parsed_requests(spark, folder)).select("text").distinct().cache()
    fast = search._matches_per_text(catalog, texts, literal=False).select("text", "row_no")
    probes = texts.select("text", has_wildcard("text").alias("__like"), title_like_pattern("text").alias("__pattern"))
    slow = search._scanned_matches(search.serving_view(catalog), probes).select("text", "row_no")
    assert fast.count() == slow.count()
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_literal_search_ignores_wildcards(spark):
    catalog = spark.createDataFrame(
        [(1, "100% Pure", "a", 5.0), (2, "100 Days", "b", 9.0), (3, "A_B", "c", 1.0), (4, "AxB", "d", 2.0)],
        "row_no bigint, track_name string, artists string, popularity float",
    )
    texts = spark.createDataFrame([("100%",), ("A_B",)], "text string")
    got = {(r.text, r.row_no) for r in search.search_texts(catalog, texts, literal=True).collect()}
    assert got == {("100%", 1), ("A_B", 3)}
    ranked = search.search_texts(catalog, spark.createDataFrame([("",)], "text string")).orderBy("rank").collect()
    assert [r.row_no for r in ranked] == [2, 1, 4, 3]
    assert ranked[0].rank == 1 and F is not None


def test_neither_index_nor_texts_are_broadcast(spark, capsys):
    titles = F.concat(F.lit("Song number "), F.col("id"))
    rows = spark.range(50).select(F.col("id").alias("row_no"), titles.alias("title"), F.lit("a").alias("artist"), F.lit(1.0).alias("popularity"))
    probes = spark.range(20).select(titles.alias("text"), F.lit(False).alias("__like"), titles.alias("__pattern"), titles.alias("needle"))
    found = search._indexed_matches(rows, probes)
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [gram#" in plan and "SortMergeJoin [text#" in plan
    assert found.count() == 20 + 40  # "Song number 1" to "Song number 4" also begin ten longer titles each


def test_only_grams_that_texts_look_under_are_filed(spark):
    rows = spark.createDataFrame([(1, "abcdef", "a", 1.0), (2, "abcxyz", "b", 2.0)], "row_no long, title string, artist string, popularity double")
    probes = spark.createDataFrame([("bcd", "bcd"), ("xyz" * 9, "xyz" * 9), ("nowhere", "nowhere")], "text string, needle string")
    picked = search._rarest_grams(rows, probes)
    assert [(r.text, r.gram) for r in picked.collect()] == [("bcd", "bcd")]
    assert [(r.gram, r.row_no) for r in search._titles_by_gram(rows, picked).collect()] == [("bcd", 1)]


def test_only_matches_leave_the_title_index(spark, capsys):
    rows = spark.createDataFrame([(1, "abc xyz", "a", 1.0), (2, "abd", "b", 2.0)], "row_no long, title string, artist string, popularity double")
    probes = spark.createDataFrame([("abc_x", True, "%abc_x%", "abc")], "text string, __like boolean, __pattern string, needle string")
    found = search._indexed_matches(rows, probes)
    found.explain()
    assert "Join [row_no#" not in capsys.readouterr().out
    assert [r.row_no for r in found.collect()] == [1]
