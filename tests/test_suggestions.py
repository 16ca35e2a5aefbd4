"""Suggested titles against a comparison of every text with every title."""

import random

from pyspark.sql import functions as F

from cadenza.operators.suggestions import nearest_titles
from cadenza.plans.catalog_jobs import listed_catalog
from cadenza.plans.serving_jobs import suggest_titles_for_failed_searches, zero_result_queries
from tests.conftest import data_dir

CATALOG = "row_no long, track_name string, artists string, popularity float"


def _by_brute_force(catalog, texts):
    """(text, suggestion, distance) by comparing all pairs."""
    pairs = texts.select("text").distinct().join(catalog.select("row_no", "track_name", "popularity"), how="cross")
    scored = pairs.withColumn("distance", F.levenshtein(F.lower("text"), F.lower("track_name"), 2))
    near = F.when(F.col("distance") >= 0, F.struct("distance", -F.col("popularity"), "row_no", "track_name"))
    return scored.groupBy("text").agg(F.min(near).alias("best")).select("text", "best.track_name", "best.distance")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_logged_searches(spark):
    folder = data_dir("sf0.01")
    found = suggest_titles_for_failed_searches(spark, folder)
    failed = zero_result_queries(spark, folder)
    assert found.columns == ["text", "suggestion", "distance"]
    assert _rows(found) == _rows(_by_brute_force(listed_catalog(spark, folder), failed))
    assert found.where("distance > 0").count() > 0


def test_random_edits_of_short_and_long_titles(spark):
    pick = random.Random(2)
    word = lambda n: "".join(pick.choices("abéÉ %_\\日", k=n))
    titles = [word(pick.choice([0, 1, 2, 5, 11, 12, 13, 14, 15, 20, 31, 90])) for _ in range(300)]

    def edited(text):
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(text))
            text = text[:at] + word(pick.randint(0, 1)) + text[at + pick.randint(0, 1) :]
        return text

    catalog = spark.createDataFrame([(i, t, "Someone", float(i % 7)) for i, t in enumerate(titles)], CATALOG)
    texts = spark.createDataFrame([(edited(pick.choice(titles)),) for _ in range(600)], "text string")
    assert _rows(nearest_titles(catalog, texts)) == _rows(_by_brute_force(catalog, texts))


def test_ties_case_variants_and_empty_tables(spark):
    rows = [(1, "Blue Moon", "A", 5.0), (2, "BLUE MOON", "B", 9.0), (3, "Blue Moor", "C", 9.0), (4, "x" * 2500, "D", 1.0)]
    catalog = spark.createDataFrame(rows, CATALOG)
    texts = spark.createDataFrame([("blue moo",), ("Blue Moo",), ("lbue moon",), ("x" * 2498,), ("nothing alike",)], "text string")
    expected = [("Blue Moo", "BLUE MOON", 1), ("blue moo", "BLUE MOON", 1), ("lbue moon", "BLUE MOON", 2), ("nothing alike", None, None)]
    assert _rows(nearest_titles(catalog, texts)) == [*expected, ("x" * 2498, "x" * 2500, 2)]
    assert nearest_titles(catalog.limit(0), texts).where("suggestion is null").count() == 5
    assert nearest_titles(catalog, texts.limit(0)).isEmpty()
