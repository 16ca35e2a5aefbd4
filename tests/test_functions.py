"""Golden cases for the column expressions: numbers, genre tokens, title patterns, cosine, time buckets."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cadenza.functions.numbers import parse_float32
from cadenza.functions.text import genre_tokens, strip_whitespace, title_matches
from cadenza.functions.vectors import cosine

NUMBER_CASES = [
    ("12", 12.0), ("-3.5", -3.5), ("+7", 7.0), (".5", 0.5), ("1e3", 1000.0), ("1.0E-4", 1.0e-4),
    ("", None), ("+", None), ("e5", None), ("1e39", None), ("5.", None), (" 5", None), ("NaN", None),
    ("Infinity", None), ("1,000", None), ("abc", None), ("5\n", None), ("１２", None), (None, None),
]


def test_number_text(spark):
    df = spark.createDataFrame(NUMBER_CASES, "text string, expected float")
    got = df.select("text", "expected", parse_float32("text").alias("value")).collect()
    for row in got:
        if row.expected is None:
            assert row.value is None, row.text
        else:
            assert row.value == pytest.approx(row.expected, rel=1e-7), row.text


def test_number_is_nearest_float32(spark):
    value = spark.createDataFrame([("0.1",)], "t string").select(parse_float32("t").cast("double").alias("v")).first().v
    assert value == 0.10000000149011612


TOKEN_CASES = [
    ("Hip-Hop", ["hip-hop"]), ("Indie Pop", ["indie", "pop"]), ("rock rock", ["rock", "rock"]),
    ("a\tb", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a ", ["a"]), ("", [""]),
    (" ", []), ("\t \n", []), ("Ünïcode POP", ["ünïcode", "pop"]), (None, None),
]


def test_genre_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "g string")
    got = [r.tokens for r in df.select(genre_tokens("g").alias("tokens")).collect()]
    assert got == [expected for _, expected in TOKEN_CASES]


TITLES = ["Love Song", "love song", "100% Pure", "100 Days", "A_B", "AxB", "AC\\DC", "back\\slash"]
SEARCH_CASES = [
    ("Love", {"Love Song"}),
    ("100%", {"100% Pure", "100 Days"}),
    ("100\\%", {"100% Pure"}),
    ("A_B", {"A_B", "AxB"}),
    ("A\\_B", {"A_B"}),
    ("", set(TITLES)),
    ("AC\\DC", {"AC\\DC"}),
    ("\\\\", {"AC\\DC", "back\\slash"}),
    ("k\\", {"back\\slash"}),
    ("no such", set()),
]


@pytest.mark.parametrize("query,expected", SEARCH_CASES)
def test_title_pattern(spark, query, expected):
    titles = spark.createDataFrame([(t,) for t in TITLES], "title string")
    hits = titles.where((F.length(F.lit(query)) == 0) | title_matches(F.col("title"), F.lit(query))).collect()
    assert {r.title for r in hits} == expected


def test_strip_request_whitespace(spark):
    df = spark.createDataFrame([("　 hi\t\n",), (" x y ",), (" ",)], "t string")
    assert [r.s for r in df.select(strip_whitespace("t").alias("s")).collect()] == ["hi", "x y", ""]


COSINE_CASES = [
    ([2.0, 0.0, 0.0], 1.0), ([3.0, 4.0, 0.0], 0.6), ([0.0, 1.0, 0.0], 0.0), ([0.0, 0.0, 0.0], 0.0), ([-1.0, 0.0, 0.0], -1.0),
]


def test_cosine(spark):
    df = spark.createDataFrame([([1.0, 0.0, 0.0], v) for v, _ in COSINE_CASES], "a array<double>, b array<double>")
    got = [r.s for r in df.select(cosine("a", "b").alias("s")).collect()]
    assert got == pytest.approx([s for _, s in COSINE_CASES])


def test_cosine_unequal_lengths_fail(spark):
    df = spark.createDataFrame([([1.0, 0.0, 0.0], [1.0, 0.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception, match="differ in length"):
        df.select(cosine("a", "b")).collect()
