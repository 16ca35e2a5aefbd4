"""The tiled top-k against a brute-force ranking, on made-up vectors with ties, zeros and repeated titles."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza.functions.vectors import cosine
from cadenza.operators import  similarity


def _catalog(spark, n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        counts = [float(rnd.choice([0, 0, 0, 1, 2])) for _ in range(6)]
        tail = [float(rnd.choice([0, 1, 2, 3])) for _ in range(11)]
        if i % 50 == 0:
            counts, tail = [0.0] * 6, [0.0] * 11
        title = f"title {i % 40}" if i % 3 else f"Title {i}"
        rows.append((i, title, f"artist {i % 7}", float(rnd.randint(0, 5)), counts + tail))
    return spark.createDataFrame(rows, "row_no bigint, track_name string, artists string, popularity float, features_list array<double>")


def _brute_force(catalog, title, k=10):
    seed = catalog.where(F.col("track_name") == title).orderBy(F.desc("popularity"), "row_no").limit(1)
    seed = seed.select(F.col("features_list").alias("sv"))
    scored = catalog.where(F.col("track_name") != title).crossJoin(seed)
    scored = scored.select("row_no", "popularity", cosine("features_list", "sv").alias("similarity"))
    return [(r.row_no, r.similarity) for r in scored.orderBy(F.desc("similarity"), F.desc("popularity"), "row_no").limit(k).collect()]


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SEEDS_PER_TILE", 7)
    monkeypatch.setattr(similarity, "ROWS_PER_BUCKET", 50)
    catalog = _catalog(spark).cache()
    titles = [r.track_name for r in catalog.select("track_name").distinct().orderBy("track_name").limit(25).collect()]
    requests = spark.createDataFrame(list(enumerate(titles)), "request_id bigint, text string")
    got = {}
    for r in similarity.recommend_requests(catalog, requests).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.row_no, r.similarity))
    for i, title in enumerate(titles):
        fast = [(row_no, sim) for _, row_no, sim in sorted(got.get(i, []))]
        assert fast == _brute_force(catalog, title), title


def test_seed_title_never_returned_and_unknown_seed_gives_nothing(spark):
    catalog = _catalog(spark)
    requests = spark.createDataFrame([(1, "title 1"), (2, "no such title")], "request_id bigint, text string")
    rows = similarity.recommend_requests(catalog, requests).collect()
    assert rows and all(r.request_id == 1 and r.title != "title 1" for r in rows)
    assert [r.rank for r in rows] == sorted(r.rank for r in rows) or len({r.rank for r in rows}) == 10


def test_zero_vectors_score_zero(spark):
    catalog = _catalog(spark)
    scores = {r.row_no: r.similarity for r in similarity.seed_scores(catalog, "Title 0").collect()}
    assert set(scores.values()) == {0.0}


def test_unequal_lengths_fail(spark):
    rows = [(1, "a", "x", 1.0, [1.0] * 12), (2, "b", "x", 1.0, [1.0] * 13)]
    catalog = spark.createDataFrame(rows, "row_no bigint, track_name string, artists string, popularity float, features_list array<double>")
    requests = spark.createDataFrame([(1, "a")], "request_id bigint, text string")
    with pytest.raises(Exception, match="differ in length"):
        similarity.recommend_requests(catalog, requests).collect()
