"""What searches read: the catalog's rows and the logged searches, without anything that answers do not need."""

from pyspark.sql import functions as F

from cadenza import spec
from cadenza.operators.search import serving_columns
from cadenza.plans.catalog import deduplicated_lines, serving_lines
from cadenza.plans.inputs import stored_searches


def test_serving_lines_are_the_prepared_rows(spark, capsys):
    numbers = [F.when(F.col("row_no") == 7, "x").otherwise(F.col("row_no").cast("string")).alias(c) for c in spec.NUMERIC_COLUMNS]
    title = F.concat(F.lit(" Song "), F.col("row_no") % 4)
    album = F.when(F.col("row_no") != 6, F.lit("an album"))
    raw = spark.range(8).withColumnRenamed("id", "row_no").select(
        "row_no", title.alias(spec.TITLE), F.lit("b ").alias(spec.ARTIST), F.lit("pop").alias(spec.GENRE), album.alias("album_name"), *numbers
    )
    served = serving_lines(raw)
    assert sorted(served.collect()) == sorted(serving_columns(deduplicated_lines(raw)).collect())
    assert sorted(r.row_no for r in served.collect()) == [2, 3, 4, 5]
    served.explain()
    exchanged = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line]
    assert exchanged and not any("album_name" in line or "danceability" in line for line in exchanged)


def test_only_searches_and_asked_columns_are_stored(spark, tmp_path):
    log = [(1, spec.SEARCH_ROUTE, '{"query": " a "}'), (1, spec.SEARCH_ROUTE, '{"query": " a "}'), (2, spec.PLAYLIST_ROUTE, '{"song": "b"}')]
    log += [(3, spec.SEARCH_ROUTE, "not JSON"), (4, spec.SEARCH_ROUTE, "{}")]
    requests = spark.createDataFrame(log, "request_id bigint, route string, body string")
    requests.selectExpr("*", "'c' AS client_id", "TIMESTAMP '2026-03-01 00:00:00' AS received_at").write.parquet(f"{tmp_path}/api_requests.parquet")
    stored = stored_searches(spark, str(tmp_path))
    assert stored.columns == ["request_id", "text"]
    assert sorted(stored.collect()) == [(1, "a"), (4, "")]
