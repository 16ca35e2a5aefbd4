"""Joins whose small side is copied: it must not be gathered on the driver."""

from pyspark.sql import functions as F

from cadenza.operators.hot_keys import hot_keys, spread_join


def test_copied_rows_are_not_broadcast(spark, capsys):
    many = spark.range(1000).select(F.col("id").alias("request_id"), (F.col("id") % 7).alias("key"))
    few = spark.range(5).select(F.col("id").alias("key"), (F.col("id") * 10).alias("value"))
    for how, rows in (("inner", 715), ("left", 1000)):
        joined = spread_join(many, few, "key", "request_id", how)
        joined.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert joined.count() == rows


def test_only_hot_keys_are_copied(spark):
    key = F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 5 > 0, F.col("id").cast("string"))
    many = spark.range(200).select(F.col("id").alias("request_id"), key.alias("text"))
    few = spark.createDataFrame([("hot", 1), ("hot", 2), ("7", 3)], "text string, answer int")
    assert hot_keys(many, "text", 50) == ["hot"]
    for how in ("inner", "left", "left_anti"):
        joined = spread_join(many, few, "text", "request_id", how, hot_rows=50)
        assert sorted(map(repr, joined.collect())) == sorted(map(repr, many.join(few, "text", how).collect()))
