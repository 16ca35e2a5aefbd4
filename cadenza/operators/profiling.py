"""Catalog summaries: genre tokens, artists, feature statistics, popularity bands and charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza import spec

QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def genre_token_summary(catalog: DataFrame) -> DataFrame:
    """Per token (the empty one included): tracks carrying it, their mean popularity and explicit count."""
    rows = catalog.select(F.explode(F.array_distinct("genres_token")).alias("token"), spec.POPULARITY, "explicit")
    return rows.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg(F.col(spec.POPULARITY).cast("double")).alias("avg_popularity"),
        F.count(F.when(F.col("explicit"), F.lit(1))).alias("n_explicit"),
    )


def genre_charts(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular tracks per non-empty token, ranked by popularity then row_no."""
    rows = catalog.select(
        F.explode(F.array_distinct("genres_token")).alias("token"),
        F.col(spec.LINE_ID).alias("row_no"),
        F.col(spec.TITLE).alias("title"),
        F.col(spec.ARTIST).alias("artist"),
        F.col(spec.POPULARITY).alias("popularity"),
    ).where(F.col("token") != "")
    rank = F.row_number().over(Window.partitionBy("token").orderBy(F.desc("popularity"), F.asc("row_no")))
    ranked = rows.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("token", F.col("rank").cast("int"), "row_no", "title", "artist", "popularity")


def artist_counts(catalog: DataFrame) -> DataFrame:
    """Per (stripped, unsplit) artist string: tracks and best popularity."""
    return catalog.groupBy(F.col(spec.ARTIST).alias("artist")).agg(
        F.count(F.lit(1)).alias("n_tracks"), F.max(spec.POPULARITY).alias("max_popularity")
    )


def _unpivot_row(df: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<field>_<i>`` columns into one row per name."""
    entries = [
        F.struct(F.lit(name).alias("column_name"), *[F.col(f"{f}_{i}").alias(f) for f in fields]) for i, name in enumerate(names)
    ]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def feature_statistics(catalog: DataFrame, columns: Sequence[str] = spec.NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: non-NULL count, mean, population stddev, min and max, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_pop(x).alias(f"stddev_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    return _unpivot_row(catalog.agg(*aggs), columns, ("n", "mean", "stddev", "min", "max"))


def approx_quantiles(
    catalog: DataFrame, columns: Sequence[str] = spec.FEATURE_COLUMNS, levels: Sequence[float] = QUANTILE_LEVELS, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles per column; each is a value of the column within 1/accuracy in rank."""
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), list(levels), accuracy).alias(f"values_{i}") for i, c in enumerate(columns)
    ]
    per_column = _unpivot_row(catalog.agg(*aggs), columns, ("values",))
    level_array = F.array(*[F.lit(float(p)) for p in levels])
    return per_column.select(
        "column_name", F.explode(F.arrays_zip(level_array.alias("p"), F.col("values").alias("value"))).alias("q")
    ).select("column_name", F.col("q.p").alias("p"), F.col("q.value").alias("value"))


def popularity_histogram(catalog: DataFrame, width: int = 10) -> DataFrame:
    """Tracks per popularity band floor(popularity / width) * width."""
    band = (F.floor(F.col(spec.POPULARITY) / width) * width).cast("int")
    return catalog.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_tracks"))


def popularity_chart(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular rows, ranked by popularity then row_no; a bounded top-k, no full sort."""
    top = catalog.select(
        F.col(spec.LINE_ID).alias("row_no"),
        F.col(spec.TITLE).alias("title"),
        F.col(spec.ARTIST).alias("artist"),
        F.col(spec.POPULARITY).alias("popularity"),
    ).orderBy(F.desc("popularity"), F.asc("row_no")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("popularity"), F.asc("row_no")))
    return top.select(rank.cast("int").alias("rank"), "row_no", "title", "artist", "popularity")


def trimmed_title_collisions(catalog: DataFrame) -> DataFrame:
    """Stripped titles held by two or more prepared rows (their untrimmed titles all differ)."""
    grouped = catalog.groupBy(F.col(spec.TITLE).alias("title")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(spec.LINE_ID).alias("min_row_no")
    )
    return grouped.where(F.col("n_rows") >= 2)
