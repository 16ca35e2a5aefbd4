"""Groups of tracks that sound alike: k-means over standardized audio features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.operators.features import numeric_vector
from cadenza.operators.similarity import standardize_numeric
from cadenza.sources.tables import materialize

GROUPS = 20


def group_by_sound(catalog: DataFrame, groups: int = GROUPS) -> DataFrame:
    """(row_no, group_no, distance) of every track; the distance is to the mean of the group's tracks.

    Each feature counts in standard deviations. With at most ``groups`` distinct points, each point is a
    group of its own.
    """
    numeric = catalog.select(spec.LINE_ID, *spec.FEATURE_COLUMNS, numeric_vector().alias("point"))
    points = materialize(standardize_numeric(numeric, "point").select(spec.LINE_ID, "point"))
    few = points.select("point").distinct().limit(groups + 1)
    if few.count() <= groups:
        placed = points.join(F.broadcast(few.withColumn("found", F.row_number().over(Window.orderBy("point")))), "point")
    else:
        vectors = points.withColumn("vector", array_to_vector("point"))
        model = KMeans(k=groups, maxIter=300, tol=1e-4, seed=1, featuresCol="vector", predictionCol="found").fit(vectors)
        placed = model.transform(vectors).drop("vector")
    placed = materialize(placed)

    size = len(spec.FEATURE_COLUMNS)
    means = placed.groupBy("found").agg(F.array(*[F.avg(F.get("point", F.lit(i))) for i in range(size)]).alias("centre"))
    # Numbers have no gap, even if a centre is nearest to no track.
    centres = means.withColumn("group_no", F.row_number().over(Window.orderBy("found")) - 1)
    squares = F.zip_with("point", "centre", lambda x, c: (x - c) * (x - c))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return placed.join(F.broadcast(centres), "found").select(spec.LINE_ID, "group_no", distance.alias("distance"))
