"""Splitting an all-pairs comparison into bounded blocks that run in parallel.

The probe side (seeds, query texts) is cut into tiles and the catalog into buckets.
Each probe row is copied once per bucket and each catalog row once per tile, and both
sides are hash-partitioned on the same (tile, bucket) key, so every task holds one tile
of probes and one bucket of rows. No side is broadcast, however large it grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tiled:
    probes: DataFrame
    rows: DataFrame
    tiles: int
    buckets: int


def _count_blocks(n: int, per_block: int) -> int:
    return max(1, math.ceil(n / per_block))


def tile(probes: DataFrame, probe_key: str, rows: DataFrame, row_key: str, probes_per_tile: int, rows_per_bucket: int) -> Tiled:
    """Both sides tagged with int ``__tile`` and ``__bucket`` and partitioned on them.

    Sizes are counted first (two small jobs) so the block counts follow the data.
    """
    spark = probes.sparkSession
    tiles = _count_blocks(probes.count(), probes_per_tile)
    parallel = spark.sparkContext.defaultParallelism * 2
    buckets = max(_count_blocks(rows.count(), rows_per_bucket), max(1, parallel // tiles))
    n_parts = tiles * buckets
    tiled_probes = (
        probes.withColumn("__tile", F.pmod(F.xxhash64(probe_key), F.lit(tiles)).cast("int"))
        .withColumn("__bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        .repartition(n_parts, "__tile", "__bucket")
    )
    tiled_rows = (
        rows.withColumn("__bucket", F.pmod(F.xxhash64(row_key), F.lit(buckets)).cast("int"))
        .withColumn("__tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .repartition(n_parts, "__tile", "__bucket")
    )
    return Tiled(tiled_probes, tiled_rows, tiles, buckets)
