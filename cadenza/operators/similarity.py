"""Exact cosine top-k over feature vectors, for one seed, many seeds or every title.

Feature vectors are genre token counts followed by numeric features. Scoring a pair
walks the (few) non-zero counts and the numeric tail instead of the whole dense vector.
This gives the same double as the left-to-right fold over the dense vector: counts are
whole numbers, so every partial sum of the count part is exact, zeros add nothing, and
the numeric tail is then folded in vector order from that exact value.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.operators import block_scoring, regions
from cadenza.operators.hot_keys import spread_join
from cadenza.sources.tables import store

N_NUMERIC = len(spec.FEATURE_COLUMNS)
N_OUTLINE = N_NUMERIC + 1

# Seeds scored in one tile; more seeds are split into tiles scored in parallel.
SEEDS_PER_TILE = 16384

# Catalog rows per bucket; a tile of seeds and a bucket are the unit one task scores.
ROWS_PER_BUCKET = 4096

# Rows that settle where the catalog is divided into regions, and the most halvings that so few rows allow.
SAMPLED_ROWS = 16384
MOST_HALVINGS = 11


def scoring_view(catalog: DataFrame, features: str = "features_list", n_numeric: int = N_NUMERIC) -> DataFrame:
    """Serving columns plus the vector split into non-zero count positions and values, numeric tail, length and norm."""
    if features not in catalog.columns:
        raise ValueError(f"catalog has no column {features}")
    vec = F.col(features)
    n_counts = F.size(vec) - n_numeric
    positions = F.when(n_counts > 0, F.sequence(F.lit(0), n_counts - 1)).otherwise(F.array().cast("array<int>"))
    nonzero = F.filter(positions, lambda i: vec[i] != 0)
    tail = F.slice(vec, F.greatest(n_counts, F.lit(0)) + 1, n_numeric)
    with_parts = catalog.select(
        F.col(spec.LINE_ID).alias("row_no"),
        F.col(spec.TITLE).alias("title"),
        F.col(spec.ARTIST).alias("artist"),
        F.col(spec.POPULARITY).alias("popularity"),
        F.size(vec).alias("vlen"),
        nonzero.alias("cpos"),
        F.transform(nonzero, lambda i: vec[i]).alias("ccnt"),
        tail.alias("tail"),
    )
    count_sq = F.aggregate("ccnt", F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)
    norm = F.sqrt(F.aggregate("tail", count_sq, lambda acc, x: acc + x * x))
    return with_parts.withColumn("norm", norm)


def pair_similarity(prefix: str = "s_") -> Column:
    """Cosine of the seed columns (``prefix``-named) with the candidate columns of a pair row."""
    seed_pos, seed_cnt = F.col(f"{prefix}cpos"), F.col(f"{prefix}ccnt")

    def seed_count(pos: Column) -> Column:
        at = F.array_position(seed_pos, pos)
        return F.when(at > 0, F.element_at(seed_cnt, at.cast("int"))).otherwise(F.lit(0.0))

    count_dot = F.aggregate(
        F.arrays_zip(F.col("cpos").alias("p"), F.col("ccnt").alias("c")),
        F.lit(0.0).cast("double"),
        lambda acc, e: acc + e["c"] * seed_count(e["p"]),
    )
    dot = F.aggregate(F.zip_with(F.col(f"{prefix}tail"), F.col("tail"), lambda x, y: x * y), count_dot, lambda acc, x: acc + x)
    mismatch = F.raise_error(F.lit("feature vectors differ in length")).cast("double")
    ns, nc = F.col(f"{prefix}norm"), F.col("norm")
    return F.when(F.col(f"{prefix}vlen") != F.col("vlen"), mismatch).when((ns == 0) | (nc == 0), F.lit(0.0)).otherwise(dot / (ns * nc))


def best_row_per_title(catalog: DataFrame) -> DataFrame:
    """(title, seed_row_no, n_candidates): the row each exact title resolves to, and how many rows hold it."""
    rows = catalog.select(
        F.col(spec.TITLE).alias("title"), F.col(spec.POPULARITY).alias("popularity"), F.col(spec.LINE_ID).alias("row_no")
    )
    best = rows.groupBy("title").agg(
        F.min(F.struct(-F.col("popularity"), F.col("row_no"))).alias("__best"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return best.select("title", F.col("__best.row_no").alias("seed_row_no"), "n_candidates")


def resolve_seeds(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, text, seed_row_no, n_candidates) with seed_row_no NULL when no title equals text."""
    best = best_row_per_title(catalog).withColumnRenamed("title", "text")
    return spread_join(requests.select("request_id", "text"), best, "text", "request_id", "left").select(
        "request_id", "text", "seed_row_no", F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates")
    )


NEIGHBOUR_SCHEMA = (
    "seed_row_no bigint, seed_title string, row_no bigint, title string, artist string, popularity float, similarity double"
)

# What is kept of each candidate found in a seed's own bucket.
FOUND = {"row_no": "bigint", "title": "string", "artist": "string", "popularity": "float", "similarity": "double"}


def _in_buckets(view: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The rows with their ``bucket``, stored, and the lowest and highest outline entries of each bucket.

    A bounded sample settles where regions are divided; every row is then put into its region. Regions with too many
    rows, such as equal vectors, are dealt over several buckets.
    """
    rows = store(view.withColumn("outline", regions.outline()), "scoring-rows")
    shape = rows.agg(F.count(F.lit(1)).alias("n"), F.min("vlen").alias("shortest"), F.max("vlen").alias("longest")).first()
    if shape.shortest != shape.longest:
        raise ValueError("feature vectors differ in length")
    depth = min(MOST_HALVINGS, max(0, math.ceil(math.log2(max(1, shape.n) / ROWS_PER_BUCKET))))
    sample = rows.select("outline", F.xxhash64("row_no").alias("h")).orderBy("h").limit(SAMPLED_ROWS).collect() if depth else []
    entries, values = regions.halvings(np.array([r.outline for r in sample]), depth)
    placed = rows.withColumn("region", regions.region("outline", depth, entries, values))
    width = N_OUTLINE if shape.n == 0 else len(rows.select("outline").first().outline)
    edges = [f(F.col("outline")[j]).alias(f"{name}{j}") for name, f in (("low", F.min), ("high", F.max)) for j in range(width)]
    boxes = {r.region: r for r in placed.groupBy("region").agg(F.count(F.lit(1)).alias("n"), *edges).collect()}
    parts = [math.ceil(boxes[i].n / (2 * ROWS_PER_BUCKET)) if i in boxes else 0 for i in range(2**depth)]
    first = np.concatenate([[0], np.cumsum(parts)[:-1]]).tolist()
    part = F.pmod(F.xxhash64("row_no"), F.lit(parts)[F.col("region")])
    low, high = (
        np.array([[boxes[i][f"{name}{j}"] for j in range(width)] for i, n in enumerate(parts) for _ in range(n)]).reshape(-1, width)
        for name in ("low", "high")
    )
    return placed.withColumn("bucket", (F.lit(first)[F.col("region")] + part).cast("int")).drop("region"), low, high


def neighbours_of(view: DataFrame, seed_ids: DataFrame, k: int = 10) -> DataFrame:
    """Top k candidates per seed row: (seed_row_no, seed_title, rank, row_no, title, artist, popularity, similarity).

    Candidates are rows whose title differs from the seed's. Ranked by unrounded similarity
    descending, then popularity descending, then row_no.

    The catalog is divided into buckets of about ``ROWS_PER_BUCKET`` rows of near directions. A seed is first
    compared with its own bucket. The k-th similarity found there rules out every bucket that is too far away to
    hold a better row, and the seed visits only the others, so the result is exact. Seeds that visit
    one bucket are cut into tiles of about ``SEEDS_PER_TILE``.
    """
    rows, low, high = _in_buckets(view)
    scored = [c for c in rows.columns if c not in ("outline", "bucket")]
    # Ids take few bytes, so even millions of them look small enough to be gathered on the driver.
    ids = seed_ids.select("seed_row_no").distinct().hint("merge")
    asked = rows.select(F.col("row_no").alias("seed_row_no"), F.col("bucket").alias("home")).join(ids, "seed_row_no")
    found = [f"found_{name} array<{kind}>" for name, kind in FOUND.items()]
    at_home = ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in scored), "floor double", "visited array<int>", *found])
    home = store(asked.groupBy("home").cogroup(rows.drop("outline").groupBy("bucket")).applyInPandas(_home_top_k(k, low, high), at_home), "neighbours")

    visits = home.select(*scored, "floor", F.explode("visited").alias("visited"))
    counts = {r.visited: r["count"] for r in visits.groupBy("visited").count().collect()}
    tiles = F.lit([math.ceil(counts.get(i, 0) / SEEDS_PER_TILE) for i in range(max(1, len(low)))])
    seeds = visits.withColumn("tile", F.pmod(F.xxhash64("row_no"), tiles[F.col("visited")]).cast("int"))
    seeds = seeds.select("visited", "tile", *[F.col(c).alias(f"s_{c}") for c in (*scored, "floor")])
    copies = tiles[F.col("bucket")]
    candidates = rows.where(copies > 0).select(F.explode(F.sequence(F.lit(0), copies - 1)).alias("tile"), "bucket", *scored)
    away = seeds.groupBy("visited", "tile").cogroup(candidates.groupBy("bucket", "tile")).applyInPandas(_block_top_k(k), NEIGHBOUR_SCHEMA)
    near = F.explode(F.arrays_zip(*[F.col(f"found_{name}").alias(name) for name in FOUND])).alias("found")
    own = home.select(F.col("row_no").alias("seed_row_no"), F.col("title").alias("seed_title"), near).select("seed_row_no", "seed_title", "found.*")

    order = Window.partitionBy("seed_row_no").orderBy(F.desc("similarity"), F.desc("popularity"), F.asc("row_no"))
    ranked = own.unionByName(away).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("seed_row_no", "seed_title", F.col("rank").cast("int"), "row_no", "title", "artist", "popularity", "similarity")


def _home_top_k(k: int, low: np.ndarray, high: np.ndarray):
    """The kernel for a seed's own bucket: one row per seed with its best k there and the other buckets it visits."""
    cloudpickle.register_pickle_by_value(block_scoring)
    cloudpickle.register_pickle_by_value(regions)
    home_top_k, regions_to_visit = block_scoring.home_top_k, regions.regions_to_visit

    def run(asked, rows):
        return home_top_k(asked, rows, k, lambda outline, bucket, floor: regions_to_visit(outline, bucket, floor, low, high))

    return run


def _block_top_k(k: int):
    """The per-block kernel: exact scores of every (seed, candidate) pair that can matter, best k per seed kept.

    The kernel module is pickled by value, so executors need no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(block_scoring)
    block_top_k = block_scoring.block_top_k

    def run(seeds, rows):
        return block_top_k(seeds, rows, k)

    return run


def recommend_requests(catalog: DataFrame, requests: DataFrame, k: int = 10, view: DataFrame | None = None) -> DataFrame:
    """Answer (request_id, text) playlist requests: k ranked neighbours of each resolved seed.

    Each distinct seed is scored once, however many requests name it.
    """
    seeded = store(resolve_seeds(catalog, requests).where(F.col("seed_row_no").isNotNull()).select("request_id", "seed_row_no"), "seeds")
    scoring = view if view is not None else scoring_view(catalog)
    neighbours = neighbours_of(scoring, seeded.select("seed_row_no"), k)
    return spread_join(seeded.select("request_id", "seed_row_no"), neighbours, "seed_row_no", "request_id").select(
        "request_id", "rank", "row_no", "title", "artist", "similarity"
    )


def _scored_rows(catalog: DataFrame, title: str | Column) -> DataFrame:
    """Every row whose title differs from the seed's, with its similarity; the one seed row is broadcast."""
    view = scoring_view(catalog)
    seed = view.where(F.col("title") == F.lit(title)).orderBy(F.desc("popularity"), F.asc("row_no")).limit(1)
    seed = seed.select([F.col(c).alias(f"s_{c}") for c in seed.columns])
    return view.join(F.broadcast(seed), F.col("title") != F.col("s_title")).withColumn("similarity", pair_similarity())


def seed_scores(catalog: DataFrame, title: str) -> DataFrame:
    """(row_no, title, similarity) of every row whose title differs from the seed title.

    The seed is the row with exactly that title, highest popularity then lowest row_no;
    no such row gives no rows.
    """
    return _scored_rows(catalog, title).select("row_no", "title", "similarity")


def similar_to_title(catalog: DataFrame, title: str | Column, k: int = 10) -> DataFrame:
    """One playlist: (rank, row_no, title, artist, similarity) of the k rows closest to a title's seed."""
    order = [F.desc("similarity"), F.desc("popularity"), F.asc("row_no")]
    scored = _scored_rows(catalog, title).select("row_no", "title", "artist", "popularity", "similarity")
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return scored.orderBy(*order).limit(k).select(rank.alias("rank"), "row_no", "title", "artist", "similarity")


def standardize_numeric(catalog: DataFrame, features: str = "features_list", columns: tuple[str, ...] = spec.FEATURE_COLUMNS) -> DataFrame:
    """Replace the numeric tail of each vector by (x - mean) / population stddev over the catalog.

    A position whose stddev is 0 becomes 0; genre counts stay. The 22 moments are one
    small aggregate, fetched as constants for the rewrite.
    """
    moments = catalog.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    n = len(columns)
    means = [float(moments[f"m{i}"] or 0.0) for i in range(n)]
    stds = [float(moments[f"s{i}"] or 0.0) for i in range(n)]
    mean_arr = F.array(*[F.lit(m) for m in means])
    std_arr = F.array(*[F.lit(s) for s in stds])
    vec = F.col(features)
    start = F.size(vec) - n

    def rescale(x: Column, i: Column) -> Column:
        j = i - start
        s = std_arr[j]
        return F.when(i < start, x).when(s == 0, F.lit(0.0)).otherwise((x - mean_arr[j]) / s)

    return catalog.withColumn(features, F.transform(vec, rescale))
