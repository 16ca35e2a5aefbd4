"""Genre tokens, the token vocabulary and feature vectors.

A feature vector is the count of each vocabulary token in the track's genre tokens, in
vocabulary position order, followed by the 11 numeric features widened from float32 to
double and left unscaled. Vectors are ``array<double>``; ``pyspark.ml.functions.array_to_vector``
turns them into MLlib vectors when needed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.functions.text import genre_tokens, strip_spaces


def tokenize(df: DataFrame, source: str = spec.GENRE, target: str = "genres_token") -> DataFrame:
    """Add lower-case genre tokens (see ``genre_tokens``)."""
    return df.withColumn(target, genre_tokens(source))


def fit_vocabulary(df: DataFrame, tokens: str = "genres_token", max_size: int = spec.MAX_VOCABULARY) -> DataFrame:
    """Number the distinct tokens from 0 by total occurrences, most frequent first, ties by token.

    Repeats inside one row count. Only the ``max_size`` lowest positions are kept: the
    counts are aggregated with a map-side combine, then a bounded top-k picks the
    vocabulary, so the final numbering runs over at most ``max_size`` rows.
    """
    counts = df.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("term_count"))
    ranked = counts.orderBy(F.desc("term_count"), F.asc("token")).limit(max_size)
    position = F.row_number().over(Window.orderBy(F.desc("term_count"), F.asc("token"))) - 1
    return ranked.select("token", "term_count", position.cast("int").alias("position"))


def vocabulary_tokens(vocabulary: DataFrame, max_size: int = spec.MAX_VOCABULARY) -> list[str]:
    """The vocabulary's tokens in position order, as a model the feature expressions embed.

    At most ``max_size + 1`` rows are fetched, so the driver never receives more than
    the size limit allows; a larger table is refused, like an oversized count-vectorizer model.
    """
    rows = vocabulary.orderBy("position").select("token").limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise ValueError(f"vocabulary has more than {max_size} tokens")
    return [r.token for r in rows]


def token_counts(tokens: str | Column, vocabulary: Sequence[str]) -> Column:
    """Per vocabulary token, in position order, how often it occurs in ``tokens``; others are ignored."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    vocab = F.from_json(F.lit(json.dumps(list(vocabulary))), "array<string>")
    return F.transform(vocab, lambda v: F.size(F.filter(col, lambda t: t == v)).cast("double"))


def numeric_vector(columns: Sequence[str] = spec.FEATURE_COLUMNS) -> Column:
    """The numeric features as ``array<double>``, unscaled, in the given order."""
    return F.array(*[F.col(name).cast("double") for name in columns])


def feature_vector(tokens: str, vocabulary: Sequence[str], columns: Sequence[str] = spec.FEATURE_COLUMNS) -> Column:
    """Genre token counts followed by the numeric features."""
    return F.concat(token_counts(tokens, vocabulary), numeric_vector(columns))


def sparse_token_counts(df: DataFrame, vocabulary: DataFrame, key: str = spec.LINE_ID, tokens: str = "genres_token") -> DataFrame:
    """(key, position, count) for every vocabulary token present in a row; absent tokens give no row.

    The vocabulary side is bounded by its size limit, so it is broadcast.
    """
    exploded = df.select(key, F.explode(tokens).alias("token"))
    joined = exploded.join(F.broadcast(vocabulary.select("token", "position")), "token")
    return joined.groupBy(key, "position").agg(F.count(F.lit(1)).cast("double").alias("count"))


def strip_names(df: DataFrame, columns: Sequence[str] = (spec.TITLE, spec.ARTIST)) -> DataFrame:
    """Strip outer U+0020 spaces from title and artist."""
    return df.withColumns({name: strip_spaces(name) for name in columns})


def vector_values(vector: str) -> Column:
    """Every entry of a sparse or dense ML vector in position order; an empty list for NULL."""
    return F.when(F.col(vector).isNotNull(), vector_to_array(vector)).otherwise(F.array().cast("array<double>"))
