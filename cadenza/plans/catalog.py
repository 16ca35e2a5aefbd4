"""Preparing the catalog: raw lines to a clean, deduplicated table with genre tokens and vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.operators.cleaning import clean_lines, dedupe_titles, require_columns
from cadenza.operators.features import feature_vector, fit_vocabulary, strip_names, tokenize, vocabulary_tokens
from cadenza.sources.tables import materialize, write_parquet

# Leading columns of a prepared catalog, in order; other raw columns follow them.
_LEADING = (spec.LINE_ID, spec.TRACK_ID, spec.TITLE, spec.ARTIST, "album_name", "explicit", spec.GENRE)


@dataclass(frozen=True)
class PreparedCatalog:
    catalog: DataFrame
    vocabulary: DataFrame
    tokens: tuple[str, ...]


def prepared_columns(raw_columns: list[str]) -> list[str]:
    lead = [c for c in _LEADING if c in raw_columns]
    numeric = [c for c in spec.NUMERIC_COLUMNS if c in raw_columns]
    rest = [c for c in raw_columns if c not in lead and c not in numeric]
    return lead + rest + numeric + ["genres_token", "features_list"]


def deduplicated_lines(raw: DataFrame) -> DataFrame:
    """Clean lines, one per exact title, then title and artist stripped, with genre tokens."""
    return tokenize(strip_names(dedupe_titles(clean_lines(require_columns(raw)))))


def serving_lines(raw: DataFrame) -> DataFrame:
    """The same lines with only the columns that answers show, so that finding duplicates exchanges nothing else."""
    complete = clean_lines(require_columns(raw)).select(spec.LINE_ID, spec.TITLE, spec.ARTIST, spec.POPULARITY)
    return strip_names(dedupe_titles(complete))


def featurize(lines: DataFrame, tokens: tuple[str, ...] | list[str]) -> DataFrame:
    """Add ``features_list`` from ``genres_token`` and the numeric features, with a given vocabulary."""
    return lines.withColumn("features_list", feature_vector("genres_token", list(tokens)))


def prepare(raw: DataFrame, max_vocabulary: int = spec.MAX_VOCABULARY, checkpoint: bool = True) -> PreparedCatalog:
    """Clean, deduplicate, tokenize, fit the vocabulary and build feature vectors.

    The deduplicated lines are checkpointed to the shared checkpoint folder, so the
    vocabulary fit and every later use read them back instead of cleaning the raw
    lines again. The fitted vocabulary (at most ``max_vocabulary`` tokens) is embedded
    in the feature expression.
    """
    lines = deduplicated_lines(raw)
    if checkpoint:
        lines = materialize(lines)
    vocabulary = fit_vocabulary(lines, "genres_token", max_vocabulary)
    tokens = tuple(vocabulary_tokens(vocabulary, max_vocabulary))
    catalog = featurize(lines, tokens).select(*prepared_columns(raw.columns))
    return PreparedCatalog(catalog, vocabulary, tokens)


def write_prepared(raw: DataFrame, catalog_path: str, vocabulary_path: str | None = None, max_vocabulary: int = spec.MAX_VOCABULARY) -> DataFrame:
    """Prepare the catalog and write it as Parquet sorted by popularity descending, then row_no.

    The fitted vocabulary is written beside it (default ``<catalog_path>_vocabulary``).
    Earlier output is replaced; read and write errors fail the job. Returns the written table.
    """
    prepared = prepare(raw, max_vocabulary)
    write_parquet(prepared.vocabulary, vocabulary_path or f"{catalog_path.rstrip('/')}_vocabulary")
    ordered = prepared.catalog.orderBy(F.desc(spec.POPULARITY), F.asc(spec.LINE_ID))
    write_parquet(ordered, catalog_path)
    return raw.sparkSession.read.parquet(catalog_path)


def read_vocabulary_tokens(vocabulary: DataFrame, max_vocabulary: int = spec.MAX_VOCABULARY) -> tuple[str, ...]:
    """Tokens of a saved vocabulary table, in position order."""
    return tuple(vocabulary_tokens(vocabulary, max_vocabulary))
