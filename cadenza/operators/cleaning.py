"""Cleaning raw catalog lines: schema check, incomplete rows, number validation, casts, deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.functions.numbers import is_valid_number, parse_float32
from cadenza.operators.picking import first_per_key


class MissingColumnsError(ValueError):
    """The raw catalog lacks columns the preparation needs."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("raw catalog is missing required columns: " + ", ".join(self.missing))


def schema_report(df: DataFrame, required: Sequence[str] = spec.REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column with ``present`` true when a column of exactly that name exists."""
    present = set(df.columns)
    rows = [(name, name in present) for name in required]
    return df.sparkSession.createDataFrame(rows, "column_name string, present boolean")


def require_columns(df: DataFrame, required: Sequence[str] = spec.REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or fail naming every missing column (names are case-sensitive)."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with a value in every column; empty strings and 'NaN' text are values."""
    return df.na.drop(how="any")


def keep_valid_features(df: DataFrame, features: Sequence[str] = spec.FEATURE_COLUMNS) -> DataFrame:
    """Keep rows whose every feature column is valid number text (see ``parse_float32``)."""
    condition = F.lit(True)
    for name in features:
        condition = condition & is_valid_number(name)
    return df.where(condition)


def cast_numeric(df: DataFrame, columns: Sequence[str] = spec.NUMERIC_COLUMNS) -> DataFrame:
    """Type numeric text columns as float32 in place; text that is not a number becomes NULL."""
    return df.withColumns({name: parse_float32(name) for name in columns})


def numeric_rejects(df: DataFrame, features: Sequence[str] = spec.FEATURE_COLUMNS, line_id: str = spec.LINE_ID) -> DataFrame:
    """One row per line and feature column whose value is NULL or not valid number text."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")) for name in features])
    )
    melted = df.select(F.col(line_id), cells.alias("cell")).select(line_id, "cell.column_name", "cell.value")
    return melted.where(~is_valid_number("value"))


def dedupe_titles(df: DataFrame, title: str = spec.TITLE, popularity: str = spec.POPULARITY, line_id: str = spec.LINE_ID) -> DataFrame:
    """One line per exact, untrimmed title: highest popularity, then lowest line id.

    Titles differing in case or outer spaces stay apart. Column order is kept.
    """
    columns = df.columns
    best = first_per_key(df, [title], [-F.col(popularity), F.col(line_id)])
    return best.select(*columns)


def clean_lines(raw: DataFrame, features: Sequence[str] = spec.FEATURE_COLUMNS, numeric: Sequence[str] = spec.NUMERIC_COLUMNS) -> DataFrame:
    """Complete lines with valid features, numbers typed as float32, before deduplication."""
    return cast_numeric(keep_valid_features(drop_incomplete(raw), features), numeric)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """The cleaned, deduplicated raw catalog: ``clean_lines`` then ``dedupe_titles``."""
    return dedupe_titles(clean_lines(require_columns(raw)))


def title_duplicates(raw: DataFrame, title: str = spec.TITLE, line_id: str = spec.LINE_ID) -> DataFrame:
    """Titles on two or more clean lines, with line and track counts and the line deduplication keeps."""
    lines = clean_lines(require_columns(raw))
    stats = lines.groupBy(title).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(spec.TRACK_ID).alias("n_track_ids"),
        F.min(F.struct(-F.col(spec.POPULARITY), F.col(line_id))).alias("__best"),
    )
    return stats.where(F.col("n_lines") >= 2).select(
        title, "n_lines", "n_track_ids", F.col(f"__best.{line_id}").alias("kept_row_no")
    )


def catalog_quality(raw: DataFrame, numeric: Sequence[str] = spec.NUMERIC_COLUMNS) -> DataFrame:
    """Per raw column: lines, NULLs, invalid numbers (numeric columns only) and distinct values.

    The table is melted to (column, value) cells and counted per distinct value first,
    so the second aggregation only sees one row per distinct value.
    """
    numeric_set = set(numeric)
    cells = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")) for name in raw.columns])
    )
    per_value = (
        raw.select(cells.alias("cell"))
        .select("cell.column_name", "cell.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    invalid = F.col("value").isNotNull() & F.col("column_name").isin(list(numeric_set) or [""]) & ~is_valid_number("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(invalid, F.col("n"))), F.lit(0)).cast("bigint").alias("n_invalid"),
        F.count("value").alias("n_distinct"),
    )


def listing_conflicts(raw: DataFrame, key: str = spec.TRACK_ID) -> DataFrame:
    """Tracks on several lines that disagree on genre, popularity or title (NULL counts as a value)."""
    def n_values(name: str):
        return F.count_distinct(F.struct(F.col(name)))

    stats = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        n_values(spec.GENRE).alias("n_genres"),
        n_values(spec.POPULARITY).alias("n_popularities"),
        n_values(spec.TITLE).alias("n_titles"),
    )
    disagree = (F.col("n_genres") > 1) | (F.col("n_popularities") > 1) | (F.col("n_titles") > 1)
    return stats.where((F.col("n_lines") >= 2) & disagree)
