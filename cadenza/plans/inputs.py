"""Loading the raw inputs and the derived tables most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.operators.requests import answerable, parse_log
from cadenza.plans.catalog import PreparedCatalog, prepare, serving_lines
from cadenza.sources.tables import read_table, store


def track_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_rows")


def api_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")


def track_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_changes")


def prepared(spark: SparkSession, folder: str) -> PreparedCatalog:
    return prepare(track_rows(spark, folder))


def served_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared catalog's rows as searches need them, stored: row_no, title, artist and popularity."""
    return store(serving_lines(track_rows(spark, folder)), "titles")


def parsed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return parse_log(api_requests(spark, folder))


def stored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed requests without their bodies, stored: jobs that answer them read them several times."""
    return store(parsed_requests(spark, folder).drop("body"), "requests")


def stored_searches(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("request_id", "text")) -> DataFrame:
    """Well-formed searches, stored with the given columns only; other routes are left out before anything is parsed."""
    searches = parse_log(api_requests(spark, folder).where(F.col("route") == spec.SEARCH_ROUTE))
    return store(search_requests_of(searches).select(*columns), "searches")


def search_requests_of(parsed: DataFrame) -> DataFrame:
    """Well-formed searches, blank ones included (a blank search matches every title)."""
    return answerable(parsed, spec.SEARCH_ROUTE, allow_blank=True)


def playlist_requests_of(parsed: DataFrame) -> DataFrame:
    """Well-formed playlist requests with a non-blank song."""
    return answerable(parsed, spec.PLAYLIST_ROUTE, allow_blank=False)
