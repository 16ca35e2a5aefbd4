"""Every past state of the raw catalog in one table, and the catalog as it stood at any moment."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.operators.changes import distinct_changes


def catalog_history(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Raw lines and changes with the time they held: every raw column, then source, line_no, valid_from and valid_to.

    Of a track's changes at one time only the highest change_id counts. A line ends when the track's next
    change takes effect. Deletes end lines but are none. ``valid_from`` is NULL for the first catalog's
    lines, ``valid_to`` for lines that still hold.
    """
    values = [c for c in raw.columns if c not in (spec.LINE_ID, spec.TRACK_ID)]
    at_once = distinct_changes(feed).groupBy("track_id", "changed_at")
    counting = at_once.agg(F.max(F.struct("change_id", "op", *values)).alias("change")).select("track_id", "changed_at", "change.*")
    following = F.lead("changed_at").over(Window.partitionBy("track_id").orderBy("changed_at"))
    changed = counting.withColumn("valid_to", following).where(F.col("op") == "upsert")
    first = counting.groupBy("track_id").agg(F.min("changed_at").alias("valid_to"))

    def lines(df: DataFrame, source: str, line_no: str, valid_from: Column) -> DataFrame:
        own = [F.col(c).cast(raw.schema[c].dataType).alias(c) for c in values]
        return df.select("track_id", *own, F.lit(source).alias("source"), F.col(line_no).alias("line_no"), valid_from.alias("valid_from"), "valid_to")

    never = F.lit(None).cast("timestamp")
    return lines(raw.join(first, "track_id", "left"), "catalog", spec.LINE_ID, never).union(
        lines(changed, "change", "change_id", F.col("changed_at"))
    )


def catalog_as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The raw lines that held at a moment, with the columns of a raw catalog; change lines have row_no = -change_id."""
    held = history.where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    )
    row_no = F.when(F.col("source") == "change", -F.col("line_no")).otherwise(F.col("line_no"))
    return held.withColumn(spec.LINE_ID, row_no).drop("source", "line_no", "valid_from", "valid_to")
