"""Table access by folder and name, CSV catalogs and Parquet outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


# Text that no field holds, so that an empty field is read as null and a quoted empty one as ''.
_NO_VALUE = "\x00null"


def read_csv_catalog(spark: SparkSession, path: str) -> DataFrame:
    """A raw catalog export with a header line: every column as text, as the cleaning steps expect.

    Fields may hold line breaks, and quotes inside quoted fields are doubled, so titles such as
    ``"Say ""Hi"", Bye"`` stay in one column. A record with line breaks cannot be found from the middle of
    a file, so each file is read by one task: large exports should come as several files.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("lineSep", "\n")
    return reader.option("nullValue", _NO_VALUE).option("emptyValue", "").csv(path)


def number_records(records: DataFrame, column: str) -> DataFrame:
    """Records of a file read, numbered from 1 in the order of the files' names and of the records in them.

    The records are stored once with their file and reading order, which rises within a file. A record's
    number is its distance from its file's first record, plus the records of the files before.
    """
    spark = records.sparkSession
    path = fresh_work_path(spark, "numbered")
    records.select("*", F.col("_metadata.file_path").alias("__file"), F.monotonically_increasing_id().alias("__place")).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("__file").agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__n"))
    shifts = files.select("__file", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return stored.join(shifts, "__file").select((F.col("__place") + F.col("__shift")).alias(column), *records.columns)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write every column to Parquet, replacing earlier output at the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir``, else the SQL warehouse folder.

    Jobs that cut lineage, keep streaming state or write default outputs go below it.
    Both settings name storage every executor reaches on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir") + "/cadenza-work"
    return folder.rstrip("/")


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder.

    A reliable checkpoint survives lost executors: later stages read the written files
    instead of recomputing the plan.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_work_dir(spark))
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder below the shared work folder and read back.

    For tables that several later steps read: columns are compressed, and each step reads only those it needs.
    """
    path = fresh_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
