"""Read the project's tables from a folder of Parquet files.

``<folder>/<name>.parquet`` holds each table.  Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan of whatever the caller
selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlane.schema import TARGET_COLUMNS


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def activity_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines as text: file_id, line_no and the seven raw columns."""
    return table(spark, folder, "activity_raw")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered file: file_id, path, period, revision, arrival, header."""
    return table(spark, folder, "landing_files")


def activity_store(spark: SparkSession, folder: str) -> DataFrame:
    """The target table's rows, in target column order."""
    return table(spark, folder, "activity_store").select(*TARGET_COLUMNS)


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests to run a monthly load or a backfill."""
    return table(spark, folder, "load_requests")


def latest_files(files: DataFrame) -> DataFrame:
    """Only the newest revision of each landed path.

    A path occurs once per delivery; a re-delivery replaces the earlier file,
    so only its highest revision is current.  This is a grouped max over the
    (small) file manifest followed by a semi join, not a window over lines.
    """
    newest = files.groupBy("path").agg({"revision": "max"}).withColumnRenamed("max(revision)", "revision")
    return files.join(newest, ["path", "revision"], "left_semi")


def current_raw_lines(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Raw lines of the latest revision of each path, with their file's period.

    The manifest has one row per delivered file, so it is small next to the
    lines; the join keeps the lines where they are and lets adaptive execution
    broadcast the manifest when its measured size allows.
    """
    current = latest_files(files).select("file_id", "period_year", "period_month")
    return raw.join(current, "file_id")
