"""Staged batches: the restart point between processing a month and loading it.

One folder per month, ``<root>/<YYYY>/<MM>``.  Writing replaces that month's
earlier output and nothing else.  The CSV layout is lossless for every value a
batch can hold: null versus empty text, outer spaces, commas, quotes, line
breaks, non-ASCII letters and microsecond timestamps.  Parquet is available as
a typed alternative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlane.schema import STAGED_COLUMNS, STAGED_SCHEMA
from eventlane.sources.landing import NULL_MARKER

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "nullValue": NULL_MARKER,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def month_dir(root: str, year: int, month: int) -> str:
    return f"{root.rstrip('/')}/{int(year):04d}/{int(month):02d}"


def write_staged(batch: DataFrame, root: str, year: int, month: int, fmt: str = "csv") -> str:
    """Write one month's batch, replacing that month's earlier staged output only."""
    path = month_dir(root, year, month)
    writer = batch.select(*STAGED_COLUMNS).write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown staged format {fmt!r}")
    return path


def read_staged(spark: SparkSession, root: str, year: int, month: int, fmt: str = "csv") -> DataFrame:
    """Read one month's staged batch with the explicit staged schema."""
    path = month_dir(root, year, month)
    if fmt == "csv":
        return spark.read.schema(STAGED_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    if fmt == "parquet":
        return spark.read.schema(STAGED_SCHEMA).parquet(path)
    raise ValueError(f"unknown staged format {fmt!r}")
