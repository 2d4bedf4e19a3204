"""Read delivered CSV files from the landing area, binding columns by header name.

Files of one delivery stream do not always list their columns in the same
order.  A CSV scan with one schema binds by position, so files are grouped by
their header line (known from the file manifest) and each group is scanned
with a schema in that group's order, with ``enforceSchema`` off so that a file
whose header disagrees fails loudly.  The groups are then aligned by name.
The number of scans is the number of distinct header layouts, not files.

Null and empty text stay apart: an empty unquoted field is null, a quoted
empty field (``""``) is the empty string.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlane.schema import RAW_COLUMNS

# A null marker that cannot occur in text, so that only an empty unquoted
# field reads as null and a quoted empty field stays "".
NULL_MARKER = "\u0000"

LANDING_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "mode": "FAILFAST",
}


def _strip_scheme(c):
    return F.regexp_replace(F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.\-]*:", ""), r"^/+", "")


def decoded_file_path(c):
    """A file path as the file system names it, from Spark's ``_metadata.file_path``.

    Spark reports file paths as URIs: percent-encoded, with "+" left as is, and
    does not accept that form back as a path.  "+" is protected so that
    decoding does not turn it into a space.
    """
    return F.url_decode(F.regexp_replace(c, r"\+", "%2B"))


def _norm_root(root: str) -> str:
    import re

    return re.sub(r"^/+", "", re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*:", "", root)).rstrip("/")


def _without_words(column: str, words: Sequence[str]) -> Column:
    value = F.col(column)
    return F.when(~value.isin(*words), value).alias(column) if words else value


def read_landed(
    spark: SparkSession,
    root: str,
    manifest: DataFrame,
    columns: list[str] = RAW_COLUMNS,
    multi_line: bool = True,
    null_words: Sequence[str] = (),
) -> DataFrame:
    """The lines of the files listed in ``manifest`` (relative ``path``, ``header``).

    ``multi_line`` allows quoted values with line breaks; it also makes each
    file one task.  A producer that guarantees single-line records can turn
    it off so that large files are split across tasks.  Fields whose whole text
    is one of ``null_words`` are null too.

    Returns the text ``columns`` plus every manifest column (``file_id``,
    period, ...), joined on the file each line came from.  Empty when the
    manifest is empty.
    """
    root = root.rstrip("/")
    # Distinct header layouts and their paths: file-level metadata, the same
    # information Spark's own file listing keeps on the driver.
    layouts: dict[str, list[str]] = {}
    for row in manifest.select("header", "path").distinct().collect():
        layouts.setdefault(row["header"], []).append(f"{root}/{row['path']}")
    if not layouts:
        return manifest.where(F.lit(False)).select(
            *[F.lit(None).cast("string").alias(c) for c in columns], *manifest.columns
        )
    scans = []
    for header, paths in sorted(layouts.items()):
        names = [h.strip() for h in header.split(",")]
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"landed files {paths[:3]} lack columns {missing}")
        schema = StructType([StructField(n, StringType()) for n in names])
        options = dict(LANDING_READ_OPTIONS, multiLine=str(multi_line).lower())
        scan = spark.read.schema(schema).options(**options).csv(sorted(paths))
        scans.append(
            scan.select(*[_without_words(c, null_words) for c in columns], F.col("_metadata.file_path").alias("_file_path"))
        )
    lines = reduce(lambda a, b: a.unionByName(b), scans)
    prefix_len = len(_norm_root(root)) + 1
    lines = lines.withColumn(
        "path", F.substring(_strip_scheme(decoded_file_path(F.col("_file_path"))), prefix_len + 1, 1 << 20)
    )
    # The manifest has one row per file: small next to the lines.
    return lines.join(manifest, "path").drop("_file_path")
