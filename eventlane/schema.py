"""Column layouts of the raw landed rows, staged batches and the target table."""

from __future__ import annotations

from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The seven text columns every delivered CSV file carries, in canonical order.
RAW_COLUMNS = ["id", "timestamp", "email", "country", "uri", "action", "tags"]

# A staged batch: the raw columns with a parsed timestamp, then the derived company.
STAGED_COLUMNS = ["id", "timestamp", "email", "country", "uri", "action", "tags", "company"]

# The target table, keyed by id.
TARGET_COLUMNS = ["id", "timestamp", "email", "company", "country", "uri", "action", "tags"]

# Longest text the target accepts in any column (characters, not bytes).
MAX_TEXT_LENGTH = 255

KEY = "id"


def _struct(columns: list[str]) -> StructType:
    return StructType(
        [
            StructField(c, TimestampNTZType() if c == "timestamp" else StringType(), True)
            for c in columns
        ]
    )


RAW_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])
STAGED_SCHEMA = _struct(STAGED_COLUMNS)
TARGET_SCHEMA = _struct(TARGET_COLUMNS)
