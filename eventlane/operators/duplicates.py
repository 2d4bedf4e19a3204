"""Duplicate rows and colliding ids.

Two kinds of repeats occur in delivered files: exact copies of a line, and
different lines that share an event id.  Copies are dropped; colliding ids
are re-keyed so that every row keeps its data and the batch gets unique ids.

The audits are aggregations and joins rather than windows over an id, so a
single id (or the null id) with very many rows is combined map-side instead of
landing in one task.  Re-keying compares the rows of an id in a window, after
exact copies are gone, since joining them back would move every row again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions import content_id
from eventlane.session import materialize


def nulls_last_key(columns: list[str]) -> Column:
    """A struct that orders rows by ``columns`` ascending with nulls last.

    Each field becomes ``(is_null, value)``; strings compare by code point.
    """
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in columns])


def find_duplicate_ids(rows: DataFrame, key: str = "id", count_col: str = "id_rows") -> DataFrame:
    """Every row whose key occurs on two or more rows, with that number.

    Null keys form one group.  The per-key counts are a partial aggregation;
    only keys seen twice or more are joined back (null-safe).
    """
    repeated = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) >= 2)
        .withColumnRenamed(key, "_k")
    )
    return rows.join(repeated, rows[key].eqNullSafe(repeated["_k"])).drop("_k")


def flag_id_collisions(
    rows: DataFrame,
    compared: list[str],
    tiebreak: list[str],
    group: list[str],
    key: str = "id",
    flag: str = "collision",
) -> DataFrame:
    """Flag rows that differ from the row before them among rows sharing a key.

    Within ``group`` + ``key`` the rows are ordered by ``compared`` (nulls
    last), then ``tiebreak``.  A row is flagged when it differs from its
    predecessor in any ``compared`` column (null equals null).  Equal rows sit
    next to each other in that order, so the flagged rows are exactly the first
    row of every distinct content except the smallest content.  That is found
    with two aggregations instead of an ordered window per key.  Null keys are
    never flagged.  Only rows whose key occurs more than once are compared.
    """
    content = nulls_last_key(compared)
    order = F.struct(*[F.col(c) for c in tiebreak])
    keyed = rows.where(F.col(key).isNotNull()).select(*dict.fromkeys([*group, key, *compared, *tiebreak]))
    repeated = keyed.groupBy(*group, key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).drop("_n")
    # Written once, since both aggregations read them.
    shared = materialize(keyed.join(repeated, [*group, key], "left_semi"), "shared-ids")
    heads = shared.groupBy(*group, key, content.alias("_c")).agg(F.min(order).alias("_first"))
    smallest = heads.groupBy(*group, key).agg(F.min("_c").alias("_min_c"), F.count(F.lit(1)).alias("_n"))
    flagged = (
        heads.join(smallest.where(F.col("_n") >= 2), [*group, key])
        .where(F.col("_c") != F.col("_min_c"))
        .select(*[F.col("_first")[c].alias(c) for c in tiebreak], F.lit(True).alias(flag))
    )
    return rows.join(flagged, tiebreak, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def drop_true_duplicates(rows: DataFrame) -> DataFrame:
    """One copy of each set of rows equal in every column (nulls equal).

    ``dropDuplicates`` is an aggregation, so repeated copies are combined
    map-side before the shuffle.
    """
    return rows.dropDuplicates()


def rekey_id_collisions(
    rows: DataFrame,
    ordered: list[str],
    group: list[str] | None = None,
    key: str = "id",
    new_key: Column | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Give a content-derived id to every row but the first of each colliding key.

    Run after ``drop_true_duplicates``: rows sharing a non-null ``key`` within
    ``group`` then all differ.  The row first in ``ordered`` (nulls last) keeps
    the key; the others get ``new_key`` (default: ``content_id`` of
    ``ordered``).  The row count never changes.  Whole rows move once to be
    compared, and not at all when they already lie together by ``key``.
    """
    group = group or []
    new_key = new_key if new_key is not None else content_id(ordered)
    content = nulls_last_key(ordered)
    # Null keys never collide; dealt by content, they don't meet in one task.
    apart = F.when(F.col(key).isNull(), F.xxhash64(*ordered))
    smallest = F.min(content).over(Window.partitionBy(*group, key, apart))
    is_new = F.col(key).isNotNull() & (content != smallest)
    out = rows.withColumn("_new", is_new)
    out = out.withColumn(key, F.when(F.col("_new"), new_key).otherwise(F.col(key)))
    if flag:
        out = out.withColumn(flag, F.col("_new"))
    return out.select(*rows.columns, *([flag] if flag else []))
