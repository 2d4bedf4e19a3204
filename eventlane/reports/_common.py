"""Small helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    counts: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (already aggregated input).

    The window runs over aggregated rows (one per group and item), so a large
    group costs its number of distinct items, not its number of events.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def scalar(df: DataFrame, expr: Column):
    """One aggregate value, computed by Spark and returned as a Python value."""
    return df.agg(expr.alias("v")).first()["v"]
