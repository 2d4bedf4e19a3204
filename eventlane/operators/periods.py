"""Keeping the rows of one calendar month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(int(year), int(month), 1)
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, end


def filter_month(rows: DataFrame, year: int, month: int, ts: str = "timestamp") -> DataFrame:
    """Rows whose zone-less timestamp lies in the month; null timestamps drop out.

    A half-open range on the column (not ``year(ts) = y AND month(ts) = m``),
    so that a columnar source can use its min/max statistics.
    """
    start, end = month_bounds(year, month)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return rows.where((F.col(ts) >= lo) & (F.col(ts) < hi))
