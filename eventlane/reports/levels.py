"""Lasting levels in the daily volume of each action."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest days that a level lasts.
SHORTEST = 28
#: How much lower the squared error must get for one more level, in units of noise times log of the days.
PENALTY = 3.0


def cut_levels(counts: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """First days of the levels that a series is best cut into.

    The total of squared distances to each level's mean and of a price for each
    level is the lowest possible.  Of equal totals the one with fewer levels
    wins, then the one with earlier cuts.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    noise = max(1.0, float(np.square(np.diff(counts)).sum()) / (2 * (n - 1)))
    price = penalty * noise * math.log(n)
    centred = counts - counts.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(np.square(centred))])
    # Best total and number of levels from each day to the end, worked out from the end.
    best, levels, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    best[n] = 0.0
    for day in range(n - shortest, -1, -1):
        ends = np.arange(day + shortest, n + 1)
        spread = squares[ends] - squares[day] - np.square(sums[ends] - sums[day]) / (ends - day)
        total = np.maximum(spread, 0.0) + price + best[ends]
        least = total.min()
        if not np.isfinite(least):
            continue
        equal = ends[total <= least + 1e-9 * max(1.0, least)]
        chosen = equal[np.argmin(levels[equal])]
        best[day], levels[day], following[day] = total[chosen - day - shortest], levels[chosen] + 1, chosen
    cuts = [0]
    while following[cuts[-1]] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def activity_change_points(events: DataFrame, shortest: int = SHORTEST, penalty: float = PENALTY) -> DataFrame:
    """For every action its levels of daily events: first and last day, and mean count.

    Days without an event count as 0.  An action's series has one number for
    each day of the table, so each task holds a few thousand numbers at a time.
    """
    schema = "action string, first_day date, last_day date, mean_count double"
    daily = events.groupBy("action", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    span = events.agg(F.to_date(F.min("timestamp")).alias("first"), F.to_date(F.max("timestamp")).alias("last")).first()
    if span["first"] is None:
        return events.sparkSession.createDataFrame([], schema)
    first, days = span["first"], (span["last"] - span["first"]).days + 1

    def levels(series: pa.Table) -> pa.Table:
        counts = np.zeros(days)
        for day, n in zip(series.column("day").to_pylist(), series.column("n").to_pylist()):
            counts[(day - first).days] = n
        cuts = [*cut_levels(counts, shortest, penalty), days]
        spans = list(zip(cuts, cuts[1:]))
        return pa.table(
            {
                "action": pa.array([series.column("action")[0].as_py()] * len(spans), pa.string()),
                "first_day": [first + dt.timedelta(days=a) for a, _ in spans],
                "last_day": [first + dt.timedelta(days=b - 1) for _, b in spans],
                "mean_count": [float(counts[a:b].mean()) for a, b in spans],
            }
        )

    return daily.where("day is not null").groupBy("action").applyInArrow(levels, schema)
