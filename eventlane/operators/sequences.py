"""Ordered per-user event sequences without putting a whole user in one task.

Consecutive-event logic (transitions, gaps, sessions, paths) is naturally a
window over each user ordered by time.  A single busy account (a monitoring
probe, a bot) can own a large share of all rows, and a window partitioned by
user alone would then put that share into one task.  These helpers split each
user's timeline into time buckets (a day by default), do the ordered work
inside each (user, bucket) partition, and stitch bucket borders together with a
second, tiny window over one row per (user, bucket).

The result is exactly what a window over the whole user would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USER = "__user"
BUCKET = "__bucket"
_RN = "__rn"
_RN_DESC = "__rn_desc"


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def _placed(df: DataFrame, user: str, ts: str, grain: str) -> DataFrame:
    """Add the keys that all steps share, so that events are shuffled once: user (never null) and time bucket."""
    named = F.coalesce(F.concat(F.lit("="), F.col(user).cast("string")), F.lit(""))
    return df.withColumns({USER: named, BUCKET: F.date_trunc(grain, F.col(ts))})


def with_previous(
    df: DataFrame,
    user: str,
    order: list[str],
    values: list[str],
    depth: int = 1,
    grain: str = "day",
) -> DataFrame:
    """Add ``prev{k}_{v}``: value ``v`` of the k-th previous event of the same user.

    ``has_prev{k}`` tells whether that event exists (values may be null).

    ``order`` is the total order of a user's events (first column a timestamp,
    the rest tie-breakers).  ``depth`` is how many previous events to attach.
    Rows keep their columns.
    """
    return _with_previous(_placed(df, user, order[0], grain), order, values, depth).drop(USER, BUCKET)


def _with_previous(base: DataFrame, order: list[str], values: list[str], depth: int) -> DataFrame:
    within = Window.partitionBy(USER, BUCKET).orderBy(*order)
    b = base.withColumn(_RN, F.row_number().over(within))
    carried = list(order) + [v for v in values if v not in order]
    event = F.struct(*[F.col(c).alias(c) for c in carried])
    by_bucket = Window.partitionBy(USER).orderBy(BUCKET)
    if depth == 1:
        # The last event of every (user, bucket) is a max over a struct that
        # leads with the ordering columns: a map-side-combined aggregation,
        # so only one row per (user, bucket) per task is shuffled.
        last = base.groupBy(USER, BUCKET).agg(F.max(event).alias("_last"))
        prev_last = F.lag("_last").over(by_bucket)
        halo = last.select(
            USER, BUCKET, F.when(prev_last.isNotNull(), F.array(prev_last)).alias("halo")
        )
    else:
        # The last `depth` events of every (user, bucket), newest last,
        # gathered into one small array per bucket.
        within_desc = Window.partitionBy(USER, BUCKET).orderBy(*[F.col(c).desc() for c in order])
        tails = (
            base.withColumn(_RN_DESC, F.row_number().over(within_desc))
            .where(F.col(_RN_DESC) <= depth)
            .groupBy(USER, BUCKET)
            .agg(F.sort_array(F.collect_list(event)).alias("tail"))
        )
        # For each bucket, the tails of up to `depth` preceding non-empty
        # buckets.  One row per (user, bucket), so this window stays small
        # even for the busiest user.
        halo = tails.select(
            USER,
            BUCKET,
            F.flatten(F.collect_list("tail").over(by_bucket.rowsBetween(-depth, -1))).alias("halo"),
        )
    out = b.join(halo, [USER, BUCKET], "left")
    for k in range(1, depth + 1):
        # Within the bucket: lag k.  Otherwise the (k - rn + 1)-th element from
        # the end of the halo (the previous buckets' tails, newest last).
        inside = F.lag(F.struct(*[F.col(v) for v in values]), k).over(within)
        idx = F.size("halo") - (F.lit(k) - F.col(_RN) + 1)  # 0-based
        from_halo = F.when(
            F.col("halo").isNotNull() & (idx >= 0),
            F.try_element_at(F.col("halo"), (idx + 1).cast("int")),
        )
        prev = F.when(F.col(_RN) > k, inside).otherwise(
            F.struct(*[from_halo[v].alias(v) for v in values])
        )
        exists = F.when(F.col(_RN) > k, F.lit(True)).otherwise(from_halo.isNotNull())
        out = out.withColumn(f"has_prev{k}", exists)
        for v in values:
            out = out.withColumn(f"prev{k}_{v}", F.when(F.col(f"has_prev{k}"), prev[v]))
    return out.drop("halo", _RN)


def consecutive_pairs(
    df: DataFrame,
    user: str,
    order: list[str],
    values: list[str],
    grain: str = "day",
) -> DataFrame:
    """Every pair of consecutive events of one user: ``prev1_<v>`` next to ``<v>``.

    The first event of a user has no predecessor and gives no pair.
    """
    return with_previous(df, user, order, values, 1, grain).where("has_prev1").drop("has_prev1")


def sessionize(
    df: DataFrame,
    user: str,
    ts: str,
    tiebreak: str,
    gap_seconds: int = 30 * 60,
    grain: str = "day",
    counting: dict[str, Column] | None = None,
) -> DataFrame:
    """Give every event ``session_number`` (from 1 per user) and ``session_start``.

    A session starts at a user's first event and at every event more than
    ``gap_seconds`` after the previous one.  Each condition in ``counting`` gives
    one more column: how many of the user's events up to and including this one
    meet it.  Running counts and the latest start time are computed per (user,
    bucket) and then carried across buckets through a small per-bucket window,
    so the busiest user is spread over many tasks.
    """
    order = [ts, tiebreak]
    counted = {"session_number": F.col("__start")} | (counting or {})
    prev = _with_previous(_placed(df, user, ts, grain), order, [ts], 1)
    gap = micros_between(F.col(f"prev1_{ts}"), F.col(ts))
    starts = prev.withColumn(
        "__start", ~F.col("has_prev1") | (gap > F.lit(gap_seconds * 1_000_000))
    ).drop(f"prev1_{ts}", "has_prev1")
    running = Window.partitionBy(USER, BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = Window.partitionBy(USER).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    started = F.max(F.when(F.col("__start"), F.col(ts)))
    totals = {name: F.count_if(met) for name, met in counted.items()}
    local = starts.select(
        *df.columns, USER, BUCKET, started.over(running).alias("__here"), *[n.over(running).alias(f"__n_{c}") for c, n in totals.items()]
    )
    per_bucket = starts.groupBy(USER, BUCKET).agg(started.alias("__last"), *[n.alias(f"__all_{c}") for c, n in totals.items()])
    carry = per_bucket.select(
        USER,
        BUCKET,
        F.max("__last").over(earlier).alias("__before"),
        *[F.coalesce(F.sum(f"__all_{c}").over(earlier), F.lit(0)).alias(f"__before_{c}") for c in counted],
    )
    sums = [(F.col(f"__before_{c}") + F.col(f"__n_{c}")).cast("int" if c == "session_number" else "long").alias(c) for c in counted]
    joined = local.join(carry, [USER, BUCKET], "left")
    return joined.select(*df.columns, *sums, F.coalesce("__here", "__before").alias("session_start"))


def merge_intervals(
    sessions: DataFrame,
    user: str,
    start: str,
    end: str,
    count: str,
    gap_seconds: int = 30 * 60,
) -> DataFrame:
    """Merge a user's sessions whose gap is at most ``gap_seconds``; counts add up.

    ``sessions`` holds (user, start, end, count) rows that may overlap or
    touch: sessions stored earlier and sessions of newly arrived events.
    Sorted by start, a session joins the group before it when it starts no
    more than ``gap_seconds`` after the latest end seen so far.  Each session
    is a chain of events with gaps within the limit, so the merged groups are
    exactly the sessions of all their events together.  The window runs over
    one row per session, not per event.
    """
    order = Window.partitionBy(user).orderBy(start, end)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    latest_end = F.max(end).over(before)
    opens = F.when(
        latest_end.isNull() | (micros_between(latest_end, F.col(start)) > F.lit(gap_seconds * 1_000_000)), 1
    ).otherwise(0)
    grouped = sessions.withColumn("__open", opens).withColumn(
        "__group", F.sum("__open").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return grouped.groupBy(user, "__group").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.sum(count).cast("long").alias(count)
    ).drop("__group")
