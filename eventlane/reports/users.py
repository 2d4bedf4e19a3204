"""Per-user reports: first/last seen, new vs returning, retention, streaks,
engagement, behaviour shift and inter-event gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions import month_start
from eventlane.operators.percentiles import group_median
from eventlane.operators.sequences import consecutive_pairs, micros_between
from eventlane.reports._common import scalar
from eventlane.session import materialize

USER_FIRST_LAST_SEEN_SQL = """
SELECT email, MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen, COUNT(*) AS event_count,
       COUNT(DISTINCT CAST(timestamp AS DATE)) AS active_days
FROM activity_store GROUP BY email
"""


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per email: first and last event time, events and distinct active dates."""
    return events.groupBy("email").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct(F.to_date("timestamp")).alias("active_days"),
    )


def _user_months(events: DataFrame) -> DataFrame:
    return events.select("email", month_start("timestamp").alias("month")).distinct()


NEW_VS_RETURNING_USERS_SQL = """
WITH um AS (SELECT DISTINCT email, CAST(date_trunc('month', timestamp) AS DATE) AS month FROM activity_store),
f AS (SELECT email, MIN(month) AS first_month FROM um GROUP BY email)
SELECT month, COUNT(*) AS active_users,
       COUNT(*) FILTER (WHERE month = first_month) AS new_users,
       COUNT(*) FILTER (WHERE month > first_month) AS returning_users
FROM um JOIN f USING (email) GROUP BY month
"""


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    """Per month: active emails, those in their first month, and the rest."""
    um = _user_months(events)
    first = um.groupBy("email").agg(F.min("month").alias("_first"))
    return (
        um.join(first, "email")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count(F.when(F.col("month") == F.col("_first"), 1)).alias("new_users"),
            F.count(F.when(F.col("month") > F.col("_first"), 1)).alias("returning_users"),
        )
    )


MONTHLY_RETENTION_COHORTS_SQL = """
WITH um AS (SELECT DISTINCT email, CAST(date_trunc('month', timestamp) AS DATE) AS month FROM activity_store),
f AS (SELECT email, MIN(month) AS cohort_month FROM um GROUP BY email),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1),
r AS (SELECT cohort_month,
             CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
             COUNT(*) AS retained_users
      FROM um JOIN f USING (email) GROUP BY 1, 2)
SELECT r.cohort_month, r.month_offset, s.cohort_size, r.retained_users,
       r.retained_users / s.cohort_size AS retention
FROM r JOIN sizes s USING (cohort_month)
"""


def monthly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Users by first month, and how many are active again ``month_offset`` months later."""
    um = _user_months(events)
    first = um.groupBy("email").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("month", "cohort_month").cast("int")
    retained = (
        um.join(first, "email")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("retained_users"))
    )
    return retained.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "retained_users",
        (F.col("retained_users") / F.col("cohort_size")).cast("double").alias("retention"),
    )


USER_ACTIVITY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT email, CAST(timestamp AS DATE) AS day FROM activity_store),
g AS (SELECT email, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY email ORDER BY day) AS INTEGER) AS island FROM d),
s AS (SELECT email, COUNT(*) AS len, MIN(day) AS streak_start, MAX(day) AS streak_end FROM g GROUP BY email, island)
SELECT email, CAST(len AS INTEGER) AS longest_streak_days, streak_start, streak_end FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY email ORDER BY len DESC, streak_start) AS rk FROM s) t
WHERE rk = 1
"""


def user_activity_streaks(events: DataFrame) -> DataFrame:
    """Per email: the longest run of consecutive active dates (earliest on ties).

    Classic gaps-and-islands over the distinct (email, date) set: a date minus
    its rank is constant along a run.  The window sees one row per active day
    of one email, never its individual events.
    """
    days = events.select("email", F.to_date("timestamp").alias("day")).distinct()
    w = Window.partitionBy("email").orderBy("day")
    islands = days.withColumn("_island", F.date_sub("day", F.row_number().over(w)))
    runs = islands.groupBy("email", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("day").alias("streak_start"), F.max("day").alias("streak_end")
    )
    best = Window.partitionBy("email").orderBy(F.col("_len").desc(), F.col("streak_start"))
    return (
        runs.withColumn("_rk", F.row_number().over(best))
        .where(F.col("_rk") == 1)
        .select("email", F.col("_len").cast("int").alias("longest_streak_days"), "streak_start", "streak_end")
    )


USER_ENGAGEMENT_SUMMARY_SQL = """
WITH a AS (SELECT MAX(CAST(timestamp AS DATE)) + 1 AS as_of FROM activity_store),
e AS (SELECT s.* , a.as_of FROM activity_store s, a WHERE s.timestamp < CAST(a.as_of AS TIMESTAMP))
SELECT email,
       CAST(date_diff('day', MAX(CAST(timestamp AS DATE)), MAX(as_of)) AS INTEGER) AS days_since_last,
       COUNT(*) FILTER (WHERE timestamp >= CAST(as_of - 30 AS TIMESTAMP)) AS events_30d,
       COUNT(DISTINCT CAST(timestamp AS DATE)) FILTER (WHERE timestamp >= CAST(as_of - 30 AS TIMESTAMP)) AS active_days_30d,
       COUNT(DISTINCT uri) AS distinct_uris
FROM e GROUP BY email
"""


def user_engagement_summary(events: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency and 30-day frequency per email as of a date (default: day after the latest event)."""
    if as_of is None:
        as_of = scalar(events, F.date_add(F.max(F.to_date("timestamp")), 1))
        if as_of is None:
            as_of = dt.date(1970, 1, 1)
    as_of_col = F.lit(as_of).cast("date")
    start = F.to_timestamp_ntz(as_of_col.cast("string"))
    window_start = F.to_timestamp_ntz(F.date_sub(as_of_col, 30).cast("string"))
    counted = events.where(F.col("timestamp") < start)
    recent = F.col("timestamp") >= window_start
    return counted.groupBy("email").agg(
        F.datediff(as_of_col, F.max(F.to_date("timestamp"))).cast("int").alias("days_since_last"),
        F.count(F.when(recent, 1)).alias("events_30d"),
        F.countDistinct(F.when(recent, F.to_date("timestamp"))).alias("active_days_30d"),
        F.countDistinct("uri").alias("distinct_uris"),
    )


BEHAVIOR_SHIFT_SQL = """
WITH p AS (
  SELECT email, action,
         COUNT(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31') AS n1,
         COUNT(*) FILTER (WHERE CAST(timestamp AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-06-30') AS n2
  FROM activity_store GROUP BY email, action),
t AS (SELECT email, SUM(n1) AS events_1, SUM(n2) AS events_2 FROM p GROUP BY email)
SELECT email, CAST(events_1 AS BIGINT) AS events_1, CAST(events_2 AS BIGINT) AS events_2,
       SUM(ABS(n1 / events_1 - n2 / events_2)) / 2 AS shift
FROM p JOIN t USING (email) WHERE events_1 > 0 AND events_2 > 0
GROUP BY email, events_1, events_2
"""


def behavior_shift(
    events: DataFrame,
    period_one: tuple[str, str] = ("2024-01-01", "2024-03-31"),
    period_two: tuple[str, str] = ("2024-04-01", "2024-06-30"),
) -> DataFrame:
    """Per email active in both periods: total variation distance of its action mixes."""
    day = F.to_date("timestamp")
    in1 = day.between(F.lit(period_one[0]).cast("date"), F.lit(period_one[1]).cast("date"))
    in2 = day.between(F.lit(period_two[0]).cast("date"), F.lit(period_two[1]).cast("date"))
    per_action = (
        events.where(in1 | in2)
        .groupBy("email", "action")
        .agg(F.count(F.when(in1, 1)).alias("_n1"), F.count(F.when(in2, 1)).alias("_n2"))
    )
    totals = per_action.groupBy("email").agg(F.sum("_n1").alias("events_1"), F.sum("_n2").alias("events_2"))
    both = per_action.join(totals.where((F.col("events_1") > 0) & (F.col("events_2") > 0)), "email")
    diff = F.abs(F.col("_n1") / F.col("events_1") - F.col("_n2") / F.col("events_2"))
    return both.groupBy("email", "events_1", "events_2").agg((F.sum(diff) / 2).cast("double").alias("shift"))


def gaps(events: DataFrame) -> DataFrame:
    """One row per consecutive pair of an email's events: ``email``, ``gap_seconds``."""
    pairs = consecutive_pairs(events.select("email", "timestamp", "id"), "email", ["timestamp", "id"], ["timestamp"])
    return pairs.select(
        "email",
        (micros_between(F.col("prev1_timestamp"), F.col("timestamp")) / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


INTER_EVENT_GAPS_SQL = """
WITH g AS (
  SELECT email,
         (epoch_us(timestamp) - epoch_us(LAG(timestamp) OVER (PARTITION BY email ORDER BY timestamp, id))) / 1e6 AS gap
  FROM activity_store)
SELECT email, COUNT(gap) AS gap_count, MEDIAN(gap) AS median_gap_seconds, MAX(gap) AS max_gap_seconds
FROM g WHERE gap IS NOT NULL GROUP BY email
"""


def inter_event_gaps(events: DataFrame) -> DataFrame:
    """Per email with two or more events: gap count, exact median gap and longest gap (seconds).

    The gaps feed several aggregations, so they are written once to the
    shared folder and read back rather than recomputed by each.
    """
    g = materialize(gaps(events), "gaps")
    stats = g.groupBy("email").agg(
        F.count(F.lit(1)).alias("gap_count"), F.max("gap_seconds").alias("max_gap_seconds")
    )
    med = group_median(g, "email", "gap_seconds", "median_gap_seconds")
    return stats.join(med, "email").select("email", "gap_count", "median_gap_seconds", "max_gap_seconds")
