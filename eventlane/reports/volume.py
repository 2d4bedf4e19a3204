"""Event volume over time: per day, month, year, weekday-hour, trends and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions import month_start

NUMBER_OF_EVENTS_SQL = """
SELECT CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(day(timestamp) AS INTEGER) AS day, COUNT(*) AS event_count
FROM activity_store GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def number_of_events(events: DataFrame) -> DataFrame:
    """Events per calendar day, in date order; days without events have no row."""
    return (
        events.groupBy(
            F.year("timestamp").alias("year"),
            F.month("timestamp").alias("month"),
            F.dayofmonth("timestamp").alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy("year", "month", "day")
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timestamp AS DATE) AS day, COUNT(DISTINCT email) AS active_users, COUNT(*) AS event_count
FROM activity_store GROUP BY 1
"""


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct emails and events per calendar day."""
    return events.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.countDistinct("email").alias("active_users"), F.count(F.lit(1)).alias("event_count")
    )


MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, COUNT(DISTINCT email) AS active_users,
       COUNT(*) AS event_count
FROM activity_store GROUP BY 1
"""


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct emails and events per calendar month (month = its first day)."""
    return events.groupBy(month_start("timestamp").alias("month")).agg(
        F.countDistinct("email").alias("active_users"), F.count(F.lit(1)).alias("event_count")
    )


ACTIVITY_ROLLUP_SQL = """
SELECT CASE GROUPING_ID(y, m, d) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       y AS year, m AS month, d AS day, COUNT(*) AS event_count
FROM (SELECT CAST(year(timestamp) AS INTEGER) AS y, CAST(month(timestamp) AS INTEGER) AS m,
             CAST(day(timestamp) AS INTEGER) AS d FROM activity_store) t
GROUP BY ROLLUP (y, m, d)
"""


def activity_rollup(events: DataFrame) -> DataFrame:
    """Counts per day, month, year and overall in one result (a ROLLUP)."""
    parts = events.select(
        F.year("timestamp").alias("year"),
        F.month("timestamp").alias("month"),
        F.dayofmonth("timestamp").alias("day"),
    )
    rolled = parts.rollup("year", "month", "day").agg(
        F.count(F.lit(1)).alias("event_count"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "day")
        .when(F.col("_gid") == 1, "month")
        .when(F.col("_gid") == 3, "year")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "year", "month", "day", "event_count")


HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT CAST(isodow(timestamp) AS INTEGER) AS day_of_week, CAST(hour(timestamp) AS INTEGER) AS hour,
       COUNT(*) AS event_count, COUNT(DISTINCT email) AS active_users
FROM activity_store GROUP BY 1, 2
"""


def hourly_activity_profile(events: DataFrame) -> DataFrame:
    """Events and distinct emails per ISO weekday (1 = Monday) and hour of day."""
    iso_dow = ((F.dayofweek("timestamp") + 5) % 7) + 1
    return events.groupBy(
        iso_dow.cast("int").alias("day_of_week"), F.hour("timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("event_count"), F.countDistinct("email").alias("active_users"))


ACTIVITY_TREND_SQL = """
SELECT period, action, event_count,
       event_count / SUM(event_count) OVER (PARTITION BY period) AS share,
       event_count - LAG(event_count) OVER (PARTITION BY action ORDER BY period) AS count_change
FROM (SELECT CAST(date_trunc('month', timestamp) AS DATE) AS period, action, COUNT(*) AS event_count
      FROM activity_store GROUP BY 1, 2) t
"""


def _trend(counts: DataFrame, grain: list[str]) -> DataFrame:
    """Share of the period and change since the action's previous one; both windows run over aggregated rows."""
    per_period = Window.partitionBy(*grain, "period")
    per_action = Window.partitionBy(*grain, "action").orderBy("period")
    return counts.select(
        *grain,
        "period",
        "action",
        "event_count",
        (F.col("event_count") / F.sum("event_count").over(per_period)).cast("double").alias("share"),
        (F.col("event_count") - F.lag("event_count").over(per_action)).alias("count_change"),
    )


def activity_trend(events: DataFrame) -> DataFrame:
    """Each action's monthly count, its share of the month, and change since its previous month."""
    counts = events.groupBy(month_start("timestamp").alias("period"), "action").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return _trend(counts, [])


ACTIVITY_TREND_GRAINS_SQL = """
SELECT grain, period, action, event_count,
       event_count / SUM(event_count) OVER (PARTITION BY grain, period) AS share,
       event_count - LAG(event_count) OVER (PARTITION BY grain, action ORDER BY period) AS count_change
FROM (SELECT grain, CAST(date_trunc(grain, timestamp) AS DATE) AS period, action, COUNT(*) AS event_count
      FROM activity_store, (VALUES ('day'), ('week'), ('year')) g(grain) GROUP BY 1, 2, 3) t
"""


def activity_trend_grains(events: DataFrame, grains: tuple[str, ...] = ("day", "week", "year")) -> DataFrame:
    """``activity_trend`` at several grains in one table; weeks start on Monday.

    Events are counted once, by day; longer periods add up the days.
    """
    daily = events.groupBy(F.to_date("timestamp").alias("day"), "action").agg(F.count(F.lit(1)).alias("n"))
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "day").cast("date").alias("period")) for g in grains])
    counts = daily.select("action", "n", F.explode(periods).alias("p")).groupBy("p.grain", "p.period", "action")
    return _trend(counts.agg(F.sum("n").alias("event_count")), ["grain"])


DAILY_VOLUME_ANOMALIES_SQL = """
WITH bounds AS (SELECT MIN(CAST(timestamp AS DATE)) AS lo, MAX(CAST(timestamp AS DATE)) AS hi FROM activity_store),
days AS (SELECT CAST(d AS DATE) AS day FROM bounds, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
counts AS (SELECT CAST(timestamp AS DATE) AS day, COUNT(*) AS n FROM activity_store GROUP BY 1),
daily AS (SELECT days.day, COALESCE(n, 0) AS event_count FROM days LEFT JOIN counts USING (day)),
framed AS (
  SELECT day, event_count,
         COUNT(*) OVER w AS k, AVG(event_count) OVER w AS baseline_mean, STDDEV_POP(event_count) OVER w AS baseline_std
  FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, event_count, baseline_mean, baseline_std,
       CASE WHEN baseline_std = 0 THEN NULL ELSE (event_count - baseline_mean) / baseline_std END AS z_score,
       COALESCE(ABS((event_count - baseline_mean) / NULLIF(baseline_std, 0)) > 3, FALSE) AS anomaly
FROM framed WHERE k = 28
"""


def daily_volume_anomalies(events: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose volume departs from the previous ``window_days`` days by more than ``threshold`` sd.

    Daily counts are aggregated first (one row per date), and the calendar is
    completed with zero days; the trailing window then runs over at most one
    row per calendar day, which stays small however large the table grows.
    """
    counts = events.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    calendar = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    daily = calendar.join(counts, "day", "left").select(
        "day", F.coalesce("n", F.lit(0)).alias("event_count")
    )
    w = Window.orderBy("day").rowsBetween(-window_days, -1)
    framed = daily.select(
        "day",
        "event_count",
        F.count(F.lit(1)).over(w).alias("_k"),
        F.avg("event_count").over(w).alias("baseline_mean"),
        F.stddev_pop("event_count").over(w).alias("baseline_std"),
    ).where(F.col("_k") == window_days)
    z = F.when(F.col("baseline_std") != 0, (F.col("event_count") - F.col("baseline_mean")) / F.col("baseline_std"))
    return framed.select(
        "day",
        "event_count",
        F.col("baseline_mean").cast("double").alias("baseline_mean"),
        F.col("baseline_std").cast("double").alias("baseline_std"),
        z.alias("z_score"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomaly"),
    )
