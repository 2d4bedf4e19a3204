"""Most active users, companies, countries and pages, overall and per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.functions import month_start
from eventlane.reports._common import scalar, top_n_per_group


def _top_by_count(events: DataFrame, key: str, n: int = 10) -> DataFrame:
    # Partial aggregation, then a TakeOrderedAndProject: no global sort.
    return (
        events.groupBy(key)
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("event_count").desc(), F.col(key).asc())
        .limit(n)
    )


MOST_ACTIVE_USERS_SQL = """
SELECT email, COUNT(*) AS event_count FROM activity_store GROUP BY email
ORDER BY event_count DESC, email LIMIT 10
"""


def most_active_users(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` emails with the most events; ties by email."""
    return _top_by_count(events, "email", n)


MOST_ACTIVE_COMPANIES_SQL = """
SELECT company, COUNT(*) AS event_count FROM activity_store GROUP BY company
ORDER BY event_count DESC, company LIMIT 10
"""


def most_active_companies(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with the most events; ``NA`` ranks like any other value."""
    return _top_by_count(events, "company", n)


MOST_ACTIVE_COUNTRIES_SQL = """
SELECT country, COUNT(*) AS event_count, COUNT(DISTINCT email) AS user_count FROM activity_store
GROUP BY country ORDER BY event_count DESC, country LIMIT 10
"""


def most_active_countries(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most events, with their distinct emails."""
    return (
        events.groupBy("country")
        .agg(F.count(F.lit(1)).alias("event_count"), F.countDistinct("email").alias("user_count"))
        .orderBy(F.col("event_count").desc(), F.col("country").asc())
        .limit(n)
    )


TOP_URIS_PER_COUNTRY_SQL = """
SELECT country, CAST(rank AS INTEGER) AS rank, uri, event_count FROM (
  SELECT country, uri, event_count,
         ROW_NUMBER() OVER (PARTITION BY country ORDER BY event_count DESC, uri) AS rank
  FROM (SELECT country, uri, COUNT(*) AS event_count FROM activity_store GROUP BY 1, 2) c) r
WHERE rank <= 5
"""


def top_uris_per_country(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most visited uris of each country."""
    counts = events.groupBy("country", "uri").agg(F.count(F.lit(1)).alias("event_count"))
    ranked = top_n_per_group(counts, ["country"], [F.col("event_count").desc(), F.col("uri")], n)
    return ranked.select("country", "rank", "uri", "event_count")


TOP_URIS_PER_MONTH_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, uri, event_count FROM (
  SELECT month, uri, event_count,
         ROW_NUMBER() OVER (PARTITION BY month ORDER BY event_count DESC, uri) AS rank
  FROM (SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, uri, COUNT(*) AS event_count
        FROM activity_store GROUP BY 1, 2) c) r
WHERE rank <= 10
"""


def top_uris_per_month(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most visited uris of each month (month = its first day)."""
    counts = events.groupBy(month_start("timestamp").alias("month"), "uri").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    ranked = top_n_per_group(counts, ["month"], [F.col("event_count").desc(), F.col("uri")], n)
    return ranked.select("month", "rank", "uri", "event_count")


TOP_COMPANIES_PER_MONTH_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, company, event_count, user_count FROM (
  SELECT month, company, event_count, user_count,
         ROW_NUMBER() OVER (PARTITION BY month ORDER BY event_count DESC, company) AS rank
  FROM (SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, company, COUNT(*) AS event_count,
               COUNT(DISTINCT email) AS user_count
        FROM activity_store GROUP BY 1, 2) c) r
WHERE rank <= 5
"""


def top_companies_per_month(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most active companies of each month, with their distinct emails."""
    counts = events.groupBy(month_start("timestamp").alias("month"), "company").agg(
        F.count(F.lit(1)).alias("event_count"), F.countDistinct("email").alias("user_count")
    )
    ranked = top_n_per_group(counts, ["month"], [F.col("event_count").desc(), F.col("company")], n)
    return ranked.select("month", "rank", "company", "event_count", "user_count")


TOP_USERS_PER_COMPANY_SQL = """
SELECT company, CAST(rank AS INTEGER) AS rank, email, event_count, company_share FROM (
  SELECT company, email, event_count,
         event_count / SUM(event_count) OVER (PARTITION BY company) AS company_share,
         ROW_NUMBER() OVER (PARTITION BY company ORDER BY event_count DESC, email) AS rank
  FROM (SELECT company, email, COUNT(*) AS event_count FROM activity_store GROUP BY 1, 2) c) r
WHERE rank <= 3
"""


def top_users_per_company(events: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most active emails of each company and their share of its events."""
    counts = events.groupBy("company", "email").agg(F.count(F.lit(1)).alias("event_count"))
    totals = events.groupBy("company").agg(F.count(F.lit(1)).alias("_company_events"))
    ranked = top_n_per_group(counts, ["company"], [F.col("event_count").desc(), F.col("email")], n)
    return ranked.join(totals, "company").select(
        "company",
        "rank",
        "email",
        "event_count",
        (F.col("event_count") / F.col("_company_events")).cast("double").alias("company_share"),
    )


COMPANY_DISTINCT_USERS_SQL = """
SELECT company, COUNT(DISTINCT email) AS user_count, COUNT(*) AS event_count,
       COUNT(*) / COUNT(DISTINCT email) AS events_per_user
FROM activity_store GROUP BY company
"""


def company_distinct_users(events: DataFrame) -> DataFrame:
    """Per company: distinct emails, events, and events per user."""
    return events.groupBy("company").agg(
        F.countDistinct("email").alias("user_count"),
        F.count(F.lit(1)).alias("event_count"),
    ).withColumn("events_per_user", (F.col("event_count") / F.col("user_count")).cast("double"))


def _mix(events: DataFrame, owner: str, owner_totals_name: str) -> DataFrame:
    counts = events.groupBy(owner, "action").agg(F.count(F.lit(1)).alias("event_count"))
    totals = events.groupBy(owner).agg(F.count(F.lit(1)).alias(owner_totals_name))
    return counts.join(totals, owner).select(
        owner,
        "action",
        "event_count",
        (F.col("event_count") / F.col(owner_totals_name)).cast("double").alias("share"),
    )


COUNTRY_ACTION_MIX_SQL = """
SELECT country, action, COUNT(*) AS event_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY country) AS share
FROM activity_store GROUP BY country, action
"""


def country_action_mix(events: DataFrame) -> DataFrame:
    """Each country's count and share of every action."""
    return _mix(events, "country", "_country_events")


USER_ACTION_PROFILE_SQL = """
SELECT email, action, COUNT(*) AS event_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY email) AS share
FROM activity_store GROUP BY email, action
"""


def user_action_profile(events: DataFrame) -> DataFrame:
    """Each email's count and share of every action.

    The per-email total is its own partial aggregation joined back, rather than
    a window over each email, so a very busy account is not one task.
    """
    return _mix(events, "email", "_email_events")


COUNTRY_ACTION_CUBE_SQL = """
SELECT country, action, COUNT(*) AS event_count FROM activity_store GROUP BY CUBE (country, action)
"""


def country_action_cube(events: DataFrame) -> DataFrame:
    """Counts per (country, action), per country, per action and overall (a CUBE)."""
    return events.cube("country", "action").agg(F.count(F.lit(1)).alias("event_count"))


URI_ACTION_CORRELATION_SQL = """
SELECT uri, action, n AS event_count,
       CAST(n AS DOUBLE) * (SELECT COUNT(*) FROM activity_store)
         / (CAST(SUM(n) OVER (PARTITION BY uri) AS DOUBLE) * CAST(SUM(n) OVER (PARTITION BY action) AS DOUBLE)) AS lift
FROM (SELECT uri, action, COUNT(*) AS n FROM activity_store GROUP BY 1, 2) t
"""


def uri_action_correlation(events: DataFrame) -> DataFrame:
    """Per (uri, action): events and lift = n(uri, action) * N / (n(uri) * n(action))."""
    pairs = events.groupBy("uri", "action").agg(F.count(F.lit(1)).alias("event_count"))
    per_uri = events.groupBy("uri").agg(F.count(F.lit(1)).alias("_n_uri"))
    per_action = events.groupBy("action").agg(F.count(F.lit(1)).alias("_n_action"))
    total = scalar(events, F.count(F.lit(1)))
    lift = (
        F.col("event_count").cast("double")
        * F.lit(float(total or 0))
        / (F.col("_n_uri").cast("double") * F.col("_n_action").cast("double"))
    )
    return (
        pairs.join(per_uri, "uri")
        .join(per_action, "action")
        .select("uri", "action", "event_count", lift.alias("lift"))
    )


CHECKOUT_FUNNEL_SQL = """
SELECT month, viewers, adders, buyers,
       CASE WHEN viewers = 0 THEN NULL ELSE adders / viewers END AS add_rate,
       CASE WHEN adders = 0 THEN NULL ELSE buyers / adders END AS buy_rate
FROM (SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month,
             COUNT(DISTINCT CASE WHEN action = 'view' THEN email END) AS viewers,
             COUNT(DISTINCT CASE WHEN action = 'add_to_cart' THEN email END) AS adders,
             COUNT(DISTINCT CASE WHEN action = 'purchase' THEN email END) AS buyers
      FROM activity_store GROUP BY 1) t
"""


def checkout_funnel(
    events: DataFrame, steps: tuple[str, str, str] = ("view", "add_to_cart", "purchase")
) -> DataFrame:
    """Per month: distinct emails reaching each funnel step, and step-to-step rates."""
    view, add, buy = steps
    per_month = events.groupBy(month_start("timestamp").alias("month")).agg(
        F.countDistinct(F.when(F.col("action") == view, F.col("email"))).alias("viewers"),
        F.countDistinct(F.when(F.col("action") == add, F.col("email"))).alias("adders"),
        F.countDistinct(F.when(F.col("action") == buy, F.col("email"))).alias("buyers"),
    )
    return per_month.select(
        "month",
        "viewers",
        "adders",
        "buyers",
        F.when(F.col("viewers") != 0, F.col("adders") / F.col("viewers")).cast("double").alias("add_rate"),
        F.when(F.col("adders") != 0, F.col("buyers") / F.col("adders")).cast("double").alias("buy_rate"),
    )
