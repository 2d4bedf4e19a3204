"""Approximate reports: sketches and samples that trade a stated error for cost.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna style summary; both are mergeable partial aggregates, so each
task keeps a fixed-size sketch whatever the size or skew of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.reports._common import scalar
from eventlane.reports.users import gaps
from eventlane.session import shared_dir

# HLL++ relative standard deviation: 1% keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_users_per_day(events: DataFrame) -> DataFrame:
    """Estimated distinct emails per calendar date (exact set of dates)."""
    return events.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.greatest(F.approx_count_distinct("email", DISTINCT_RSD), F.lit(1)).cast("long").alias("approx_users")
    )


def approx_company_reach(events: DataFrame) -> DataFrame:
    """Per company: exact events and estimated distinct emails."""
    return events.groupBy("company").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.greatest(F.approx_count_distinct("email", DISTINCT_RSD), F.lit(1)).cast("long").alias("approx_users"),
    )


def approx_top_uris(events: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Heavily visited uris and their share of all events.

    Per-uri counts are a map-side-combined aggregation (one pass over the
    events); the total comes from the aggregated counts.  Uris at or above
    ``report_share`` are reported, which includes every uri of share 1% or
    more and no uri under 0.5%.
    """
    shared_dir(events.sparkSession)  # reliable checkpoints need a shared home
    counts = events.groupBy("uri").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = scalar(counts, F.sum("_n")) or 0
    if total == 0:
        return counts.select("uri", F.lit(0.0).alias("estimated_share")).where(F.lit(False))
    share = F.col("_n") / F.lit(float(total))
    return counts.where(share >= report_share).select("uri", share.cast("double").alias("estimated_share"))


def approx_gap_percentiles(events: DataFrame, percentiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate percentiles of the time between consecutive events of a user."""
    g = gaps(events)
    est = g.agg(F.percentile_approx("gap_seconds", list(percentiles), PERCENTILE_ACCURACY).alias("_v"))
    return est.select(
        F.posexplode("_v").alias("_i", "gap_seconds")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("_i") + 1).alias("percentile"),
        F.col("gap_seconds").cast("double"),
    )


def approx_events_per_user_quantiles(events: DataFrame) -> DataFrame:
    """Approximate deciles of the number of events per email."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per_user = events.groupBy("email").agg(F.count(F.lit(1)).alias("_n"))
    est = per_user.agg(F.percentile_approx("_n", qs, PERCENTILE_ACCURACY).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "events")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"),
        F.col("events").cast("long"),
    )


def sample_events_by_month(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of about ``fraction`` of the events of every month.

    Each row is kept when a seeded hash of its id and timestamp falls below
    ``fraction``.  Unlike ``DataFrame.sample``, the decision depends only on the
    row, not on how the input happens to be split into partitions, so the same
    seed gives the same sample on any cluster.  Each month's kept count is a
    sum of independent Bernoulli draws, hence stratified by month.
    """
    scale = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), "id", "timestamp"), F.lit(scale)) / F.lit(float(scale))
    return events.where(u < F.lit(fraction))
