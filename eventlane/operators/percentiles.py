"""Exact per-group median that does not hold a whole group in one buffer.

``percentile(v, 0.5)`` keeps every distinct value of a group in one aggregation
buffer, which for a very large group (one busy account) means one task holding
that account's values.  Here the rank arithmetic is done on counts instead:

1. count values per (group, coarse bucket), a map-side-combined aggregation;
2. running counts over one group's buckets (a few hundred rows per group)
   locate the buckets holding the two middle ranks;
3. only values in those buckets are counted per distinct value, and running
   counts over them pick the exact values at the two middle ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_OCTAVE = 16


def _bucket(v):
    # Monotone in v: non-negative values by log-scale octave slices, negatives mirrored.
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * _BUCKETS_PER_OCTAVE)
    return F.when(v < 0, -mag - 1).otherwise(mag).cast("long")


def group_median(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """One row per group: ``group``, ``out`` = exact median of ``value`` (nulls ignored).

    For an even count the median is the mean of the two middle values.
    """
    vals = df.select(group, value).where(F.col(value).isNotNull()).withColumn("_b", _bucket(F.col(value)))
    per_bucket = vals.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(group).orderBy("_b")
    cum = per_bucket.select(
        group,
        "_b",
        "_bn",
        (F.sum("_bn").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_bn")).alias(
            "_before"
        ),
        F.sum("_bn").over(Window.partitionBy(group)).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    targets = (
        cum.select(
            group,
            "_b",
            "_before",
            F.explode(F.array(lo.alias("r"), hi.alias("r"))).alias("_r"),
        )
        .where((F.col("_r") > F.col("_before")))
        .join(cum.select(group, "_b", "_bn"), [group, "_b"])
        .where(F.col("_r") <= F.col("_before") + F.col("_bn"))
        .select(group, "_b", (F.col("_r") - F.col("_before")).alias("_local_rank"))
        .distinct()
    )
    in_target = vals.join(targets.select(group, "_b").distinct(), [group, "_b"], "left_semi")
    distinct_vals = in_target.groupBy(group, "_b", value).agg(F.count(F.lit(1)).alias("_vn"))
    wv = Window.partitionBy(group, "_b").orderBy(value)
    ranked = distinct_vals.select(
        group,
        "_b",
        value,
        F.sum("_vn").over(wv.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        "_vn",
    )
    picked = ranked.join(targets, [group, "_b"]).where(
        (F.col("_local_rank") > F.col("_upto") - F.col("_vn")) & (F.col("_local_rank") <= F.col("_upto"))
    )
    # Two rows per group (the two middle ranks, possibly the same value twice
    # when lo == hi collapses to one target row); average the distinct targets.
    return picked.groupBy(group).agg(F.avg(F.col(value).cast("double")).alias(out))
