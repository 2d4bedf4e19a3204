"""Tag reports: most used tags, tag pairs, and monthly tag trends.

An event's tag field comes in several encodings; ``tag_list`` turns it into a
list of distinct tags entirely inside the JVM (split / transform / filter), and
``explode`` then gives one row per (event, tag).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.functions import month_start, tag_list


def _duckdb_tag_list(field: str) -> str:
    """The same tag rules as ``tag_list``, written for DuckDB."""
    trimmed = f"regexp_replace(coalesce({field}, ''), '^\\s+|\\s+$', '', 'g')"
    inner = (
        f"CASE WHEN {trimmed} LIKE '[%]' AND length({trimmed}) >= 2 "
        f"THEN substr({trimmed}, 2, length({trimmed}) - 2) ELSE {trimmed} END"
    )
    q = "regexp_replace(p, '^\\s+|\\s+$', '', 'g')"
    unquoted = (
        f"CASE WHEN length({q}) >= 2 AND ((left({q}, 1) = '\"' AND right({q}, 1) = '\"') "
        f"OR (left({q}, 1) = '''' AND right({q}, 1) = '''')) "
        f"THEN substr({q}, 2, length({q}) - 2) ELSE {q} END"
    )
    cleaned = f"regexp_replace({unquoted}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"list_distinct(list_filter(list_transform(string_split({inner}, ','), lambda p: {cleaned}), "
        f"lambda p: length(p) > 0))"
    )


EVENT_TAGS_SQL = (
    "SELECT id, timestamp, unnest(" + _duckdb_tag_list("tags") + ") AS tag FROM activity_store"
)

TOP_TAGS_SQL = f"""
SELECT tag, COUNT(*) AS event_count FROM ({EVENT_TAGS_SQL}) t
GROUP BY tag ORDER BY event_count DESC, tag LIMIT 10
"""


def event_tags(events: DataFrame) -> DataFrame:
    """One row per (event, distinct tag)."""
    return events.select("id", "timestamp", F.explode(tag_list("tags")).alias("tag"))


def top_tags(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tags on the most events; a tag counts once per event; ties by tag."""
    return (
        event_tags(events)
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("event_count").desc(), F.col("tag").asc())
        .limit(n)
    )


TAG_COOCCURRENCE_SQL = f"""
SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS pair_count
FROM ({EVENT_TAGS_SQL}) a JOIN ({EVENT_TAGS_SQL}) b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2
"""


def tag_cooccurrence(events: DataFrame) -> DataFrame:
    """Events carrying both tags of each unordered pair (``tag_a`` < ``tag_b``).

    Pairs are formed inside one event's own tag list, so no join across
    events is needed.  The target keeps a tag field to 255 characters, so an
    event has at most 128 tags and contributes a bounded number of pairs.
    """
    tagged = events.select(tag_list("tags").alias("_tags"))
    firsts = tagged.select("_tags", F.explode("_tags").alias("tag_a"))
    pairs = firsts.select(
        "tag_a", F.explode(F.filter("_tags", lambda t: t > F.col("tag_a"))).alias("tag_b")
    )
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("pair_count"))


TAG_TREND_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, tag, COUNT(*) AS event_count
           FROM ({EVENT_TAGS_SQL}) t GROUP BY 1, 2)
SELECT c.month, c.tag, c.event_count, c.event_count - COALESCE(p.event_count, 0) AS count_change
FROM c LEFT JOIN c p ON p.tag = c.tag AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
"""


def tag_trend(events: DataFrame) -> DataFrame:
    """Monthly events per tag and the change from the previous calendar month (0 if absent)."""
    counts = (
        event_tags(events)
        .groupBy(month_start("timestamp").alias("month"), "tag")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    previous = counts.select(
        F.add_months("month", 1).alias("month"), "tag", F.col("event_count").alias("_prev")
    )
    return counts.join(previous, ["month", "tag"], "left").select(
        "month",
        "tag",
        "event_count",
        (F.col("event_count") - F.coalesce("_prev", F.lit(0))).alias("count_change"),
    )


def frequent_tag_sets(events: DataFrame, share: float = 0.001, least: int = 3) -> DataFrame:
    """Sets of tags of any size on at least ``least`` events and ``share`` of all, and how strongly they imply each other.

    One row per set and tag in it: the tag is ``consequent``, the others are
    ``antecedent``.  ``confidence`` is how many of the events with the
    antecedent carry the whole set; ``lift`` compares that with the consequent's
    share of all events.
    """
    lists = events.select(tag_list("tags").alias("items"))
    total = lists.count()
    needed = max(least, math.ceil(total * Fraction(str(share))))
    # Half an event below the threshold: rounding can't shift which whole number it means.
    mined = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(1, total)), minConfidence=1.0).fit(lists)
    sets = mined.freqItemsets.where(F.col("freq") >= needed).select(F.array_sort("items").alias("items"), F.col("freq").alias("event_count"))
    rules = sets.select("items", "event_count", F.explode("items").alias("consequent")).select(
        F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "event_count"
    )
    of_antecedent = sets.select(F.col("items").alias("antecedent"), F.col("event_count").alias("_with"))
    of_tag = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("event_count").alias("_own"))
    joined = rules.join(of_antecedent, "antecedent", "left").join(of_tag, "consequent")
    confidence = F.col("event_count") / F.coalesce("_with", F.lit(total))
    return joined.select("antecedent", "consequent", "event_count", confidence.alias("confidence"), (confidence * total / F.col("_own")).alias("lift"))
