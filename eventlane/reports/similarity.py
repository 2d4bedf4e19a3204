"""Pages with overlapping audiences: exact Jaccard top-k without all-pairs joins on busy users.

For pages a and b with user sets U(a), U(b), jaccard = |U(a) ∩ U(b)| / |U(a) ∪ U(b)|.
The textbook way joins the (user, page) table with itself on user, which emits
every pair of pages a user visited: a monitoring account that visits every
page alone makes that quadratic in the number of pages.

Users are split in two.  The ``heavy_users`` users with the most pages are
heavy; all others are light.  With s(x) = |U(x)|, H(x) = the heavy users of
page x, and cL(a, b) = light users shared:

* Pairs sharing a light user are enumerated from light users only (each has
  at most as many pages as the lightest heavy user), and scored exactly with
  c = cL + |H(a) ∩ H(b)|.
* Pairs sharing only heavy users have c = m = |H(a) ∩ H(b)| and jaccard
  m / (s(a) + s(b) - m).  Group pages by their heavy set S = H(b): for a fixed
  page a, every b in one group has the same m, and a smaller s(b) scores
  higher.  So when each group's pages are ranked by (s, page), any b ranked
  below six others of its group is beaten by five pages other than a, whose
  true scores are at least as high.  Hence the first six pages of every group
  that overlaps H(a) are the only heavy-only candidates a top-5 can need.

The union of both candidate sets, each pair keeping its highest score, gives
exactly the top ``n`` (for ``n`` < 6 partners; more candidates per group for
larger ``n``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIMILAR_URIS_SQL = """
WITH ux AS (SELECT DISTINCT email, uri FROM activity_store),
s AS (SELECT uri, COUNT(*) AS n FROM ux GROUP BY uri),
c AS (SELECT a.uri AS uri, b.uri AS similar_uri, COUNT(*) AS common_users
      FROM ux a JOIN ux b ON a.email = b.email AND a.uri <> b.uri GROUP BY 1, 2),
j AS (SELECT c.uri, c.similar_uri, c.common_users,
             c.common_users / (sa.n + sb.n - c.common_users) AS jaccard
      FROM c JOIN s sa ON sa.uri = c.uri JOIN s sb ON sb.uri = c.similar_uri)
SELECT uri, CAST(rank AS INTEGER) AS rank, similar_uri, common_users, jaccard FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY uri ORDER BY jaccard DESC, common_users DESC, similar_uri) AS rank FROM j) r
WHERE rank <= 5
"""


def similar_uris(events: DataFrame, n: int = 5, heavy_users: int = 8) -> DataFrame:
    """For every uri, the ``n`` uris whose visitors overlap most with its own.

    Ranked by jaccard descending, then common users descending, then uri.
    """
    per_group = n + 1
    ux = events.select("email", "uri").distinct()
    sizes = ux.groupBy("uri").agg(F.count(F.lit(1)).alias("s"))
    # The busiest users by distinct pages: a fixed, small number, collected.
    heavy = [
        r["email"]
        for r in ux.groupBy("email")
        .agg(F.count(F.lit(1)).alias("k"))
        .orderBy(F.desc("k"), "email")
        .limit(heavy_users)
        .collect()
    ]
    is_heavy = F.col("email").isin(heavy) if heavy else F.lit(False)
    heavy_sets = ux.where(is_heavy).groupBy("uri").agg(F.array_sort(F.collect_set("email")).alias("h"))
    pages = sizes.join(heavy_sets, "uri", "left").select(
        "uri", "s", F.coalesce("h", F.array().cast("array<string>")).alias("h")
    )

    # Pairs sharing a light user, scored exactly.
    light = ux.where(~is_heavy)
    shared_light = (
        light.alias("x")
        .join(light.alias("y"), F.col("x.email") == F.col("y.email"))
        .where(F.col("x.uri") != F.col("y.uri"))
        .groupBy(F.col("x.uri").alias("uri"), F.col("y.uri").alias("similar_uri"))
        .agg(F.count(F.lit(1)).alias("cl"))
    )
    pa = pages.select("uri", F.col("s").alias("sa"), F.col("h").alias("ha"))
    pb = pages.select(F.col("uri").alias("similar_uri"), F.col("s").alias("sb"), F.col("h").alias("hb"))
    from_light = shared_light.join(pa, "uri").join(pb, "similar_uri").select(
        "uri", "similar_uri", (F.col("cl") + F.size(F.array_intersect("ha", "hb"))).alias("c"), "sa", "sb"
    )

    # Pairs sharing only heavy users: the first few pages of every heavy set.
    groups = pages.where(F.size("h") > 0)
    leaders = groups.withColumn(
        "_r", F.row_number().over(Window.partitionBy("h").orderBy("s", "uri"))
    ).where(F.col("_r") <= per_group)
    # Heavy sets and the heavy users in them: at most 2^heavy_users sets.
    sets_by_user = leaders.select("h", F.explode("h").alias("email")).distinct()
    pages_by_user = groups.select("uri", "s", F.col("h").alias("ha"), F.explode("h").alias("email"))
    overlapping = pages_by_user.join(sets_by_user, "email").select("uri", "s", "ha", "h").distinct()
    from_heavy = (
        overlapping.join(leaders.select("h", F.col("uri").alias("similar_uri"), F.col("s").alias("sb")), "h")
        .where(F.col("similar_uri") != F.col("uri"))
        .select(
            "uri",
            "similar_uri",
            F.size(F.array_intersect("ha", "h")).alias("c"),
            F.col("s").alias("sa"),
            "sb",
        )
    )
    candidates = from_light.unionByName(from_heavy).where(F.col("c") > 0)
    jac = F.col("c") / (F.col("sa") + F.col("sb") - F.col("c"))
    best = candidates.groupBy("uri", "similar_uri").agg(
        F.max(F.struct(jac.cast("double").alias("jaccard"), F.col("c").alias("common_users"))).alias("_b")
    )
    ranked = best.select("uri", "similar_uri", "_b.jaccard", F.col("_b.common_users").cast("long").alias("common_users"))
    w = Window.partitionBy("uri").orderBy(F.desc("jaccard"), F.desc("common_users"), "similar_uri")
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("uri", "rank", "similar_uri", "common_users", "jaccard")
    )
