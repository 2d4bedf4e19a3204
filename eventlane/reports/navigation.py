"""How users move: transitions, next-page suggestions, paths, sessions, PageRank.

All consecutive-event logic goes through ``operators.sequences``, which splits
each user's timeline into day buckets so that a very busy account is spread
over many tasks while the results equal a window over the whole user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.operators.sequences import consecutive_pairs, sessionize, with_previous
from eventlane.reports._common import top_n_per_group
from eventlane.session import materialize

_ORDER = ["timestamp", "id"]
SESSION_GAP_SECONDS = 30 * 60


def _pairs(events: DataFrame, value: str) -> DataFrame:
    return consecutive_pairs(events.select("email", "timestamp", "id", value), "email", _ORDER, [value])


NAVIGATION_TRANSITIONS_SQL = """
SELECT from_uri, to_uri, COUNT(*) AS transition_count FROM (
  SELECT LAG(uri) OVER (PARTITION BY email ORDER BY timestamp, id) AS from_uri,
         uri AS to_uri,
         ROW_NUMBER() OVER (PARTITION BY email ORDER BY timestamp, id) AS rn
  FROM activity_store) t
WHERE rn > 1 GROUP BY 1, 2
"""


def navigation_transitions(events: DataFrame) -> DataFrame:
    """Counts of moves from one uri to the next over consecutive events of each email."""
    return (
        _pairs(events, "uri")
        .groupBy(F.col("prev1_uri").alias("from_uri"), F.col("uri").alias("to_uri"))
        .agg(F.count(F.lit(1)).alias("transition_count"))
    )


ACTION_TRANSITIONS_SQL = """
SELECT from_action, to_action, COUNT(*) AS transition_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_action) AS probability
FROM (
  SELECT LAG(action) OVER (PARTITION BY email ORDER BY timestamp, id) AS from_action,
         action AS to_action,
         ROW_NUMBER() OVER (PARTITION BY email ORDER BY timestamp, id) AS rn
  FROM activity_store) t
WHERE rn > 1 GROUP BY 1, 2
"""


def action_transitions(events: DataFrame) -> DataFrame:
    """How often one action follows another, and the share among moves leaving it."""
    counts = (
        _pairs(events, "action")
        .groupBy(F.col("prev1_action").alias("from_action"), F.col("action").alias("to_action"))
        .agg(F.count(F.lit(1)).alias("transition_count"))
    )
    leaving = Window.partitionBy("from_action")
    return counts.withColumn(
        "probability", (F.col("transition_count") / F.sum("transition_count").over(leaving)).cast("double")
    )


NEXT_URI_SUGGESTIONS_SQL = f"""
SELECT from_uri, CAST(rank AS INTEGER) AS rank, to_uri, transition_count, probability FROM (
  SELECT from_uri, to_uri, transition_count,
         transition_count / SUM(transition_count) OVER (PARTITION BY from_uri) AS probability,
         ROW_NUMBER() OVER (PARTITION BY from_uri ORDER BY transition_count DESC, to_uri) AS rank
  FROM ({NAVIGATION_TRANSITIONS_SQL}) t) r
WHERE rank <= 3
"""


def next_uri_suggestions(events: DataFrame, n: int = 3) -> DataFrame:
    """For every uri, the ``n`` most frequent next uris with their observed probability."""
    counts = navigation_transitions(events)
    totals = counts.groupBy("from_uri").agg(F.sum("transition_count").alias("_leaving"))
    ranked = top_n_per_group(
        counts, ["from_uri"], [F.col("transition_count").desc(), F.col("to_uri")], n
    )
    return ranked.join(totals, "from_uri").select(
        "from_uri",
        "rank",
        "to_uri",
        "transition_count",
        (F.col("transition_count") / F.col("_leaving")).cast("double").alias("probability"),
    )


FREQUENT_PATHS_SQL = """
WITH o AS (
  SELECT email, uri, timestamp,
         LAG(uri, 1) OVER w AS u2, LAG(uri, 2) OVER w AS u1,
         LAG(timestamp, 1) OVER w AS t2, LAG(timestamp, 2) OVER w AS t1,
         ROW_NUMBER() OVER w AS rn
  FROM activity_store WINDOW w AS (PARTITION BY email ORDER BY timestamp, id)),
p AS (
  SELECT u1 AS uri_1, u2 AS uri_2, uri AS uri_3, COUNT(*) AS path_count FROM o
  WHERE rn > 2 AND epoch_us(t2) - epoch_us(t1) <= 1800000000 AND epoch_us(timestamp) - epoch_us(t2) <= 1800000000
  GROUP BY 1, 2, 3)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY path_count DESC, uri_1, uri_2, uri_3) AS INTEGER) AS rank,
       uri_1, uri_2, uri_3, path_count
FROM p ORDER BY rank LIMIT 100
"""


def frequent_paths(events: DataFrame, n: int = 100, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The ``n`` most frequent three-uri paths within a session (ties by the uris)."""
    prev = with_previous(events.select("email", "timestamp", "id", "uri"), "email", _ORDER, ["uri", "timestamp"], 2)
    limit = F.lit(gap_seconds * 1_000_000)
    same_session = (
        F.col("has_prev2")
        & (F.timestamp_diff("MICROSECOND", F.col("prev2_timestamp"), F.col("prev1_timestamp")) <= limit)
        & (F.timestamp_diff("MICROSECOND", F.col("prev1_timestamp"), F.col("timestamp")) <= limit)
    )
    counts = (
        prev.where(same_session)
        .groupBy(F.col("prev2_uri").alias("uri_1"), F.col("prev1_uri").alias("uri_2"), F.col("uri").alias("uri_3"))
        .agg(F.count(F.lit(1)).alias("path_count"))
    )
    top = counts.orderBy(F.col("path_count").desc(), "uri_1", "uri_2", "uri_3").limit(n)
    # Ranking n rows after the top-n cut: a single small partition by design.
    w = Window.orderBy(F.col("path_count").desc(), "uri_1", "uri_2", "uri_3")
    return top.select(F.row_number().over(w).alias("rank"), "uri_1", "uri_2", "uri_3", "path_count")


SESSIONIZE_EVENTS_SQL = """
WITH o AS (
  SELECT id, email, timestamp,
         CASE WHEN LAG(timestamp) OVER w IS NULL
                OR epoch_us(timestamp) - epoch_us(LAG(timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM activity_store WINDOW w AS (PARTITION BY email ORDER BY timestamp, id)),
n AS (
  SELECT id, email, timestamp,
         CAST(SUM(s) OVER (PARTITION BY email ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_number
  FROM o)
SELECT id, email, session_number,
       MIN(timestamp) OVER (PARTITION BY email, session_number) AS session_start
FROM n
"""


def sessionize_events(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each event with its email's ``session_number`` and the session's start time."""
    s = sessionize(events.select("id", "email", "timestamp"), "email", "timestamp", "id", gap_seconds)
    return s.select("id", "email", "session_number", "session_start")


def _sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    return sessionize(events.select("id", "email", "timestamp", "uri"), "email", "timestamp", "id", gap_seconds)


SESSION_STATS_SQL = f"""
SELECT s.email, s.session_number, MIN(e.timestamp) AS session_start, MAX(e.timestamp) AS session_end,
       COUNT(*) AS event_count, COUNT(DISTINCT e.uri) AS distinct_uris,
       (epoch_us(MAX(e.timestamp)) - epoch_us(MIN(e.timestamp))) / 1e6 AS duration_seconds
FROM ({SESSIONIZE_EVENTS_SQL}) s JOIN activity_store e USING (id)
GROUP BY s.email, s.session_number
"""


def session_stats(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: start, end, events, distinct uris and duration in seconds."""
    s = _sessions(events, gap_seconds)
    agg = s.groupBy("email", "session_number").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("uri").alias("distinct_uris"),
    )
    return agg.withColumn(
        "duration_seconds",
        (F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / F.lit(1_000_000.0)),
    )


ENTRY_EXIT_PAGES_SQL = f"""
WITH s AS ({SESSIONIZE_EVENTS_SQL}),
e AS (SELECT s.email, s.session_number, a.timestamp, a.id, a.uri FROM s JOIN activity_store a USING (id)),
b AS (SELECT email, session_number,
             arg_min(uri, (timestamp, id)) AS entry_uri, arg_max(uri, (timestamp, id)) AS exit_uri
      FROM e GROUP BY 1, 2),
x AS (SELECT entry_uri AS uri, 1 AS en, 0 AS ex FROM b UNION ALL SELECT exit_uri, 0, 1 FROM b)
SELECT uri, SUM(en) AS entries, SUM(ex) AS exits FROM x GROUP BY uri
"""


def entry_exit_pages(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per uri: sessions that start on it and sessions that end on it."""
    s = _sessions(events, gap_seconds)
    key = F.struct("timestamp", "id")
    bounds = s.groupBy("email", "session_number").agg(
        F.min_by("uri", key).alias("_entry"), F.max_by("uri", key).alias("_exit")
    )
    marks = bounds.select(
        F.explode(
            F.array(
                F.struct(F.col("_entry").alias("uri"), F.lit(1).alias("en"), F.lit(0).alias("ex")),
                F.struct(F.col("_exit").alias("uri"), F.lit(0).alias("en"), F.lit(1).alias("ex")),
            )
        ).alias("m")
    ).select("m.*")
    return marks.groupBy("uri").agg(
        F.sum("en").cast("long").alias("entries"), F.sum("ex").cast("long").alias("exits")
    )


def uri_pagerank(
    events: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 400,
    steps_per_job: int = 8,
) -> DataFrame:
    """PageRank of uris over the navigation graph weighted by transition counts.

    Power iteration as DataFrame joins over the weighted edge list (one row per
    distinct uri pair, not per event).  The mass of pages without out-links is
    routed through one virtual node that hands it back evenly to every page.
    Watched only on real pages, that walk is the same as the PageRank walk, so
    the real pages' stationary mass, normalised, is exactly PageRank.  In
    exchange, the teleport term is a constant and no global sum is needed
    between steps.  Several steps therefore run as one lazy plan (one Spark
    job); the result of each block is written to the shared folder, which cuts
    lineage.  Iteration stops when a block changes the ranks by less than
    ``tolerance`` in L1.  Edges and ranks meet where their pages are dealt to:
    broadcast, the ranks would pass through the driver in every step.
    """
    spark = events.sparkSession
    edges = materialize(
        navigation_transitions(events).select(
            F.col("from_uri").alias("src"), F.col("to_uri").alias("dst"), F.col("transition_count").alias("w")
        ),
        "pagerank-edges",
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    nodes = materialize(
        edges.select(F.col("src").alias("uri"))
        .union(edges.select(F.col("dst").alias("uri")))
        .distinct()
        .join(out_w.select(F.col("src").alias("uri"), F.lit(True).alias("_has_out")), "uri", "left")
        .select("uri", F.coalesce("_has_out", F.lit(False)).alias("has_out")),
        "pagerank-nodes",
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("uri", F.lit(0.0).alias("pagerank"))
    # Node keys are (uri, virtual); the virtual node is ("", True).
    real = F.lit(False)
    virtual = F.lit(True)
    graph = materialize(
        edges.join(out_w, "src")
        .select(
            "src", real.alias("src_v"), "dst", real.alias("dst_v"), (F.col("w") / F.col("_out")).alias("p")
        )
        .unionByName(
            nodes.where(~F.col("has_out")).select(
                F.col("uri").alias("src"), real.alias("src_v"), F.lit("").alias("dst"), virtual.alias("dst_v"),
                F.lit(1.0).alias("p"),
            )
        )
        .unionByName(
            nodes.select(
                F.lit("").alias("src"), virtual.alias("src_v"), F.col("uri").alias("dst"), real.alias("dst_v"),
                F.lit(1.0 / n).alias("p"),
            )
        ),
        "pagerank-graph",
    )
    teleport = nodes.select("uri", real.alias("v"), F.lit((1.0 - damping) / n).alias("c"))
    ranks = nodes.select("uri", real.alias("v"), F.lit(1.0 / n).alias("pr")).unionByName(
        spark.range(1).select(F.lit("").alias("uri"), virtual.alias("v"), F.lit(0.0).alias("pr"))
    )
    done = 0
    while done < max_iterations:
        before = ranks
        for _ in range(steps_per_job):
            flows = graph.join(
                ranks.select(F.col("uri").alias("src"), F.col("v").alias("src_v"), "pr").hint("shuffle_hash"), ["src", "src_v"]
            ).select(F.col("dst").alias("uri"), F.col("dst_v").alias("v"), (F.lit(damping) * F.col("pr") * F.col("p")).alias("c"))
            ranks = flows.unionByName(teleport).groupBy("uri", "v").agg(F.sum("c").alias("pr"))
        ranks = materialize(ranks, "pagerank-ranks")
        done += steps_per_job
        change = (
            ranks.join(before.select("uri", "v", F.col("pr").alias("_old")), ["uri", "v"], "full")
            .agg(F.sum(F.abs(F.coalesce("pr", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0)))))
            .first()[0]
        )
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank has not settled within {max_iterations} steps: the last {steps_per_job} changed it by {change}")
    on_pages = ranks.where(~F.col("v"))
    total = on_pages.agg(F.sum("pr")).first()[0]
    return on_pages.select("uri", (F.col("pr") / F.lit(total)).alias("pagerank"))


GOAL_ATTRIBUTION_SQL = """
WITH prev AS (SELECT email, timestamp, id, uri, action = 'add_to_cart' AS goal, LAG(timestamp) OVER w AS before
              FROM activity_store WINDOW w AS (PARTITION BY email ORDER BY timestamp, id)),
marked AS (SELECT *, SUM(CASE WHEN before IS NULL OR epoch_us(timestamp) - epoch_us(before) > 1800000000 THEN 1 ELSE 0 END) OVER w AS session,
                  SUM(goal::INT) OVER w - goal::INT AS earlier
           FROM prev WINDOW w AS (PARTITION BY email ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING)),
goals AS (SELECT * FROM marked WHERE goal),
paths AS (SELECT DISTINCT email, session, earlier, uri FROM marked WHERE NOT goal),
credited AS (SELECT g.id, COALESCE(p.uri, g.uri) AS uri, COUNT(*) OVER (PARTITION BY g.id) AS n
             FROM goals g LEFT JOIN paths p USING (email, session, earlier))
SELECT uri, COUNT(*) AS goal_count, SUM(1.0::DOUBLE / n) AS credit FROM credited GROUP BY uri
"""


def goal_attribution(events: DataFrame, goal: str = "add_to_cart", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Credit each ``goal`` event to the distinct pages visited on the way to it, in equal shares.

    The way starts with the session or after its previous goal.  A goal without
    other events on its way credits its own page.  Ways are told apart by the
    running number of goals, so no task needs all events of a user or session.
    """
    is_goal = F.coalesce(F.col("action") == goal, F.lit(False))
    rows = sessionize(
        events.select("id", "email", "timestamp", "uri", is_goal.alias("goal")), "email", "timestamp", "id", gap_seconds, counting={"goals": F.col("goal")}
    )
    way = ["email", "session_number", "earlier"]
    pages = (
        rows.withColumn("earlier", F.col("goals") - F.col("goal").cast("int"))
        .groupBy(*way, "uri")
        .agg(F.max("goal").alias("reached"), F.max(~F.col("goal")).alias("passed"))
    )
    # One row for each page of a way, however often it was visited.
    whole = Window.partitionBy(*way)
    shared = pages.select("uri", "passed", F.max("reached").over(whole).alias("ends"), F.count_if("passed").over(whole).alias("n"))
    credited = shared.where(F.col("ends") & (F.col("passed") | (F.col("n") == 0)))
    return credited.groupBy("uri").agg(F.count("*").alias("goal_count"), F.sum(1 / F.greatest("n", F.lit(1))).alias("credit"))
