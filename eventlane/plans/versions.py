"""The history of each event across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions import parse_timestamp
from eventlane.operators.duplicates import nulls_last_key

CONTENT = ["timestamp", "email", "country", "uri", "action", "tags"]

EVENT_VERSION_HISTORY_SQL = """
WITH lines AS (SELECT a.id, f.file_id, f.arrived_at, CAST(regexp_replace(a.timestamp, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS timestamp,
                      a.email, a.country, a.uri, a.action, a.tags
               FROM activity_raw a JOIN landing_files f USING (file_id) WHERE a.id IS NOT NULL),
firsts AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id, file_id ORDER BY timestamp NULLS LAST, email NULLS LAST,
                          country NULLS LAST, uri NULLS LAST, action NULLS LAST, tags NULLS LAST) AS rn FROM lines) x WHERE rn = 1),
changes AS (SELECT * FROM (SELECT *, LAG(file_id) OVER w IS NULL
                           OR LAG(timestamp) OVER w IS DISTINCT FROM timestamp OR LAG(email) OVER w IS DISTINCT FROM email
                           OR LAG(country) OVER w IS DISTINCT FROM country OR LAG(uri) OVER w IS DISTINCT FROM uri
                           OR LAG(action) OVER w IS DISTINCT FROM action OR LAG(tags) OVER w IS DISTINCT FROM tags AS changed
                           FROM firsts WINDOW w AS (PARTITION BY id ORDER BY arrived_at, file_id)) y WHERE changed)
SELECT id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, file_id, timezone('UTC', arrived_at) AS valid_from, timezone('UTC', LEAD(arrived_at) OVER w) AS valid_to,
       timestamp, email, country, uri, action, tags
FROM changes WINDOW w AS (PARTITION BY id ORDER BY arrived_at, file_id)
"""


def event_version_history(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each event with the time it was valid: from its delivery until the next other content.

    A delivery gives an id one content, the first of its lines in content order.
    Only a content that differs from the id's previous delivery starts a version,
    so a return to older content does and a repeated delivery doesn't.  Lines
    without an id are left out.
    """
    lines = raw.where("id is not null").select("id", "file_id", parse_timestamp("timestamp").alias("timestamp"), *CONTENT[1:])
    # One row per id and delivery from here on, however often a delivery repeats the id.
    delivered = lines.groupBy("id", "file_id").agg(F.min(nulls_last_key(CONTENT)).alias("content"))
    delivered = delivered.join(files.select("file_id", "arrived_at"), "file_id")
    order = Window.partitionBy("id").orderBy("arrived_at", "file_id")
    changed = delivered.withColumn("previous", F.lag("content").over(order)).where(~F.col("content").eqNullSafe(F.col("previous")))
    return changed.select(
        "id",
        F.row_number().over(order).alias("version"),
        "file_id",
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(order).alias("valid_to"),
        *[F.col(f"content.{c}.v").alias(c) for c in CONTENT],
    )
