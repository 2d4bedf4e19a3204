"""Audits of the landed data and the target, before and after loading.

All of them read the raw lines table (``activity_raw``: file_id, line_no and
the seven text columns as delivered) and the file manifest
(``landing_files``), and answer data-quality questions with aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.functions import month_index, parse_timestamp, period_label
from eventlane.operators import constraints, duplicates
from eventlane.plans.monthly import PERIOD, clean_lines
from eventlane.schema import KEY, MAX_TEXT_LENGTH, RAW_COLUMNS, STAGED_COLUMNS, TARGET_COLUMNS
from eventlane.sources.tables import current_raw_lines, latest_files

ROW_ID = ["file_id", "line_no"]

FIND_DUPLICATE_IDS_SQL = """
SELECT r.file_id, r.line_no, r.id, c.n AS id_rows
FROM activity_raw r JOIN (SELECT id, COUNT(*) AS n FROM activity_raw GROUP BY id HAVING COUNT(*) >= 2) c
  ON r.id IS NOT DISTINCT FROM c.id
"""


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Every landed line whose id occurs on two or more lines (null ids as one group)."""
    return duplicates.find_duplicate_ids(raw.select(*ROW_ID, KEY), KEY, "id_rows").select(
        *ROW_ID, KEY, "id_rows"
    )


FLAG_ID_COLLISIONS_SQL = """
WITH f AS (SELECT * FROM landing_files l WHERE revision = (SELECT MAX(revision) FROM landing_files m WHERE m.path = l.path)),
r AS (SELECT a.*, f.period_year, f.period_month FROM activity_raw a JOIN f USING (file_id)),
o AS (SELECT file_id, line_no, id, timestamp, email, country, uri, action, tags,
             LAG((timestamp, email, country, uri, action, tags)) OVER w AS prev,
             ROW_NUMBER() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY period_year, period_month, id
                          ORDER BY timestamp NULLS LAST, email NULLS LAST, country NULLS LAST, uri NULLS LAST,
                                   action NULLS LAST, tags NULLS LAST, file_id, line_no))
SELECT file_id, line_no, id,
       COALESCE(id IS NOT NULL AND rn > 1 AND prev IS DISTINCT FROM (timestamp, email, country, uri, action, tags), FALSE) AS collision
FROM o
"""


def flag_id_collisions(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Current lines flagged when they share an id with a different line of the same period."""
    lines = current_raw_lines(raw, files)
    compared = ["timestamp", "email", "country", "uri", "action", "tags"]
    flagged = duplicates.flag_id_collisions(lines, compared, ROW_ID, PERIOD, KEY, "collision")
    return flagged.select(*ROW_ID, KEY, "collision")


CHECK_COLUMNS_SQL = """
SELECT file_id, line_no, column_name, problem FROM (
  SELECT file_id, line_no, unnest([
    {'column_name': 'id', 'problem': CASE WHEN id IS NULL THEN 'null' WHEN length(id) > 255 THEN 'too_long' END},
    {'column_name': 'timestamp', 'problem': CASE WHEN timestamp IS NULL THEN 'null' WHEN length(timestamp) > 255 THEN 'too_long' END},
    {'column_name': 'email', 'problem': CASE WHEN email IS NULL THEN 'null' WHEN length(email) > 255 THEN 'too_long' END},
    {'column_name': 'country', 'problem': CASE WHEN country IS NULL THEN 'null' WHEN length(country) > 255 THEN 'too_long' END},
    {'column_name': 'uri', 'problem': CASE WHEN uri IS NULL THEN 'null' WHEN length(uri) > 255 THEN 'too_long' END},
    {'column_name': 'action', 'problem': CASE WHEN action IS NULL THEN 'null' WHEN length(action) > 255 THEN 'too_long' END},
    {'column_name': 'tags', 'problem': CASE WHEN tags IS NULL THEN 'null' WHEN length(tags) > 255 THEN 'too_long' END}
  ], recursive := true) FROM activity_raw) t
WHERE problem IS NOT NULL
"""


def check_columns(raw: DataFrame) -> DataFrame:
    """One row per null or over-255-character value of a landed line."""
    return constraints.check_columns(raw, RAW_COLUMNS, ROW_ID, MAX_TEXT_LENGTH)


def check_primary_key(raw: DataFrame, files: DataFrame, store: DataFrame, year: int, month: int) -> DataFrame:
    """Ids of one landing month that repeat within it or already exist in the target."""
    batch = current_raw_lines(raw, files).where(
        (F.col("period_year") == year) & (F.col("period_month") == month)
    )
    return constraints.check_primary_key(batch, store.select(KEY), KEY)


def _periods_parsed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_ts", parse_timestamp("timestamp"))


FILE_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT a.*, f.period_year, f.period_month,
         CAST(regexp_replace(a.timestamp, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS ts
  FROM activity_raw a JOIN landing_files f USING (file_id)),
per_file AS (
  SELECT file_id, COUNT(*) AS row_count,
         COUNT(*) FILTER (WHERE year(ts) = period_year AND month(ts) = period_month) AS in_period_rows,
         COUNT(*) FILTER (WHERE ts IS NOT NULL AND NOT (year(ts) = period_year AND month(ts) = period_month)) AS other_period_rows,
         COUNT(*) FILTER (WHERE ts IS NULL) AS null_timestamp_rows,
         COUNT(*) - COUNT(DISTINCT (id, timestamp, email, country, uri, action, tags)) AS repeated_rows,
         COUNT(*) FILTER (WHERE id IS NULL OR timestamp IS NULL OR email IS NULL OR country IS NULL OR uri IS NULL
                          OR action IS NULL OR tags IS NULL) AS null_rows,
         COUNT(*) FILTER (WHERE length(id) > 255 OR length(timestamp) > 255 OR length(email) > 255 OR length(country) > 255
                          OR length(uri) > 255 OR length(action) > 255 OR length(tags) > 255) AS too_long_rows
  FROM r GROUP BY file_id),
coll AS (
  SELECT file_id, COUNT(*) AS colliding_ids FROM (
    SELECT file_id, id FROM (SELECT DISTINCT file_id, id, timestamp, email, country, uri, action, tags FROM activity_raw WHERE id IS NOT NULL) d
    GROUP BY file_id, id HAVING COUNT(*) >= 2) x GROUP BY file_id)
SELECT f.file_id, f.path, f.revision,
       COALESCE(p.row_count, 0) AS row_count, COALESCE(p.in_period_rows, 0) AS in_period_rows,
       COALESCE(p.other_period_rows, 0) AS other_period_rows, COALESCE(p.null_timestamp_rows, 0) AS null_timestamp_rows,
       COALESCE(p.repeated_rows, 0) AS repeated_rows, COALESCE(c.colliding_ids, 0) AS colliding_ids,
       COALESCE(p.null_rows, 0) AS null_rows, COALESCE(p.too_long_rows, 0) AS too_long_rows
FROM landing_files f LEFT JOIN per_file p USING (file_id) LEFT JOIN coll c USING (file_id)
"""


def file_quality_report(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Profile of every delivered file (all revisions); files without lines get zeros.

    Lines are first combined per (file, distinct content), a map-side-combined
    aggregation, so repeated lines and busy ids shrink before the shuffle;
    the per-file figures are then sums over those groups.
    """
    lines = raw.join(files.select("file_id", *PERIOD), "file_id")
    ts = parse_timestamp("timestamp")
    in_period = (F.year(ts) == F.col("period_year")) & (F.month(ts) == F.col("period_month"))
    any_null = F.exists(F.array(*[F.col(c).isNull() for c in RAW_COLUMNS]), lambda x: x)
    any_long = F.exists(F.array(*[F.length(c) > MAX_TEXT_LENGTH for c in RAW_COLUMNS]), lambda x: F.coalesce(x, F.lit(False)))
    per_content = lines.groupBy("file_id", *RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(in_period, 1)).alias("_in"),
        F.count(F.when(ts.isNotNull() & ~F.coalesce(in_period, F.lit(False)), 1)).alias("_other"),
        F.count(F.when(ts.isNull(), 1)).alias("_nullts"),
        F.count(F.when(any_null, 1)).alias("_nullrows"),
        F.count(F.when(any_long, 1)).alias("_long"),
    )
    per_file = per_content.groupBy("file_id").agg(
        F.sum("_n").alias("row_count"),
        F.sum("_in").alias("in_period_rows"),
        F.sum("_other").alias("other_period_rows"),
        F.sum("_nullts").alias("null_timestamp_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("_nullrows").alias("null_rows"),
        F.sum("_long").alias("too_long_rows"),
    )
    colliding = (
        per_content.where(F.col(KEY).isNotNull())
        .groupBy("file_id", KEY)
        .agg(F.count(F.lit(1)).alias("_contents"))
        .where(F.col("_contents") >= 2)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("colliding_ids"))
    )
    zero = F.lit(0).cast("long")
    figures = ["row_count", "in_period_rows", "other_period_rows", "null_timestamp_rows", "repeated_rows",
               "colliding_ids", "null_rows", "too_long_rows"]
    joined = files.select("file_id", "path", "revision").join(per_file, "file_id", "left").join(colliding, "file_id", "left")
    return joined.select(
        "file_id", "path", "revision", *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in figures]
    )


LATE_ROWS_MATRIX_SQL = """
WITH f AS (SELECT * FROM landing_files l WHERE revision = (SELECT MAX(revision) FROM landing_files m WHERE m.path = l.path)),
r AS (SELECT f.period_year, f.period_month,
             CAST(regexp_replace(a.timestamp, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS ts
      FROM activity_raw a JOIN f USING (file_id))
SELECT period_year, period_month, strftime(ts, '%Y-%m') AS event_month, COUNT(*) AS row_count,
       CAST((period_year * 12 + period_month) - (year(ts) * 12 + month(ts)) AS INTEGER) AS months_late
FROM r GROUP BY period_year, period_month, event_month, months_late
"""


def late_rows_matrix(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Current lines per (file period, event month), with how many months late they are."""
    lines = current_raw_lines(raw, files).withColumn("_ts", parse_timestamp("timestamp"))
    late = month_index("period_year", "period_month") - month_index(F.year("_ts"), F.month("_ts"))
    return lines.groupBy(
        "period_year",
        "period_month",
        F.date_format("_ts", "yyyy-MM").alias("event_month"),
        late.cast("int").alias("months_late"),
    ).agg(F.count(F.lit(1)).alias("row_count")).select(
        "period_year", "period_month", "event_month", "row_count", "months_late"
    )


REDELIVERY_DIFF_SQL = """
WITH p AS (SELECT path FROM landing_files WHERE revision = 2),
c AS (SELECT DISTINCT f.path, f.revision, a.id, a.timestamp, a.email, a.country, a.uri, a.action, a.tags
      FROM activity_raw a JOIN landing_files f USING (file_id)
      WHERE f.path IN (SELECT path FROM p) AND f.revision IN (1, 2) AND a.id IS NOT NULL),
k AS (SELECT path, id, timestamp, email, country, uri, action, tags,
             MAX(CASE WHEN revision = 1 THEN 1 ELSE 0 END) AS in1, MAX(CASE WHEN revision = 2 THEN 1 ELSE 0 END) AS in2
      FROM c GROUP BY ALL),
i AS (SELECT path, id, SUM(in1) AS n1, SUM(in2) AS n2, SUM(in1 * in2) AS nb FROM k GROUP BY path, id)
SELECT p.path,
       COUNT(*) FILTER (WHERE n1 = 0 AND n2 > 0) AS added_ids,
       COUNT(*) FILTER (WHERE n1 > 0 AND n2 = 0) AS dropped_ids,
       COUNT(*) FILTER (WHERE n1 > 0 AND n2 > 0 AND NOT (n1 = nb AND n2 = nb)) AS changed_ids,
       COUNT(*) FILTER (WHERE n1 > 0 AND n2 > 0 AND n1 = nb AND n2 = nb) AS same_ids
FROM p LEFT JOIN i USING (path) GROUP BY p.path
"""


def redelivery_diff(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per re-delivered path: ids added, dropped, changed or kept by revision 2.

    Content sets are compared by counting: an id's sets are equal exactly when
    both revisions have as many distinct contents as they share.
    """
    redelivered = files.where(F.col("revision") == 2).select("path").distinct()
    revs = files.where(F.col("revision").isin(1, 2)).join(redelivered, "path", "left_semi").select(
        "file_id", "path", "revision"
    )
    contents = (
        raw.where(F.col(KEY).isNotNull())
        .join(revs, "file_id")
        .groupBy("path", *RAW_COLUMNS)
        .agg(
            F.max((F.col("revision") == 1).cast("int")).alias("_in1"),
            F.max((F.col("revision") == 2).cast("int")).alias("_in2"),
        )
    )
    per_id = contents.groupBy("path", KEY).agg(
        F.sum("_in1").alias("_n1"), F.sum("_in2").alias("_n2"), F.sum(F.col("_in1") * F.col("_in2")).alias("_nb")
    )
    same = (F.col("_n1") == F.col("_nb")) & (F.col("_n2") == F.col("_nb"))
    both = (F.col("_n1") > 0) & (F.col("_n2") > 0)
    counts = per_id.groupBy("path").agg(
        F.count(F.when((F.col("_n1") == 0) & (F.col("_n2") > 0), 1)).alias("added_ids"),
        F.count(F.when((F.col("_n1") > 0) & (F.col("_n2") == 0), 1)).alias("dropped_ids"),
        F.count(F.when(both & ~same, 1)).alias("changed_ids"),
        F.count(F.when(both & same, 1)).alias("same_ids"),
    )
    zero = F.lit(0).cast("long")
    return redelivered.join(counts, "path", "left").select(
        "path", *[F.coalesce(F.col(c), zero).alias(c) for c in ["added_ids", "dropped_ids", "changed_ids", "same_ids"]]
    )


ORPHANED_STORE_ROWS_SQL = """
SELECT * FROM activity_store s WHERE NOT EXISTS (SELECT 1 FROM activity_raw r WHERE r.id = s.id)
"""


def orphaned_store_rows(store: DataFrame, raw: DataFrame) -> DataFrame:
    """Target rows whose id no longer appears on any landed line (ids compared exactly)."""
    upstream = raw.where(F.col(KEY).isNotNull()).select(KEY)
    return store.join(upstream, KEY, "left_anti").select(*TARGET_COLUMNS)


CHECK_PRIMARY_KEY_SQL = """
WITH f AS (SELECT * FROM landing_files l WHERE revision = (SELECT MAX(revision) FROM landing_files m WHERE m.path = l.path)
           AND period_year = {year} AND period_month = {month}),
c AS (SELECT a.id, COUNT(*) AS batch_rows FROM activity_raw a JOIN f USING (file_id) WHERE a.id IS NOT NULL GROUP BY a.id)
SELECT id, 'repeated' AS problem, batch_rows FROM c WHERE batch_rows >= 2
UNION ALL
SELECT id, 'present' AS problem, batch_rows FROM c WHERE id IN (SELECT id FROM activity_store)
"""


CROSS_MONTH_IDS_SQL = """
WITH f AS (SELECT * FROM landing_files l WHERE revision = (SELECT MAX(revision) FROM landing_files m WHERE m.path = l.path)),
r AS (SELECT a.id, f.period_year * 100 + f.period_month AS p FROM activity_raw a JOIN f USING (file_id) WHERE a.id IS NOT NULL)
SELECT id, COUNT(DISTINCT p) AS period_count,
       printf('%04d-%02d', MIN(p) // 100, MIN(p) % 100) AS first_period,
       printf('%04d-%02d', MAX(p) // 100, MAX(p) % 100) AS last_period,
       COUNT(*) AS row_count
FROM r GROUP BY id HAVING COUNT(DISTINCT p) >= 2
"""


def cross_month_ids(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Ids carried by files of two or more periods, which a later load would move."""
    lines = current_raw_lines(raw, files).where(F.col(KEY).isNotNull())
    p = month_index("period_year", "period_month")
    per = lines.groupBy(KEY).agg(
        F.countDistinct(p).alias("period_count"),
        F.min(p).alias("_lo"),
        F.max(p).alias("_hi"),
        F.count(F.lit(1)).alias("row_count"),
    ).where(F.col("period_count") >= 2)

    def label(i):
        return period_label(F.floor(F.col(i) / 12), F.col(i) % 12 + 1)

    return per.select(KEY, "period_count", label("_lo").alias("first_period"), label("_hi").alias("last_period"), "row_count")


def _duck_part(c: str) -> str:
    text = f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if c == "timestamp" else c
    return f"CASE WHEN {c} IS NULL THEN '~' ELSE CAST(length({text}) AS VARCHAR) || ':' || {text} END"


_DUCK_DIGEST = "md5(" + " || ".join(_duck_part(c) for c in STAGED_COLUMNS) + ")"

# Every period's clean batch (latest revision of each path), as the monthly
# load computes it, with a flag for re-keyed rows.
CLEAN_BATCHES_SQL = f"""
WITH f AS (SELECT * FROM landing_files l WHERE revision = (SELECT MAX(revision) FROM landing_files m WHERE m.path = l.path)),
p AS (SELECT f.period_year, f.period_month, a.id,
             CAST(regexp_replace(a.timestamp, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP) AS timestamp,
             a.email, a.country, a.uri, a.action, a.tags,
             CASE WHEN a.email IS NULL OR strpos(a.email, '@') = 0 THEN 'NA'
                  ELSE split_part(split_part(a.email, '@', 2), '.', 1) END AS company
      FROM activity_raw a JOIN f USING (file_id)),
m AS (SELECT DISTINCT * FROM p WHERE year(timestamp) = period_year AND month(timestamp) = period_month),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY period_year, period_month, id
                                   ORDER BY timestamp NULLS LAST, email NULLS LAST, country NULLS LAST, uri NULLS LAST,
                                            action NULLS LAST, tags NULLS LAST, company NULLS LAST) AS rn,
             {_DUCK_DIGEST} AS digest
      FROM m)
SELECT period_year, period_month,
       CASE WHEN id IS NULL OR rn = 1 THEN id
            ELSE substr(digest, 1, 8) || '-' || substr(digest, 9, 4) || '-' || substr(digest, 13, 4) || '-'
                 || substr(digest, 17, 4) || '-' || substr(digest, 21, 12) END AS id,
       timestamp, email, country, uri, action, tags, company,
       (id IS NOT NULL AND rn > 1) AS rekeyed
FROM k
"""

MONTHLY_LOAD_SUMMARY_SQL = f"""
WITH f AS (SELECT * FROM landing_files l WHERE revision = (SELECT MAX(revision) FROM landing_files m WHERE m.path = l.path)),
lines AS (SELECT f.period_year, f.period_month,
                 CAST(regexp_replace(a.timestamp, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP) AS ts
          FROM activity_raw a JOIN f USING (file_id)),
landed AS (SELECT period_year, period_month, COUNT(*) AS landed_rows,
                  COUNT(*) FILTER (WHERE year(ts) = period_year AND month(ts) = period_month) AS in_month_rows
           FROM lines GROUP BY 1, 2),
b AS ({CLEAN_BATCHES_SQL}),
rep AS (SELECT period_year, period_month, id FROM b WHERE id IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2),
flags AS (
  SELECT b.period_year, b.period_month, b.rekeyed,
         (b.id IS NULL OR b.timestamp IS NULL OR b.email IS NULL OR b.country IS NULL OR b.uri IS NULL OR b.action IS NULL
          OR b.tags IS NULL OR b.company IS NULL OR length(b.id) > 255 OR length(b.email) > 255 OR length(b.country) > 255
          OR length(b.uri) > 255 OR length(b.action) > 255 OR length(b.tags) > 255 OR length(b.company) > 255
          OR rep.id IS NOT NULL) AS invalid
  FROM b LEFT JOIN rep ON rep.period_year = b.period_year AND rep.period_month = b.period_month AND rep.id = b.id),
per AS (SELECT period_year, period_month, COUNT(*) AS batch_rows, COUNT(*) FILTER (WHERE rekeyed) AS rekeyed_rows,
               COUNT(*) FILTER (WHERE invalid) AS invalid_rows
        FROM flags GROUP BY 1, 2),
periods AS (SELECT DISTINCT period_year, period_month FROM f)
SELECT periods.period_year AS year, periods.period_month AS month,
       COALESCE(landed_rows, 0) AS landed_rows, COALESCE(in_month_rows, 0) AS in_month_rows,
       COALESCE(in_month_rows, 0) - COALESCE(batch_rows, 0) AS duplicate_rows_dropped,
       COALESCE(rekeyed_rows, 0) AS rekeyed_rows, COALESCE(batch_rows, 0) AS batch_rows,
       COALESCE(invalid_rows, 0) AS invalid_rows
FROM periods LEFT JOIN landed USING (period_year, period_month) LEFT JOIN per USING (period_year, period_month)
"""


def monthly_load_summary(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Audit of every landing period as its monthly load would process it."""
    lines = current_raw_lines(raw, files)
    ts = parse_timestamp("timestamp")
    in_period = (F.year(ts) == F.col("period_year")) & (F.month(ts) == F.col("period_month"))
    # Both line counts in one pass over the lines.
    landed = lines.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count(F.when(in_period, 1)).alias("in_month_rows")
    )
    batch = clean_lines(lines, flag="_rekeyed")
    valid, _ = constraints.split_valid(batch.drop("_rekeyed"), STAGED_COLUMNS, KEY, group=PERIOD)
    per_batch = batch.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("batch_rows"), F.count(F.when(F.col("_rekeyed"), 1)).alias("rekeyed_rows")
    )
    valid_counts = valid.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("_valid"))
    periods = latest_files(files).select(*PERIOD).distinct()
    zero = F.lit(0).cast("long")
    j = (
        periods.join(landed, PERIOD, "left")
        .join(per_batch, PERIOD, "left")
        .join(valid_counts, PERIOD, "left")
    )

    def c(name):
        return F.coalesce(F.col(name), zero)

    return j.select(
        F.col("period_year").alias("year"),
        F.col("period_month").alias("month"),
        c("landed_rows").alias("landed_rows"),
        c("in_month_rows").alias("in_month_rows"),
        (c("in_month_rows") - c("batch_rows")).alias("duplicate_rows_dropped"),
        c("rekeyed_rows").alias("rekeyed_rows"),
        c("batch_rows").alias("batch_rows"),
        (c("batch_rows") - c("_valid")).alias("invalid_rows"),
    )


# Rows of a clean batch that break no target rule, per period.
_VALID_BATCH_ROWS_SQL = (
    "WITH b AS (" + CLEAN_BATCHES_SQL + "), "
    "rep AS (SELECT period_year, period_month, id FROM b WHERE id IS NOT NULL "
    "GROUP BY period_year, period_month, id HAVING COUNT(*) > 1) "
    "SELECT b.* FROM b WHERE b.id IS NOT NULL AND b.timestamp IS NOT NULL AND b.email IS NOT NULL "
    "AND b.country IS NOT NULL AND b.uri IS NOT NULL AND b.action IS NOT NULL AND b.tags IS NOT NULL "
    "AND b.company IS NOT NULL AND length(b.id) <= 255 AND length(b.email) <= 255 AND length(b.country) <= 255 "
    "AND length(b.uri) <= 255 AND length(b.action) <= 255 AND length(b.tags) <= 255 AND length(b.company) <= 255 "
    "AND NOT EXISTS (SELECT 1 FROM rep r WHERE r.period_year = b.period_year AND r.period_month = b.period_month "
    "AND r.id = b.id)"
)

# The target after loading every period from first to last in order, invalid
# rows set aside: each id takes its row from its latest period with a valid row.
BACKFILL_SQL = (
    "WITH v AS (" + _VALID_BATCH_ROWS_SQL + "), "
    "w AS (SELECT * FROM (SELECT v.*, ROW_NUMBER() OVER (PARTITION BY id ORDER BY period_year DESC, period_month DESC) AS rn "
    "FROM v WHERE period_year * 100 + period_month BETWEEN {first} AND {last}) x WHERE rn = 1) "
    "SELECT * FROM activity_store s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = s.id) "
    "UNION ALL SELECT id, timestamp, email, company, country, uri, action, tags FROM w"
)

PREVIEW_MONTH_CHANGES_SQL = (
    "WITH b AS (SELECT * FROM (" + CLEAN_BATCHES_SQL + ") c WHERE period_year = {year} AND period_month = {month} "
    "AND id IS NOT NULL) "
    "SELECT b.id, CASE WHEN bool_and(s.id IS NULL) THEN 'insert' "
    "WHEN bool_and(s.timestamp IS NOT DISTINCT FROM b.timestamp AND s.email IS NOT DISTINCT FROM b.email "
    "AND s.company IS NOT DISTINCT FROM b.company AND s.country IS NOT DISTINCT FROM b.country "
    "AND s.uri IS NOT DISTINCT FROM b.uri AND s.action IS NOT DISTINCT FROM b.action "
    "AND s.tags IS NOT DISTINCT FROM b.tags) THEN 'unchanged' ELSE 'replace' END AS change "
    "FROM b LEFT JOIN activity_store s ON s.id = b.id GROUP BY b.id"
)


def preview_month_changes(raw: DataFrame, files: DataFrame, store: DataFrame, year: int, month: int) -> DataFrame:
    """For each batch id of one month: would the load insert it, replace a row, or change nothing?"""
    lines = current_raw_lines(raw, files).where(
        (F.col("period_year") == year) & (F.col("period_month") == month)
    )
    batch = clean_lines(lines).where(F.col(KEY).isNotNull()).select(*TARGET_COLUMNS)
    s = store.select(*[F.col(c).alias(f"_s_{c}") for c in TARGET_COLUMNS])
    j = batch.join(s, batch[KEY] == s[f"_s_{KEY}"], "left")
    equal = F.lit(True)
    for c in TARGET_COLUMNS:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    per_id = j.groupBy(KEY).agg(
        F.max(F.col(f"_s_{KEY}").isNotNull()).alias("_in_store"),
        F.min(equal).alias("_all_equal"),
    )
    change = F.when(~F.col("_in_store"), "insert").when(F.col("_all_equal"), "unchanged").otherwise("replace")
    return per_id.select(KEY, change.alias("change"))


LOAD_IMPACT_BY_MONTH_SQL = (
    "WITH b AS (" + CLEAN_BATCHES_SQL + "), "
    "v AS (" + _VALID_BATCH_ROWS_SQL + "), "
    "c AS (SELECT v.period_year, v.period_month, "
    "CASE WHEN s.id IS NULL THEN 'insert' "
    "WHEN s.timestamp IS NOT DISTINCT FROM v.timestamp AND s.email IS NOT DISTINCT FROM v.email "
    "AND s.company IS NOT DISTINCT FROM v.company AND s.country IS NOT DISTINCT FROM v.country "
    "AND s.uri IS NOT DISTINCT FROM v.uri AND s.action IS NOT DISTINCT FROM v.action "
    "AND s.tags IS NOT DISTINCT FROM v.tags THEN 'unchanged' ELSE 'replace' END AS change "
    "FROM v LEFT JOIN activity_store s ON s.id = v.id), "
    "nb AS (SELECT period_year, period_month, COUNT(*) AS batch_rows FROM b GROUP BY 1, 2), "
    "nc AS (SELECT period_year, period_month, COUNT(*) FILTER (WHERE change = 'insert') AS inserts, "
    "COUNT(*) FILTER (WHERE change = 'replace') AS replaces, COUNT(*) FILTER (WHERE change = 'unchanged') AS unchanged, "
    "COUNT(*) AS valid_rows FROM c GROUP BY 1, 2), "
    "periods AS (SELECT DISTINCT period_year, period_month FROM landing_files) "
    "SELECT p.period_year AS year, p.period_month AS month, COALESCE(batch_rows, 0) AS batch_rows, "
    "COALESCE(batch_rows, 0) - COALESCE(valid_rows, 0) AS quarantined_rows, COALESCE(inserts, 0) AS inserts, "
    "COALESCE(replaces, 0) AS replaces, COALESCE(unchanged, 0) AS unchanged "
    "FROM periods p LEFT JOIN nb USING (period_year, period_month) LEFT JOIN nc USING (period_year, period_month)"
)


def load_impact_by_month(raw: DataFrame, files: DataFrame, store: DataFrame) -> DataFrame:
    """What loading each landing month on its own would do to the current target.

    Per period: the clean batch's rows, the rows a quarantining load would set
    aside, and among the valid rows how many would insert a new id, replace a
    target row that differs, or leave an equal row unchanged.  Every month is
    judged against the target as it is now, which makes the report a planning
    aid before a backfill or a re-delivery.
    """
    lines = current_raw_lines(raw, files)
    batch = clean_lines(lines)
    valid, _ = constraints.split_valid(batch, STAGED_COLUMNS, KEY, group=PERIOD)
    s = store.select(*[F.col(c).alias(f"_s_{c}") for c in TARGET_COLUMNS])
    equal = F.lit(True)
    for c in TARGET_COLUMNS:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    change = F.when(F.col(f"_s_{KEY}").isNull(), "insert").when(equal, "unchanged").otherwise("replace")
    changes = (
        valid.join(s, valid[KEY] == s[f"_s_{KEY}"], "left")
        .groupBy(*PERIOD)
        .agg(
            F.count(F.when(change == "insert", 1)).alias("inserts"),
            F.count(F.when(change == "replace", 1)).alias("replaces"),
            F.count(F.when(change == "unchanged", 1)).alias("unchanged"),
            F.count(F.lit(1)).alias("_valid"),
        )
    )
    sizes = batch.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("batch_rows"))
    periods = files.select(*PERIOD).distinct()
    zero = F.lit(0).cast("long")

    def c(name):
        return F.coalesce(F.col(name), zero)

    return periods.join(sizes, PERIOD, "left").join(changes, PERIOD, "left").select(
        F.col("period_year").alias("year"),
        F.col("period_month").alias("month"),
        c("batch_rows").alias("batch_rows"),
        (c("batch_rows") - c("_valid")).alias("quarantined_rows"),
        c("inserts").alias("inserts"),
        c("replaces").alias("replaces"),
        c("unchanged").alias("unchanged"),
    )
