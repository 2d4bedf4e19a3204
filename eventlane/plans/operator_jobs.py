"""The building blocks of a monthly load, each run on its own over a folder of tables.

They show, and let one check, every step that ``process_month`` and
``load_month`` chain together: parsing, company derivation, the month filter,
copy removal, re-keying, the key set, and the keyed delete and upsert.  The
single-month steps use the current files (latest revision of each path) of
one landing period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.functions import company_from_email, parse_timestamp as parse_ts
from eventlane.operators import duplicates, periods, upsert
from eventlane.operators.constraints import split_valid
from eventlane.plans.audits import CLEAN_BATCHES_SQL
from eventlane.plans.monthly import PERIOD, clean_lines, parse_lines
from eventlane.schema import KEY, STAGED_COLUMNS, TARGET_COLUMNS
from eventlane.sources.tables import activity_raw, activity_store, current_raw_lines, landing_files

DEFAULT_PERIOD = (2024, 3)
ROW_ID = ["file_id", "line_no"]


def _period_lines(spark: SparkSession, folder: str, year: int, month: int) -> DataFrame:
    lines = current_raw_lines(activity_raw(spark, folder), landing_files(spark, folder))
    return lines.where((F.col("period_year") == year) & (F.col("period_month") == month))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line's timestamp text and its parsed zone-less value."""
    raw = activity_raw(spark, folder)
    return raw.select(*ROW_ID, F.col("timestamp").alias("timestamp_text"), parse_ts("timestamp").alias("timestamp"))


def derive_company(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line's email and the company derived from it."""
    raw = activity_raw(spark, folder)
    return raw.select(*ROW_ID, "email", company_from_email("email").alias("company"))


def filter_month(spark: SparkSession, folder: str, year: int = DEFAULT_PERIOD[0], month: int = DEFAULT_PERIOD[1]) -> DataFrame:
    """The period's current lines, typed, that lie in the period's own month."""
    lines = _period_lines(spark, folder, year, month)
    typed = parse_lines(lines.select(*PERIOD, *ROW_ID, "id", "timestamp", "email", "country", "uri", "action", "tags"),
                        keep=tuple(ROW_ID))
    return periods.filter_month(typed, year, month).select(*ROW_ID, *STAGED_COLUMNS)


def drop_true_duplicates(spark: SparkSession, folder: str, year: int = DEFAULT_PERIOD[0], month: int = DEFAULT_PERIOD[1]) -> DataFrame:
    """The month's rows with exact copies (all eight columns, nulls equal) kept once."""
    rows = filter_month(spark, folder, year, month).select(*STAGED_COLUMNS)
    return duplicates.drop_true_duplicates(rows)


def rekey_id_collisions(spark: SparkSession, folder: str, year: int = DEFAULT_PERIOD[0], month: int = DEFAULT_PERIOD[1]) -> DataFrame:
    """The month's de-duplicated rows with colliding ids re-keyed, and which were."""
    rows = drop_true_duplicates(spark, folder, year, month)
    return duplicates.rekey_id_collisions(rows, STAGED_COLUMNS, key=KEY, flag="rekeyed")


def _clean_batch(spark: SparkSession, folder: str, year: int, month: int) -> DataFrame:
    return clean_lines(_period_lines(spark, folder, year, month)).select(*STAGED_COLUMNS)


def batch_keys(spark: SparkSession, folder: str, year: int = DEFAULT_PERIOD[0], month: int = DEFAULT_PERIOD[1]) -> DataFrame:
    """The distinct ids the month's clean batch would replace."""
    return upsert.batch_keys(_clean_batch(spark, folder, year, month), KEY)


def delete_by_keys(spark: SparkSession, folder: str, year: int = DEFAULT_PERIOD[0], month: int = DEFAULT_PERIOD[1]) -> DataFrame:
    """Target rows left after removing every id of the month's clean batch."""
    keys = upsert.batch_keys(_clean_batch(spark, folder, year, month), KEY)
    return upsert.delete_by_keys(activity_store(spark, folder), keys, KEY)


def upsert_by_key(spark: SparkSession, folder: str, year: int = DEFAULT_PERIOD[0], month: int = DEFAULT_PERIOD[1]) -> DataFrame:
    """The target with the month's valid batch rows replacing rows of the same id."""
    valid, _ = split_valid(_clean_batch(spark, folder, year, month), STAGED_COLUMNS, KEY)
    return upsert.upsert_by_key(activity_store(spark, folder), valid.select(*TARGET_COLUMNS), KEY)


def for_period(sql: str, year: int, month: int) -> str:
    """Reference SQL with its ``{year}`` and ``{month}`` placeholders filled in."""
    return sql.replace("{year}", str(int(year))).replace("{month}", str(int(month)))


_PARSED = "CAST(regexp_replace({c}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP)"

PARSE_TIMESTAMP_SQL = (
    "SELECT file_id, line_no, timestamp AS timestamp_text, "
    + _PARSED.format(c="timestamp")
    + " AS timestamp FROM activity_raw"
)

DERIVE_COMPANY_SQL = """
SELECT file_id, line_no, email,
       CASE WHEN email IS NULL OR strpos(email, '@') = 0 THEN 'NA'
            ELSE split_part(split_part(email, '@', 2), '.', 1) END AS company
FROM activity_raw
"""

# The period's current lines, typed; {year} and {month} name the period.
_PERIOD_ROWS_SQL = (
    "WITH f AS (SELECT * FROM landing_files l WHERE revision = "
    "(SELECT MAX(revision) FROM landing_files m WHERE m.path = l.path) "
    "AND period_year = {year} AND period_month = {month}) "
    "SELECT a.file_id, a.line_no, a.id, "
    + _PARSED.format(c="a.timestamp")
    + " AS timestamp, a.email, a.country, a.uri, a.action, a.tags, "
    "CASE WHEN a.email IS NULL OR strpos(a.email, '@') = 0 THEN 'NA' "
    "ELSE split_part(split_part(a.email, '@', 2), '.', 1) END AS company "
    "FROM activity_raw a JOIN f USING (file_id)"
)

FILTER_MONTH_SQL = (
    "SELECT * FROM (" + _PERIOD_ROWS_SQL + ") p "
    "WHERE timestamp >= make_timestamp({year}, {month}, 1, 0, 0, 0) "
    "AND timestamp < make_timestamp({year}, {month}, 1, 0, 0, 0) + INTERVAL 1 MONTH"
)

DROP_TRUE_DUPLICATES_SQL = (
    "SELECT DISTINCT id, timestamp, email, country, uri, action, tags, company FROM (" + FILTER_MONTH_SQL + ") m"
)

REKEY_ID_COLLISIONS_SQL = (
    "SELECT id, timestamp, email, country, uri, action, tags, company, rekeyed FROM ("
    + CLEAN_BATCHES_SQL
    + ") b WHERE period_year = {year} AND period_month = {month}"
)

_BATCH_SQL = (
    "SELECT id, timestamp, email, country, uri, action, tags, company FROM ("
    + CLEAN_BATCHES_SQL
    + ") b WHERE period_year = {year} AND period_month = {month}"
)

BATCH_KEYS_SQL = "SELECT DISTINCT id FROM (" + _BATCH_SQL + ") b WHERE id IS NOT NULL"

DELETE_BY_KEYS_SQL = (
    "SELECT * FROM activity_store s WHERE NOT EXISTS (SELECT 1 FROM (" + BATCH_KEYS_SQL + ") k WHERE k.id = s.id)"
)

_VALID_SQL = (
    "SELECT * FROM (" + _BATCH_SQL + ") b WHERE id IS NOT NULL AND timestamp IS NOT NULL AND email IS NOT NULL "
    "AND country IS NOT NULL AND uri IS NOT NULL AND action IS NOT NULL AND tags IS NOT NULL AND company IS NOT NULL "
    "AND length(id) <= 255 AND length(email) <= 255 AND length(country) <= 255 AND length(uri) <= 255 "
    "AND length(action) <= 255 AND length(tags) <= 255 AND length(company) <= 255 "
    "AND id NOT IN (SELECT id FROM (" + _BATCH_SQL + ") r WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)"
)

UPSERT_BY_KEY_SQL = (
    "SELECT * FROM activity_store s WHERE NOT EXISTS (SELECT 1 FROM (" + _VALID_SQL + ") v WHERE v.id = s.id) "
    "UNION ALL SELECT id, timestamp, email, company, country, uri, action, tags FROM (" + _VALID_SQL + ") v"
)
