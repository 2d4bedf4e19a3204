"""Resolve load requests to periods and apply the accepted ones in request order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.functions import month_index, period_label
from eventlane.plans.monthly import PERIOD, apply_period_loads
from eventlane.sources.landing import read_landed
from eventlane.sources.tables import latest_files
from eventlane.sources.target import TargetTable

_DIGITS = r"^[0-9]+$"
_YEAR_MONTH = r"^[0-9]{4}-[0-9]{2}$"


def _is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    The parser stops after the first value, so the text is also tried inside an
    object and a list: what follows the value would break at least one of them.
    """
    tries = [F.concat(F.lit(a), text, F.lit(b)) for a, b in (('{"conf":', "}"), ("[", "]"))]
    return F.try_parse_json(tries[0]).isNotNull() & F.try_parse_json(tries[1]).isNotNull()


def _field(name: str) -> Column:
    return F.when(_is_json(F.col("conf")), F.trim(F.get_json_object(F.col("conf"), f"$.{name}")))


RESOLVE_REQUESTS_SQL = """
WITH f AS (
  SELECT request_id, run_type,
         CASE WHEN json_valid(conf) THEN trim(json_extract_string(conf, '$.month')) END AS mo,
         CASE WHEN json_valid(conf) THEN trim(json_extract_string(conf, '$.year')) END AS yr,
         CASE WHEN json_valid(conf) THEN trim(json_extract_string(conf, '$.first')) END AS fi,
         CASE WHEN json_valid(conf) THEN trim(json_extract_string(conf, '$.last')) END AS la
  FROM load_requests),
g AS (
  SELECT request_id,
         (run_type = 'backfill' OR fi IS NOT NULL OR la IS NOT NULL) AS bf,
         CASE WHEN regexp_full_match(fi, '[0-9]{4}-[0-9]{2}') AND CAST(substr(fi, 6, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(substr(fi, 1, 4) AS INTEGER) * 12 + CAST(substr(fi, 6, 2) AS INTEGER) - 1 END AS fi_i,
         CASE WHEN regexp_full_match(la, '[0-9]{4}-[0-9]{2}') AND CAST(substr(la, 6, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(substr(la, 1, 4) AS INTEGER) * 12 + CAST(substr(la, 6, 2) AS INTEGER) - 1 END AS la_i,
         CASE WHEN regexp_full_match(mo, '[0-9]+') AND regexp_full_match(yr, '[0-9]+')
                   AND CAST(mo AS INTEGER) BETWEEN 1 AND 12
              THEN CAST(yr AS INTEGER) * 12 + CAST(mo AS INTEGER) - 1 END AS one_i
  FROM f),
h AS (SELECT request_id, CASE WHEN bf THEN fi_i ELSE one_i END AS lo, CASE WHEN bf THEN la_i ELSE one_i END AS hi FROM g),
p AS (SELECT list(DISTINCT period_year * 12 + period_month - 1) AS months FROM landing_files),
d AS (
  SELECT h.request_id, h.lo, h.hi,
         h.lo IS NOT NULL AND h.hi IS NOT NULL AND h.lo <= h.hi
         AND len(list_filter(range(h.lo, h.hi + 1), lambda x: NOT list_contains(p.months, x))) = 0 AS ok
  FROM h, p)
SELECT request_id,
       CASE WHEN ok THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN ok THEN printf('%04d-%02d', lo // 12, lo % 12 + 1) END AS first_period,
       CASE WHEN ok THEN printf('%04d-%02d', hi // 12, hi % 12 + 1) END AS last_period
FROM d
"""


def resolve_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Each request with ``status``, ``first_period``, ``last_period``, ``reason`` and its order.

    ``conf`` is JSON; month and year may be numbers or digit strings with
    outer spaces.  A month request is accepted when the month is 1-12 and files
    landed for it; a backfill (``first`` / ``last`` as ``YYYY-MM``) when every
    month of the range has files.  Anything else is rejected with a reason.
    """
    periods = files.select(month_index("period_year", "period_month").alias("_m")).distinct()
    valid_json = _is_json(F.col("conf"))
    month_txt, year_txt, first_txt, last_txt = _field("month"), _field("year"), _field("first"), _field("last")
    is_backfill = (F.col("run_type") == "backfill") | first_txt.isNotNull() | last_txt.isNotNull()

    def ym_index(t):
        return F.when(
            t.rlike(_YEAR_MONTH) & F.substring(t, 6, 2).cast("int").between(1, 12),
            F.substring(t, 1, 4).cast("int") * 12 + F.substring(t, 6, 2).cast("int") - 1,
        )

    month_ok = month_txt.rlike(_DIGITS) & year_txt.rlike(_DIGITS)
    month_val, year_val = month_txt.try_cast("int"), year_txt.try_cast("int")
    in_range = F.coalesce(month_val.between(1, 12) & year_val.between(1, 9999), F.lit(False))
    single_idx = F.when(month_ok & in_range, year_val * 12 + month_val - 1)
    lo = F.when(is_backfill, ym_index(first_txt)).otherwise(single_idx)
    hi = F.when(is_backfill, ym_index(last_txt)).otherwise(single_idx)
    shape_reason = (
        F.when(F.col("conf").isNull(), "no configuration")
        .when(~valid_json, "configuration is not valid JSON")
        .when(is_backfill & (first_txt.isNull() | last_txt.isNull()), "backfill lacks first or last")
        .when(is_backfill & (ym_index(first_txt).isNull() | ym_index(last_txt).isNull()), "first or last is not YYYY-MM")
        .when(is_backfill & (ym_index(first_txt) > ym_index(last_txt)), "first is after last")
        .when(~is_backfill & (month_txt.isNull() | year_txt.isNull()), "month or year missing")
        .when(~is_backfill & ~month_ok, "month or year is not a number")
        .when(~is_backfill & ~in_range, "month or year out of range")
    )
    shaped = requests.select(
        "request_id", "requested_at", "run_type", shape_reason.alias("_shape"), lo.alias("_lo"), hi.alias("_hi")
    )
    # Months of each well-formed request, checked against the months with files.
    # A request spans at most its calendar range, so this stays small.
    wanted = shaped.where(F.col("_shape").isNull()).select(
        "request_id", F.explode(F.sequence("_lo", "_hi")).alias("_m")
    )
    missing = (
        wanted.join(periods.withColumn("_has", F.lit(True)), "_m", "left")
        .groupBy("request_id")
        .agg(F.count(F.when(F.col("_has").isNull(), 1)).alias("_missing"))
    )
    decided = shaped.join(missing, "request_id", "left")
    reason = F.coalesce(F.col("_shape"), F.when(F.col("_missing") > 0, F.lit("no landed files for a requested month")))
    accepted = reason.isNull()

    def label(c):
        return F.when(accepted, period_label(F.floor(F.col(c) / 12), F.col(c) % 12 + 1))

    return decided.select(
        "request_id",
        "requested_at",
        F.when(accepted, "accepted").otherwise("rejected").alias("status"),
        label("_lo").alias("first_period"),
        label("_hi").alias("last_period"),
        reason.alias("reason"),
        F.col("_lo").alias("first_index"),
        F.col("_hi").alias("last_index"),
    )


def run_load_requests(
    spark: SparkSession,
    requests: DataFrame,
    landing_root: str,
    files: DataFrame,
    target: TargetTable,
    decisions_path: str,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Resolve every request, record the decisions, and apply accepted loads in request order.

    Requests are ordered by ``requested_at`` then ``request_id``.  A month
    request loads that month; a backfill loads its months oldest first.  Since
    a month's batch depends only on its landed files, applying the sequence
    equals one publish where each id takes its row from the last load that
    validly carries it; that is what is published.  Decisions, with the reason
    of every rejection, are written to ``decisions_path``.  Returns
    ``request_id, status, first_period, last_period``.
    """
    target.create()
    decided = resolve_requests(requests, files)
    decided.write.mode("overwrite").parquet(decisions_path)
    decided = spark.read.parquet(decisions_path)
    loads = (
        decided.where(F.col("status") == "accepted")
        .withColumn("_seq", F.dense_rank().over(_request_order()))
        .select("_seq", F.explode(F.sequence("first_index", "last_index")).alias("_m"))
    )
    # Later requests, and later months within a backfill, load later.
    rank = loads.groupBy("_m").agg(F.max(F.col("_seq") * F.lit(1_000_000) + F.col("_m")).alias("load_rank"))
    rank = rank.select(
        F.floor(F.col("_m") / 12).cast("int").alias("period_year"),
        (F.col("_m") % 12 + 1).cast("int").alias("period_month"),
        "load_rank",
    )
    current = latest_files(files).join(rank.select(*PERIOD), PERIOD, "left_semi")
    if current.limit(1).count() > 0:
        lines = read_landed(spark, landing_root, current)
        apply_period_loads(lines, rank, target, quarantine_root)
    return decided.select("request_id", "status", "first_period", "last_period")


def _request_order():
    from pyspark.sql import Window

    # Requests are few (one per run); ordering them globally is cheap.
    return Window.orderBy("requested_at", "request_id")
