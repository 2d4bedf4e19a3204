"""Monthly loading: landed files -> clean staged batch -> validated upsert.

``clean_lines`` is the heart of it and works on any number of periods at
once: each row carries the period of the file it came from, and every step
(month filter, copy removal, id re-keying, validation) is grouped by that
period.  One month, a backfill of many months and a list of load requests
are therefore all the same Spark plan over different inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.functions import company_from_email, month_index, parse_timestamp
from eventlane.operators.constraints import column_violations, invalid_rows, split_valid
from eventlane.operators.duplicates import drop_true_duplicates, rekey_id_collisions
from eventlane.schema import KEY, STAGED_COLUMNS, TARGET_COLUMNS
from eventlane.session import materialize
from eventlane.sources.landing import read_landed
from eventlane.sources.staging import read_staged, write_staged
from eventlane.sources.tables import latest_files
from eventlane.sources.target import TargetTable

PERIOD = ["period_year", "period_month"]

Step = Callable[[DataFrame], DataFrame]


def parse_lines(lines: DataFrame, strict: bool = True, keep: tuple[str, ...] = (), layout: str | None = None) -> DataFrame:
    """Typed rows in staged column order, keeping the period (and ``keep``) columns."""
    return lines.select(
        *PERIOD,
        *keep,
        F.col("id"),
        parse_timestamp("timestamp", strict, layout).alias("timestamp"),
        "email",
        "country",
        "uri",
        "action",
        "tags",
        company_from_email("email").alias("company"),
    )


def clean_lines(
    lines: DataFrame,
    strict: bool = True,
    flag: str | None = None,
    load_cols: tuple[str, ...] = (),
    layout: str | None = None,
) -> DataFrame:
    """Landed text lines (with their file's period) -> clean staged rows per period.

    Parses timestamps (ISO 8601, offset dropped, or the given ``layout``), keeps rows of the file's own
    month, derives the company, drops exact copies (all eight columns, nulls
    equal) and gives every colliding id but the first (by the staged columns,
    nulls last) a content-derived id.  Collisions are judged within a period
    (and within each ``load_cols`` group, when one line set feeds several
    loads) only.  The period and ``load_cols`` columns are kept.
    """
    rows = own_month(parse_lines(lines, strict, load_cols, layout))
    # Dealt out by id once, rows lie where copies are dropped and where ids are compared.  Null ids are many alike: they are dealt by content.
    dealt = rows.withColumn("_apart", F.when(F.col(KEY).isNull(), F.xxhash64(*STAGED_COLUMNS))).repartition(KEY, "_apart")
    group = [*load_cols, *PERIOD, "_apart"]
    clean = rekey_id_collisions(drop_true_duplicates(dealt), STAGED_COLUMNS, group=group, key=KEY, flag=flag)
    # Checks and loads read the batch several times; the files are read and parsed only once.
    return materialize(clean.drop("_apart"), "clean-lines")


def own_month(rows: DataFrame) -> DataFrame:
    """The rows whose event falls in the month of their file."""
    return rows.where((F.year("timestamp") == F.col("period_year")) & (F.month("timestamp") == F.col("period_month")))


def month_files(files: DataFrame, year: int, month: int) -> DataFrame:
    """The current (latest revision) files of one period."""
    return latest_files(files).where((F.col("period_year") == year) & (F.col("period_month") == month))


def process_month(
    spark: SparkSession,
    landing_root: str,
    files: DataFrame,
    year: int,
    month: int,
    staging_root: str,
    fmt: str = "csv",
    time_layout: str | None = None,
    null_words: Sequence[str] = (),
) -> DataFrame:
    """Turn one month's landed files into its staged batch and return the staged rows.

    Reads the latest revision of every path of the period, binding columns by
    header name, cleans them (``clean_lines``) and writes the batch to
    ``<staging_root>/YYYY/MM``, replacing only that month's earlier output.
    A month without files is an error.  ``time_layout`` and ``null_words`` tell
    how a producer writes times and missing values, where not in the usual way.
    """
    year, month = int(year), int(month)
    current = month_files(files, year, month)
    if current.limit(1).count() == 0:
        raise FileNotFoundError(f"no landed files for {year:04d}-{month:02d}")
    lines = read_landed(spark, landing_root, current, null_words=null_words)
    batch = clean_lines(lines, layout=time_layout).select(*STAGED_COLUMNS)
    write_staged(batch, staging_root, year, month, fmt)
    return read_staged(spark, staging_root, year, month, fmt)


class BatchRejected(ValueError):
    """A batch broke the target's rules; nothing was written."""


def _validate_or_raise(batch: DataFrame) -> None:
    # At most one row for each column and rule.
    failed = invalid_rows(batch, STAGED_COLUMNS, KEY).groupBy("column", "reason").count().orderBy("column", "reason").collect()
    if failed:
        checks = ", ".join(f"{r['column']} {r['reason']} ({r['count']} rows)" for r in failed)
        raise BatchRejected(f"target left unchanged; failed checks: {checks}")


def transformed(batch: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """A staged batch after the caller's steps, in their order, written once so that what is checked is what is loaded."""
    if not steps:
        return batch
    for step in steps:
        batch = step(batch)
    return materialize(batch.select(*STAGED_COLUMNS), "transformed")


def load_month(
    spark: SparkSession,
    landing_root: str,
    files: DataFrame,
    target: TargetTable,
    year: int,
    month: int,
    staging_root: str,
    steps: Sequence[Step] = (),
    **delivery,
) -> DataFrame:
    """Process, transform, validate and upsert one month; returns the target after the load.

    ``steps`` are applied to the staged rows one after the other; each takes and
    returns a table with the staged columns.  Further options say how the files
    are written; see ``process_month``.

    Any rule violation raises ``BatchRejected``, which names the failed checks, before the target is touched.
    Target rows whose id is in the batch are replaced whatever their month,
    the batch is added, and other rows stay.  Reruns change nothing.
    """
    target.create()
    staged = process_month(spark, landing_root, files, year, month, staging_root, **delivery)
    batch = transformed(staged, steps)
    _validate_or_raise(batch)
    target.upsert(batch.select(*TARGET_COLUMNS))
    return target.read()


def quarantine_path(root: str, year: int, month: int) -> str:
    """The folder of one period's rejected rows; ``root`` reads as one table of all periods."""
    return f"{root.rstrip('/')}/period_year={int(year)}/period_month={int(month)}"


def replace_quarantine(bad: DataFrame, loaded: DataFrame, root: str) -> None:
    """Record the rejected rows of every period in ``loaded``, in place of those of its earlier load.

    A corrected month may have none left: its folder then holds an empty table.
    """
    bad = materialize(bad, "rejected")
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD).parquet(root)
    clean = loaded.select(*PERIOD).distinct().join(bad.select(*PERIOD).distinct(), PERIOD, "left_anti")
    for year, month in clean.collect():  # bounded by the calendar
        bad.drop(*PERIOD).limit(0).write.mode("overwrite").parquet(quarantine_path(root, year, month))


def _load_with_quarantine(batch: DataFrame, target: TargetTable, quarantine_root: str, year: int, month: int) -> DataFrame:
    valid, bad = split_valid(batch, STAGED_COLUMNS, KEY)
    bad.write.mode("overwrite").parquet(quarantine_path(quarantine_root, year, month))
    target.upsert(valid.select(*TARGET_COLUMNS))
    return target.read()


def load_month_quarantine(
    spark: SparkSession,
    landing_root: str,
    files: DataFrame,
    target: TargetTable,
    year: int,
    month: int,
    staging_root: str,
    quarantine_root: str,
    fmt: str = "csv",
) -> DataFrame:
    """Like ``load_month``, but invalid rows are set aside with their reasons.

    Rows with a null or over-long value, and every row of an id repeated in
    the batch, go to that month's ``quarantine_path`` (one row per row, reason and
    column) and are not loaded; the rest is upserted.  Reruns give the same
    target and the same quarantine.
    """
    target.create()
    staged = process_month(spark, landing_root, files, year, month, staging_root, fmt)
    return _load_with_quarantine(staged, target, quarantine_root, year, month)


def resume_load_from_staged(
    spark: SparkSession,
    staging_root: str,
    target: TargetTable,
    year: int,
    month: int,
    quarantine_root: str,
    fmt: str = "csv",
) -> DataFrame:
    """Finish a stopped load from the staged batch alone (no landed files needed)."""
    target.create()
    staged = read_staged(spark, staging_root, year, month, fmt)
    return _load_with_quarantine(staged, target, quarantine_root, year, month)


def months_between(first: str, last: str) -> list[tuple[int, int]]:
    """Calendar months from ``first`` to ``last`` (``YYYY-MM``), inclusive."""
    fy, fm = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    i, j = fy * 12 + fm - 1, ly * 12 + lm - 1
    while i <= j:
        out.append((i // 12, i % 12 + 1))
        i += 1
    return out


def latest_row_per_id(valid: DataFrame, rank: str) -> DataFrame:
    """For each id, the row from the highest ``rank`` (a later load replaces an earlier one).

    A grouped ``max_by``: partial aggregation keeps at most one candidate per
    id per task before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in TARGET_COLUMNS])
    return (
        valid.groupBy(KEY)
        .agg(F.max_by(row, F.col(rank)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in TARGET_COLUMNS])
    )


def _quarantine_root(target: TargetTable, root: str | None) -> str:
    """Rejected rows are always recorded, beside the target where no folder is named."""
    return (root or f"{target.location}-quarantine").rstrip("/")


def _record_by_load(bad: DataFrame, target: TargetTable, quarantine_root: str | None, group: list[str]) -> None:
    """Each of a month's loads brings other files, so each keeps its own record of rejected rows."""
    root = f"{_quarantine_root(target, quarantine_root)}-by-load"
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*group).parquet(root)


def apply_period_loads(
    lines: DataFrame,
    load_rank: DataFrame,
    target: TargetTable,
    quarantine_root: str | None,
    load_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Apply many monthly loads in one publish, equal to applying them one by one.

    ``lines`` are landed lines with their file's period; ``load_rank`` gives
    each period its position in the load order (a later load wins).  A month's
    batch does not depend on the target, so the target after the sequence is:
    every id's row from the last load whose valid rows contain it, and the
    old row for ids no load validly carries.  Invalid rows are quarantined per
    period and never replace anything.  When the same month is loaded more
    than once with different files (daily runs), ``load_cols`` names the extra
    column that tells those loads apart; ``load_rank`` is then keyed by it too.
    """
    group = [*load_cols, *PERIOD]
    batch = clean_lines(lines, load_cols=tuple(load_cols))
    valid, bad = split_valid(batch, STAGED_COLUMNS, KEY, group=group)
    if load_cols:
        _record_by_load(bad, target, quarantine_root, group)
    else:
        replace_quarantine(bad, load_rank, _quarantine_root(target, quarantine_root))
    ranked = valid.join(load_rank, group)
    target.upsert(latest_row_per_id(ranked, "load_rank"))
    return target.read()


def apply_repeated_loads(
    lines: DataFrame, loads: DataFrame, target: TargetTable, quarantine_root: str | None, load_cols: tuple[str, ...]
) -> DataFrame:
    """Like ``apply_period_loads`` where a file belongs to many loads of its month, without cleaning its lines for each of them.

    ``lines`` are landed lines with their ``file_id``; ``loads`` has a row for each file and load,
    with the period, ``load_cols`` and ``load_rank``.  A valid row that is the only one of its id in the
    month, in whichever files, is the same in every load that has it: only its last
    load matters.  The others (several contents of an id, and invalid rows) are judged load by load.
    """
    group = [*load_cols, *PERIOD]
    last = loads.groupBy("file_id", *PERIOD).agg(F.max("load_rank").alias("load_rank"))
    typed = own_month(parse_lines(lines.join(last, "file_id"), keep=("load_rank",)))
    contents = materialize(typed.groupBy(*PERIOD, *STAGED_COLUMNS).agg(F.max("load_rank").alias("load_rank")), "contents")
    invalid = F.size(column_violations(STAGED_COLUMNS)) > 0
    disputed = materialize(
        contents.where(F.col(KEY).isNotNull()).groupBy(*PERIOD, KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").drop("_n"),
        "disputed-ids",
    )
    while True:
        marked = lines.join(last.drop("load_rank"), "file_id").join(disputed.withColumn("_disputed", F.lit(True)), [*PERIOD, KEY], "left")
        checked = marked.withColumn("company", company_from_email("email"))
        judged = checked.where(F.col("_disputed").isNotNull() | invalid).drop("_disputed", "company")
        batch = clean_lines(judged.join(loads, ["file_id", *PERIOD]), load_cols=load_cols)
        settled = contents.where(~invalid).join(disputed, [*PERIOD, KEY], "left_anti")
        # A new id may equal a settled one, whose loads then have to be looked at too.
        met = materialize(settled.select(*PERIOD, KEY).join(batch.select(*PERIOD, KEY).distinct(), [*PERIOD, KEY], "left_semi"), "met-ids")
        if met.isEmpty():
            break
        disputed = disputed.unionByName(met)
    valid, bad = split_valid(batch, STAGED_COLUMNS, KEY, group=group)
    _record_by_load(bad, target, quarantine_root, group)
    ranked = valid.join(loads.select(*group, "load_rank").distinct(), group)
    columns = [*TARGET_COLUMNS, "load_rank"]
    target.upsert(latest_row_per_id(settled.select(*columns).unionByName(ranked.select(*columns)), "load_rank"))
    return target.read()


def backfill_months(
    spark: SparkSession,
    landing_root: str,
    files: DataFrame,
    target: TargetTable,
    first: str = "2023-01",
    last: str = "2024-12",
    quarantine_root: str | None = None,
) -> DataFrame:
    """Load every month from ``first`` to ``last`` in one job; months without files are skipped.

    All months' files are scanned together, each line keeping its own file's
    period; cleaning and validation are per period; the newest month wins per
    id; the target is published once.  The result equals loading the months
    one by one from oldest to newest.
    """
    target.create()
    wanted = months_between(first, last)
    lo, hi = wanted[0][0] * 12 + wanted[0][1] - 1, wanted[-1][0] * 12 + wanted[-1][1] - 1
    current = latest_files(files)
    idx = month_index("period_year", "period_month")
    in_range = current.where((idx >= lo) & (idx <= hi))
    lines = read_landed(spark, landing_root, in_range)
    rank = in_range.select(*PERIOD).distinct().withColumn("load_rank", month_index("period_year", "period_month"))
    return apply_period_loads(lines, rank, target, quarantine_root)
