"""Audits of landed data equal their reference SQL, run by DuckDB."""

import pytest

from eventlane.plans import audits, versions
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck, folder


def _tables(spark, path):
    def t(name):
        return spark.read.parquet(f"{path}/{name}.parquet")

    return t("activity_raw"), t("landing_files"), t("activity_store")


CASES = {
    "find_duplicate_ids": (lambda r, f, s: audits.find_duplicate_ids(r), audits.FIND_DUPLICATE_IDS_SQL),
    "flag_id_collisions": (lambda r, f, s: audits.flag_id_collisions(r, f), audits.FLAG_ID_COLLISIONS_SQL),
    "check_columns": (lambda r, f, s: audits.check_columns(r), audits.CHECK_COLUMNS_SQL),
    "check_primary_key": (
        lambda r, f, s: audits.check_primary_key(r, f, s, 2024, 3),
        audits.CHECK_PRIMARY_KEY_SQL.format(year=2024, month=3),
    ),
    "file_quality_report": (lambda r, f, s: audits.file_quality_report(r, f), audits.FILE_QUALITY_REPORT_SQL),
    "late_rows_matrix": (lambda r, f, s: audits.late_rows_matrix(r, f), audits.LATE_ROWS_MATRIX_SQL),
    "redelivery_diff": (lambda r, f, s: audits.redelivery_diff(r, f), audits.REDELIVERY_DIFF_SQL),
    "orphaned_store_rows": (lambda r, f, s: audits.orphaned_store_rows(s, r), audits.ORPHANED_STORE_ROWS_SQL),
    "cross_month_ids": (lambda r, f, s: audits.cross_month_ids(r, f), audits.CROSS_MONTH_IDS_SQL),
    "monthly_load_summary": (lambda r, f, s: audits.monthly_load_summary(r, f), audits.MONTHLY_LOAD_SUMMARY_SQL),
    "load_impact_by_month": (lambda r, f, s: audits.load_impact_by_month(r, f, s), audits.LOAD_IMPACT_BY_MONTH_SQL),
    "event_version_history": (lambda r, f, s: versions.event_version_history(r, f), versions.EVENT_VERSION_HISTORY_SQL),
    "preview_month_changes": (
        lambda r, f, s: audits.preview_month_changes(r, f, s, 2024, 3),
        audits.PREVIEW_MONTH_CHANGES_SQL.replace("{year}", "2024").replace("{month}", "3"),
    ),
}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_audit_matches_sql(spark, name, data):
    path = folder(data)
    job, sql = CASES[name]
    got, cols = spark_rows(job(*_tables(spark, path)))
    want = duck_rows(duck(path), sql, cols)
    assert_same_rows(got, want)
