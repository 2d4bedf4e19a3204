"""Audit jobs over a folder of project tables (``activity_raw``, ``landing_files``, ``activity_store``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlane.plans import audits, versions
from eventlane.sources.tables import activity_raw, activity_store, landing_files

# The period the single-month audits look at when the caller names none.
DEFAULT_PERIOD = (2024, 3)


def find_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line whose id occurs on more than one line."""
    return audits.find_duplicate_ids(activity_raw(spark, folder))


def flag_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines flagged when they collide with a different line of the same period."""
    return audits.flag_id_collisions(activity_raw(spark, folder), landing_files(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null and over-long values of every landed line."""
    return audits.check_columns(activity_raw(spark, folder))


def event_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each event across all deliveries, with the time it was valid."""
    return versions.event_version_history(activity_raw(spark, folder), landing_files(spark, folder))


def check_primary_key(spark: SparkSession, folder: str, year: int = DEFAULT_PERIOD[0], month: int = DEFAULT_PERIOD[1]) -> DataFrame:
    """Ids of one landing month that repeat or already exist in the target."""
    return audits.check_primary_key(
        activity_raw(spark, folder), landing_files(spark, folder), activity_store(spark, folder), year, month
    )


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every delivered file."""
    return audits.file_quality_report(activity_raw(spark, folder), landing_files(spark, folder))


def late_rows_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of landed lines over event months for each file month."""
    return audits.late_rows_matrix(activity_raw(spark, folder), landing_files(spark, folder))


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids added, dropped, changed and kept by each re-delivery."""
    return audits.redelivery_diff(activity_raw(spark, folder), landing_files(spark, folder))


def orphaned_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows whose id no longer occurs upstream."""
    return audits.orphaned_store_rows(activity_store(spark, folder), activity_raw(spark, folder))


def cross_month_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids found in the files of more than one period."""
    return audits.cross_month_ids(activity_raw(spark, folder), landing_files(spark, folder))


def monthly_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing period: landed, in-month, dropped, re-keyed, staged and invalid rows."""
    return audits.monthly_load_summary(activity_raw(spark, folder), landing_files(spark, folder))


def preview_month_changes(spark: SparkSession, folder: str, year: int = DEFAULT_PERIOD[0], month: int = DEFAULT_PERIOD[1]) -> DataFrame:
    """What loading one month would do to each of its ids."""
    return audits.preview_month_changes(
        activity_raw(spark, folder), landing_files(spark, folder), activity_store(spark, folder), year, month
    )


def load_impact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing month: batch rows, rows set aside, and inserts, replacements and unchanged rows."""
    return audits.load_impact_by_month(
        activity_raw(spark, folder), landing_files(spark, folder), activity_store(spark, folder)
    )
