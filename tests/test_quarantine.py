"""Rejected rows of a load replace those of the same periods' earlier load."""

from eventlane.plans.monthly import quarantine_path, replace_quarantine
from eventlane.session import new_work_dir


def test_a_corrected_month_has_no_old_rejects(spark):
    root = new_work_dir(spark, "test-quarantine")
    schema = "period_year int, period_month int, id string, reason string"
    loaded = spark.createDataFrame([(2024, 1), (2024, 2)], "period_year int, period_month int")
    bad = [(2024, 1, "a", "null"), (2024, 2, "b", "null")]
    replace_quarantine(spark.createDataFrame(bad, schema), loaded, root)
    assert {r["id"] for r in spark.read.parquet(root).collect()} == {"a", "b"}

    replace_quarantine(spark.createDataFrame(bad[:1], schema), loaded, root)
    assert {r["id"] for r in spark.read.parquet(root).collect()} == {"a"}
    assert spark.read.parquet(quarantine_path(root, 2024, 2)).count() == 0

    # Periods that a load leaves out keep their record.
    replace_quarantine(spark.createDataFrame([], schema), loaded.where("period_month = 2"), root)
    assert {r["id"] for r in spark.read.parquet(root).collect()} == {"a"}
