"""Load requests resolve to periods as the reference SQL says, including made-up malformed ones."""

import datetime as dt

import pytest

from eventlane.plans.requests import RESOLVE_REQUESTS_SQL, resolve_requests
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck, folder

COLS = ["request_id", "status", "first_period", "last_period"]


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_resolution_matches_sql(spark, data):
    path = folder(data)
    req = spark.read.parquet(f"{path}/load_requests.parquet")
    files = spark.read.parquet(f"{path}/landing_files.parquet")
    got, cols = spark_rows(resolve_requests(req, files).select(*COLS))
    assert_same_rows(got, duck_rows(duck(path), RESOLVE_REQUESTS_SQL, cols))


def test_odd_configurations(spark):
    # Made-up requests covering each way a configuration can be unusable.
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, t, "manual", '{"month": " 3 ", "year": 2024}'),
        (2, t, "manual", '{"month": "03", "year": "2024"}'),
        (3, t, "manual", '{"month": 0, "year": 2024}'),
        (4, t, "manual", '{"month": "3.0", "year": 2024}'),
        (5, t, "backfill", '{"first": "2024-02", "last": "2024-01"}'),
        (6, t, "backfill", '{"first": "2024-01", "last": "2024-03"}'),
        (7, t, "backfill", '{"first": "2024-01"}'),
        (8, t, "manual", "not json"),
        (9, t, "scheduled", None),
        (10, t, "backfill", '{"first": "2024-03", "last": "2024-05"}'),
        (11, t, "manual", "{'month': 3, 'year': 2024}"),
        (12, t, "manual", '{"month": 3, "year": 2024} and more'),
        (13, t, "manual", '{"month": 3, "year": 2024}} and more'),
        (14, t, "manual", '{"month": 99999999999, "year": 2024}'),
        (15, t, "manual", '{"month": 3, "year": 999999999}'),
    ]
    req = spark.createDataFrame(rows, "request_id long, requested_at timestamp, run_type string, conf string")
    files = spark.createDataFrame([(2024, 1), (2024, 2), (2024, 3)], "period_year int, period_month int")
    got = {r["request_id"]: (r["status"], r["first_period"], r["last_period"]) for r in resolve_requests(req, files).collect()}
    assert got[1] == ("accepted", "2024-03", "2024-03")
    assert got[2] == ("accepted", "2024-03", "2024-03")
    assert got[6] == ("accepted", "2024-01", "2024-03")
    for rid in (3, 4, 5, 7, *range(8, 16)):
        assert got[rid] == ("rejected", None, None), rid
