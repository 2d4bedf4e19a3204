"""Each step of a monthly load, run on its own, equals its reference SQL."""

import pytest

from eventlane.plans import operator_jobs as oj
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck, folder

CASES = {
    "parse_timestamp": (oj.parse_timestamp, oj.PARSE_TIMESTAMP_SQL),
    "derive_company": (oj.derive_company, oj.DERIVE_COMPANY_SQL),
    "filter_month": (oj.filter_month, oj.FILTER_MONTH_SQL),
    "drop_true_duplicates": (oj.drop_true_duplicates, oj.DROP_TRUE_DUPLICATES_SQL),
    "rekey_id_collisions": (oj.rekey_id_collisions, oj.REKEY_ID_COLLISIONS_SQL),
    "batch_keys": (oj.batch_keys, oj.BATCH_KEYS_SQL),
    "delete_by_keys": (oj.delete_by_keys, oj.DELETE_BY_KEYS_SQL),
    "upsert_by_key": (oj.upsert_by_key, oj.UPSERT_BY_KEY_SQL),
}


@pytest.mark.parametrize("data,year,month", [("sf0.001", 2024, 3), ("odd", 2023, 12)])
@pytest.mark.parametrize("name", sorted(CASES))
def test_step_matches_sql(spark, name, data, year, month):
    path = folder(data)
    job, sql = CASES[name]
    params = {} if name in ("parse_timestamp", "derive_company") else {"year": year, "month": month}
    got, cols = spark_rows(job(spark, path, **params))
    want = duck_rows(duck(path), oj.for_period(sql, year, month), cols)
    assert_same_rows(got, want)
