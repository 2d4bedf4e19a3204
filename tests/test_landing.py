"""Landed CSV files bind by header name and keep null apart from empty text."""

import datetime as dt
import os
import tempfile

import pytest

from eventlane.plans import monthly
from eventlane.sources.landing import read_landed

# Made-up event lines for the test.
FILE_A = (
    "id,timestamp,email,country,uri,action,tags\n"
    'e1,2024-03-01T00:00:00,a@shop.example,France,/p,view,"a,b"\n'
    'e2,2024-03-31T23:59:59.999999,,"",/q,"say ""hi""",\n'
    "e3,2024-04-01T00:00:00,c@x.org,FR,/r,click,x\n"
    "e4,2024-04-01T01:30:00+02:00,d@mail.x.org,FR,/s,click,x\n"
    "e1,2024-03-01T00:00:00,a@shop.example,France,/p,view,\"a,b\"\n"
    "e1,2024-03-02 10:00:00,z@shop.example,France,/p,view,b\n"
)
FILE_B = (
    "tags,action,uri,country,email,timestamp,id\n"
    "['t'],purchase,/z,Namibia,NA,2024-03-15T12:00:00Z,e9\n"
)
HEADER_ONLY = "timestamp,id,email,action,uri,country,tags\n"


@pytest.fixture(scope="module")
def landing(spark):
    # A root with characters that file URIs encode.
    root = tempfile.mkdtemp(prefix="land ing+x%20y-")
    files = [
        (1, "landing/2024/03/events-0001.csv", 2024, 3, 1, FILE_A.splitlines()[0]),
        (2, "landing/2024/03/events-0002.csv", 2024, 3, 1, FILE_B.splitlines()[0]),
        (3, "landing/2024/03/events-0003.csv", 2024, 3, 1, HEADER_ONLY.strip()),
    ]
    for (_, path, *_rest), text in zip(files, [FILE_A, FILE_B, HEADER_ONLY]):
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            fh.write(text)
    manifest = spark.createDataFrame(
        files, "file_id long, path string, period_year int, period_month int, revision int, header string"
    )
    return root, manifest


def test_columns_bind_by_header_and_null_differs_from_empty(spark, landing):
    root, manifest = landing
    rows = {(r["file_id"], r["id"], r["tags"]): r for r in read_landed(spark, root, manifest).collect()}
    assert len(rows) == 6
    b = rows[(2, "e9", "['t']")]
    assert (b["action"], b["country"], b["email"]) == ("purchase", "Namibia", "NA")
    e2 = rows[(1, "e2", None)]
    assert e2["email"] is None and e2["country"] == "" and e2["action"] == 'say "hi"'
    assert rows[(1, "e1", "a,b")]["timestamp"] == "2024-03-01T00:00:00"


def test_process_month_on_built_files(spark, landing):
    root, manifest = landing
    staged = tempfile.mkdtemp(prefix="staged-")
    out = monthly.process_month(spark, root, manifest, 2024, 3, staged).collect()
    ids = sorted(r["id"] for r in out)
    # e3 and e4 lie in April (the offset is dropped, not converted); the copy of e1 is dropped;
    # the second, different e1 is re-keyed.
    assert len(out) == 4
    assert "e3" not in ids and "e4" not in ids and ids.count("e1") == 1
    by_email = {r["email"]: r for r in out}
    assert by_email["z@shop.example"]["id"] not in ("e1", None)
    assert by_email[None]["company"] == "NA" and by_email["NA"]["company"] == "NA"
    assert by_email[None]["timestamp"] == dt.datetime(2024, 3, 31, 23, 59, 59, 999999)
    assert by_email["a@shop.example"]["company"] == "shop"


def test_month_without_files_is_an_error(spark, landing):
    root, manifest = landing
    with pytest.raises(FileNotFoundError):
        monthly.process_month(spark, root, manifest, 2023, 3, tempfile.mkdtemp())


def test_single_line_reading_gives_the_same_rows(spark, landing):
    root, manifest = landing
    cols = ["file_id", "id", "timestamp", "email", "country", "uri", "action", "tags"]
    multi = sorted(map(tuple, read_landed(spark, root, manifest).select(*cols).collect()), key=repr)
    single = sorted(map(tuple, read_landed(spark, root, manifest, multi_line=False).select(*cols).collect()), key=repr)
    assert single == multi


def test_a_month_is_cleaned_in_one_read_of_its_files(spark, landing):
    root, manifest = landing
    lines = read_landed(spark, root, monthly.month_files(manifest, 2024, 3))
    plan = monthly.clean_lines(lines)._jdf.queryExecution().executedPlan().toString()
    # What is left to do starts from the parsed, distinct rows.
    assert "Format: CSV" not in plan and "Format: Parquet" in plan


def test_cleaning_moves_whole_rows_once(spark, monkeypatch):
    plans, materialize = [], monthly.materialize
    monkeypatch.setattr(monthly, "materialize", lambda df, what: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(df, what))
    # Made up for the test.
    rows = [(2024, 3, key, "2024-03-05T10:00:00", "u@x.test", "France", "/a", action, "t") for key, action in (("a", "x"), ("a", "y"), ("b", "x"), ("b", "x"))]
    lines = spark.createDataFrame(rows, "period_year int, period_month int, id string, timestamp string, email string, country string, uri string, action string, tags string")
    assert monthly.clean_lines(lines).select("id").distinct().count() == 3
    assert [plan.count("Exchange ") for plan in plans] == [1]
