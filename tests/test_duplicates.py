"""Duplicate and collision operators, checked against brute force on small rows."""

from eventlane.operators import duplicates
from eventlane.operators.duplicates import (
    drop_true_duplicates,
    find_duplicate_ids,
    flag_id_collisions,
    rekey_id_collisions,
)

COLS = ["id", "email", "name"]


def test_rows_keep_ids_that_do_not_collide(spark):
    events = spark.createDataFrame([("e1", "/cart", "view"), ("e2", "/cart", "view"), (None, "/", "click")], "id string, uri string, action string")
    assert sorted(rekey_id_collisions(events, events.columns).collect(), key=str) == sorted(events.collect(), key=str)


def test_an_id_on_two_pages_stays_with_the_first(spark):
    events = spark.createDataFrame([("e1", "/pay", "view"), ("e1", "/cart", "view"), ("e1", "/cart", "view")], "id string, uri string, action string")
    by_uri = {}
    for row in rekey_id_collisions(events, events.columns).collect():
        by_uri.setdefault(row.uri, []).append(row.id)
    # Exact copies go together, whichever id they get.
    assert by_uri["/cart"] == ["e1", "e1"]
    assert len(by_uri["/pay"]) == 1 and by_uri["/pay"][0] != "e1"


def test_dedup_then_rekey_gives_unique_ids_for_every_group_shape(spark):
    shapes = {"AB": "AB", "AAB": "AAB", "ABB": "ABB", "ABC": "ABC", "AA": "AA", "A": "A"}
    rows = []
    for key, shape in shapes.items():
        for ch in shape:
            rows.append((key, f"{ch.lower()}@x.org", ch))
    rows += [(None, "n@x.org", "N"), (None, "m@x.org", "M"), ("nul", None, "A"), ("nul", "z@x.org", "A")]
    df = spark.createDataFrame(rows, "id string, email string, name string")
    out = rekey_id_collisions(drop_true_duplicates(df), COLS).collect()
    non_null = [r["id"] for r in out if r["id"] is not None]
    assert len(non_null) == len(set(non_null))
    # Null ids are never re-keyed; a null sorts after any value.
    assert sum(1 for r in out if r["id"] is None) == 2
    assert [r["id"] for r in out if r["name"] == "A" and r["email"] == "z@x.org"] == ["nul"]
    assert len(out) == len({tuple(r) for r in df.collect()})


def test_rekey_keeps_row_count_and_values(spark):
    rows = [("k", "a", "x"), ("k", "b", "x"), ("k", "b", "x"), ("j", None, "y"), ("j", None, None)]
    df = spark.createDataFrame(rows, "id string, email string, name string")
    out = rekey_id_collisions(df, COLS)
    assert out.count() == 5
    assert sorted((r["email"] or "", r["name"] or "") for r in out.collect()) == sorted(
        (e or "", n or "") for _, e, n in rows
    )


def test_find_duplicate_ids_groups_nulls(spark):
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None), (6, "A")]
    df = spark.createDataFrame(rows, "line_no long, id string")
    got = sorted((r["line_no"], r["id_rows"]) for r in find_duplicate_ids(df).collect())
    assert got == [(1, 2), (2, 2), (4, 2), (5, 2)]


def test_flag_collisions_abb_flags_first_b_only(spark):
    rows = [(1, "k", "A"), (2, "k", "B"), (3, "k", "B"), (4, None, "X"), (5, None, "Y"), (6, "j", None), (7, "j", "C")]
    df = spark.createDataFrame(rows, "line_no long, id string, v string")
    out = flag_id_collisions(df, ["v"], ["line_no"], [], "id", "collision")
    got = {r["line_no"]: r["collision"] for r in out.collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: False, 6: True, 7: False}


def test_only_rows_of_repeated_ids_are_compared(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(duplicates, "materialize", lambda rows, purpose: compared.append(rows) or rows)
    df = spark.createDataFrame([("a", "1", 1), ("a", "2", 2), ("b", "1", 3), (None, "1", 4), (None, "2", 5)], "id string, v string, line_no int")
    out = flag_id_collisions(df, ["v"], ["line_no"], [], "id", "collision")
    assert {r.line_no for r in out.collect() if r.collision} == {2}
    assert sorted(r.line_no for r in compared[0].collect()) == [1, 2]
