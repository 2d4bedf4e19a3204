"""Column functions on small rows built here, including odd ones."""

import hashlib

import pytest

from eventlane.functions import company_from_email, content_id, parse_timestamp, tag_list


@pytest.mark.parametrize(
    "email,company",
    [
        ("user@example.com", "example"),
        ("user@mail.example.com", "mail"),
        ("userexample.com", "NA"),
        ("", "NA"),
        ("user@", ""),
        ("user@.com", ""),
        ("a@b@c.com", "b"),
        ("a.b@x.org", "x"),
        ("user@localhost", "localhost"),
        ("U@Example.COM", "Example"),
        (None, "NA"),
        ("NA", "NA"),
    ],
)
def test_company_from_email(spark, email, company):
    df = spark.createDataFrame([(email,)], "email string")
    assert df.select(company_from_email("email")).first()[0] == company


@pytest.mark.parametrize(
    "tags,expected",
    [
        ("a,b", ["a", "b"]),
        ("a, a", ["a"]),
        ('["a", "b"]', ["a", "b"]),
        ("['a']", ["a"]),
        ("[]", []),
        ("", []),
        (None, []),
        ("Mobile, mobile", ["Mobile", "mobile"]),
        ("  [ 'x' , \"y\" ,, ]  ", ["x", "y"]),
        ("'", ["'"]),
        ("é,ß", ["é", "ß"]),
    ],
)
def test_tag_list(spark, tags, expected):
    df = spark.createDataFrame([(tags,)], "tags string")
    assert sorted(df.select(tag_list("tags")).first()[0]) == sorted(expected)


def test_parse_timestamp_drops_offsets(spark):
    df = spark.createDataFrame(
        [("2024-03-05T14:22:01.123456",), ("2024-03-05 14:22:01",), ("2024-03-05T14:22:01Z",),
         ("2021-04-30T23:30:00-05:00",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert [str(v) if v else None for v in got] == [
        "2024-03-05 14:22:01.123456", "2024-03-05 14:22:01", "2024-03-05 14:22:01", "2021-04-30 23:30:00", None
    ]


def test_parse_timestamp_rejects_other_text(spark):
    df = spark.createDataFrame([("yesterday",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_timestamp("t")).collect()
    assert df.select(parse_timestamp("t", strict=False)).first()[0] is None


def test_content_id_spec(spark):
    import datetime as dt

    row = ("k", dt.datetime(2024, 1, 2, 3, 4, 5, 6), None, "é")
    df = spark.createDataFrame([row], "id string, timestamp timestamp_ntz, email string, country string")
    got = df.select(content_id(["id", "timestamp", "email", "country"])).first()[0]
    text = "1:k" + "26:2024-01-02 03:04:05.000006" + "~" + "1:é"
    h = hashlib.md5(text.encode("utf-8")).hexdigest()
    assert got == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_content_id_tells_null_from_text(spark):
    df = spark.createDataFrame([("a", None), ("a", "~"), ("a", "")], "x string, y string")
    ids = [r[0] for r in df.select(content_id(["x", "y"], ())).collect()]
    assert len(set(ids)) == 3


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt

    from eventlane.functions import utc_date

    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", z)
            assert str(df.select(utc_date("t")).first()[0]) == "2024-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text", ["2024", "2024-3-5 1:2:3", "2024-03-05 14:22:01 Europe/Paris", "2024-03-05", "14:22:01", ""])
def test_parse_timestamp_takes_only_full_iso_text(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp("t", strict=False)).first()[0] is None
    with pytest.raises(Exception, match="not ISO 8601"):
        df.select(parse_timestamp("t")).collect()
