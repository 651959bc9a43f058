from pyspark.sql import functions as F

from estatelake.functions.locations import city_token, is_garbage_location, with_canonical_location
from estatelake.functions.parsing import (
    parse_area_first_number,
    parse_area_stripped,
    parse_bathrooms,
    parse_bedrooms,
    parse_price,
)


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_price_keeps_digits_and_dots(spark):
    got = _one(spark, ["EGP 4,500,000", "-5", "1.500.000", "N/A", "", None, "From 3,100,000 EGP", "4500000.0"],
               parse_price)
    assert got == [4500000.0, 5.0, None, None, None, None, 3100000.0, 4500000.0]


def test_area_rules(spark):
    vals = ["70 m²", "130 Sq. M.", "1,332 Sq. M.", "70 m2", "130.5", None, "N/A"]
    assert _one(spark, vals, parse_area_stripped) == [70.0, None, None, 702.0, 130.5, None, None]
    assert _one(spark, vals, parse_area_first_number) == [70.0, 130.0, 1332.0, 70.0, 130.5, None, None]


def test_room_rules(spark):
    beds = ["Studio", "OFFICE", " 3 ", "7+", "3.0", " studio", "", None, "studio"]
    assert _one(spark, beds, parse_bedrooms) == [1, 1, 3, None, None, None, None, None, 1]
    assert _one(spark, ["studio", " 2", "7+", "3.0", None, "N/A"], parse_bathrooms) == [None, 2, None, None, None, None]


def test_city_token_and_garbage(spark):
    vals = ["X, 5th Settlement, New Cairo, Cairo", "Dokki, Giza", "Cairo", "6th of October\n/\nX",
            "North Coast-Sahel", "3 days ago", "  padded  "]
    assert _one(spark, vals, city_token) == ["new cairo", "dokki", "cairo", "6th of october", "north coast-sahel",
                                             "3 days ago", "padded"]
    assert _one(spark, ["3 days ago", "Blue Lagoons, North Coast", "Cairo", None], is_garbage_location) == [
        True, True, False, None]


def test_canonical_location(spark):
    aliases = spark.createDataFrame([("new cairo", "New Cairo"), ("cairo", "Central Cairo"),
                                     ("6th of october", "6th of October City")], "alias string, canonical string")
    rows = ["X, 5th Settlement, New Cairo, Cairo", "Cairo", "6th of October\n/\nX", "North Coast-Sahel",
            "3 days ago", "التجمع الخامس, القاهرة", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, loc string")
    got = {r["i"]: r["location"] for r in with_canonical_location(df, "loc", aliases).collect()}
    assert got == {0: "New Cairo", 1: "Central Cairo", 2: "6th of October City", 3: "North Coast-sahel",
                   4: "UNKNOWN", 5: "التجمع الخامس", 6: None}


def test_utc_parts_ignore_session_time_zone(spark):
    import datetime as dt

    from estatelake.functions.timeparts import utc_date, utc_hour

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT TIMESTAMP '2026-01-01 23:30:00 UTC' AS ts")
        r = df.select(utc_date(F.col("ts")).alias("d"), F.unix_seconds(utc_hour(F.col("ts"))).alias("h")).first()
        assert r["d"] == dt.date(2026, 1, 1)
        assert r["h"] == int(dt.datetime(2026, 1, 1, 23, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
