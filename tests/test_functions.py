from datetime import date

from starloom.functions import (clean_club_name, clean_position, clean_venue, parse_loose_date,
                                record_hash)


def test_text_cleaning(spark):
    df = spark.createDataFrame([(" St. Anne's-Park ", "Centre-Back", " North & South-End FC ")],
                               "venue string, position string, club string")
    row = df.select(clean_venue("venue").alias("v"), clean_position("position").alias("p"),
                    clean_club_name("club").alias("c")).first()
    assert row.v == "st. annespark"
    assert row.p == "centre back"
    assert row.c == "north  southend"


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" A\t ", " B ")], "a string, b string")
    row = df.select(clean_position("a").alias("a"), clean_position("b").alias("b")).first()
    assert row.a == "a\t"
    assert row.b == " b"


def test_loose_dates(spark):
    values = ["2023-07", "2023", "junk", "2023-02-30", "0000-00-00", "", "12/05/1990", " 1999-01-02 ",
              "2023\n", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_loose_date("s").alias("d")).collect()]
    assert got == [date(2023, 7, 1), date(2023, 1, 1), None, None, None, None, None,
                   date(1999, 1, 2), None, None]


def test_record_hash_matches_known_value(spark):
    df = spark.createDataFrame([(1, 10, "ann lee", "centre back", date(2000, 12, 30), "norway")],
                               "a bigint, b bigint, c string, d string, e date, f string")
    h = df.select(record_hash("a", "b", "c", "d", "e", "f").alias("h")).first().h
    assert h == "1fd7a8d46bc1ea237a4ee76efe69133c7f52c95e78e94c560566299b0bda0e95"


def test_record_hash_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    hashes = [r.h for r in df.select(record_hash("x", "y", "z").alias("h")).collect()]
    assert hashes[0] == hashes[1]
