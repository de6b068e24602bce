"""Week rounding, fixed splitting and rating-line parsing on hand-written values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratingfx.functions.text import split_fixed
from ratingfx.functions.time import nearest_week_seconds
from ratingfx.sources.lines import parse_film_lines, parse_rating_lines

WEEK_CASES = [
    (1596326400, "2020-08-02"),  # Sunday 00:00
    (1596628799, "2020-08-02"),  # Wednesday 11:59:59
    (1596628800, "2020-08-09"),  # Wednesday 12:00:00 rounds up
    (1596931199, "2020-08-09"),  # Saturday 23:59:59
    (0, "1970-01-04"),
    (-43201, "1969-12-28"),
]


@pytest.mark.parametrize("ts, sunday", WEEK_CASES)
def test_nearest_sunday(spark, ts, sunday):
    got = spark.range(1).select(nearest_week_seconds(F.lit(ts).cast("long")).alias("w")).first()["w"]
    expected = int(dt.datetime.fromisoformat(sunday).replace(tzinfo=dt.timezone.utc).timestamp())
    assert got == expected


def test_week_does_not_depend_on_session_zone(spark):
    from ratingfx.functions.time import nearest_week

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = spark.range(1).select(F.unix_seconds(nearest_week(F.lit(1596628800).cast("long")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert la == 1596931200


def test_split_fixed_three_fields(spark):
    df = spark.createDataFrame([("3::X::Y::Z",), ("4::NoGenre",), ('1::"Quoted" Film (1999)::A',)], "t string")
    rows = df.select(*[c.alias(f"f{i}") for i, c in enumerate(split_fixed(F.col("t"), "::", 3))]).collect()
    assert [tuple(r) for r in rows] == [("3", "X", "Y::Z"), ("4", "NoGenre", ""), ("1", '"Quoted" Film (1999)', "A")]


# Made-up delivery lines covering the defects the parser must separate.
RATING_LINES = [
    ("a.dat", 1, "userId::movieId::rating::timestamp", None),
    ("a.dat", 2, "7::42::3.5::1596326400", (7, 42, 3.5, 1596326400)),
    ("a.dat", 3, "7::42::4::1596326400\r", (7, 42, 4.0, 1596326400)),
    ("a.dat", 4, "8\t43\t4.0\t1596326401", (8, 43, 4.0, 1596326401)),
    ("a.dat", 5, " 9 :: 44 :: 5.0 :: 1596326402 ", (9, 44, 5.0, 1596326402)),
    ("a.dat", 6, "", None),
    ("a.dat", 7, "1::2::4,5::3", None),
    ("a.dat", 8, "1::2::NaN::3", None),
    ("a.dat", 9, "1::2::6::3", None),
    ("a.dat", 10, "1::2::3.25::3", None),
    ("a.dat", 11, "1::2::3.0", None),
    ("a.dat", 12, "1::2::3.0::4::extra", None),
    ("a.dat", 13, "1::2::3.0::4x", None),
    ("a.dat", 14, "99999999999999999999::2::3.0::4", None),
    ("a.dat", 15, "-5::2::0.5::-4", (-5, 2, 0.5, -4)),
]


def test_rating_line_parsing(spark):
    df = spark.createDataFrame([r[:3] for r in RATING_LINES], "file_name string, line_no long, line string")
    parsed = {r["line_no"]: r for r in parse_rating_lines(df).collect()}
    for _, no, _, expected in RATING_LINES:
        row = parsed[no]
        if expected is None:
            assert row["reason"] is not None, no
        else:
            assert row["reason"] is None, no
            assert (row["user_id"], row["item_id"], row["rating"], row["ts"]) == expected


def test_film_line_parsing(spark):
    lines = [
        ("films.dat", 1, "\ufeff4::Crimson (1988)::Action"),
        ("films.dat", 2, "5::Station::(a.k.a. X) (2001)::Comedy"),
        ("films.dat", 3, "6::Saturday, The (2011)"),
        ("films.dat", 4, ""),
        ("films.dat", 5, "#export"),
        ("films.dat", 6, " 7 :: Padded ::Drama \r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r["line_no"]: (r["item_id"], r["title"], r["genres"]) for r in parse_film_lines(df).collect()}
    assert got[1] == (4, "Crimson (1988)", "Action")
    assert got[2] == (5, "Station", "(a.k.a. X) (2001)::Comedy")
    assert got[3] == (6, "Saturday, The (2011)", "")
    assert got[4] == (None, "", "")
    assert got[5] == (None, "", "")
    assert got[6] == (7, " Padded ", "Drama ")
