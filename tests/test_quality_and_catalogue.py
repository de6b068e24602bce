"""Defect counts, the valid split and the catalogue upsert on made-up rows."""

from __future__ import annotations

from ratingfx.operators import catalogue, quality
from ratingfx.sources.lines import parse_film_lines

RATINGS = [
    (1, 10, 4.0, 100),
    (1, 10, 4.0, 100),   # exact repeat
    (1, 10, 3.0, 200),   # same pair again
    (2, None, 4.0, 100),  # null item
    (2, 11, None, 100),  # null rating
    (2, 12, 3.0, None),  # null ts
    (3, 10, 3.25, 100),  # off scale
    (3, 10, float("nan"), 101),  # NaN is off scale
    (4, 99, 5.0, 100),   # film missing from the catalogue
]
FILMS = [(10, "A (1999)", "Drama"), (11, "B (2000)", None), (12, "C (2001)", "Comedy")]


def test_defect_counts(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id long, item_id long, rating double, ts long")
    films = spark.createDataFrame(FILMS, "item_id long, title string, genres string")
    got = {r["check"]: (r["n"], r["total"]) for r in quality.defect_counts(ratings, films).collect()}
    assert got == {
        "null_item": (1, 9), "null_rating": (1, 9), "null_ts": (1, 9), "off_scale": (2, 9),
        "orphan_item": (1, 9), "repeated_row": (1, 9), "repeated_pair": (2, 9),
    }
    valid, bad = quality.split_valid(ratings)
    assert valid.count() == 4 and bad.count() == 5


def test_catalogue_upsert_precedence(spark):
    films = spark.createDataFrame(FILMS, "item_id long, title string, genres string")
    lines = spark.createDataFrame(
        [
            ("films.dat", 1, "10::A renamed (1999)::Drama"),
            ("films.dat", 2, "13::New film (2010)::Horror"),
            ("films.dat", 3, "13::New film again (2010)::Horror"),
            ("films_update.dat", 1, "11::B updated (2000)::Crime"),
            ("films.dat", 4, "11::B export (2000)::Crime"),
            ("films.dat", 5, "12::::Comedy"),
            ("films.dat", 6, "x::Bad id::Drama"),
        ],
        "file_name string, line_no long, line string",
    )
    merged = {r["item_id"]: (r["title"], r["source"]) for r in
              catalogue.merge_catalogue(films, parse_film_lines(lines)).collect()}
    assert merged == {
        10: ("A renamed (1999)", "films.dat"),
        11: ("B updated (2000)", "films_update.dat"),
        12: ("C (2001)", "films"),
        13: ("New film again (2010)", "films.dat"),
    }
