"""Results follow their input files, and appended deliveries and streams outlive changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingfx.functions.text import parse_decimal, parse_long
from ratingfx.functions.time import nearest_week, utc_instant
from ratingfx.operators.smooth import loess_band
from ratingfx.plans import prepare, streams
from tests.conftest import data_dir

TABLES = ("ratings", "films", "rating_lines", "film_lines")


@pytest.fixture()
def folder(spark, tmp_path):
    """The smallest tables as folders of part files, which a test may add to."""
    for name in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_added_ratings_reach_stored_results_and_streams(spark, folder):
    before = prepare.enrich_ratings(spark, folder).count()
    streamed = streams.stream_ratings_per_film(spark, folder).agg(F.sum("n")).first()[0]
    assert before == streamed == prepare.clean_ratings(spark, folder).count() > 0
    row = spark.createDataFrame([(1, 1, 4.0, 1_000_000_000)] * 5, "user_id long, item_id long, rating double, ts long")
    row.write.mode("append").parquet(f"{folder}/ratings.parquet")
    assert prepare.clean_ratings(spark, folder).count() == before + 5
    assert prepare.enrich_ratings(spark, folder).count() == before + 5
    assert streams.stream_ratings_per_film(spark, folder).agg(F.sum("n")).first()[0] == before + 5


def test_markers_are_never_replaced(store):
    assert store._create_text(f"{store.root}/x/_commits/1", "one")
    assert not store._create_text(f"{store.root}/x/_commits/1", "two")
    assert store._read_text(f"{store.root}/x/_commits/1") == "one"


def test_numbers_end_with_the_field(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("1.5\n",), ("1.5",)], "s string")
    got = rows.select(parse_long(F.col("s")), parse_decimal(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [(12, 12.0), (None, None), (None, None), (None, None), (None, 1.5)]


def test_times_outside_the_calendar_are_null(spark):
    rows = spark.createDataFrame([(10**15,), (-(10**18),), (0,)], "ts long")
    got = rows.select(utc_instant(F.col("ts")).isNull(), nearest_week(F.col("ts")).isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (True, True), (False, False)]


@pytest.mark.parametrize("weeks", [4, 5, 6, 7])
def test_few_even_points_have_a_trend(spark, weeks):
    points = spark.createDataFrame([(float(k), 3.0 + k * 0.1) for k in range(weeks)], "x double, y double")
    assert loess_band(points, "x", "y").count() == (80 if weeks >= 5 else 0)
