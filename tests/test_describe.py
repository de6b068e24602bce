"""Descriptive operators on hand-made rows: bins, ties, single-row groups, argmin."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingfx.operators import describe
from ratingfx.plans.modelling import best_lambdas


def test_histogram_bin_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, 0.75, 0.76, 5.0]], "rating double")
    got = {r["center"]: r["n"] for r in describe.histogram(df, "rating", 0.5).collect()}
    assert got[0.5] == 2 and got[1.0] == 1 and got[5.0] == 1
    assert all(got[c] == 0 for c in [1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5])
    assert len(got) == 10


def test_top_levels_keep_ties_but_limit_cuts_them(spark):
    rows = []
    for item, n in [(1, 9), (2, 8), (3, 8), (4, 7)]:
        rows += [(item, 4.5, f"t{item}")] * n
    df = spark.createDataFrame(rows, "item_id long, rating double, title string")
    assert describe.top_at_levels(df, (4.5,), 2).count() == 3
    top = describe.top_by_mean_offset(
        df.groupBy("item_id", "title").agg(F.count("*").alias("n")).select(
            "item_id", "title", F.col("n").cast("double").alias("rating")), 0.0, 2
    )
    assert [r["item_id"] for r in top.collect()] == [1, 2]


def test_single_rating_group_has_null_standard_error(spark):
    df = spark.createDataFrame([("A", 4.0), ("B", 3.0), ("B", 5.0), (None, 2.0)], "genres string, rating double")
    stats = {r["genres"]: r for r in describe.group_stats(df, "genres").collect()}
    assert stats["A"]["se"] is None and stats["A"]["lo"] is None and stats["A"]["hi"] is None
    assert stats["B"]["se"] == pytest.approx(1.0)
    # A and B tie on a mean of 4.0, so the name breaks the tie; null sorts first.
    assert [stats[g]["position"] for g in (None, "A", "B")] == [1, 2, 3]


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([("A",), (None,), (None,), ("a",)], "genres string")
    assert describe.count_distinct_values(df, "genres", "n").first()["n"] == 3


def test_argmin_skips_null_and_takes_first_of_ties(spark):
    curve = spark.createDataFrame(
        [("s", 0.0, None), ("s", 1.0, 1.0), ("s", 2.0, 1.0), ("t", 0.0, None)],
        "sweep string, lam double, rmse double",
    )
    got = {r["sweep"]: (r["lam"], r["rmse"]) for r in best_lambdas(curve).collect()}
    assert got == {"s": (1.0, 1.0), "t": (None, None)}


def test_summary_counts_both_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0]], "rating double")
    row = describe.rating_summary(df).first()
    assert row["mu"] == pytest.approx(2.0)
    assert row["sd"] == pytest.approx((2 / 3) ** 0.5)
    assert row["share_within"] == pytest.approx(1 / 3)


def test_approximate_quantiles_are_observed_values_with_exact_ends(spark):
    values = [float(v % 10) / 2 + 0.5 for v in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    got = {r["p"]: r["value"] for r in describe.approx_quantiles(df).collect()}
    assert got[0.0] == min(values) and got[1.0] == max(values)
    ordered = sorted(values)
    for p, v in got.items():
        assert v in values
        ranks = [i for i, x in enumerate(ordered) if x == v]
        assert min(abs(i - p * len(values)) for i in ranks + [ranks[-1] + 1]) <= 0.01 * len(values)
