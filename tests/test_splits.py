"""Exact stratified draws: sizes, independence from partitioning, coverage rules."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ratingfx.operators import splits

SCHEMA = "user_id long, item_id long, rating double, ts long"


def _rows(n: int, seed: int = 7, hot_share: float = 0.3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = 999 if rng.random() < hot_share else rng.randint(1, 60)
        item = rng.randint(1, 40)
        rating = rng.choice([1.0, 2.0, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0])
        rows.append((user, item, rating, 1_000_000 + rng.randint(0, 10_000)))
    # identical copies, so a boundary can fall inside a group of equal rows
    rows += [rows[0]] * 5 + [rows[1]] * 3
    return rows


def _brute_force(rows, p, seed):
    """Sort each stratum by the documented key and take the first ceil(n*p)."""
    import hashlib

    import numpy as np

    values = sorted({float(q) for q in np.quantile([r[2] for r in rows], [0, 0.25, 0.5, 0.75, 1.0])})
    interior = values[1:-1]
    strata: dict[int, list] = {}
    for r in rows:
        s = sum(1 for b in interior if r[2] > b)
        key = (hashlib.md5(f"{seed}:{r[0]}:{r[1]}".encode()).hexdigest(), r[0], r[1], r[3], r[2])
        strata.setdefault(s, []).append((key, r))
    drawn = []
    for s, items in strata.items():
        items.sort(key=lambda kv: kv[0])
        take = splits.draw_size(len(items), p)
        drawn += [(s,) + r for _, r in items[:take]]
    return sorted(drawn)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_draw_matches_brute_force_under_any_partitioning(spark, parts):
    rows = _rows(1500)
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    out = splits.stratified_draw(df, 0.1, 1)
    got = sorted(tuple(r) for r in out.where("drawn").select("stratum", *df.columns).collect())
    assert got == _brute_force(rows, 0.1, 1)
    assert out.count() == len(rows)


def test_boundary_inside_identical_copies(spark):
    # Ten copies of one row in a single stratum: a 25% draw takes exactly three of them.
    rows = [(1, 1, 4.0, 5)] * 10
    out = splits.stratified_draw(spark.createDataFrame(rows, SCHEMA), 0.25, 3)
    assert out.where("drawn").count() == math.ceil(10 * 0.25)
    assert out.count() == 10


def test_a_draw_stores_little_more_than_its_rows(spark):
    from ratingfx.runtime import checkpoint_root

    def size() -> int:
        root = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_root(spark))
        return root.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(root).getLength()

    rows = spark.range(100_000).selectExpr("id % 977 AS user_id", "id % 499 AS item_id", "1D + id % 5 AS rating", "id AS ts")
    before = size()
    assert splits.stratified_draw(rows, 0.1, 1).where("drawn").count() == 10_000
    assert size() - before < 40 * 100_000


def test_draw_size_is_exact_decimal():
    assert splits.draw_size(30, 0.1) == 3
    assert splits.draw_size(15, 0.2) == 3
    assert splits.draw_size(31, 0.1) == 4


def test_quartile_breaks_are_distinct_and_interpolated(spark):
    df = spark.createDataFrame([(1, 1, v, 0) for v in [1.0, 2.0, 2.0, 4.0, 5.0]], SCHEMA)
    assert splits.quantile_breaks(df) == [1.0, 2.0, 4.0, 5.0]


def test_holdouts_partition_input_and_cover_keys(spark):
    rows = _rows(2000, seed=11)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("title", F.lit("t")).withColumn("genres", F.lit("g"))
    outer = splits.holdout_restore(df, 0.1, 1)
    assert outer.count() == len(rows)
    assert set(r[0] for r in outer.select("split").distinct().collect()) <= {"dev", "validation"}
    dev = outer.where("split = 'dev'").drop("split")
    val = outer.where("split = 'validation'")
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("item_id").distinct(), "item_id", "left_anti").count() == 0
    inner = splits.holdout_drop(dev, 0.2, 2)
    assert inner.count() == dev.count()
    train = inner.where("split = 'train'")
    test = inner.where("split = 'test'")
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert test.join(train.select("item_id").distinct(), "item_id", "left_anti").count() == 0


def test_cold_user_returns_to_dev_but_is_dropped_from_test(spark):
    # User 5 has a single rating; with p = 1 every row is drawn, so no user is covered.
    rows = [(5, 1, 4.0, 1), (6, 1, 3.0, 2), (6, 2, 3.0, 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    outer = splits.holdout_restore(df, 1.0, 1)
    assert {r["split"] for r in outer.collect()} == {"dev"}
    inner = splits.holdout_drop(df, 1.0, 2)
    assert {r["split"] for r in inner.collect()} == {"dropped"}


@pytest.mark.parametrize("parts", [1, 4])
def test_radix_levels_and_copy_sharing_match_brute_force(spark, monkeypatch, parts):
    # Ranking nothing directly forces every digit level and the per-partition sharing of copies.
    monkeypatch.setattr(splits, "RANK_DIRECT_MAX", 0)
    rows = _rows(400, seed=3)
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    out = splits.stratified_draw(df, 0.1, 1)
    got = sorted(tuple(r) for r in out.where("drawn").select("stratum", *df.columns).collect())
    assert got == _brute_force(rows, 0.1, 1)


def test_hot_group_of_copies_is_shared_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(splits, "RANK_DIRECT_MAX", 0)
    # One row repeated 40 times plus a few others, spread over four partitions.
    rows = [(1, 1, 4.0, 5)] * 40 + [(2, 3, 4.0, 6), (3, 4, 4.0, 7)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    out = splits.stratified_draw(df, 0.5, 9)
    assert out.where("drawn").count() == math.ceil(42 * 0.5)
    assert out.count() == 42


def test_coverage_lookup_without_broadcast_agrees(spark, monkeypatch):
    import ratingfx.runtime as rt

    rows = _rows(800, seed=21)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("title", F.lit("t")).withColumn("genres", F.lit("g"))
    want = sorted(tuple(r) for r in splits.holdout_restore(df, 0.1, 1).collect())
    # Zero broadcast bytes and a low hot share force the split lookup with user 999 hot.
    monkeypatch.setattr(rt, "DEFAULT_BROADCAST_BYTES", 0)
    real = rt.counted_lookup
    monkeypatch.setattr(splits, "counted_lookup", lambda *a, **k: real(*a, **{**k, "max_bytes": 0, "hot_share": 4}))
    got = sorted(tuple(r) for r in splits.holdout_restore(df, 0.1, 1).collect())
    assert got == want


def test_coverage_report_reads_without_joining_the_sides(spark):
    held = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 12)], "user_id long, item_id long")
    known = spark.createDataFrame([(1, 10), (2, 11), (2, 11)], "user_id long, item_id long")
    report = splits.coverage_report(held, known, "test")
    assert [tuple(r) for r in report.collect()] == [("test", 4, 3, 3, 1, 1, False)]
    assert "LeftAnti" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in splits.coverage_report(held.limit(0), known, "test").collect()] == [("test", 0, 0, 0, 0, 0, True)]


def test_films_lie_together_in_the_stored_splits(spark):
    from ratingfx.plans import prepare
    from ratingfx.plans.context import Workspace
    from tests.conftest import data_dir

    ws = Workspace(spark, data_dir("sf0.001"))
    assert prepare.labelled_splits(ws).columns == ["user_id", "item_id", "rating", "ts", "title", "genres", "date", "week", "split"]
    stored = ws.store.read("splits").where("split = 'train'")
    assert "date" not in stored.columns
    films = stored.select(F.input_file_name().alias("file"), "item_id").collect()
    for file in {r["file"] for r in films}:
        found = [r["item_id"] for r in films if r["file"] == file]
        assert found == sorted(found)
