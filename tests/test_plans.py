"""Plan checks: pruning reaches the scan, no Python in the model path, and a grid
of any size costs the same number of Spark jobs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ratingfx.operators import effects as fx
from ratingfx.plans import prepare
from ratingfx.plans.context import Workspace
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_reads_are_partition_pruned(spark):
    ws = Workspace(spark, data_dir("sf0.001"))
    plan = _plan(prepare.train_rows(ws).select("user_id", "rating"))
    assert "PartitionFilters: [isnotnull(split" in plan
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in plan


def _rows(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 50), rng.randint(1, 30), float(rng.randint(1, 10)) / 2, "g") for _ in range(500)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, genres string")


def test_sweep_has_no_python_and_job_count_does_not_grow_with_grid(spark):
    rows = _rows(spark)
    sc = spark.sparkContext
    counts = []
    for grid in ((0.0, 1.0), fx.LAMBDA_GRID):
        group = f"grid-{len(grid)}"
        sc.setJobGroup(group, group)
        fitted = fx.fit_effect_tables(rows, [("item", "user", "genre")], lams=grid, mu=3.0)
        scored = fx.score_models(rows, fitted, {"m": ("item", "user", "genre")})
        plan = _plan(scored)
        assert "Python" not in plan and "ArrowEval" not in plan
        scored.collect()
        counts.append(len(sc.statusTracker().getJobIdsForGroup(group)))
    sc.setJobGroup("", "")
    assert counts[0] == counts[1]


def test_catalogue_is_broadcast_without_a_shuffle_first(spark):
    from ratingfx.operators.enrich import enrich_ratings

    ws = Workspace(spark, data_dir("sf0.001"))
    plan = _plan(enrich_ratings(prepare.valid_ratings(ws), ws.table("films")))
    assert "BroadcastHashJoin" in plan
    catalogue_side = plan[plan.index("BroadcastExchange"):]
    assert "RoundRobinPartitioning" not in catalogue_side


def test_large_lookups_read_their_rows_once(spark, tmp_path, monkeypatch):
    _rows(spark).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    fitted = fx.fit_effect_tables(rows, [("item", "user")], lams=(0.0, 1.0), mu=3.0)
    paths = [("item",), ("item", "user")]
    want = sorted(map(str, fx.with_effects(rows, fitted, paths).collect()))
    monkeypatch.setattr(fx, "DEFAULT_BROADCAST_BYTES", 0)
    monkeypatch.setattr(fx, "HOT_KEY_SHARE", 20)
    joined = fx.with_effects(rows, fitted, paths)
    assert _plan(joined).count("FileScan parquet") == 1
    assert sorted(map(str, joined.collect())) == want


def test_no_effect_array_passes_through_the_shuffle_of_a_large_lookup(spark, monkeypatch):
    rows = _rows(spark)
    fitted = fx.fit_effect_tables(rows, [("item", "user")], lams=fx.LAMBDA_GRID, mu=3.0)
    monkeypatch.setattr(fx, "DEFAULT_BROADCAST_BYTES", 1000 * fitted.row_bytes)
    fitted.rows[("item", "user")] = (10_000, fitted.fitted_rows(("item", "user")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(fx.with_effects(rows, fitted, [("item",), ("item", "user")]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The user table is joined below the film table, whose arrays are added last.
    assert plan.index("BroadcastHashJoin [item_id") < plan.index("SortMergeJoin")


def test_ratings_are_dealt_by_user_where_partial_sums_would_be_wider(spark, monkeypatch):
    rows = _rows(spark)
    plans = {}

    def fit():
        def persist(df, path):
            plans[path] = _plan(df)
            return df.checkpoint()

        fitted = fx.fit_effect_tables(rows, [("item", "user", "genre")], lams=fx.LAMBDA_GRID, mu=3.0, persist=persist)
        return {r["user_id"]: (r["n"], r["eff"]) for r in fitted.table(("item", "user")).collect()}

    want = fit()
    monkeypatch.setattr(fx, "DEFAULT_BROADCAST_BYTES", 0)
    # Some users count as hot and are summed in pieces.
    monkeypatch.setattr(fx, "HOT_KEY_SHARE", 40)
    got = fit()
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+L, _piece", plans[("item", "user")])
    assert got.keys() == want.keys()
    for user, (n, effects) in got.items():
        assert n == want[user][0]
        assert all(abs(a - b) < 1e-9 for a, b in zip(effects, want[user][1], strict=True))


def test_tested_years_carry_one_value_an_effect_to_the_next_lookup(spark, monkeypatch):
    from ratingfx.operators.backtest import errors_by_year

    rows = _rows(spark).withColumn("ts", (F.col("item_id") + F.col("user_id")) % 3 * 40_000_000)

    def errors():
        return errors_by_year(rows, ("item", "user"), 1.0, lambda df, path: df.checkpoint())

    want = sorted(errors().collect())
    monkeypatch.setattr(fx, "DEFAULT_BROADCAST_BYTES", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = errors()
        below = _plan(found).split("SortMergeJoin [user_id", 1)[1]
        assert re.search(r"\[_y#\d+\] AS _e_item#", below)
        got = sorted(found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(got) == len(want) > 0
    assert all(abs(a - b) < 1e-9 for g, w in zip(got, want) for a, b in zip(g, w, strict=True))


def test_first_effect_is_looked_up_as_one_sum_for_all_penalties(spark, monkeypatch):
    rows = _rows(spark)
    fitted = fx.fit_effect_tables(rows, [("item",)], lams=fx.LAMBDA_GRID, mu=3.0)
    want = {r["item_id"]: r["eff"] for r in fitted.table(("item",)).collect()}
    # Room for a few numbers per film, but not for one per film and penalty.
    fitted.rows[("item",)] = (1000, fitted.fitted_rows(("item",)))
    monkeypatch.setattr(fx, "DEFAULT_BROADCAST_BYTES", 100 * 1000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = fx.with_effects(rows, fitted, [("item",)])
        assert "SortMergeJoin" not in _plan(found)
        for r in found.select("item_id", fx.effect_column(("item",))).distinct().collect():
            assert all(abs(a - b) < 1e-12 for a, b in zip(r[1], want[r[0]], strict=True))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_of_a_hot_key_are_spread_over_tasks(spark):
    from ratingfx.runtime import counted_lookup

    rows = spark.range(4000).selectExpr("if(id < 3000, 1, id) AS k", "id AS v")
    table = rows.groupBy("k").count().selectExpr("k", "count AS n", "k * 2 AS double").checkpoint()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = counted_lookup(rows, table, "k", ["double"], rows=1001, fact_rows=4000, row_bytes=32,
                                spread_by=["v"], max_bytes=0, hot_share=4)
        assert joined.where("double = k * 2").count() == 4000
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 1000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_titles_are_written_with_the_final_splits_only(spark):
    ws = Workspace(spark, data_dir("sf0.001"))
    prepare.labelled_splits(ws)
    assert {t: "title" in ws.store.read(t).columns for t in ("valid_ratings", "quarantined_ratings", "outer", "splits")} == {
        "valid_ratings": False, "quarantined_ratings": False, "outer": False, "splits": True}


def test_cleaning_writes_two_tables_that_a_rerun_reuses(spark):
    folder = data_dir("sf0.001")
    ws = Workspace(spark, folder)
    valid = prepare.clean_ratings(spark, folder).count()
    data = {t: ws.store._current(t)["data"] for t in ("valid_ratings", "quarantined_ratings")}
    assert valid == ws.store.read("valid_ratings").count() > 0
    assert valid + prepare.quarantined_ratings(spark, folder).count() == ws.table("ratings").count()
    assert data == {t: ws.store._current(t)["data"] for t in data}
