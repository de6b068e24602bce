"""Effect fitting, shrinkage, prediction and error on small hand-checked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratingfx.operators import effects as fx

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 20, 4.0), (3, 10, 3.0)]
TEST = [(1, 30, 2.5), (2, 20, 3.0)]
SCHEMA = "user_id long, item_id long, rating double"


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _effects(fitted, path, slot):
    key = fx.EFFECT_KEYS[path[-1]]
    return {r[key]: r["effect"] for r in fitted.slot_table(path, slot).collect()}


def test_plain_and_shrunk_effects(spark):
    fitted = fx.fit_effect_tables(_frame(spark, TRAIN), [("item", "user")], lams=(0.0, 1.0), mu=3.5)
    items0, users0 = _effects(fitted, ("item",), 0), _effects(fitted, ("item", "user"), 0)
    assert items0 == pytest.approx({10: 0.5, 20: 0.0, 30: -1.5})
    assert users0 == pytest.approx({1: 0.25, 2: 0.0, 3: -0.25})
    items1, users1 = _effects(fitted, ("item",), 1), _effects(fitted, ("item", "user"), 1)
    assert items1 == pytest.approx({10: 0.375, 20: 0.0, 30: -0.75})
    assert users1 == pytest.approx({1: 0.208333, 2: -0.208333, 3: -0.125}, abs=1e-6)


def test_test_errors_over_the_grid(spark):
    fitted = fx.fit_effect_tables(_frame(spark, TRAIN), [("item", "user")], lams=(0.0, 1.0), mu=3.5)
    scores = {(r["model"], r["slot"]): r for r in fx.score_models(_frame(spark, TEST), fitted, {"iu": ("item", "user")}).collect()}
    assert scores[("mean", 0)]["rmse"] == pytest.approx(0.790569, abs=1e-6)
    assert scores[("iu", 0)]["rmse"] == pytest.approx(0.395285, abs=1e-6)
    assert scores[("iu", 1)]["rmse"] == pytest.approx(0.384148, abs=1e-6)
    assert scores[("iu", 0)]["n_unscored"] == 0


def test_unseen_key_makes_prediction_and_error_null(spark):
    fitted = fx.fit_effect_tables(_frame(spark, TRAIN), [("item", "user")], lams=(0.0,), mu=3.5)
    rows = _frame(spark, TEST + [(1, 99, 4.0)])
    preds = {(r["user_id"], r["item_id"]): r["pred"] for r in fx.predict(rows, fitted, ("item", "user")).collect()}
    assert preds[(1, 99)] is None
    score = [r for r in fx.score_models(rows, fitted, {"iu": ("item", "user")}).collect() if r["model"] == "iu"][0]
    assert score["rmse"] is None and score["n_unscored"] == 1 and score["n"] == 3
    zero = {(r["user_id"], r["item_id"]): r["pred"]
            for r in fx.predict(rows, fitted, ("item", "user"), on_unseen="zero").collect()}
    assert zero[(1, 99)] == pytest.approx(3.5 + 0.25)


def test_supplied_mean_is_used(spark):
    fitted = fx.fit_effect_tables(_frame(spark, TRAIN), [("item",)], lams=(1.0,), mu=3.0)
    assert _effects(fitted, ("item",), 0) == pytest.approx({10: 0.75, 20: 0.333333, 30: -0.5}, abs=1e-6)


def test_null_genre_is_its_own_group_and_is_scored(spark):
    rows = spark.createDataFrame(
        [(1, 10, 4.0, "A"), (2, 10, 2.0, None), (3, 20, 3.0, None), (4, 20, 5.0, "A")],
        "user_id long, item_id long, rating double, genres string",
    )
    fitted = fx.fit_effect_tables(rows, [("item", "genre")], lams=(0.0,), mu=3.5)
    genres = _effects(fitted, ("item", "genre"), 0)
    assert set(genres) == {"A", None}
    preds = fx.predict(rows, fitted, ("item", "genre")).where(F.col("genres").isNull()).collect()
    assert all(r["pred"] is not None for r in preds)


def test_each_grid_point_equals_a_separate_fit(spark):
    rows = _frame(spark, TRAIN)
    grid = fx.fit_effect_tables(rows, [("item", "user")], lams=(0.0, 0.5, 2.0), mu=3.5)
    for slot, lam in enumerate((0.0, 0.5, 2.0)):
        single = fx.fit_effect_tables(rows, [("item", "user")], lams=(lam,), mu=3.5)
        assert _effects(grid, ("item", "user"), slot) == pytest.approx(_effects(single, ("item", "user"), 0))


def test_zero_penalty_is_group_mean_and_shrinkage_is_monotone(spark):
    rows = _frame(spark, TRAIN)
    lams = (0.0, 1.0, 5.0, 10.0)
    fitted = fx.fit_effect_tables(rows, [("item",)], lams=lams, mu=3.5)
    means = {r["item_id"]: r["m"] for r in rows.groupBy("item_id").agg((F.avg("rating") - 3.5).alias("m")).collect()}
    assert _effects(fitted, ("item",), 0) == pytest.approx(means)
    for item in means:
        sizes = [abs(_effects(fitted, ("item",), s)[item]) for s in range(len(lams))]
        assert sizes == sorted(sizes, reverse=True)


def test_effects_long_round_trip(spark):
    fitted = fx.fit_effect_tables(_frame(spark, TRAIN), [("item", "user")], lams=(1.0,), mu=3.5)
    long_df = fx.effects_long(fitted, ("item", "user"))
    rebuilt = fx.tables_from_long(long_df, ("item", "user"))
    assert rebuilt.mu == 3.5 and rebuilt.lams == (1.0,)
    assert _effects(rebuilt, ("item", "user"), 0) == pytest.approx(_effects(fitted, ("item", "user"), 0))


def test_lookup_without_broadcast_splits_hot_keys_and_agrees(spark, monkeypatch):
    # User 1 holds most rows; with the broadcast bound at zero the hot-key split path runs.
    rows = [(1, i % 7, float(1 + i % 9) / 2) for i in range(300)] + [(u, u % 7, 3.0) for u in range(2, 40)]
    df = spark.createDataFrame(rows, SCHEMA)
    test = spark.createDataFrame([(1, 3, 4.0), (5, 5, 2.0), (77, 1, 3.0)], SCHEMA)
    expected = fx.fit_effect_tables(df, [("item", "user")], lams=(0.0, 2.0), mu=3.0)
    want = sorted(tuple(r) for r in fx.predict(test, expected, ("item", "user"), slot=1).collect())
    monkeypatch.setattr(fx, "DEFAULT_BROADCAST_BYTES", 0)
    monkeypatch.setattr(fx, "HOT_KEY_SHARE", 2)  # user 1 is hot, every film is cold
    split = fx.fit_effect_tables(df, [("item", "user")], lams=(0.0, 2.0), mu=3.0)
    assert _effects(split, ("item", "user"), 1) == pytest.approx(_effects(expected, ("item", "user"), 1))
    got = sorted(tuple(r) for r in fx.predict(test, split, ("item", "user"), slot=1).collect())
    expected_preds = {r[:3]: r[3] for r in want}
    got_preds = {r[:3]: r[3] for r in got}
    assert got_preds.keys() == expected_preds.keys()
    for k, v in expected_preds.items():
        assert (v is None and got_preds[k] is None) or got_preds[k] == pytest.approx(v)
    assert got_preds[(77, 1, 3.0)] is None


def test_weeks_and_genres_share_one_lookup_of_users(spark, monkeypatch):
    rows = [(u, u * i % 7, (u + 3 * i) % 10 / 2, w if (w := (u * i) % 4) else None, [None, "A", "B"][i % 3])
            for u in range(12) for i in range(1, 9)]
    lams = (0.0, 2.0)
    expected = {}
    for lam in lams:
        def fit(rest, key):
            groups = {}
            for row, r in zip(rows, rest):
                groups.setdefault(row[key], []).append(r)
            return {k: sum(r for r in found if r is not None) / (len(found) + lam) if set(found) != {None} else None
                    for k, found in groups.items()}

        def less(rest, key, effects):
            return [None if r is None or key == 3 and row[3] is None else r - effects[row[key]] for row, r in zip(rows, rest)]

        rest = [r[2] - 2.5 for r in rows]
        rest = less(rest, 1, fit(rest, 1))
        rest = less(rest, 0, fit(rest, 0))
        weeks, genres = fit(rest, 3), fit(rest, 4)
        expected[lam] = weeks, genres, fit(less(rest, 3, weeks), 4)
    looked_up = []
    real = fx.counted_lookup
    monkeypatch.setattr(fx, "counted_lookup", lambda df, table, key, *a, **k: looked_up.append(key) or real(df, table, key, *a, **k))
    frame = spark.createDataFrame(rows, "user_id long, item_id long, rating double, week long, genres string")
    fitted = fx.fit_effect_tables(frame, [("item", "user", "week", "genre"), ("item", "user", "genre")], lams=lams, mu=2.5)
    assert looked_up.count("user_id") == 1
    for slot, lam in enumerate(lams):
        for path, effects in zip((("item", "user", "week"), ("item", "user", "genre"), ("item", "user", "week", "genre")), expected[lam]):
            assert _effects(fitted, path, slot) == pytest.approx(effects)
            assert sum(r["n"] for r in fitted.slot_table(path, slot).collect()) == len(rows)
