"""Jobs without reference SQL, checked by held-out accuracy, tolerance or a direct calculation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingfx.plans import describe, modelling
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_learned_predictor_is_at_least_as_good_as_the_final_model(spark, folder):
    d = data_dir(folder)
    preds = modelling.learned_rating_predictor(spark, d)
    assert preds.where(F.col("pred").isNull()).count() == 0
    rmse = preds.agg(F.sqrt(F.avg((F.col("rating") - F.col("pred")) ** 2))).first()[0]
    final = modelling.model_final(spark, d).first()["rmse"]
    mean = modelling.model_mean(spark, d).first()["rmse"]
    assert rmse <= (1.001 * final if final is not None else mean)
    assert preds.count() == modelling.predict_ratings(spark, d).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_sizes_are_within_five_percent(spark, folder):
    d = data_dir(folder)
    approx = describe.approx_dataset_size(spark, d).first()
    from ratingfx.plans import prepare

    exact = prepare.clean_ratings(spark, d).agg(
        F.count("*").alias("n"), F.countDistinct("user_id").alias("u"), F.countDistinct("item_id").alias("i")
    ).first()
    assert approx["n_ratings"] == exact["n"]
    assert abs(approx["n_users"] - exact["u"]) <= 0.05 * exact["u"]
    assert abs(approx["n_films"] - exact["i"]) <= 0.05 * exact["i"]


def test_weekly_trend_follows_its_definition_on_real_weeks(spark):
    d = data_dir("sf0.01")
    weekly = describe.weekly_mean_rating(spark, d).select(
        F.unix_seconds("week").cast("double").alias("x"), "avg_rating"
    ).orderBy("x").collect()
    xs = np.array([r["x"] for r in weekly]) / 604800.0
    ys = np.array([r["avg_rating"] for r in weekly])
    m, q = len(xs), int(np.floor(0.75 * len(xs)))

    def weights(x0):
        dist = np.abs(xs - x0)
        dmax = np.sort(dist)[q - 1]
        w = np.clip(1 - (dist / dmax) ** 3, 0, None) ** 3
        X = np.vstack([np.ones(m), xs - x0, (xs - x0) ** 2]).T
        return np.linalg.solve(X.T @ (X * w[:, None]), (X * w[:, None]).T)[0]

    trend = sorted(describe.weekly_trend_loess(spark, d).collect(), key=lambda r: r["k"])
    assert len(trend) == 80
    for r in trend[::13]:
        lw = weights(r["x"] / 604800.0)
        assert r["fit"] == pytest.approx(float(lw @ ys), abs=1e-8)
    assert all(r["lo"] <= r["fit"] <= r["hi"] for r in trend)
