"""LOESS band against a direct numpy calculation of the same definition."""

from __future__ import annotations

import numpy as np
import pytest

from ratingfx.operators.smooth import loess_band, series_bands
from ratingfx.plans import describe, prepare
from tests.conftest import data_dir


def _direct(xs, ys, span=0.75, grid=80, z=1.96):
    m = len(xs)
    q = int(np.floor(span * m))

    def weights(x0):
        d = np.sort(np.abs(xs - x0))[q - 1]
        w = np.clip(1 - (np.abs(xs - x0) / d) ** 3, 0, None) ** 3
        X = np.vstack([np.ones(m), xs, xs**2]).T
        W = np.diag(w)
        return (np.linalg.pinv(X.T @ W @ X) @ X.T @ W)[0] + (np.linalg.pinv(X.T @ W @ X) @ X.T @ W)[1] * x0 + (
            np.linalg.pinv(X.T @ W @ X) @ X.T @ W)[2] * x0**2

    L = np.array([weights(x) for x in xs])
    rss = np.sum((ys - L @ ys) ** 2)
    s = np.sqrt(rss / (m - 2 * np.trace(L) + np.trace(L.T @ L)))
    out = []
    for k in range(grid):
        x0 = xs.min() + (xs.max() - xs.min()) * k / (grid - 1)
        lw = weights(x0)
        fit = lw @ ys
        se = s * np.sqrt(lw @ lw)
        out.append((k, x0, fit, fit - z * se, fit + z * se))
    return out


def test_loess_matches_direct_calculation(spark):
    rng = np.random.default_rng(3)
    xs = np.sort(rng.choice(np.arange(0.0, 400.0), size=60, replace=False))
    ys = np.sin(xs / 60.0) + rng.normal(0, 0.1, size=len(xs))
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(xs, ys)], "x double, y double")
    got = sorted(tuple(r) for r in loess_band(df, "x", "y").collect())
    expected = _direct((xs - xs.min()) / 100.0, ys)
    assert len(got) == 80
    for g, e in zip(got, expected):
        assert g[0] == e[0]
        assert g[1] == pytest.approx(xs.min() + e[1] * 100.0)
        assert g[2:] == pytest.approx(e[2:], abs=1e-8)


def test_loess_needs_five_points(spark):
    df = spark.createDataFrame([(float(i), 1.0) for i in range(4)], "x double, y double")
    assert loess_band(df, "x", "y").count() == 0


def test_each_series_equals_the_band_of_its_own_points(spark):
    rng = np.random.default_rng(8)
    series = {"even": range(40), "short": range(9), "gaps": [0, 1, 2, 3, 700, 701, 702, 1500, 1501, 2900, 2901, 2902],
              None: sorted(rng.choice(900, 300, replace=False)), "pairs": [0, 1, 400, 401, 402, 800, 801, 1200, 1201, 1202],
              "flat": range(12)}
    rows = [(name, 9e8 + 604800.0 * int(x), 3.0 if name == "flat" else float(rng.normal(3, 1))) for name, xs in series.items() for x in xs]
    df = spark.createDataFrame([*rows, ("even", None, 1.0), ("even", 5.0, None)], "name string, x double, y double").repartition(7)
    got = {}
    for r in series_bands(df, ["name"], "x", "y").collect():
        got.setdefault(r["name"], []).append(tuple(r)[1:])
    assert set(got) == set(series) - {"short"}
    for name, band in got.items():
        own = df.where(df["name"].eqNullSafe(name))
        expected = sorted(tuple(r) for r in loess_band(own, "x", "y").collect())
        for g, e in zip(sorted(band), expected, strict=True):
            assert g == pytest.approx(e, abs=1e-6, rel=1e-9), name


def test_trends_of_films_and_genres(spark):
    folder = data_dir("sf0.001")
    trends = describe.series_trends(spark, folder).toPandas()
    assert set(trends.series) == {"item", "genre"} and (trends.groupby(["series", "item_id", "genres"], dropna=False).size() == 80).all()
    train = prepare.build_modelling_splits(spark, folder).where("split = 'train'").toPandas()
    weeks = train.groupby("genres", dropna=False).week.nunique()
    genres = trends[trends.series == "genre"].genres.drop_duplicates()
    assert set(genres.fillna("(null)")) == set(weeks[weeks >= 10].index.fillna("(null)"))
    film = trends[trends.series == "item"].item_id.iloc[0]
    own = train[train.item_id == film].groupby("week").rating.mean()
    points = spark.createDataFrame([(w.timestamp(), float(y)) for w, y in own.items()], "x double, y double")
    expected = np.array(sorted(tuple(r) for r in loess_band(points, "x", "y").collect()))
    found = trends[(trends.series == "item") & (trends.item_id == film)].sort_values("k")[["k", "x", "fit", "lo", "hi"]].to_numpy()
    assert found == pytest.approx(expected, rel=1e-8)


def test_a_long_series_is_smoothed_in_little_memory():
    import tracemalloc

    import numpy as np

    from ratingfx.operators.smooth import smooth_series

    xs = np.arange(780.0)
    tracemalloc.start()
    smooth_series(xs, np.sin(xs), 0.75, 80, 1.96)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8_000_000
