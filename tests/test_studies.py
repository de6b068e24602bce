"""Studies of the model against numpy and pandas on the smallest tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from ratingfx.operators import additive
from ratingfx.operators.interval import rmse_quantiles
from ratingfx.plans import prepare
from tests.conftest import data_dir

KEYS = {"item": "item_id", "user": "user_id", "week": "week", "genre": "genres"}


def in_order(rows: pd.DataFrame, mu: float, lam: float) -> dict[str, pd.Series]:
    """The four effects fitted once each, in order."""
    left, found = rows.rating - mu, {}
    for effect, key in KEYS.items():
        sums = left.groupby(rows[key]).agg(["sum", "count"])
        found[effect] = sums["sum"] / (sums["count"] + lam)
        left = left - rows[key].map(found[effect])
    return found


def predicted(rows: pd.DataFrame, mu: float, effects: dict[str, pd.Series]) -> pd.Series:
    return mu + sum(rows[KEYS[e]].map(v).fillna(0) for e, v in effects.items())


@pytest.fixture(scope="module")
def splits(spark):
    rows = prepare.build_modelling_splits(spark, data_dir("sf0.001")).toPandas()
    return rows.assign(genres=rows.genres.fillna("(null)"))


def test_names_repeat_or_are_missing(spark):
    strings = spark.createDataFrame([("a|a|b", 4, 2.0), ("b", 2, -1.0), (None, 3, 9.0), ("", 1, 1.0)], "genres string, n long, total double")
    names = additive.fit_name_effects(strings, 1.0)
    found = {r["name"]: (r["n"], r["effect"]) for r in names.collect()}
    a, b = np.linalg.solve([[5, 4], [4, 7]], [2, 1])
    assert found == {"a": (4, pytest.approx(a)), "b": (6, pytest.approx(b)), "": (1, 0.5)}
    summed = {r.genres: r.effect for r in additive.string_effects(strings, names).collect()}
    assert summed == {"a|a|b": pytest.approx(a + b), "b": pytest.approx(b), None: 0.0, "": 0.5}


def test_quantiles_do_not_depend_on_buckets(spark):
    rng = np.random.default_rng(2)
    n = rng.integers(1, 30, 500)
    sse = n * rng.gamma(2, 0.4, 500)
    users = spark.createDataFrame([(k, int(a), float(b)) for k, (a, b) in enumerate(zip(n, sse))], "user_id long, n long, sse double")
    drawn = rng.integers(500, size=(20000, 500))
    expected = np.quantile(np.sqrt(sse[drawn].sum(axis=1) / n[drawn].sum(axis=1)), [0.025, 0.975])
    for bucket in (10_000, 60):
        found = rmse_quantiles(users, bucket_users=bucket)
        assert np.abs(np.array(found) - expected).max() < 0.05 * (expected[1] - expected[0])
    assert rmse_quantiles(users.limit(0)) is None
