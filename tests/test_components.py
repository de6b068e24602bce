"""Principal components against a dense decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from ratingfx.operators.components import principal_components
from tests.conftest import data_dir


def _check(entries, found, count: int) -> None:
    """``found`` has orthonormal loadings whose true strengths are nearly the largest possible."""
    table = entries.pivot_table(index="user_id", columns="item_id", values="value", fill_value=0.0, dropna=False)
    loadings = found.pivot(index="item_id", columns="component", values="loading").loc[table.columns]
    assert list(loadings.columns) == list(range(1, count + 1))
    assert np.allclose(loadings.T @ loadings, np.eye(count), atol=1e-6)
    strengths = found.groupby("component")["strength"].first().to_numpy()
    assert np.all(np.diff(strengths) <= 1e-9)
    assert np.allclose(((table.to_numpy() @ loadings.to_numpy()) ** 2).sum(axis=0), strengths, rtol=1e-6, atol=1e-9)
    largest = np.linalg.svd(table.to_numpy(), compute_uv=False)[:count] ** 2
    assert strengths.sum() >= 0.99 * largest.sum()


@pytest.mark.parametrize("users, films", [(300, 80), (40, 6), (3, 30)])
def test_components_equal_a_dense_decomposition(spark, users, films):
    rng = np.random.default_rng(users)
    rows = [(u, 10 * i, float(rng.normal())) for u in range(users) for i in range(films) if u == 0 or rng.random() < 0.3]
    entries = spark.createDataFrame(rows, "user_id long, item_id long, value double")
    _check(entries.toPandas(), principal_components(entries).toPandas(), min(10, len({r[1] for r in rows})))


def test_no_entries_give_no_components(spark):
    assert principal_components(spark.createDataFrame([], "user_id long, item_id long, value double")).count() == 0
