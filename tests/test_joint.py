"""Effects fitted together against a dense solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ratingfx.operators import joint


def dense_effects(rows, mu, lam):
    keys = sorted({(kind, value) for u, i, w, g, _ in rows for kind, value in zip("uiwg", (u, i, w, g))}, key=str)
    at = {k: n for n, k in enumerate(keys)}
    matrix = np.zeros((len(rows), len(keys)))
    for n, row in enumerate(rows):
        for kind, value in zip("uiwg", row[:4]):
            matrix[n, at[kind, value]] = 1
    solved = np.linalg.solve(matrix.T @ matrix + lam * np.eye(len(keys)), matrix.T @ (np.array([r[4] for r in rows]) - mu))
    return dict(zip(keys, solved))


@pytest.mark.parametrize("hot_share", [1, 20])
def test_joint_effects_equal_the_dense_solution(spark, hot_share):
    rng = random.Random(6)
    genre = {i: rng.choice(["a", "a|b", None]) for i in range(25)}
    rows = []
    for _ in range(900):
        u, i = rng.choice([1, 1, 1, 2, 2, *range(3, 60)]), rng.randrange(25)
        rows.append((u, i, rng.randrange(12), genre[i], rng.randint(1, 10) / 2))
    df = spark.createDataFrame(rows, "user_id long, item_id long, week long, genres string, rating double")
    df = df.selectExpr("user_id", "item_id", "timestamp_seconds(week * 604800) AS week", "genres", "rating").repartition(5)
    fitted = joint.fit_joint_effects(df, 3.0, 0.5, hot_share=hot_share)
    expected = dense_effects(rows, 3.0, 0.5)
    found = {}
    for kind, path in (("i", ("item",)), ("u", ("item", "user")), ("w", ("item", "user", "week")), ("g", ("item", "user", "week", "genre"))):
        for r in fitted.slot_table(path, 0).collect():
            key = int(r[0].timestamp()) // 604800 if kind == "w" else r[0]
            found[kind, key] = r["effect"]
    assert found.keys() == expected.keys()
    assert max(abs(found[k] - expected[k]) for k in expected) < 1e-6
