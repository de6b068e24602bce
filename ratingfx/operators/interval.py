"""A bootstrap interval for the root mean squared error, drawing whole users.

The ratings of one user go wrong together, so users are drawn, each with all their rows.
Every draw takes as many users as there are, with replacement. How many of them fall into
each bucket of users is drawn first; which ones is then drawn bucket by bucket, in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.runtime import materialize

DRAWS = 2000
BUCKET_USERS = 20_000
# Users drawn at once.
STEP_USERS = 1 << 20


def _bucket_draws(shared, draws: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bucket = batch.column("bucket")[row].as_py()
                sizes, errors = (batch.column(c)[row].values.to_numpy() for c in ("n", "sse"))
                counts = shared.value[bucket]
                rng = np.random.default_rng([seed, bucket])
                total = np.zeros((2, draws))
                step = max(1, STEP_USERS // (2 * len(sizes)))
                for start in range(0, draws, step):
                    which = np.repeat(np.arange(start, min(draws, start + step)), counts[start : start + step])
                    drawn = rng.integers(len(sizes), size=len(which))
                    total[0] += np.bincount(which, sizes[drawn], draws)
                    total[1] += np.bincount(which, errors[drawn], draws)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), *map(pa.array, total)], names=["draw", "n", "sse"])

    return run


def rmse_quantiles(users: DataFrame, probs: tuple[float, ...] = (0.025, 0.975), draws: int = DRAWS, seed: int = 1,
                   bucket_users: int = BUCKET_USERS) -> list[float] | None:
    """Quantiles of the error over draws from ``users(user_id, n, sse)``; None without users.

    ``n`` is a user's number of rows and ``sse`` the sum of their squared errors. The draws
    are the same in every run over the same users.
    """
    count = users.count()
    if not count:
        return None
    buckets = -(-count // bucket_users)
    row = F.struct("user_id", F.col("n").cast("double").alias("n"), F.col("sse").cast("double").alias("sse"))
    packed = users.groupBy(F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("bucket")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"))
    packed = materialize(packed.select("bucket", F.col("rows.n").alias("n"), F.col("rows.sse").alias("sse")))
    sizes = {r["bucket"]: r["size"] for r in packed.select("bucket", F.size("n").alias("size")).collect()}
    order = sorted(sizes)
    shares = np.array([sizes[b] for b in order], dtype=float) / count
    drawn = np.random.default_rng(seed).multinomial(count, shares, size=draws).astype(np.int32).T
    shared = users.sparkSession.sparkContext.broadcast(dict(zip(order, drawn)))
    totals = packed.mapInArrow(_bucket_draws(shared, draws, seed), "draw long, n double, sse double").groupBy("draw").agg(
        F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"))
    return totals.agg(F.percentile("rmse", list(probs)).alias("q")).first()["q"]
