"""Principal components of a sparse table of users and films, by a block Krylov method.

The table is never formed as a whole and neither are its products of films with films.
Each step multiplies a narrow block of film vectors by the table and by its transpose: one
pass over the packed entries, of which every task returns one row for each film. The blocks
span a space in which the leading components settle after a few steps
(Musco and Musco, 2015). It has some dozens of numbers for each film and is held by the
driver, so memory there follows the catalogue and not the ratings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.runtime import counted_lookup, materialize

# Vectors of a block beyond the wanted ones, for components of nearly equal strength.
SPARE = 10
# The strengths have settled when a step adds less than this share to their sum.
TOLERANCE = 1e-4
MOST_STEPS = 30
# Entries multiplied at once.
SLICE_ENTRIES = 65_536


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole users of a sorted partition as arrays: where each begins, the films and the values."""
    held = None

    def pack(users, films, values):
        starts = np.concatenate(([0], np.flatnonzero(users[1:] != users[:-1]) + 1)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (starts, films, values)],
                                          names=["starts", "films", "values"])

    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in ("user", "film", "value")]
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
        changes = np.flatnonzero(rows[0][1:] != rows[0][:-1]) + 1
        ready = int(changes[-1]) if len(changes) else 0
        held = [c[ready:] for c in rows]
        if ready:
            yield pack(*[c[:ready] for c in rows])
    if held is not None and len(held[0]):
        yield pack(*held)


def _multiplied(shared, width: int):
    """Per film the product of the table's transpose, the table and the shared block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        total = np.zeros_like(block)
        for batch in batches:
            for row in batch.to_pylist():
                starts, films = (np.frombuffer(row[c], dtype=np.int64) for c in ("starts", "films"))
                values = np.frombuffer(row["values"])
                sizes = np.diff(np.append(starts, len(films)))
                users = np.repeat(np.arange(len(starts)), sizes)
                scores = np.zeros((len(starts), width))
                for at in range(0, len(films), SLICE_ENTRIES):
                    part = slice(at, at + SLICE_ENTRIES)
                    first = users[part][0]
                    for j in range(width):
                        sums = np.bincount(users[part] - first, values[part] * block[films[part], j])
                        scores[first : first + len(sums), j] += sums
                for j in range(width):
                    total[:, j] += np.bincount(films, values * scores[users, j], len(block))
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(total[at, j]) for j in range(width))],
                                         names=["film", *(f"v{j}" for j in range(width))])

    return run


def _new_directions(block: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``known``."""
    size = np.linalg.norm(block)
    # The second pass takes off what rounding left over in the first.
    for _ in range(2):
        block = block - known @ (known.T @ block)
        left, lengths, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, lengths > 1e-10 * size]
        size = 1.0
    return block


def principal_components(entries: DataFrame, count: int = 10, tolerance: float = TOLERANCE) -> DataFrame:
    """``(component, item_id, loading, strength)`` of ``entries(user_id, item_id, value)``.

    ``entries`` has each pair once; pairs that it lacks count as 0. The loadings of a component
    have length 1, and its strength is the sum over users of their squared scores. Components
    come by falling strength; with fewer films than ``count`` there is one for each film, and
    without entries none. A null user is a user like others.
    """
    spark = entries.sparkSession
    counts = entries.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).sort("item_id").collect()
    films = [r["item_id"] for r in counts]
    if not films:
        return spark.createDataFrame([], "component int, item_id long, loading double, strength double")
    codes = spark.createDataFrame([(r["item_id"], r["n"], k) for k, r in enumerate(counts)], "item_id long, n long, film long")
    coded = counted_lookup(entries, codes, "item_id", ["film"], rows=len(films), fact_rows=sum(r["n"] for r in counts),
                           row_bytes=64, spread_by=["user_id"], null_safe=True)
    packed = materialize(
        coded.select(F.coalesce("user_id", F.lit(-(2**63))).alias("user"), "film", F.col("value").cast("double").alias("value"))
        .repartition("user").sortWithinPartitions("user").mapInArrow(_packed, "starts binary, films binary, values binary"))

    def product(block: np.ndarray) -> np.ndarray:
        width = block.shape[1]
        names = [f"v{j}" for j in range(width)]
        shared = spark.sparkContext.broadcast(block)
        sums = packed.mapInArrow(_multiplied(shared, width), "film long, " + ", ".join(f"{c} double" for c in names))
        found = sums.groupBy("film").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
        total = np.zeros_like(block)
        total[found.column("film").to_numpy()] = np.column_stack([found.column(c).to_numpy() for c in names])
        return total

    count = min(count, len(films))
    start = np.random.default_rng(7).normal(size=(len(films), min(len(films), count + SPARE)))
    fresh, _ = np.linalg.qr(start)
    basis, images, reached = np.zeros((len(films), 0)), np.zeros((len(films), 0)), None
    for _ in range(MOST_STEPS):
        image = product(fresh)
        basis, images = np.hstack((basis, fresh)), np.hstack((images, image))
        inner = basis.T @ images
        strengths, turn = np.linalg.eigh((inner + inner.T) / 2)
        strengths, turn = strengths[::-1][:count], turn[:, ::-1][:, :count]
        before, reached = reached, float(strengths.sum())
        fresh = _new_directions(image, basis)
        if not fresh.shape[1] or before is not None and reached - before <= tolerance * reached:
            break
    else:
        raise RuntimeError("the components did not settle")
    loadings, _ = np.linalg.qr(basis @ turn)
    rows = pa.table({
        "component": pa.array(np.repeat(np.arange(1, count + 1, dtype=np.int32), len(films))),
        "item_id": pa.array(films * count, pa.int64()),
        "loading": pa.array(loadings.T.ravel()),
        "strength": pa.array(np.repeat(np.maximum(strengths, 0.0), len(films)))})
    return spark.createDataFrame(rows)
