"""Film, user, week and genre effects fitted together by ridge regression.

The effects minimise the squared errors plus a penalty on their squares. There is one
unknown for each user, so the system grows with the data, but two facts shrink it:

* Given all other effects, a user's effect is a mean over the user's own rows. Users are
  therefore eliminated. Their rows lie together, and every pass works out their effects anew.
* A film has one genre string. Given the sum of both effects, the best way to split it is
  known, so only the sum is searched for.

What is left are films and weeks, which do not grow with the ratings, and a few users with
very many rows, which are spread over all tasks. That system is solved by conjugate
gradients. Each step multiplies by the rows' matrix: one pass over compact numbers, of which
only one sum for each unknown is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.operators.effects import EffectTables
from ratingfx.runtime import counted_lookup, materialize

# A user with at least this share of all rows stays in the system, so at most as many do.
HOT_USER_SHARE = 1000
# Largest error of an effect, as bounded by the length of the remaining gradient.
TOLERANCE = 1e-7
MOST_STEPS = 2000


def _coded(rows: DataFrame, key: str, first: int) -> tuple[DataFrame, list, np.ndarray]:
    """Rows with ``key`` replaced by consecutive numbers from ``first``, the keys and their row counts."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).sort(key).collect()
    spark = rows.sparkSession
    table = spark.createDataFrame([(r[0], r["n"], first + k) for k, r in enumerate(counts)],
                                  rows.select(key).schema.add("n", "long").add("_code", "long"))
    coded = counted_lookup(rows, table, key, ["_code"], rows=len(counts), fact_rows=sum(r["n"] for r in counts),
                           row_bytes=64, spread_by=["user_id"], null_safe=True)
    return coded.drop(key).withColumnRenamed("_code", key), [r[0] for r in counts], np.array([r["n"] for r in counts])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole users of a sorted partition as arrays: their first rows, their ids, and the rows."""
    held = None

    def pack(hot, users, films, weeks, residuals):
        starts = np.concatenate(([0], np.flatnonzero(users[1:] != users[:-1]) + 1)).astype(np.int64)
        codes = np.stack((films, weeks, hot)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes()], pa.binary()) for x in (starts, users[starts], codes, residuals)],
            names=["starts", "users", "codes", "residuals"])

    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in ("hot", "user_id", "item_id", "week", "r")]
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
        changes = np.flatnonzero(rows[1][1:] != rows[1][:-1]) + 1
        ready = int(changes[-1]) if len(changes) else 0
        held = [c[ready:] for c in rows]
        if ready:
            yield pack(*[c[:ready] for c in rows])
    if held is not None and len(held[0]):
        yield pack(*held)


def _unpacked(batches: Iterator[pa.RecordBatch], lam: float):
    """Codes, residuals, first rows, ids, sizes and shrinkage of the users in each packed row."""
    for batch in batches:
        for row in batch.to_pylist():
            starts, users = (np.frombuffer(row[c], dtype=np.int64) for c in ("starts", "users"))
            codes = np.frombuffer(row["codes"], dtype=np.int64).reshape(3, -1)
            sizes = np.diff(np.append(starts, codes.shape[1]))
            # A user that is an unknown of the system is not eliminated.
            yield codes, np.frombuffer(row["residuals"]), starts, users, sizes, np.where(codes[2, starts] > 0, 0, 1 / (sizes + lam))


def _transposed(shared, lam: float, length: int):
    """Per unknown the sum of what its rows hold after the users' effects are taken off.

    The rows hold the sum of their unknowns, or their residuals where no unknowns are given.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for codes, residuals, starts, _, sizes, shrink in _unpacked(batches, lam):
            values = residuals if shared is None else shared.value[codes].sum(axis=0)
            rest = values - np.repeat(np.add.reduceat(values, starts) * shrink, sizes)
            for code in codes:
                total += np.bincount(code, rest, length)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["code", "value"])

    return run


def _user_effects(shared, lam: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, residuals, starts, users, sizes, shrink in _unpacked(batches, lam):
            left = np.add.reduceat(residuals - shared.value[codes].sum(axis=0), starts) * shrink
            own = shrink > 0
            yield pa.RecordBatch.from_arrays([pa.array(users[own]), pa.array(sizes[own]), pa.array(left[own])],
                                             names=["user_id", "n", "effect"])

    return run


def fit_joint_effects(rows: DataFrame, mu: float, lam: float, tolerance: float = TOLERANCE,
                      hot_share: int = HOT_USER_SHARE) -> EffectTables:
    """The effects of film, user, week and genre string that together fit ``rows`` best.

    ``lam`` must be above 0. All rows of a film must have the same ``genres``. Null keys are
    groups of their own. No effect is further than ``tolerance`` from the solution.
    """
    if not lam > 0:
        raise ValueError("effects fitted together are only unique with a penalty above 0")
    spark = rows.sparkSession
    facts = rows.select("user_id", "item_id", "week", "genres", (F.col("rating") - F.lit(mu)).alias("r"))
    film_genres = {r["item_id"]: (r["genres"], r["n"]) for r in facts.groupBy("item_id").agg(
        F.first("genres").alias("genres"), F.count(F.lit(1)).alias("n")).collect()}
    # Code 0 stands for no unknown and always has the value 0.
    coded, films, film_rows = _coded(facts.drop("genres"), "item_id", 1)
    coded, weeks, week_rows = _coded(coded, "week", 1 + len(films))
    most = max(2, -(-int(film_rows.sum()) // hot_share))
    hot = coded.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= most).sort("user_id").collect()
    first_hot = 1 + len(films) + len(weeks)
    table = spark.createDataFrame([(r["user_id"], first_hot + k) for k, r in enumerate(hot)], "_user long, hot long")
    coded = coded.join(F.broadcast(table), F.col("user_id").eqNullSafe(F.col("_user")), "left").withColumn(
        "hot", F.coalesce("hot", F.lit(0)))
    home = F.when(F.col("hot") > 0, F.xxhash64("item_id", "week", "r")).otherwise(F.xxhash64("user_id"))
    dealt = coded.select("hot", F.coalesce("user_id", F.lit(-(2**63))).alias("user_id"), "item_id", "week", "r", home.alias("_home"))
    packed = materialize(dealt.repartition("_home").sortWithinPartitions("user_id").drop("_home").mapInArrow(
        _packed, "starts binary, users binary, codes binary, residuals binary"))
    length = first_hot + len(hot)

    def product(x: np.ndarray | None) -> np.ndarray:
        shared = None if x is None else spark.sparkContext.broadcast(x)
        sums = packed.mapInArrow(_transposed(shared, lam, length), "code long, value double").groupBy("code").agg(F.sum("value"))
        found = sums.toArrow()
        total = np.zeros(length)
        total[found.column(0).to_numpy()] = found.column(1).to_numpy()
        total[0] = 0
        return total

    names = sorted({g for g, _ in film_genres.values()}, key=lambda g: (g is not None, g or ""))
    place = {g: k for k, g in enumerate(names)}
    genre_of = np.array([place[film_genres[f][0]] for f in films], dtype=np.int64)
    members = np.bincount(genre_of, minlength=len(names))

    def genre_part(x: np.ndarray) -> np.ndarray:
        """The genre effects under which film plus genre effect give ``x`` at the least penalty."""
        return np.bincount(genre_of, x[1 : 1 + len(films)], len(names)) / (members + 1)

    def penalty(x: np.ndarray) -> np.ndarray:
        part = lam * x
        part[1 : 1 + len(films)] -= lam * genre_part(x)[genre_of]
        return part

    scale = np.concatenate(([1.0], film_rows, week_rows, [r["n"] for r in hot])) + lam
    # The penalty alone bounds the error by the gradient's length.
    enough = tolerance * lam / (members.max(initial=0) + 1)
    x = np.zeros(length)
    gradient = product(None)
    step, size = np.zeros(length), 1.0
    for _ in range(MOST_STEPS):
        if np.linalg.norm(gradient) <= enough:
            break
        scaled = gradient / scale
        before, size = size, float(gradient @ scaled)
        step = scaled + (size / before if step.any() else 0) * step
        image = product(step) + penalty(step)
        along = size / float(step @ image)
        x += along * step
        gradient -= along * image
    else:
        raise RuntimeError("the joint effects did not settle")
    effects = genre_part(x)
    spark_rows = {
        ("item",): ("item_id long", [(f, film_genres[f][1], float(v)) for f, v in zip(films, x[1 : 1 + len(films)] - effects[genre_of])]),
        ("item", "user", "week"): ("week timestamp", [(w, int(n), float(v)) for w, n, v in zip(weeks, week_rows, x[1 + len(films) :])]),
        ("item", "user", "week", "genre"): ("genres string", [
            (g, int(n), float(v)) for g, n, v in zip(names, np.bincount(genre_of, film_rows, len(names)), effects)]),
    }
    fitted = EffectTables(mu=mu, lams=(lam,))
    for path, (key, values) in spark_rows.items():
        fitted.tables[path] = spark.createDataFrame(values, f"{key}, n long, effect double").select(
            key.split()[0], "n", F.array("effect").alias("eff"))
    users = packed.mapInArrow(_user_effects(spark.sparkContext.broadcast(x), lam), "user_id long, n long, effect double")
    users = users.withColumn("user_id", F.when(F.col("user_id") > -(2**63), F.col("user_id")))
    heavy = spark.createDataFrame([(r["user_id"], r["n"], float(x[first_hot + k])) for k, r in enumerate(hot)],
                                  "user_id long, n long, effect double")
    fitted.tables[("item", "user")] = materialize(users.unionByName(heavy).select("user_id", "n", F.array("effect").alias("eff")))
    return fitted
