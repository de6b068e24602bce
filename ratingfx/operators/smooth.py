"""Local quadratic regression (LOESS) with a 95% band through a set of points.

At an evaluation point ``x0`` the ``q = floor(span * m)`` points nearest to it
get tricube weights ``(1 - (|x - x0| / d)^3)^3``, where ``d`` is the largest of
their distances, and a quadratic in ``x`` is fitted by weighted least squares.
The fit at ``x0`` is linear in the responses, ``l(x0) . y``. The band uses
``s^2 = RSS / (m - 2 tr(L) + tr(L'L))`` with ``L`` the operator whose rows are
``l(x_i)``, and ``se(x0) = s |l(x0)|``.

The points are a small summary table (here one row per week, bounded by the
calendar), so they are broadcast; the evaluation points,
``grid`` of them plus one per data point for the trace terms, are spread over
tasks and solved with numpy in Arrow batches.

``series_bands`` does the same for many series at once. There a series is the unit of work:
its points, again at most one per week, travel as one row to the task that smooths it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_POINTS = 5
Z_95 = 1.96

TREND_SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("fit", T.DoubleType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)
_EVAL_SCHEMA = "kind int, idx long, x0 double, fit double, lnorm2 double, lii double, y double"


def loess_band(points: DataFrame, x: str, y: str, span: float = 0.75, grid: int = 80,
               z: float = Z_95) -> DataFrame:
    """``(k, x, fit, lo, hi)`` at ``grid`` equally spaced points from min to max ``x``.

    Returns no rows with fewer than five points. Where too few points carry weight for
    a quadratic, the least-squares fit of minimum norm is taken. ``lo`` and ``hi`` are
    null when the points leave no degrees of freedom for the variance.
    """
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    rows = pts.orderBy("x").collect()
    m = len(rows)
    if m < MIN_POINTS:
        return spark.createDataFrame([], TREND_SCHEMA)
    xs = np.array([r["x"] for r in rows], dtype=float)
    ys = np.array([r["y"] for r in rows], dtype=float)
    q = max(1, int(np.floor(span * m)))
    shared = spark.sparkContext.broadcast((xs, ys, q))
    lo_x, hi_x = float(xs[0]), float(xs[-1])
    n_eval = grid + m

    def local_weights(xs_: np.ndarray, x0: float, q_: int) -> np.ndarray:
        # The weight vector l(x0) of the local quadratic fit at x0.
        dist = np.abs(xs_ - x0)
        d = np.partition(dist, q_ - 1)[q_ - 1]
        if d <= 0:
            d = np.max(dist) if np.max(dist) > 0 else 1.0
        u = np.clip(1.0 - (dist / d) ** 3, 0.0, None) ** 3
        t = (xs_ - x0) / d
        design = np.vstack([np.ones_like(t), t, t * t])
        root = np.sqrt(u)
        return np.linalg.pinv((design * root).T, rcond=1e-10)[0] * root

    def evaluate(batches):
        xs_, ys_, q_ = shared.value
        for batch in batches:
            out = {"kind": [], "idx": [], "x0": [], "fit": [], "lnorm2": [], "lii": [], "y": []}
            for i in batch["id"].to_numpy():
                if i < grid:
                    kind, idx = 0, int(i)
                    x0 = lo_x + (hi_x - lo_x) * idx / (grid - 1) if grid > 1 else lo_x
                    yi, lii_pos = np.nan, None
                else:
                    kind, idx = 1, int(i - grid)
                    x0, yi, lii_pos = float(xs_[idx]), float(ys_[idx]), idx
                weights = local_weights(xs_, x0, q_)
                out["kind"].append(kind)
                out["idx"].append(idx)
                out["x0"].append(x0)
                out["fit"].append(float(weights @ ys_))
                out["lnorm2"].append(float(weights @ weights))
                out["lii"].append(float(weights[lii_pos]) if lii_pos is not None else np.nan)
                out["y"].append(yi)
            yield pd.DataFrame(out)

    parts = max(1, min(spark.sparkContext.defaultParallelism, n_eval // 64 + 1))
    evals = spark.range(0, n_eval, 1, parts).mapInPandas(evaluate, _EVAL_SCHEMA)
    evals = evals.checkpoint(eager=True)
    terms = evals.where(F.col("kind") == 1).agg(
        F.sum((F.col("y") - F.col("fit")) ** 2).alias("rss"),
        F.sum("lii").alias("tr"),
        F.sum("lnorm2").alias("trll"),
    ).first()
    dof = m - 2 * terms["tr"] + terms["trll"]
    s = float(np.sqrt(terms["rss"] / dof)) if dof > 1e-9 else None
    se = F.lit(s).cast("double") * F.sqrt("lnorm2")
    return evals.where(F.col("kind") == 0).select(
        F.col("idx").cast("int").alias("k"), F.col("x0").alias("x"), "fit",
        (F.col("fit") - F.lit(z) * se).alias("lo"), (F.col("fit") + F.lit(z) * se).alias("hi"),
    )


# Weights held at once while one series is smoothed; few enough to stay in a processor's cache.
BLOCK_WEIGHTS = 1 << 15


def fit_weights(xs: np.ndarray, at: np.ndarray, q: int) -> np.ndarray:
    """The weights ``l(x0)`` of the local quadratic at each point of ``at``, one row each.

    The fit is written in polynomials that are orthogonal under the tricube weights of each
    row, so it is a sum of three terms and no system is solved. ``xs`` must hold at least ten
    distinct values in ascending order, of which at least five then carry weight.
    """
    # ``xs`` is sorted, so the q nearest points stand side by side: in the run whose farther end is nearest.
    reach = np.maximum(at[:, None] - xs[: len(xs) - q + 1], xs[q - 1 :] - at[:, None]).min(axis=1)[:, None]
    t = (xs - at[:, None]) / reach
    # Products, as powers of whole arrays take many times longer.
    w = np.abs(t)
    w = np.clip(1 - w * w * w, 0, None)
    w = w * w * w
    found, basis = np.zeros_like(w), []
    # The second entry stands for x0 itself, where t is 0.
    for column, here in ((np.ones_like(t), 1.0), (t, 0.0), (t * t, 0.0)):
        here = np.full((len(at), 1), here)
        for _ in range(2 if basis else 0):
            for other, there, weighted, size in basis:
                share = np.einsum("ij,ij->i", weighted, column)[:, None] / size
                column, here = column - share * other, here - share * there
        weighted = w * column
        size = np.einsum("ij,ij->i", weighted, column)[:, None]
        basis.append((column, here, weighted, size))
        found += here / size * weighted
    return found


def smooth_series(xs: np.ndarray, ys: np.ndarray, span: float, grid: int, z: float) -> tuple[np.ndarray, ...]:
    """``(x, fit, lo, hi)`` of one series at ``grid`` equally spaced points."""
    m, q = len(xs), int(np.floor(span * len(xs)))
    step = max(1, BLOCK_WEIGHTS // m)
    rss = trace = squares = 0.0
    for start in range(0, m, step):
        rows = fit_weights(xs, xs[start : start + step], q)
        rss += float(((ys[start : start + step] - rows @ ys) ** 2).sum())
        trace += float(rows[np.arange(len(rows)), start + np.arange(len(rows))].sum())
        squares += float(np.vdot(rows, rows))
    free = m - 2 * trace + squares
    deviation = np.sqrt(rss / free) if free > 1e-9 else np.nan
    at = xs[0] + (xs[-1] - xs[0]) * np.arange(grid) / max(1, grid - 1)
    parts = [fit_weights(xs, at[start : start + step], q) for start in range(0, grid, step)]
    fit = np.concatenate([rows @ ys for rows in parts])
    half = z * deviation * np.concatenate([np.sqrt(np.einsum("ij,ij->i", rows, rows)) for rows in parts])
    return at, fit, fit - half, fit + half


def series_bands(points: DataFrame, by: list[str], x: str, y: str, span: float = 0.75, grid: int = 80,
                 z: float = Z_95, min_points: int = 10) -> DataFrame:
    """``(*by, k, x, fit, lo, hi)``: the band of ``loess_band`` for each series named by ``by``.

    A series has one point for each ``x``; null ``x`` or ``y`` are left out, and a null in ``by``
    is a value like any other. Series with fewer than ``min_points`` points, at least ten, give
    no rows. ``lo`` and ``hi`` are null where the points leave no degrees of freedom.
    """
    if min_points < 10:
        raise ValueError("a local quadratic over three quarters of a series needs ten points")
    known = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pairs = F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    series = known.groupBy(*by).agg(F.sort_array(F.collect_list(pairs)).alias("_points"))
    series = series.where(F.size("_points") >= min_points).select(
        *by, F.col("_points.x").alias("_x"), F.col("_points.y").alias("_y"))
    schema = T.StructType([*series.select(*by).schema, *TREND_SCHEMA])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                xs, ys = (batch.column(c)[row].values.to_numpy() for c in ("_x", "_y"))
                keys = [batch.column(c).take(pa.array(np.full(grid, row))) for c in by]
                found = [pa.array(v, from_pandas=True) for v in smooth_series(xs, ys, span, grid, z)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(np.arange(grid, dtype=np.int32)), *found],
                                                 names=[*by, "k", "x", "fit", "lo", "hi"])

    return series.mapInArrow(run, schema)
