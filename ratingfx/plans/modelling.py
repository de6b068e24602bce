"""Modelling jobs: tune the shrunk effects, score ten models, refit the final one.

The train side is fitted once over the whole penalty grid; the five effect
tables that the four tuning curves need (item, user, week, genre after user,
genre after week) are written to the workspace. One aggregation over the test
rows then yields all 164 curve points, the mean-only error and, at slot 0, the
four unshrunk models. The final model is refitted on all development rows at
the penalty chosen by the full curve, keeping the training mean, and is scored
once on the validation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingfx.operators import effects as fx
from ratingfx.plans import prepare
from ratingfx.plans.context import Workspace
from ratingfx.plans.reference_sql import compose
from ratingfx.runtime import one_row

# The four tuning curves and their effect orders.
SWEEPS = {
    "item_user": ("item", "user"),
    "genre": ("item", "user", "genre"),
    "week": ("item", "user", "week"),
    "full": ("item", "user", "week", "genre"),
}
FULL = SWEEPS["full"]

# Ledger steps: (step, curve or model, grid choice, method label).
LEDGER = (
    (1, "mean", None, "Simple average"),
    (2, "item_user", "zero", "Film and user effects"),
    (3, "week", "zero", "Film, user, and time effects"),
    (4, "genre", "zero", "Film, user, and genre effects"),
    (5, "full", "zero", "Film, user, time, and genre effects"),
    (6, "item_user", "best", "Regularized film and user effects"),
    (7, "genre", "best", "Regularized film, user, and genre effects"),
    (8, "week", "best", "Regularized film, user, and time effects"),
    (9, "full", "best", "Regularized film, user, time, and genre effects"),
    (10, "final", None, "Final model"),
)
TARGET_RMSE = 0.86490
# Relative tolerance within which two curve errors count as a tie.
TIE_TOLERANCE = 1e-12



def _path_name(scope: str, path: tuple[str, ...]) -> str:
    return f"fit/{scope}/{'-'.join(path)}"


# Fitted tables per (application, workspace, scope): committed tables never change,
# so their DataFrames and counted sizes are kept for the life of the session.
_FITTED: dict[tuple, fx.EffectTables] = {}


def stored_tables(ws: Workspace, scope: str, orders, lams, mu) -> fx.EffectTables:
    """Effect tables of ``orders``, fitted on train for scope 'train' and else on dev.

    A scope always goes with the same penalties; its tables are fitted and written once.
    """
    paths = {p for o in orders for p in fx.prefixes(tuple(o))}
    cache_key = (ws.spark.sparkContext.applicationId, ws.root, scope, frozenset(paths), tuple(lams), mu)
    if cache_key in _FITTED:
        return _FITTED[cache_key]

    def persist(df: DataFrame, path):
        return ws.store.write(df, _path_name(scope, path))

    if all(ws.store.has(_path_name(scope, p)) for p in paths):
        fitted = fx.EffectTables(mu=mu, lams=tuple(lams))
        for p in paths:
            fitted.tables[p] = ws.store.read(_path_name(scope, p))
    else:
        rows = prepare.train_rows(ws) if scope == "train" else prepare.dev_rows(ws)
        fitted = fx.fit_effect_tables(rows, list(orders), lams=lams, mu=mu, persist=persist)
    _FITTED[cache_key] = fitted
    return fitted


def train_mean(ws: Workspace) -> float:
    values = ws.store.get_values("train_mean")
    if values is None:
        mu = prepare.train_rows(ws).agg(F.avg("rating")).first()[0]
        values = ws.store.put_values("train_mean", {"mu": mu})
    return values["mu"]


def grid_fit(ws: Workspace) -> fx.EffectTables:
    """The train-side effect tables over the whole penalty grid."""
    return stored_tables(ws, "train", SWEEPS.values(), fx.LAMBDA_GRID, train_mean(ws))


def test_scores(ws: Workspace) -> DataFrame:
    """Per (model, slot): lam, rmse, n and n_unscored on the test rows."""
    if not ws.store.has("test_scores"):
        scored = fx.score_models(prepare.test_rows(ws), grid_fit(ws), SWEEPS)
        ws.store.write(scored, "test_scores")
    return ws.store.read("test_scores")


def curves(ws: Workspace) -> DataFrame:
    return test_scores(ws).where(F.col("model") != "mean").select(
        F.col("model").alias("sweep"), "lam", "rmse", "n_unscored"
    )


def best_lambdas(curve_rows: DataFrame) -> DataFrame:
    """Per sweep: the grid value with the lowest non-null rmse, smallest lam on ties."""
    scored = curve_rows.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
    lowest = scored.groupBy("sweep").agg(F.min("rmse").alias("_m"))
    ties = scored.join(lowest, "sweep").where(
        F.col("rmse") <= F.col("_m") + F.abs(F.col("_m")) * F.lit(TIE_TOLERANCE)
    )
    best = ties.groupBy("sweep").agg(F.min_by(F.struct("lam", "rmse"), F.col("lam")).alias("b"))
    names = curve_rows.select("sweep").distinct()
    return names.join(best, "sweep", "left").select("sweep", F.col("b.lam").alias("lam"), F.col("b.rmse").alias("rmse"))


def chosen(ws: Workspace) -> dict[str, float | None]:
    """The chosen penalty of each curve (a small table, kept in the workspace)."""
    values = ws.store.get_values("best_lambda")
    if values is None:
        rows = best_lambdas(curves(ws)).collect()
        values = ws.store.put_values("best_lambda", {r["sweep"]: r["lam"] for r in rows})
    return values


def slot_of(lam: float) -> int:
    return fx.LAMBDA_GRID.index(lam)


def final_fit(ws: Workspace) -> fx.EffectTables:
    """Four shrunk effects refitted on dev at the full curve's penalty, with the train mean."""
    lam = chosen(ws)["full"]
    lam = 0.0 if lam is None else lam
    return stored_tables(ws, "final", [FULL], (lam,), train_mean(ws))


def final_scores(ws: Workspace) -> DataFrame:
    if not ws.store.has("final_scores"):
        scored = fx.score_models(prepare.validation_rows(ws), final_fit(ws), {"final": FULL})
        ws.store.write(scored.where(F.col("model") == "final"), "final_scores")
    return ws.store.read("final_scores")


def _model_row(ws: Workspace, model: str, choice: str | None, method: str) -> DataFrame:
    if model == "final":
        rows = final_scores(ws)
    elif model == "mean":
        rows = test_scores(ws).where(F.col("model") == "mean")
    else:
        lam = 0.0 if choice == "zero" else chosen(ws)[model]
        scores = test_scores(ws).where(F.col("model") == model)
        if lam is not None:
            rows = scores.where(F.col("lam") == F.lit(lam))
        else:
            # No grid value has an error: one row with null penalty and error.
            rows = scores.where(F.col("slot") == 0).withColumn("lam", F.lit(None).cast("double")).withColumn(
                "rmse", F.lit(None).cast("double"))
    return rows.select(F.lit(method).alias("method"), "lam", "rmse", "n", "n_unscored")


def ledger(ws: Workspace) -> DataFrame:
    """The ten (step, method, rmse) rows, steps 1-9 on test and 10 on validation."""
    if not ws.store.has("ledger"):
        parts = [
            _model_row(ws, model, choice, method).select(F.lit(step).alias("step"), "method", "rmse")
            for step, model, choice, method in LEDGER
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        ws.store.write(out.coalesce(1), "ledger")
    return ws.store.read("ledger")


def _named(run, name: str, doc: str):
    run.__name__ = run.__qualname__ = name
    run.__doc__ = doc
    return run


def _ledger_query(step: int, name: str, doc: str):
    _, model, choice, method = LEDGER[step - 1]

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return _model_row(Workspace(spark, data_dir), model, choice, method)

    return _named(run, name, doc)


# -- jobs over (spark, data_dir) -------------------------------------------------

model_mean = _ledger_query(1, "model_mean", "Test error of predicting every rating by the training mean.")
model_item_user = _ledger_query(2, "model_item_user", "Test error of mean plus film and user effects.")
model_week = _ledger_query(3, "model_week", "Test error of mean plus film, user and week effects.")
model_genre = _ledger_query(4, "model_genre", "Test error of mean plus film, user and genre effects.")
model_full = _ledger_query(5, "model_full", "Test error of mean plus film, user, week and genre effects.")
model_reg_item_user = _ledger_query(6, "model_reg_item_user", "Test error of shrunk film and user effects at the tuned penalty.")
model_reg_genre = _ledger_query(7, "model_reg_genre", "Test error of shrunk film, user and genre effects at the tuned penalty.")
model_reg_week = _ledger_query(8, "model_reg_week", "Test error of shrunk film, user and week effects at the tuned penalty.")
model_reg_full = _ledger_query(9, "model_reg_full", "Test error of shrunk film, user, week and genre effects at the tuned penalty.")
model_final = _ledger_query(10, "model_final", "Final model: effects refitted on dev, scored once on validation.")


def _sweep_query(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        ws = Workspace(spark, data_dir)
        return curves(ws).where(F.col("sweep") == name).select("lam", "rmse", "n_unscored")

    return _named(run, f"sweep_{name}", f"Test error over the penalty grid for the '{name}' effect order.")


sweep_item_user = _sweep_query("item_user")
sweep_genre = _sweep_query("genre")
sweep_week = _sweep_query("week")
sweep_full = _sweep_query("full")


def all_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four tuning curves, 164 points, from one scoring pass."""
    return curves(Workspace(spark, data_dir))


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen penalty and its error for each tuning curve."""
    return best_lambdas(curves(Workspace(spark, data_dir)))


def train_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole modelling job: splits, curves, final model and the ten-row ledger."""
    ws = Workspace(spark, data_dir)
    export_effects(ws)
    return ledger(ws)


def baseline_gain_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the film and user effects improve on the mean, as two ledger rows."""
    ws = Workspace(spark, data_dir)
    rows = _model_row(ws, "mean", None, LEDGER[0][3]).select(F.lit(1).alias("step"), "method", "rmse").unionByName(
        _model_row(ws, "item_user", "zero", LEDGER[1][3]).select(F.lit(2).alias("step"), "method", "rmse")
    )
    by_step = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumn(
        "gain", F.first("rmse").over(by_step) - F.last("rmse").over(by_step)
    )


def target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the final validation error is strictly below the target."""
    ws = Workspace(spark, data_dir)
    return final_scores(ws).select(
        "rmse", F.lit(TARGET_RMSE).alias("target"), (F.col("rmse") < F.lit(TARGET_RMSE)).alias("below")
    )


def validation_vs_test_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned full model's test error against the final model's validation error."""
    ws = Workspace(spark, data_dir)
    both = one_row(
        test_rmse=(_model_row(ws, "full", "best", "t"), "rmse"),
        validation_rmse=(final_scores(ws), "rmse"),
    )
    return both.select(
        "test_rmse", "validation_rmse", (F.col("validation_rmse") < F.col("test_rmse")).alias("validation_lower")
    )


def _effect_query(name: str, path: tuple[str, ...], shrunk: bool):
    def run(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
        ws = Workspace(spark, data_dir)
        if not shrunk:
            lam = 0.0
        elif lam is None:
            lam = chosen(ws)["full"] or 0.0
        if lam in fx.LAMBDA_GRID:
            return grid_fit(ws).slot_table(path, slot_of(lam))
        fitted = fx.fit_effect_tables(prepare.train_rows(ws), [path], lams=(lam,), mu=train_mean(ws))
        return fitted.slot_table(path, 0)

    kind = "shrunk" if shrunk else "plain mean"
    return _named(run, name, f"Train-side {kind} effect for the order {' -> '.join(path)}.")


effect_item = _effect_query("effect_item", ("item",), False)
effect_user = _effect_query("effect_user", ("item", "user"), False)
effect_week = _effect_query("effect_week", ("item", "user", "week"), False)
effect_genre = _effect_query("effect_genre", ("item", "user", "genre"), False)
effect_genre_after_week = _effect_query("effect_genre_after_week", ("item", "user", "week", "genre"), False)
shrunk_item = _effect_query("shrunk_item", ("item",), True)
shrunk_user = _effect_query("shrunk_user", ("item", "user"), True)
shrunk_week = _effect_query("shrunk_week", ("item", "user", "week"), True)
shrunk_genre = _effect_query("shrunk_genre", ("item", "user", "genre"), True)
shrunk_genre_after_week = _effect_query("shrunk_genre_after_week", ("item", "user", "week", "genre"), True)


def export_effects(ws: Workspace, replace: bool = False) -> DataFrame:
    fitted = final_fit(ws)
    if replace or not ws.store.has("final_effects"):
        ws.store.write(fx.effects_long(fitted, FULL, 0), "final_effects", replace=replace)
    return ws.store.read("final_effects")


def export_final_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final model's effects, mean and penalty as one long table (replacing it)."""
    return export_effects(Workspace(spark, data_dir), replace=True)


def final_model(ws: Workspace) -> fx.EffectTables:
    return final_fit(ws)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation row with the final model's unclipped prediction (null on unseen keys)."""
    ws = Workspace(spark, data_dir)
    rows = prepare.validation_rows(ws).select("user_id", "item_id", "week", "genres", "rating")
    return fx.predict(rows, final_fit(ws), FULL)


def learned_rating_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model with unseen effects as zero, clipped to the rating scale.

    Clipping to [0.5, 5] never increases a squared error, because every true
    rating lies on that scale, so this predictor does at least as well as the
    final model on every scored row and still predicts the unscored ones.
    """
    ws = Workspace(spark, data_dir)
    rows = prepare.validation_rows(ws).select("user_id", "item_id", "ts", "week", "genres", "rating")
    scored = fx.predict(rows, final_fit(ws), FULL, on_unseen="zero", output="raw")
    return scored.select(
        "user_id", "item_id", "rating", "ts",
        F.least(F.greatest(F.col("raw"), F.lit(0.5)), F.lit(5.0)).alias("pred"),
    )


def sanity_mean_rmse_vs_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean-only test error next to the training standard deviation."""
    ws = Workspace(spark, data_dir)
    both = one_row(
        sd=(prepare.train_rows(ws).agg(F.stddev_pop("rating").alias("sd")), "sd"),
        rmse_mean=(_model_row(ws, "mean", None, "m"), "rmse"),
    )
    return both.select("sd", "rmse_mean", (F.col("rmse_mean") / F.col("sd")).alias("ratio"))


# -- reference SQL (DuckDB) for the jobs above -----------------------------------

_TEST_N = "(SELECT count(*) FROM modelling_splits WHERE split = 'test')"

MODEL_MEAN_SQL = compose(
    """SELECT 'Simple average' AS method, CAST(NULL AS DOUBLE) AS lam,
       sqrt(avg((t.rating - m.mu) * (t.rating - m.mu))) AS rmse, count(*) AS n, CAST(0 AS BIGINT) AS n_unscored
FROM (SELECT * FROM modelling_splits WHERE split = 'test') t,
     (SELECT avg(rating) AS mu FROM modelling_splits WHERE split = 'train') m""",
    "modelling_splits",
)


def _curve_model_sql(sweep: str, method: str, tuned: bool) -> str:
    lam = f"(SELECT lam FROM chosen_penalties WHERE sweep = '{sweep}')" if tuned else "0.0"
    return compose(
        f"""SELECT '{method}' AS method, lam, rmse, {_TEST_N} AS n, n_unscored
FROM tuning_curves WHERE sweep = '{sweep}' AND lam = {lam}""",
        "tuning_curves", "chosen_penalties",
    )


MODEL_ITEM_USER_SQL = _curve_model_sql("item_user", "Film and user effects", False)
MODEL_WEEK_SQL = _curve_model_sql("week", "Film, user, and time effects", False)
MODEL_GENRE_SQL = _curve_model_sql("genre", "Film, user, and genre effects", False)
MODEL_FULL_SQL = _curve_model_sql("full", "Film, user, time, and genre effects", False)
MODEL_REG_ITEM_USER_SQL = _curve_model_sql("item_user", "Regularized film and user effects", True)
MODEL_REG_GENRE_SQL = _curve_model_sql("genre", "Regularized film, user, and genre effects", True)
MODEL_REG_WEEK_SQL = _curve_model_sql("week", "Regularized film, user, and time effects", True)
MODEL_REG_FULL_SQL = _curve_model_sql("full", "Regularized film, user, time, and genre effects", True)

MODEL_FINAL_SQL = compose(
    """SELECT 'Final model' AS method, (SELECT value FROM final_model_effects WHERE effect = 'lam') AS lam,
       CASE WHEN count(pred) = count(*) AND count(*) > 0 THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse,
       count(*) AS n, count(*) - count(pred) AS n_unscored
FROM final_predictions""",
    "final_predictions",
)


def _sweep_sql(sweep: str) -> str:
    return compose(f"SELECT lam, rmse, n_unscored FROM tuning_curves WHERE sweep = '{sweep}'", "tuning_curves")


SWEEP_ITEM_USER_SQL = _sweep_sql("item_user")
SWEEP_GENRE_SQL = _sweep_sql("genre")
SWEEP_WEEK_SQL = _sweep_sql("week")
SWEEP_FULL_SQL = _sweep_sql("full")
ALL_SWEEPS_SQL = compose("SELECT * FROM tuning_curves", "tuning_curves")
BEST_LAMBDA_SQL = compose("SELECT * FROM chosen_penalties", "chosen_penalties")


def _ledger_sql() -> str:
    parts = []
    for step, model, choice, method in LEDGER:
        if model == "mean":
            body = """SELECT sqrt(avg((t.rating - m.mu) * (t.rating - m.mu))) AS rmse
FROM (SELECT * FROM modelling_splits WHERE split = 'test') t,
     (SELECT avg(rating) AS mu FROM modelling_splits WHERE split = 'train') m"""
        elif model == "final":
            body = """SELECT CASE WHEN count(pred) = count(*) AND count(*) > 0
            THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse FROM final_predictions"""
        else:
            lam = f"(SELECT lam FROM chosen_penalties WHERE sweep = '{model}')" if choice == "best" else "0.0"
            body = f"SELECT rmse FROM tuning_curves WHERE sweep = '{model}' AND lam = {lam}"
        parts.append(f"SELECT {step} AS step, '{method}' AS method, (SELECT rmse FROM ({body})) AS rmse")
    return compose("\nUNION ALL\n".join(parts), "tuning_curves", "chosen_penalties", "final_predictions")


TRAIN_AND_VALIDATE_SQL = _ledger_sql()

BASELINE_GAIN_ITEM_USER_SQL = compose(
    """WITH l AS (
  SELECT 1 AS step, 'Simple average' AS method,
         (SELECT sqrt(avg((t.rating - m.mu) * (t.rating - m.mu)))
          FROM (SELECT * FROM modelling_splits WHERE split = 'test') t,
               (SELECT avg(rating) AS mu FROM modelling_splits WHERE split = 'train') m) AS rmse
  UNION ALL
  SELECT 2, 'Film and user effects', (SELECT rmse FROM tuning_curves WHERE sweep = 'item_user' AND lam = 0.0)
)
SELECT step, method, rmse, (SELECT rmse FROM l WHERE step = 1) - (SELECT rmse FROM l WHERE step = 2) AS gain
FROM l""",
    "tuning_curves",
)

TARGET_CHECK_SQL = compose(
    f"""SELECT rmse, {TARGET_RMSE} AS target, rmse < {TARGET_RMSE} AS below
FROM (SELECT CASE WHEN count(pred) = count(*) AND count(*) > 0
                  THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse FROM final_predictions)""",
    "final_predictions",
)

VALIDATION_VS_TEST_CHECK_SQL = compose(
    """SELECT t.rmse AS test_rmse, v.rmse AS validation_rmse, v.rmse < t.rmse AS validation_lower
FROM (SELECT rmse FROM tuning_curves
      WHERE sweep = 'full' AND lam = (SELECT lam FROM chosen_penalties WHERE sweep = 'full')) t,
     (SELECT CASE WHEN count(pred) = count(*) AND count(*) > 0
                  THEN sqrt(avg((rating - pred) * (rating - pred))) END AS rmse FROM final_predictions) v""",
    "tuning_curves", "chosen_penalties", "final_predictions",
)

SANITY_MEAN_RMSE_VS_SD_SQL = compose(
    """SELECT s.sd, r.rmse_mean, r.rmse_mean / s.sd AS ratio
FROM (SELECT stddev_pop(rating) AS sd FROM modelling_splits WHERE split = 'train') s,
     (SELECT sqrt(avg((t.rating - m.mu) * (t.rating - m.mu))) AS rmse_mean
      FROM (SELECT * FROM modelling_splits WHERE split = 'test') t,
           (SELECT avg(rating) AS mu FROM modelling_splits WHERE split = 'train') m) r""",
    "modelling_splits",
)

EXPORT_FINAL_EFFECTS_SQL = compose("SELECT * FROM final_model_effects", "final_model_effects")

PREDICT_RATINGS_SQL = compose(
    "SELECT user_id, item_id, week, genres, rating, pred FROM final_predictions", "final_predictions"
)


def _effect_sql(path: str, key: str, tuned: bool) -> str:
    lam = "(SELECT lam FROM chosen_penalties WHERE sweep = 'full')" if tuned else "0.0"
    return compose(
        f"SELECT {key}, n, value AS effect FROM train_grid_effects WHERE path = '{path}' AND lam = {lam}",
        "train_grid_effects", "chosen_penalties",
    )


EFFECT_ITEM_SQL = _effect_sql("item", "item_id", False)
EFFECT_USER_SQL = _effect_sql("user", "user_id", False)
EFFECT_WEEK_SQL = _effect_sql("week", "week", False)
EFFECT_GENRE_SQL = _effect_sql("genre", "genres", False)
EFFECT_GENRE_AFTER_WEEK_SQL = _effect_sql("genre_after_week", "genres", False)
SHRUNK_ITEM_SQL = _effect_sql("item", "item_id", True)
SHRUNK_USER_SQL = _effect_sql("user", "user_id", True)
SHRUNK_WEEK_SQL = _effect_sql("week", "week", True)
SHRUNK_GENRE_SQL = _effect_sql("genre", "genres", True)
SHRUNK_GENRE_AFTER_WEEK_SQL = _effect_sql("genre_after_week", "genres", True)
