"""Errors of additive effects that are fitted on earlier years and tested on the next.

The test years take the slots that penalties take in ``ratingfx.operators.effects``:
an effect table holds one value per key and test year. So every rating is read once
per effect, however many years there are, and is never repeated per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.operators import effects as fx

SCHEMA = ("year int, n_train bigint, n bigint, n_known bigint, rmse double, rmse_known double, rmse_mean double")


def errors_by_year(rows: DataFrame, order: fx.Path, lam: float, persist: fx.Persist) -> DataFrame:
    """One row per UTC year but the first; effects in ``order`` come from all earlier years.

    A key without earlier ratings adds nothing to a prediction. Rows whose ``ts``
    is outside the calendar are left out. Without a second year there are no rows.
    """
    day = F.floor(F.col("ts") / 86400)
    dated = rows.where(F.col("ts").between(-62_135_596_800, 253_402_300_799)).withColumn(
        "_year", F.year(F.date_from_unix_date(day.cast("int"))))
    # One row per calendar year.
    years = dated.groupBy("_year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).orderBy("_year").collect()
    if len(years) < 2:
        return rows.sparkSession.createDataFrame([], SCHEMA)
    earlier, means = [0], [0.0]
    total = 0.0
    for year in years[:-1]:
        total += year["s"]
        earlier.append(earlier[-1] + year["n"])
        means.append(total / earlier[-1])
    numbers = F.create_map(*[F.lit(x) for i, y in enumerate(years) for x in (y["_year"], i)])
    base = dated.select(*[fx.EFFECT_KEYS[e] for e in order], "rating", "_year", numbers[F.col("_year")].alias("_y"))

    fitted = fx.EffectTables(mu=0.0, lams=tuple(float(y["_year"]) for y in years), penalties=False)
    paths = fx.prefixes(order)
    columns = [fx.effect_column(p) for p in paths]
    for i, path in enumerate(paths):
        joined = fx.with_effects(base, fitted, paths[:i])
        sums = []
        for slot in range(1, len(years)):
            residual = f"rating - {means[slot]!r}D" + "".join(f" - {c}[{slot}]" for c in columns[:i])
            sums += [f"sum(CASE WHEN _y < {slot} THEN {residual} END) AS _s{slot}", f"count_if(_y < {slot}) AS _n{slot}"]
        grouped = joined.groupBy(fx.EFFECT_KEYS[path[-1]]).agg(F.count(F.lit(1)).alias("n"), *[F.expr(s) for s in sums])
        slots = ", ".join(f"_s{slot} / (_n{slot} + {float(lam)!r}D)" for slot in range(1, len(years)))
        table = grouped.select(fx.EFFECT_KEYS[path[-1]], "n", F.expr(f"array(CAST(NULL AS DOUBLE), {slots})").alias("eff"))
        fitted.tables[path] = persist(table, path)

    tested = base.where(F.col("_y") > 0)
    for path, column in zip(paths, columns):
        # A tested row needs the effect of its own year alone, and carries only that to the next lookup.
        tested = fx.with_effects(tested, fitted, [path]).withColumn(column, F.col(column)[F.col("_y")])
    mean = F.array(*[F.lit(m) for m in means])[F.col("_y")]
    error = F.col("rating") - mean
    for column in columns:
        error = error - F.coalesce(F.col(column), F.lit(0.0))
    known = F.lit(True)
    for path, column in zip(paths, columns):
        if path[-1] in ("item", "user"):
            known = known & F.col(column).isNotNull()
    squares = tested.select("_year", "_y", F.pow(error, 2).alias("_e"), F.pow(F.col("rating") - mean, 2).alias("_m"), known.alias("_known"))
    return squares.groupBy(F.col("_year").alias("year"), "_y").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_known").alias("n_known"), F.sqrt(F.avg("_e")).alias("rmse"),
        F.sqrt(F.avg(F.when(F.col("_known"), F.col("_e")))).alias("rmse_known"), F.sqrt(F.avg("_m")).alias("rmse_mean"),
    ).select("year", F.array(*[F.lit(n).cast("long") for n in earlier])[F.col("_y")].alias("n_train"),
             "n", "n_known", "rmse", "rmse_known", "rmse_mean")
