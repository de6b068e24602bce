"""Additive rating effects fitted in order, shrunk by a penalty, over a whole grid.

The model is ``pred = mu + b_1(key_1) + ... + b_k(key_k)``. Effects are fitted
once each, in the given order, and never revisited::

    b_j(v) = sum(rating - mu - b_1 - ... - b_{j-1}, over rows with key_j = v) / (n_v + lam)

With ``lam = 0`` each effect is the plain mean residual. This is one ordered
pass, not the joint ridge solution.

The penalty is data: every effect table holds one ``array<double>`` per key
with a slot per grid value, so a whole grid costs one aggregation per effect
rather than one per effect and value. The aggregation sums residuals slot by
slot in ordinary ``sum`` expressions with a map-side partial step, so hot keys
are combined before the shuffle and fact rows are never replicated per grid
value. Models that share a prefix of their effect order share its tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingfx.runtime import DEFAULT_BROADCAST_BYTES, counted_lookup, materialize

# Effect name -> key column.
EFFECT_KEYS = {"item": "item_id", "user": "user_id", "week": "week", "genre": "genres"}
# Keys that may be null; null matches null for them.
NULLABLE_KEYS = {"genres"}
# Keys whose number grows with the ratings.
MANY_KEYS = {"item_id", "user_id"}
# Effects with few keys, however many ratings there are.
FEW_KEY_EFFECTS = ("week", "genre")
# A key holding at least 1/HOT_KEY_SHARE of the fitted rows is looked up by broadcast.
HOT_KEY_SHARE = 1000
# Penalty grid: 0 to 10 in steps of 0.25 (41 values).
LAMBDA_GRID = tuple(i * 0.25 for i in range(41))

Path = tuple[str, ...]
Persist = Callable[[DataFrame, Path], DataFrame]


def _default_persist(df: DataFrame, path: Path) -> DataFrame:
    return materialize(df)


def prefixes(order: Path) -> list[Path]:
    return [tuple(order[: i + 1]) for i in range(len(order))]


@dataclass
class EffectTables:
    """Fitted effect tables keyed by the effect order that produced them.

    ``tables[("item", "user")]`` is the user effect fitted after the item effect.
    Each table has columns ``(<key>, n, eff)`` where ``eff[i]`` belongs to
    ``lams[i]``. With ``penalties`` false the slots stand for something else than penalties.
    """

    mu: float
    lams: tuple[float, ...]
    tables: dict[Path, DataFrame] = field(default_factory=dict)
    rows: dict[Path, tuple[int, int]] = field(default_factory=dict)
    penalties: bool = True

    def _stats(self, path: Path) -> tuple[int, int]:
        """(rows, fitted rows) of one table, from one small aggregate, counted once."""
        path = tuple(path)
        if path not in self.rows:
            row = self.tables[path].agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("f")).first()
            self.rows[path] = (int(row["k"]), int(row["f"] or 0))
        return self.rows[path]

    def fitted_rows(self, path: Path) -> int:
        """Rows the table was fitted on (the sum of its per-key counts)."""
        return self._stats(path)[1]

    def row_count(self, path: Path) -> int:
        """Rows of one table (tables are materialised, so this is cheap)."""
        return self._stats(path)[0]

    def one_sum(self, path: Path) -> bool:
        """Whether one sum per key gives its effect at every penalty, as before any other effect."""
        return self.penalties and len(path) == 1 and len(self.lams) > 1

    @property
    def row_bytes(self) -> int:
        """Estimated bytes of one table row in memory."""
        return 48 + 8 * len(self.lams)

    def lookup_bytes(self, path: Path) -> int:
        """Estimated bytes of what a lookup takes from one row of a table."""
        return 64 if self.one_sum(path) else self.row_bytes

    def table(self, path: Path) -> DataFrame:
        return self.tables[tuple(path)]

    def at_slot(self, slot: int) -> "EffectTables":
        """The same tables with only the grid value ``slot``."""
        one = EffectTables(mu=self.mu, lams=(self.lams[slot],), rows=self.rows, penalties=self.penalties)
        for path, table in self.tables.items():
            one.tables[path] = table.select(EFFECT_KEYS[path[-1]], "n", F.array(F.col("eff")[slot]).alias("eff"))
        return one

    def slot_table(self, path: Path, slot: int) -> DataFrame:
        """One fitted effect at one grid value: ``(<key>, n, effect)``."""
        key = EFFECT_KEYS[path[-1]]
        return self.table(path).select(key, "n", F.col("eff")[slot].alias("effect"))


def _lookup(df: DataFrame, fitted: "EffectTables", path: Path, alias: str) -> DataFrame:
    """Left-join to ``df`` by its key what ``_with_arrays`` makes the array column ``alias`` from.

    The table is broadcast when its counted size allows; a larger one (users at
    scale) is split by its per-key row counts ``n`` so that no hot key lands in
    one task (see ``ratingfx.runtime.counted_lookup``). Where one sum per key tells the
    effects of all penalties, only that sum and its row count are looked up.
    """
    key = EFFECT_KEYS[path[-1]]
    others = [k for k in EFFECT_KEYS.values() if k != key and k in df.columns]
    if fitted.one_sum(path):
        payload = {f"{alias}_s": F.col("eff")[0] * (F.col("n") + fitted.lams[0]), f"{alias}_n": F.col("n")}
    else:
        payload = {alias: F.col("eff")}
    table = fitted.tables[path].select(key, "n", *[value.alias(name) for name, value in payload.items()])
    return counted_lookup(
        df, table, key, list(payload), rows=fitted.row_count(path), fact_rows=fitted.fitted_rows(path),
        row_bytes=fitted.lookup_bytes(path), spread_by=others[:2] or [key], null_safe=key in NULLABLE_KEYS,
        max_bytes=DEFAULT_BROADCAST_BYTES, hot_share=HOT_KEY_SHARE,
    )


def _looked_up(rows: DataFrame, fitted: "EffectTables", paths: list[Path]) -> DataFrame:
    """``rows`` with the looked-up columns of ``paths``, from which ``_with_arrays`` makes the effects.

    A table that is too large to broadcast needs a shuffle of the rows. Such tables come first,
    the narrowest before the others, so that the rows carry little through each shuffle.
    """
    def cost(path: Path) -> tuple[bool, int]:
        return fitted.row_count(path) * fitted.lookup_bytes(path) <= DEFAULT_BROADCAST_BYTES, fitted.lookup_bytes(path)

    joined = rows
    for path in sorted(map(tuple, paths), key=cost):
        joined = _lookup(joined, fitted, path, effect_column(path))
    return joined


def _with_arrays(found: DataFrame, columns: list[str], fitted: "EffectTables", paths: list[Path]) -> DataFrame:
    """``columns`` of ``found`` and one array of effects for each of ``paths``."""
    arrays = []
    for path in map(tuple, paths):
        name = effect_column(path)
        if fitted.one_sum(path):
            effects = ", ".join(f"{name}_s / ({name}_n + {_lit(lam)})" for lam in fitted.lams)
            arrays.append(F.expr(f"array({effects}) AS {name}"))
        else:
            arrays.append(F.col(name))
    return found.select(*columns, *arrays)


def grouped_sums(rows: DataFrame, fitted: "EffectTables", earlier: list[Path], key: str, sums: dict[str, str]) -> DataFrame:
    """``(<key>, n, *sums)``: the row count and the sums of each key.

    ``sums`` maps names to SQL, which may use the effect columns of ``earlier``. Few keys are
    summed in every task before the shuffle. Of very many keys each task would send nearly a
    row of sums for every rating, so the ratings themselves, which are much narrower, are
    dealt by key instead, those of a hot key in many pieces.
    """
    found = _looked_up(rows, fitted, earlier)
    totals = [F.expr(f"sum({value}) AS {name}") for name, value in sums.items()]
    count = F.count(F.lit(1)).alias("n")
    if key in MANY_KEYS and len(sums) > 1:
        counts = materialize(rows.groupBy(key).agg(count))
        size = counts.agg(F.count(F.lit(1)).alias("keys"), F.sum("n").alias("rows")).first()
        if size["keys"] * (48 + 8 * len(sums)) > DEFAULT_BROADCAST_BYTES:
            hot = counts.where(F.col("n") >= max(2, -(-size["rows"] // HOT_KEY_SHARE))).select(F.col(key).alias("_hot"))
            others = [c for c in rows.columns if c != key]
            piece = F.when(F.col("_hot").isNotNull(), F.pmod(F.xxhash64(*others), F.lit(HOT_KEY_SHARE))).otherwise(F.lit(0))
            dealt = found.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot")), "left").withColumn("_piece", piece).drop("_hot")
            dealt = _with_arrays(dealt.repartition(key, "_piece"), [*rows.columns, "_piece"], fitted, earlier)
            pieces = dealt.groupBy(key, "_piece").agg(count, *totals)
            return pieces.groupBy(key).agg(F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in sums])
    return _with_arrays(found, rows.columns, fitted, earlier).groupBy(key).agg(count, *totals)


def _before_few(path: Path) -> Path:
    """The start of ``path`` before its week and genre effects; empty if others follow these."""
    start = tuple(e for e in path if e not in FEW_KEY_EFFECTS)
    return start if start == path[: len(start)] and len(start) < len(path) else ()


def _few_key_sums(rows: DataFrame, fitted: EffectTables, earlier: list[Path], sums: dict[str, str]) -> DataFrame:
    """The sums of ``grouped_sums`` for weeks (``_of`` 0) and for genre strings (``_of`` 1) from one lookup.

    Those of genre strings are kept apart for rows with and without a week (``_dated``).
    """
    found = _with_arrays(_looked_up(rows, fitted, earlier), rows.columns, fitted, earlier)
    week, genres, dated = F.col("week"), F.col("genres"), F.col("_dated")
    grouped = found.withColumn("_dated", week.isNotNull()).groupingSets([[week], [genres, dated]], week, genres, dated)
    return grouped.agg(F.grouping("week").alias("_of"), F.count(F.lit(1)).alias("n"),
                       *[F.expr(f"sum({value}) AS {name}") for name, value in sums.items()])


def _from_few_key_sums(found: DataFrame, rows: DataFrame, fitted: EffectTables, path: Path, names: list[str]) -> DataFrame:
    """What ``grouped_sums`` gives for ``path``, from the ``_few_key_sums`` before its week and genre effects.

    The effect of a week or genre string that comes in between is taken off afterwards. That
    needs no lookup of films or users.
    """
    key, between = EFFECT_KEYS[path[-1]], path[len(_before_few(path)):-1]
    own = found.where(F.col("_of") == F.lit(int(key == "genres")))
    if between:
        # A row without a week has no week effect, so it has no rest either.
        own = own.select(key, "n", *[F.when(F.coalesce("_dated", F.lit(True)), F.col(name)).alias(name) for name in names])
        before = path[:-1]
        taken = {name: f"-{effect_column(before)}[{i}]" for i, name in enumerate(names)}
        off = grouped_sums(rows.select(EFFECT_KEYS[before[-1]], key), fitted, [before], key, taken)
        own = own.unionByName(off.withColumn("n", F.lit(0).cast("long")))
    return own.groupBy(key).agg(F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in names])


def _lit(x: float) -> str:
    """A double literal for SQL expression text, exact to the last bit."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def effect_column(path: Path) -> str:
    """Name of the column that ``with_effects`` adds for ``path``."""
    return "_e_" + "_".join(path)


def fit_effect_tables(rows: DataFrame, orders: list[Path], lams=LAMBDA_GRID, mu: float | None = None,
                      persist: Persist = _default_persist, rating: str = "rating") -> EffectTables:
    """Fit every effect table that the effect ``orders`` need, sharing prefixes.

    ``mu`` defaults to the mean of ``rows``; pass it to reuse another mean.
    Each table is persisted (checkpointed or written) before the next stage
    joins it, so plans stay linear in the number of effects.
    """
    lams = tuple(float(x) for x in lams)
    if mu is None:
        mu = rows.agg(F.avg(rating)).first()[0]
    fitted = EffectTables(mu=float(mu), lams=lams)
    needed: list[Path] = []
    for order in orders:
        for p in prefixes(tuple(order)):
            if p not in needed:
                needed.append(p)
    needed.sort(key=len)
    key_cols = sorted({EFFECT_KEYS[e] for p in needed for e in p})
    base = rows.select(*key_cols, (F.col(rating) - F.lit(fitted.mu)).alias("_r"))
    # Tables of weeks and genre strings that follow the same films and users share one lookup of these.
    starts = [_before_few(path) for path in needed]
    shared: dict[Path, DataFrame] = {}
    for path in needed:
        earlier = prefixes(path)[:-1]
        key = EFFECT_KEYS[path[-1]]
        # Wide aggregates are written as SQL text: one expression per slot, each
        # parsed in the JVM, instead of thousands of small Column calls.
        start = _before_few(path)
        together = bool(start) and starts.count(start) > 1
        if together:
            earlier = prefixes(start)
        sums = {}
        # Before any other effect the residuals are the same for all penalties.
        for i, _ in enumerate(lams if earlier else lams[:1]):
            sums[f"_s{i}"] = "_r" + "".join(f" - {effect_column(prev)}[{i}]" for prev in earlier)
        if together:
            if start not in shared:
                shared[start] = materialize(_few_key_sums(base, fitted, earlier, sums))
            grouped = _from_few_key_sums(shared[start], base, fitted, path, list(sums))
        else:
            grouped = grouped_sums(base, fitted, earlier, key, sums)
        eff = "array(" + ", ".join(f"_s{i if earlier else 0} / (n + {_lit(lam)})" for i, lam in enumerate(lams)) + ") AS eff"
        table = grouped.select(F.col(key), F.col("n").cast("long").alias("n"), F.expr(eff))
        fitted.tables[path] = persist(table, path)
    return fitted


def with_effects(rows: DataFrame, fitted: EffectTables, paths: list[Path]) -> DataFrame:
    """Join the effect arrays of ``paths`` to ``rows`` as ``_e_<path>`` columns."""
    return _with_arrays(_looked_up(rows, fitted, paths), rows.columns, fitted, paths)


def prediction(fitted: EffectTables, order: Path, slot: int, on_unseen: str = "null") -> Column:
    """``mu`` plus the row's effects at grid slot ``slot``; never clipped.

    With ``on_unseen="null"`` a row with any key lacking a fitted effect has a
    null prediction; with ``"zero"`` a missing effect counts as 0.
    """
    pred: Column = F.lit(fitted.mu)
    for path in prefixes(tuple(order)):
        e = F.col(effect_column(path))[slot]
        pred = pred + (F.coalesce(e, F.lit(0.0)) if on_unseen == "zero" else e)
    return pred


def predict(rows: DataFrame, fitted: EffectTables, order: Path, slot: int = 0,
            on_unseen: str = "null", output: str = "pred") -> DataFrame:
    """Add a prediction column to ``rows`` under the model ``order`` at ``slot``."""
    paths = prefixes(tuple(order))
    joined = with_effects(rows, fitted, paths)
    out = joined.withColumn(output, prediction(fitted, order, slot, on_unseen))
    return out.drop(*[effect_column(p) for p in paths])


def score_models(rows: DataFrame, fitted: EffectTables, models: dict[str, Path],
                 rating: str = "rating", on_unseen: str = "null") -> DataFrame:
    """Score several effect orders over every grid slot in one pass.

    Returns one row per (model, slot): ``model, slot, lam, rmse, n,
    n_unscored``, plus model ``"mean"`` (slot 0) for the mean-only prediction.

    Each scored row is paired with every slot index inside its task (an
    ``explode`` of the slot numbers) and one aggregation groups by slot. The
    map-side partial aggregate leaves one row per slot and task, so the shuffle
    is tiny, and the per-slot expressions stay small enough for the JIT. With
    ``on_unseen="zero"`` a missing effect counts as 0, and every row is scored.
    """
    paths: list[Path] = []
    for order in models.values():
        for p in prefixes(tuple(order)):
            if p not in paths:
                paths.append(p)
    joined = with_effects(rows.withColumnRenamed(rating, "_y"), fitted, paths)
    slots = len(fitted.lams)
    exploded = joined.select(
        "_y", *[effect_column(p) for p in paths], F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("_s")
    )
    mu = _lit(fitted.mu)
    # Predictions get columns of their own, so each is worked out once and shares the sums of its prefixes.
    predictions = []
    aggs = [F.expr("count(1) AS n"), F.expr(f"sum(CASE WHEN _s = 0 THEN (_y - {mu}) * (_y - {mu}) END) AS sse_mean")]
    for name, order in models.items():
        effect = "coalesce({}[_s], 0D)" if on_unseen == "zero" else "{}[_s]"
        pred = mu + "".join(" + " + effect.format(effect_column(p)) for p in prefixes(tuple(order)))
        predictions.append(F.expr(f"{pred} AS p_{name}"))
        aggs.append(F.expr(f"count_if(p_{name} IS NULL) AS u_{name}"))
        aggs.append(F.expr(f"sum((_y - p_{name}) * (_y - p_{name})) AS s_{name}"))
    per_slot = exploded.select("_s", "_y", *predictions).groupBy("_s").agg(*aggs)
    # Every slot gets a row even when nothing was scored (n = 0, rmse null).
    all_slots = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("_s"))
    per_slot = F.broadcast(all_slots).join(per_slot, "_s", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))

    def rmse_sql(sse: str, unscored: str) -> str:
        return f"CASE WHEN {unscored} = 0 AND n > 0 THEN sqrt({sse} / CAST(n AS DOUBLE)) END"

    lams = "array(" + ", ".join(_lit(lam) for lam in fitted.lams) + ")"
    entries = [
        "named_struct('model', 'mean', 'slot', _s, 'lam', CAST(NULL AS DOUBLE), "
        f"'rmse', {rmse_sql('sse_mean', '0')}, 'n', CAST(n AS BIGINT), 'n_unscored', CAST(0 AS BIGINT))"
    ]
    for name in models:
        unscored = f"coalesce(u_{name}, 0)"
        entries.append(
            f"named_struct('model', '{name}', 'slot', _s, 'lam', element_at({lams}, _s + 1), "
            f"'rmse', {rmse_sql(f's_{name}', unscored)}, 'n', CAST(n AS BIGINT), "
            f"'n_unscored', CAST({unscored} AS BIGINT))"
        )
    out = per_slot.selectExpr(f"inline(array({', '.join(entries)}))")
    return out.where((F.col("model") != "mean") | (F.col("slot") == 0)).withColumn("slot", F.col("slot").cast("int"))


def effects_long(fitted: EffectTables, order: Path, slot: int = 0, lam: float | None = None) -> DataFrame:
    """The fitted effects of ``order`` at ``slot`` as one long table with ``mu`` and ``lam``.

    Columns: ``effect, item_id, user_id, week, genres, n, value``; each effect
    row fills only its own key column.
    """
    spark = next(iter(fitted.tables.values())).sparkSession
    parts = []
    for path in prefixes(tuple(order)):
        name = path[-1]
        key = EFFECT_KEYS[name]
        t = fitted.table(path)
        cols = []
        for other in ("item_id", "user_id", "week", "genres"):
            if other == key:
                cols.append(F.col(key).alias(other))
            else:
                dtype = {"item_id": "long", "user_id": "long", "week": "timestamp", "genres": "string"}[other]
                cols.append(F.lit(None).cast(dtype).alias(other))
        parts.append(t.select(F.lit(name).alias("effect"), *cols, F.col("n").cast("long").alias("n"),
                              F.col("eff")[slot].alias("value")))
    lam_value = fitted.lams[slot] if lam is None else lam
    scalars = spark.createDataFrame(
        [("mu", None, None, None, None, None, float(fitted.mu)),
         ("lam", None, None, None, None, None, float(lam_value))],
        "effect string, item_id bigint, user_id bigint, week timestamp, genres string, n bigint, value double",
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.unionByName(scalars)


def tables_from_long(long_df: DataFrame, order: Path) -> EffectTables:
    """Rebuild single-slot effect tables from ``effects_long`` output."""
    scalars = {r["effect"]: r["value"] for r in long_df.where(F.col("effect").isin("mu", "lam")).collect()}
    fitted = EffectTables(mu=float(scalars["mu"]), lams=(float(scalars["lam"]),))
    for path in prefixes(tuple(order)):
        key = EFFECT_KEYS[path[-1]]
        fitted.tables[path] = long_df.where(F.col("effect") == path[-1]).select(
            key, "n", F.array(F.col("value")).alias("eff")
        )
    return fitted


def update_effect_tables(fitted: EffectTables, old_rows: DataFrame, new_rows: DataFrame, order: Path,
                         persist: Persist = _default_persist, rating: str = "rating") -> EffectTables:
    """``fitted``, one penalty's tables over ``old_rows``, brought up to date with ``new_rows``.

    Mean and penalty stay, so the result equals a fit on all rows together. New rows are added
    to the sum of their keys. An old row matters only where an earlier effect in ``order``
    moved: it then shifts the sum of its next key by that move, and all other old rows drop out
    before anything is grouped. Every returned table also has ``old_n`` and ``old_eff``.
    """
    lam = fitted.lams[0]
    updated = EffectTables(mu=fitted.mu, lams=(lam,))
    moves: list[tuple[Path, DataFrame, int]] = []
    for path in prefixes(tuple(order)):
        key, earlier = EFFECT_KEYS[path[-1]], prefixes(path)[:-1]
        rest = F.col(rating) - F.lit(fitted.mu)
        fresh = with_effects(new_rows, updated, earlier)
        for before in earlier:
            rest = rest - F.col(effect_column(before))[0]
        change = fresh.select(key, F.lit(1).alias("_n"), rest.alias("_s"))
        if earlier:
            touched = old_rows.select(*{EFFECT_KEYS[e] for e in path})
            shift = F.lit(0.0)
            seen = F.lit(False)
            for before, moved, count in moves:
                name, on = "_d" + effect_column(before), EFFECT_KEYS[before[-1]]
                touched = counted_lookup(touched, moved.withColumnRenamed("_move", name), on, [name], rows=count,
                                         fact_rows=updated.fitted_rows(before), row_bytes=48, spread_by=[key],
                                         null_safe=on in NULLABLE_KEYS)
                shift, seen = shift - F.coalesce(name, F.lit(0.0)), seen | F.col(name).isNotNull()
            change = change.unionByName(touched.where(seen).select(key, F.lit(0).alias("_n"), shift.alias("_s")))
        change = change.groupBy(F.col(key).alias("_k")).agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
        old = fitted.tables[path].select(key, F.col("n").alias("old_n"), F.col("eff")[0].alias("old_eff"))
        both = old.join(change, old[key].eqNullSafe(change["_k"]), "full_outer")
        n = F.coalesce("old_n", F.lit(0)) + F.coalesce("_n", F.lit(0))
        total = F.coalesce(F.col("old_eff") * (F.col("old_n") + lam), F.lit(0.0)) + F.coalesce("_s", F.lit(0.0))
        value = F.when(F.col("_n").isNull(), F.col("old_eff")).otherwise(total / (n + lam))
        table = both.select(F.when(F.col("old_n").isNull(), F.col("_k")).otherwise(F.col(key)).alias(key), n.cast("long").alias("n"),
                            F.array(value).alias("eff"), F.coalesce("old_n", F.lit(0)).alias("old_n"), "old_eff")
        updated.tables[path] = table = persist(table, path)
        move = F.col("eff")[0] - F.coalesce("old_eff", F.lit(0.0))
        moved = table.where((F.col("old_n") > 0) & (move != 0)).select(key, "n", move.alias("_move"))
        moves.append((path, moved, updated.row_count(path)))
    return updated
