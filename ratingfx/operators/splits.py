"""Exact, seeded, stratified holdouts whose users and films are known in training.

The outcome is cut at its distinct 0, 25, 50, 75 and 100% quantiles (linear
interpolation between order statistics). A row's stratum is the number of
interior breaks strictly below its value. Within a stratum of ``n`` rows the
rows are ordered by ``md5('<seed>:<user_id>:<item_id>')`` and then by
``user_id, item_id, ts, rating``; the first ``ceil(n * p)`` are drawn. The
drawn count per stratum is exact and never depends on partitioning.

Finding the boundary row never sorts a stratum. The sort key is cut into
digits of at most 16 bits (nine of the hash, four each of user, film and time,
then the rating itself). Level by level, the rows still in play are counted per
digit value - at most 65,536 groups per stratum, whatever the data size - and running
totals over that small table narrow each stratum to the one group holding its
boundary. Once a group is small it is ranked directly. A hot (user, film) pair
or a large group of identical rows is split by the later digits, and identical
copies at the boundary are shared out per partition, so no task ever holds an
unbounded group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingfx import runtime
from ratingfx.runtime import counted_lookup, materialize, stored

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
ORDER_COLUMNS = ("_h", "user_id", "item_id", "ts", "rating")
# Hex characters of the row hash per level: a coarse first level (4,096 groups per
# stratum), then levels of at most 16 bits, 32 characters in all.
HASH_DIGIT_WIDTHS = (3, 1, 4, 4, 4, 4, 4, 4, 4)
# Leading hex characters of the hash that are stored with each row. They place nearly every row, so
# the whole hash is worked out again only for the others. They have so few values that files keep
# them as numbers of 12 bits in a dictionary.
STORED_HEX = 3
# A boundary group with at most this many rows is ranked directly.
RANK_DIRECT_MAX = 1_000_000
# Bytes of one user or film in a lookup of keys.
KEY_ROW_BYTES = 32
# Flips the sign bit, so signed 64-bit order becomes unsigned bit order.
SIGN_BIT = -9223372036854775808


def quantile_breaks(df: DataFrame, column: str = "rating", probs=QUARTILES) -> list[float]:
    """Distinct exact quantiles of ``column``, ascending.

    Spark's exact ``percentile`` keeps a value-to-count map per task, which is
    small for the ten rating levels; see ``approx_quantiles`` for continuous
    outcomes.
    """
    row = df.agg(F.percentile(F.col(column), list(probs)).alias("q")).first()
    if row is None or row["q"] is None:
        return []
    return sorted({float(v) for v in row["q"] if v is not None})


def breaks_frame(spark, breaks: list[float]) -> DataFrame:
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(breaks)], schema)


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """Number of interior breaks strictly below ``value``."""
    interior = breaks[1:-1]
    expr = F.lit(0)
    for b in interior:
        expr = expr + F.when(value > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def draw_size(n: int, p: float) -> int:
    """``ceil(n * p)`` in exact decimal arithmetic, so 30 * 0.1 draws 3 rows."""
    return int(math.ceil(Decimal(n) * Decimal(str(p))))


def row_hash(seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"),
                             F.col("item_id").cast("string")))


def hash_start(seed: int) -> Column:
    """The beginning of the row hash, as a table may store it for a later draw."""
    return F.substring(row_hash(seed), 1, STORED_HEX)


@dataclass(frozen=True)
class Boundary:
    """The last drawn key of one stratum and how many of its copies are drawn."""

    stratum: int
    key: tuple  # (_h, user_id, item_id, ts, rating)
    take: int  # copies of the key to draw, or -1 for all of them


def _key_struct(values: tuple) -> Column:
    h, user, item, ts, rating = values
    return F.struct(
        F.lit(h).alias("_h"), F.lit(user).cast("long").alias("user_id"),
        F.lit(item).cast("long").alias("item_id"), F.lit(ts).cast("long").alias("ts"),
        F.lit(rating).cast("double").alias("rating"),
    )


def _row_struct(seed: int) -> Column:
    return F.struct(row_hash(seed).alias("_h"), *[F.col(c) for c in ORDER_COLUMNS[1:]])


def _digits(seed: int) -> list[Column]:
    """The sort key as a list of digits, most significant first."""
    digits = []
    start = 1
    for width in HASH_DIGIT_WIDTHS:
        # Hex characters sort like the numbers that they stand for.
        digits.append(F.substring(F.col("_start") if start + width <= STORED_HEX + 1 else row_hash(seed), start, width))
        start += width
    for name in ("user_id", "item_id", "ts"):
        unsigned = F.col(name).bitwiseXOR(F.lit(SIGN_BIT))
        for shift in (48, 32, 16, 0):
            digits.append(F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit(0xFFFF)))
    digits.append(F.col("rating"))
    return digits


def _in_groups(groups: dict[int, list], digits: list[Column]) -> Column:
    """Rows of each stratum whose leading digits equal that stratum's prefix."""
    cond = F.lit(False)
    for s, prefix in groups.items():
        match = F.col("stratum") == s
        for d, value in zip(digits, prefix):
            match = match & (d == F.lit(value))
        cond = cond | match
    return cond


def _rank_directly(keyed: DataFrame, groups: dict[int, tuple[list, int]], digits, seed: int) -> dict[int, Boundary]:
    """Rank the distinct keys of small boundary groups and pick each boundary key."""
    need_in = F.lit(0)
    for s, (_, need) in groups.items():
        need_in = F.when(F.col("stratum") == s, F.lit(need)).otherwise(need_in)
    ordered = Window.partitionBy("stratum").orderBy(*ORDER_COLUMNS).rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        keyed.where(_in_groups({s: p for s, (p, _) in groups.items()}, digits)).withColumn("_h", row_hash(seed))
        .groupBy("stratum", *ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("cum", F.sum("c").over(ordered))
        .withColumn("need_in", need_in)
        .where((F.col("cum") >= F.col("need_in")) & (F.col("cum") - F.col("c") < F.col("need_in")))
        .collect()
    )
    out = {}
    for r in rows:
        take = r["need_in"] - (r["cum"] - r["c"])
        out[r["stratum"]] = Boundary(r["stratum"], tuple(r[c] for c in ORDER_COLUMNS),
                                     int(take) if take < r["c"] else -1)
    return out


def _last_keys(keyed: DataFrame, groups: dict[int, list], digits, seed: int) -> dict[int, tuple]:
    """The largest key of each group."""
    rows = (
        keyed.where(_in_groups(groups, digits))
        .groupBy("stratum")
        .agg(F.max(_row_struct(seed)).alias("k"))
        .collect()
    )
    return {r["stratum"]: tuple(r["k"][c] for c in ORDER_COLUMNS) for r in rows}


def _boundaries(keyed: DataFrame, p: float, seed: int) -> list[Boundary]:
    """Each stratum's boundary key: the ``ceil(n * p)``-th row in sort order.

    The first level also yields ``n`` per stratum and the exact decimal
    ``ceil(n * p)``; each later level works only on the rows of the current
    boundary groups.
    """
    digits = _digits(seed)
    running = Window.partitionBy("stratum").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    share = F.lit(str(p)).cast("decimal(38,18)")
    first = (
        keyed.groupBy("stratum", digits[0].alias("_d")).agg(F.count(F.lit(1)).alias("c"))
        .withColumn("cum", F.sum("c").over(running))
        .withColumn("n", F.sum("c").over(Window.partitionBy("stratum")))
        .withColumn("need", F.ceil(F.col("n").cast("decimal(38,0)") * share).cast("long"))
        .where((F.col("need") > 0) & (F.col("cum") >= F.col("need")) & (F.col("cum") - F.col("c") < F.col("need")))
        .collect()
    )
    open_groups = {r["stratum"]: ([r["_d"]], r["need"] - (r["cum"] - r["c"]), r["c"]) for r in first}
    found: dict[int, Boundary] = {}
    level = 1
    while open_groups:
        take_all = {s: g[0] for s, g in open_groups.items() if g[2] == g[1]}
        copies = {s: g for s, g in open_groups.items() if s not in take_all and level == len(digits)}
        small = {s: (g[0], g[1]) for s, g in open_groups.items()
                 if s not in take_all and s not in copies and g[2] <= RANK_DIRECT_MAX}
        if take_all:
            for s, key in _last_keys(keyed, take_all, digits, seed).items():
                found[s] = Boundary(s, key, -1)
        if copies:
            for s, key in _last_keys(keyed, {s: g[0] for s, g in copies.items()}, digits, seed).items():
                found[s] = Boundary(s, key, int(copies[s][1]))
        if small:
            found.update(_rank_directly(keyed, small, digits, seed))
        deeper = {s: g for s, g in open_groups.items() if s not in take_all and s not in copies and s not in small}
        if not deeper:
            break
        need_in = F.lit(0)
        for s, g in deeper.items():
            need_in = F.when(F.col("stratum") == s, F.lit(g[1])).otherwise(need_in)
        rows = (
            keyed.where(_in_groups({s: g[0] for s, g in deeper.items()}, digits))
            .groupBy("stratum", digits[level].alias("_d")).agg(F.count(F.lit(1)).alias("c"))
            .withColumn("cum", F.sum("c").over(running))
            .withColumn("need_in", need_in)
            .where((F.col("cum") >= F.col("need_in")) & (F.col("cum") - F.col("c") < F.col("need_in")))
            .collect()
        )
        open_groups = {
            r["stratum"]: (deeper[r["stratum"]][0] + [r["_d"]], r["need_in"] - (r["cum"] - r["c"]), r["c"])
            for r in rows
        }
        level += 1
    return [found[s] for s in sorted(found)]


def stratified_draw(df: DataFrame, p: float, seed: int, breaks: list[float] | None = None,
                    column: str = "rating", start: str | None = None) -> DataFrame:
    """Add ``stratum`` (int) and ``drawn`` (boolean) to every row of ``df``.

    The beginning of each row's hash serves the boundary search and the labelling pass. Where
    ``df`` is a stored table that holds ``hash_start(seed)``, ``start`` names that column, which
    is not returned. Otherwise the rows are stored with it first.
    """
    if breaks is None:
        breaks = quantile_breaks(df, column)
    keyed = df.withColumn("stratum", stratum_of(F.col(column), breaks))
    keyed = keyed.withColumnRenamed(start, "_start") if start else stored(keyed.withColumn("_start", hash_start(seed)))
    bounds = _boundaries(keyed, p, seed)
    row = _row_struct(seed)
    drawn = F.lit(False)
    boundary_copy = F.lit(False)
    for bd in bounds:
        in_s = F.col("stratum") == bd.stratum
        k = _key_struct(bd.key)
        last = F.lit(bd.key[0][:STORED_HEX])
        near = F.col("_start") == last
        if bd.take < 0:
            drawn = F.when(in_s, (F.col("_start") < last) | (near & (row <= k))).otherwise(drawn)
        else:
            drawn = F.when(in_s, (F.col("_start") < last) | (near & (row < k))).otherwise(drawn)
            boundary_copy = boundary_copy | (in_s & near & (row == k))
    columns = [c for c in df.columns if c != start] + ["stratum"]
    main = keyed.where(~boundary_copy).withColumn("drawn", drawn)
    partial = [bd for bd in bounds if bd.take >= 0]
    if not partial:
        return main.select(*columns, "drawn")
    return main.select(*columns, "drawn").unionByName(
        _share_copies(materialize(keyed.where(boundary_copy)), partial, columns))


def _share_copies(copies: DataFrame, partial: list[Boundary], columns: list[str]) -> DataFrame:
    """Draw exactly ``take`` of the identical copies of each boundary key.

    Copies are interchangeable, so each partition is given an allowance: the
    copies are counted per (stratum, partition), running totals over that
    small table share ``take`` out in partition order, and within a partition
    the first rows in scan order are drawn. ``copies`` is checkpointed and keeps its
    partitions and order, so a recomputed task draws the same rows.
    """
    placed = copies.withColumn("_pid", F.spark_partition_id())
    placed = placed.withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    take = F.lit(0)
    for bd in partial:
        take = F.when(F.col("stratum") == bd.stratum, F.lit(bd.take)).otherwise(take)
    per_part = copies.groupBy("stratum", F.spark_partition_id().alias("_pid")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    before = Window.partitionBy("stratum").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    allowance = per_part.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0))).withColumn(
        "_allow", F.greatest(F.lit(0), F.least(F.col("_c"), take - F.col("_before")))
    ).select("stratum", "_pid", "_allow")
    shared = placed.join(F.broadcast(allowance), ["stratum", "_pid"], "left")
    return shared.withColumn("drawn", F.col("_idx") < F.coalesce(F.col("_allow"), F.lit(0))).select(*columns, "drawn")


def with_known_keys(flagged: DataFrame) -> DataFrame:
    """Add ``covered``: the row's user and film both occur in rows that are not ``drawn``.

    Hardly any user or film has all its rows drawn. Only these are looked up, so the rows need no
    shuffle. Should they be too many to broadcast, all keys are looked up with their row
    counts, by which a hot user is spread over all tasks.
    """
    joined, covered = flagged, F.lit(True)
    for key, flag in (("user_id", "_u"), ("item_id", "_i")):
        seen = materialize(flagged.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), (F.count_if(~F.col("drawn")) == 0).alias(flag)))
        if seen.where(flag).count() * KEY_ROW_BYTES <= runtime.DEFAULT_BROADCAST_BYTES:
            seen = seen.where(flag)
        stats = seen.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("facts")).first()
        joined = counted_lookup(joined, seen, key, [flag], rows=stats["rows"], fact_rows=stats["facts"] or 0,
                                row_bytes=KEY_ROW_BYTES, spread_by=["user_id", "item_id"])
        covered = covered & F.col(key).isNotNull() & ~F.coalesce(flag, F.lit(False))
    return joined.withColumn("covered", covered).drop("_u", "_i")


def holdout_restore(df: DataFrame, p: float = 0.1, seed: int = 1, start: str | None = None) -> DataFrame:
    """Label rows 'validation' or 'dev'; drawn rows with unknown keys return to dev.

    The coverage test runs once, against the undrawn rows only. ``start`` is that of ``stratified_draw``.
    """
    flagged = with_known_keys(stratified_draw(df, p, seed, start=start))
    split = F.when(F.col("drawn") & F.col("covered"), F.lit("validation")).otherwise(F.lit("dev"))
    return flagged.select(*[c for c in df.columns if c != start], split.alias("split"))


def holdout_drop(df: DataFrame, p: float = 0.2, seed: int = 2, start: str | None = None) -> DataFrame:
    """Label rows 'train', 'test' or 'dropped'; drawn rows with unknown keys are dropped."""
    flagged = with_known_keys(stratified_draw(df, p, seed, start=start))
    split = F.when(~F.col("drawn"), F.lit("train")).when(F.col("covered"), F.lit("test")).otherwise(F.lit("dropped"))
    return flagged.select(*[c for c in df.columns if c != start], split.alias("split"))


def coverage_report(holdout: DataFrame, training: DataFrame, name: str) -> DataFrame:
    """Rows, distinct users and films of ``holdout``, and how many are unknown to ``training``."""
    keys = ["user_id", "item_id"]
    sides = holdout.select(*keys, F.lit(True).alias("_held")).unionByName(training.select(*keys, F.lit(False).alias("_held")))

    def counts(key: str, name: str) -> DataFrame:
        # One row for each key, summed in every task before the shuffle.
        seen = sides.groupBy(key).agg(F.count_if("_held").alias("_rows"), F.count_if(~F.col("_held")).alias("_known"))
        held = F.col("_rows") > 0
        return seen.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.count_if(held).alias(name),
                        F.count_if(held & ((F.col("_known") == 0) | F.col(key).isNull())).alias(f"missing_{name}"))

    wide = counts("user_id", "users").crossJoin(counts("item_id", "films").drop("rows"))
    return wide.select(
        F.lit(name).alias("holdout"),
        *[F.col(c).cast("long").alias(c) for c in ["rows", "users", "films", "missing_users", "missing_films"]],
        ((F.col("missing_users") == 0) & (F.col("missing_films") == 0)).alias("ok"),
    )
