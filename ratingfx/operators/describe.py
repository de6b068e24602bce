"""Descriptive statistics of ratings: spread, bins, weeks, genre strings and top films.

All of these are grouped aggregates over one key with a map-side partial step,
followed where needed by a window over the small aggregated table (one row
per genre string or per film), never over the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Digits kept when a computed measure is used as a sort key, so that the order of
# floating-point summation cannot break a true tie.
SORT_DIGITS = 9


def rating_summary(df: DataFrame, rating: str = "rating") -> DataFrame:
    """``n, mu, sd, lo, hi, share_within``: population sd and the share within one sd.

    Two passes: the first aggregate gives the mean and deviation, the second
    counts the rows inside ``[mu - sd, mu + sd]`` (both bounds included).
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.avg(rating).alias("mu"),
                   F.stddev_pop(rating).alias("sd")).first()
    n, mu, sd = stats["n"], stats["mu"], stats["sd"]
    lo = None if mu is None else mu - sd
    hi = None if mu is None else mu + sd
    inside = F.col(rating).between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
    return df.agg(
        F.lit(n).cast("long").alias("n"),
        F.lit(mu).cast("double").alias("mu"),
        F.lit(sd).cast("double").alias("sd"),
        F.lit(lo).cast("double").alias("lo"),
        F.lit(hi).cast("double").alias("hi"),
        F.when(F.count(F.lit(1)) > 0, F.avg(inside.cast("double"))).alias("share_within"),
    )


def histogram(df: DataFrame, column: str = "rating", width: float = 0.5) -> DataFrame:
    """``(center, n)`` per bin ``k = ceil(x / width - 0.5)``, empty inner bins as 0.

    Bins are centred on multiples of ``width`` and closed on the right.
    """
    counts = (
        df.where(F.col(column).isNotNull() & ~F.isnan(column))
        .groupBy(F.ceil(F.col(column) / F.lit(width) - F.lit(0.5)).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    span = counts.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).where(F.col("lo").isNotNull())
    bins = span.select(F.explode(F.sequence("lo", "hi")).alias("k"))
    return bins.join(counts, "k", "left").select(
        (F.col("k") * F.lit(width)).cast("double").alias("center"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def weekly_mean(df: DataFrame) -> DataFrame:
    """``(week, n, avg_rating)`` for every week with at least one rating."""
    return df.groupBy("week").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


def key_stats(df: DataFrame, key: str) -> DataFrame:
    """``(key, n, avg_rating)`` for every value of ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))


def group_stats(df: DataFrame, key: str = "genres", min_n: int | None = None) -> DataFrame:
    """Per value of ``key``: ``n, avg, se, lo, hi, position``.

    ``se`` is the sample standard deviation over ``sqrt(n)`` (null at n = 1),
    ``lo``/``hi`` are ``avg -/+ 2 se``. ``position`` ranks by ascending mean,
    ties by key with nulls first, among the groups kept by ``min_n``. Sums of half
    stars are exact, so equal means are equal numbers.
    """
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg"), F.stddev_samp("rating").alias("_sd")
    )
    if min_n is not None:
        stats = stats.where(F.col("n") >= min_n)
    se = F.when(F.col("n") > 1, F.col("_sd") / F.sqrt(F.col("n").cast("double")))
    stats = stats.withColumn("se", se)
    order = Window.orderBy("avg", F.asc_nulls_first(key))
    return stats.select(
        key, F.col("n").cast("long").alias("n"), "avg", "se",
        (F.col("avg") - 2 * F.col("se")).alias("lo"), (F.col("avg") + 2 * F.col("se")).alias("hi"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def count_distinct_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """Exact number of distinct values of ``column``; null counts as one value."""
    return df.agg(F.count_distinct(F.struct(F.col(column))).cast("long").alias(name))


def top_at_levels(df: DataFrame, levels=(2.5, 4.5), k: int = 5) -> DataFrame:
    """Films most often given each level, ties at the cut kept (rank <= k)."""
    counts = (
        df.where(F.col("rating").isin(*levels))
        .groupBy(F.col("rating").alias("level"), "item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("title").alias("title"))
    )
    ranked = counts.withColumn("_rank", F.rank().over(Window.partitionBy("level").orderBy(F.desc("n"))))
    return ranked.where(F.col("_rank") <= k).select(
        F.col("level").cast("double").alias("level"), "item_id", F.col("n").cast("long").alias("n"), "title"
    )


def top_by_mean_offset(df: DataFrame, mu: float, k: int = 10) -> DataFrame:
    """The ``k`` films with the highest unshrunk effect ``b = mean(rating - mu)``.

    Ordered by ``b`` rounded to 9 places descending, then ``item_id``; the cut
    is exact (``limit``), planned as a top-k without a full sort.
    """
    per_item = df.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col("rating") - F.lit(mu)).alias("b"),
        F.min("title").alias("title"),
    )
    top = per_item.orderBy(F.desc(F.round("b", SORT_DIGITS)), F.asc("item_id")).limit(k)
    return top.select("item_id", "title", (F.lit(mu) + F.col("b")).alias("rating"),
                      F.col("count").cast("long").alias("count"))


def dataset_size(df: DataFrame) -> DataFrame:
    """Rows, distinct users, distinct films and distinct genre strings (null counts)."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("n_ratings"),
        F.count_distinct("user_id").cast("long").alias("n_users"),
        F.count_distinct("item_id").cast("long").alias("n_films"),
        F.count_distinct(F.struct("genres")).cast("long").alias("n_genres"),
    )


def approx_dataset_size(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct counts of users and films."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users"),
        F.approx_count_distinct("item_id", rsd).cast("long").alias("n_films"),
    )


def approx_quantiles(df: DataFrame, column: str = "rating", probs=(0.0, 0.25, 0.5, 0.75, 1.0),
                     accuracy: int = 10000) -> DataFrame:
    """``(p, value)`` from a Greenwald-Khanna sketch; the ends are the exact min and max.

    Relative rank error is at most ``1 / accuracy``, and the values are actual
    observations. The sketch merges map-side, so it fits continuous outcomes of
    any size.
    """
    inner = [p for p in probs if 0.0 < p < 1.0]
    row = df.agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"),
        F.percentile_approx(column, inner, accuracy).alias("q") if inner else F.lit(None).alias("q"),
    )
    entries = []
    for p in probs:
        if p <= 0.0:
            value = F.col("lo")
        elif p >= 1.0:
            value = F.col("hi")
        else:
            value = F.col("q")[inner.index(p)]
        entries.append(F.struct(F.lit(float(p)).alias("p"), value.cast("double").alias("value")))
    return row.select(F.inline(F.array(*entries)))
