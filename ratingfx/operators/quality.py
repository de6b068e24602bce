"""Defect counts and the valid/quarantine split of the typed ratings table.

A rating row is valid when ``item_id``, ``rating`` and ``ts`` are present and
``rating`` is one of the half-star levels. Valid rows are kept unchanged, once
per occurrence: repeated rows, re-ratings of a film and films missing from the
catalogue all stay, each as its own rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingfx.functions.ratings import on_scale

# The defect checks, in report order.
CHECKS = (
    "null_item",
    "null_rating",
    "null_ts",
    "off_scale",
    "orphan_item",
    "repeated_row",
    "repeated_pair",
)


def is_valid(item: Column = None, rating: Column = None, ts: Column = None) -> Column:
    item = F.col("item_id") if item is None else item
    rating = F.col("rating") if rating is None else rating
    ts = F.col("ts") if ts is None else ts
    return item.isNotNull() & ts.isNotNull() & on_scale(rating)


def with_status(ratings: DataFrame) -> DataFrame:
    """Add ``status``: 'valid' or 'quarantine'."""
    return ratings.withColumn("status", F.when(is_valid(), F.lit("valid")).otherwise(F.lit("quarantine")))


def split_valid(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows), both with the input columns unchanged."""
    valid = is_valid()
    return ratings.where(valid), ratings.where(~valid)


def defect_counts(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """One row per check with ``n`` failing rows and the ``total`` row count.

    The work is three aggregations that shrink the data as they go: identical
    rows, then (user, item) pairs, then items. Each is a hash aggregate with a
    map-side partial step, so a hot user or a film rated many times is combined
    before any shuffle. Only the per-item table meets the catalogue.
    """
    rows = (
        ratings.groupBy("user_id", "item_id", "rating", "ts")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("valid", is_valid().cast("long"))
    )
    c = F.col("c")
    pairs = rows.groupBy("user_id", "item_id").agg(
        F.sum(c).alias("rows"),
        F.sum(c - 1).alias("repeated_row"),
        F.sum(F.when(F.col("rating").isNull(), c).otherwise(0)).alias("null_rating"),
        F.sum(F.when(F.col("ts").isNull(), c).otherwise(0)).alias("null_ts"),
        F.sum(
            F.when(F.col("rating").isNotNull() & ~on_scale(F.col("rating")), c).otherwise(0)
        ).alias("off_scale"),
        F.sum(c * F.col("valid")).alias("valid_rows"),
    )
    items = pairs.groupBy("item_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("repeated_row").alias("repeated_row"),
        F.sum("null_rating").alias("null_rating"),
        F.sum("null_ts").alias("null_ts"),
        F.sum("off_scale").alias("off_scale"),
        F.sum(F.greatest(F.col("valid_rows") - 1, F.lit(0))).alias("repeated_pair"),
    )
    known = films.select("item_id").where(F.col("item_id").isNotNull()).distinct() \
        .withColumn("known", F.lit(True))
    items = items.join(known, "item_id", "left")
    totals = items.agg(
        F.sum(F.when(F.col("item_id").isNull(), F.col("rows")).otherwise(0)).alias("null_item"),
        F.sum("null_rating").alias("null_rating"),
        F.sum("null_ts").alias("null_ts"),
        F.sum("off_scale").alias("off_scale"),
        F.sum(
            F.when(F.col("item_id").isNotNull() & F.col("known").isNull(), F.col("rows")).otherwise(0)
        ).alias("orphan_item"),
        F.sum("repeated_row").alias("repeated_row"),
        F.sum("repeated_pair").alias("repeated_pair"),
        F.sum("rows").alias("total"),
    )
    pairs_sql = ", ".join(f"'{name}', coalesce({name}, 0L)" for name in CHECKS)
    return totals.select(
        F.expr(f"stack({len(CHECKS)}, {pairs_sql}) as (check, n)"),
        F.coalesce(F.col("total"), F.lit(0)).alias("total"),
    ).select(F.col("check"), F.col("n").cast("long"), F.col("total").cast("long"))
