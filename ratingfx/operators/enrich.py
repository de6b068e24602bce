"""Attach catalogue fields and time keys to each valid rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.functions.time import nearest_week, utc_instant

ENRICHED_COLUMNS = ("user_id", "item_id", "rating", "ts", "title", "genres", "date", "week")


def with_date(df: DataFrame) -> DataFrame:
    """Add ``date``, the UTC instant of ``ts``."""
    return df.withColumn("date", utc_instant(F.col("ts")))


def with_time_keys(df: DataFrame) -> DataFrame:
    """Add ``date`` (the UTC instant of ``ts``) and ``week`` (nearest Sunday)."""
    return with_date(df).withColumn("week", nearest_week(F.col("ts")))


def enrich_ratings(valid: DataFrame, films: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Left-join title and genres by ``item_id``, exactly as stored, then add time keys.

    Ratings of films absent from the catalogue keep null title and genres;
    columns named in ``keep`` are carried along. The
    catalogue is one row per film and does not grow with the rating volume, so
    the planner broadcasts it when its size allows and shuffles otherwise.
    """
    keep = list(keep or [])
    catalogue = films.select("item_id", "title", "genres")
    joined = valid.select("user_id", "item_id", "rating", "ts", *keep).join(catalogue, "item_id", "left")
    return with_time_keys(joined).select(*ENRICHED_COLUMNS, *keep)
