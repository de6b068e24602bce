"""Places in one order over a whole table, and the first places that a group leaves free."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingfx.runtime import materialize


def with_place(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``place``, counted from 1 in ``order``, without sorting all rows in one task.

    Ranges of the order are ranked each for itself, after the rows of earlier ranges.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so this window and the broadcast stay tiny.
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranges.join(F.broadcast(starts), "_range").withColumn("place", F.col("_start") + inside)
    return placed.drop("_range", "_start")


def first_free_places(taken: DataFrame, group: str, place: str, count: int) -> DataFrame:
    """Per group its first ``count`` places that ``taken`` does not list: (group, position, place).

    ``taken`` has each pair once; a null place takes none. If the j-th taken place is p,
    p - j places before it are free. So the k-th free place is k plus the number of taken
    places with fewer than k free ones before them, and a group needs only ``count`` sums.
    """
    nth = F.row_number().over(Window.partitionBy(group).orderBy(F.col(place).asc_nulls_last()))
    free_before = taken.select(group, (F.col(place) - nth).alias("_free"))
    sums = free_before.groupBy(group).agg(
        *[(F.count_if(F.col("_free") < k) + k).alias(f"_p{k}") for k in range(1, count + 1)])
    return sums.select(group, F.posexplode(F.array(*[f"_p{k}" for k in range(1, count + 1)])).alias("_i", place)).select(
        group, (F.col("_i") + 1).alias("position"), place)
