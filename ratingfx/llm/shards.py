"""Shards of documents along a Hilbert curve over their metadata.

Length, language and source are cut into intervals that hold about equally many rows.
Cells next to each other on the curve are close in all of these dimensions, so a run of
the curve covers narrow ranges of each, and readers can skip most shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.operators.ranking import with_place
from ratingfx.runtime import counted_lookup, materialize

SHARDS = 40
BITS = 4


def curve_index(cell: tuple[int, ...], bits: int = BITS) -> int:
    """Where a grid cell lies on the Hilbert curve (Skilling, 2004)."""
    x = list(cell)
    top = 1 << (bits - 1)
    mask = top
    while mask > 1:
        for k in range(len(x)):
            if x[k] & mask:
                x[0] ^= mask - 1
            else:
                swap = (x[0] ^ x[k]) & (mask - 1)
                x[0] ^= swap
                x[k] ^= swap
        mask >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = reduce(lambda t, b: t ^ ((1 << b) - 1) if x[-1] >> b & 1 else t, range(bits - 1, 0, -1), 0)
    x = [v ^ flip for v in x]
    return reduce(lambda code, bit: code << 1 | bit, (v >> b & 1 for b in reversed(range(bits)) for v in x), 0)


def curve_table(dimensions: int, bits: int = BITS) -> list[int]:
    """The curve index of every cell of the grid, at the place that its coordinates spell."""
    side = (1 << bits) - 1
    return [curve_index(tuple(n >> bits * k & side for k in reversed(range(dimensions))), bits)
            for n in range(1 << bits * dimensions)]


def with_rank(rows: DataFrame, column: str, rank: str) -> DataFrame:
    """``rows`` with the place of ``column``'s value among its distinct values, by name; null has none."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    names = materialize(with_place(counts, [F.col(column)]).withColumnRenamed("place", rank))
    size = names.agg(F.count("*").alias("names"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                     F.coalesce(F.max(F.octet_length(column)), F.lit(0)).alias("longest")).first()
    return counted_lookup(rows, names, column, [rank], rows=size["names"], fact_rows=size["rows"],
                          row_bytes=48 + size["longest"], spread_by=["doc_id"])


def curve_positions(rows: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """``rows`` with ``curve``, the place of each on the curve over numeric ``dimensions``.

    Nulls count as the least value. The cuts are approximate quantiles of all rows.
    """
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    values = {f"_{name}": F.coalesce(column, F.lit(-1)) for name, column in dimensions.items()}
    typed = rows.withColumns(values)
    cuts = typed.agg(*[F.percentile_approx(name, steps, 1000).alias(name) for name in values]).first()
    cell: Column = F.lit(0)
    for name in values:
        level = F.lit(0)
        for cut in sorted(set(cuts[name] or [])):
            level = level + (F.col(name) > cut).cast("int")
        cell = cell * (1 << BITS) + level
    table = F.split(F.lit(",".join(map(str, curve_table(len(values))))), ",")
    return typed.withColumn("curve", F.element_at(table, cell + 1).cast("int")).drop(*values)


def cut_runs(rows: DataFrame, order: list[str], shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: runs along ``order`` whose sizes differ by one at most.

    Slots number the rows of a shard from 0. Rows are sorted by ranges, and only the row
    count of each range goes through a single task, so equal keys cost nothing extra.
    """
    # The place in the input tells equal keys apart, so a frequent key is split over ranges.
    placed = rows.withColumn("_at", F.monotonically_increasing_id())
    ranges = materialize(placed).repartitionByRange(*order, "_at").sortWithinPartitions(*order, "_at")
    numbered = materialize(ranges.drop("_at").withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    sizes = numbered.groupBy(part.alias("_part")).count()
    before = F.coalesce(F.sum("count").over(_up_to("_part")), F.lit(0))
    # One row for each range.
    starts = sizes.select("_part", before.alias("_before"), F.sum("count").over(_up_to(None)).alias("_total"))
    place = F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)
    found = numbered.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("_place", place)
    shard = F.expr(f"cast((_place * {shards}) div _total as int)")
    first = F.expr(f"(cast(shard as long) * _total + {shards - 1}) div {shards}")
    return found.withColumn("shard", shard).withColumn("slot", F.col("_place") - first).drop(
        "_part", "_row", "_before", "_total", "_place")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write ``placed``, rows with ``shard`` and ``slot``, as Parquet files in a folder for each shard.

    Every file holds neighbouring slots, so its statistics span narrow ranges of all
    dimensions of the curve, and a filter on any of them skips most files. ``folder`` must
    not exist yet.
    """
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)


def _up_to(column: str | None):
    from pyspark.sql import Window

    return Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1) if column else Window.partitionBy()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in 40 shards of equally many rows.

    Returns doc_id, size (bytes of the text plus 16), text_crc32, law, shard, slot, the
    curve position, and a null grown_shard, as one more shard would move rows anywhere.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")
    ranked = with_rank(with_rank(rows, "lang", "_lang"), "source", "_source")
    placed = curve_positions(ranked, {"language": F.col("_lang"), "source": F.col("_source"), "size": F.col("size")})
    # Equal texts of a cell stand together.
    return cut_runs(placed.drop("lang", "source", "_lang", "_source"), ["curve", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "curve")
