"""Readers of ``::``-delimited text files into the typed tables.

``read_rating_text`` and ``read_catalogue_text`` take a path (a file, folder or
glob on any Hadoop file system) and return the same columns as the Parquet
tables, parsing with the rules of ``ratingfx.sources.lines``.

A large file is read in pieces by many tasks, and no task knows how many lines come before
its piece. So a line first gets a place: its file, its piece and its rank among the rows of
the task. Once the lines are written with their places, the lines of each piece are counted,
and running totals over these counts turn places into line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingfx.runtime import DEFAULT_BROADCAST_BYTES, materialize
from ratingfx.sources.lines import parse_film_lines, split_rating_lines

# Bytes of one counted piece in a lookup, its path included.
PIECE_BYTES = 256


def read_placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of text files, with a place instead of a number in ``line_no``.

    Only a newline ends a line. The rank in a place depends on how Spark cuts the files, so
    write the rows before ``numbered`` reads them.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
                     F.monotonically_increasing_id().alias("rank"))
    return lines.select(F.col("_metadata.file_name").alias("file_name"), place.alias("line_no"), F.col("value").alias("line"))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with the places in ``line_no`` turned into line numbers, from 1 in each file.

    ``rows`` must hold every line that ``read_placed_lines`` gave, read back from storage.
    """
    place = F.col("line_no")
    before = Window.partitionBy("_file").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(place.file.alias("_file"), place.piece.alias("_piece")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(place.rank).alias("_first"))
    pieces = materialize(counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    if pieces.count() * PIECE_BYTES <= DEFAULT_BROADCAST_BYTES:
        pieces = F.broadcast(pieces)
    joined = rows.join(pieces, (place.file == F.col("_file")) & (place.piece == F.col("_piece")))
    return joined.withColumn("line_no", place.rank - F.col("_first") + F.col("_before") + 1).select(*rows.columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of text files, numbering lines within each file.

    Large files are read in pieces, and the lines are checkpointed once to number them.
    """
    return numbered(materialize(read_placed_lines(spark, path)))


def read_rating_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(valid ratings with file and line, quarantined lines) from rating text files."""
    return split_rating_lines(read_lines(spark, path))


def read_catalogue_text(spark: SparkSession, path: str) -> DataFrame:
    """Parsed catalogue lines from text files."""
    return parse_film_lines(read_lines(spark, path))
