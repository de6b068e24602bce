"""Upsert of the typed catalogue with parsed text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sources in increasing precedence: the typed table, the export, the update file.
SOURCE_RANK = {"films": 1, "films.dat": 2, "films_update.dat": 3}


def merge_catalogue(films: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """One row per film: the winning ``title, genres`` and its ``source``.

    A parsed line counts when its id parses and its title is not empty. The
    update file beats the export, which beats the typed table; within a file the
    largest line number wins. One hash aggregate with ``max_by`` picks the
    winner per id, so the merge is deterministic and idempotent.
    """
    typed = films.select(
        "item_id", "title", "genres", F.lit("films").alias("source"),
        F.lit(SOURCE_RANK["films"]).alias("_rank"), F.lit(0).cast("long").alias("line_no"),
    )
    rank = F.lit(None).cast("int")
    for name, value in SOURCE_RANK.items():
        if name != "films":
            rank = F.when(F.col("file_name") == name, F.lit(value)).otherwise(rank)
    lines = (
        parsed_lines.where(F.col("item_id").isNotNull() & (F.col("title") != ""))
        .withColumn("_rank", rank)
        .where(F.col("_rank").isNotNull())
        .select("item_id", "title", "genres", F.col("file_name").alias("source"), "_rank", "line_no")
    )
    candidates = typed.unionByName(lines)
    winner = candidates.groupBy("item_id").agg(
        F.max_by(F.struct("title", "genres", "source"), F.struct("_rank", "line_no")).alias("w")
    )
    return winner.select("item_id", "w.title", "w.genres", "w.source")
