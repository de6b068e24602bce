"""Parsers for the raw ``::``-delimited text deliveries.

Rating lines are ``user::item::rating::ts``; a tab also separates fields. A line
is valid when it has exactly four fields and, after removing blanks around each
field, user, item and time are 64-bit decimal integers and the rating is a
plain decimal number on the half-star scale. Invalid lines are kept aside with
a reason instead of being dropped.

Catalogue lines are ``item::title::genres`` split at the first two separators
into exactly three fields, as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.functions.ratings import on_scale
from ratingfx.functions.text import parse_decimal, parse_long, split_fixed, strip_leading_bom, strip_trailing_cr

RATING_FIELD_SEPARATOR = r"::|\t"
CATALOGUE_SEPARATOR = "::"

PARSED_RATING_COLUMNS = ("file_name", "line_no", "user_id", "item_id", "rating", "ts")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id, item_id, rating, ts`` and ``reason`` (null for a valid line).

    The parse runs in stages (split, trim, type, check) so that each line is
    split once; the optimizer keeps the stages apart rather than repeating the
    regular-expression split inside every branch of the checks.
    """
    base = ["file_name", "line_no", "line"]
    split = lines.select(*base, F.split(strip_trailing_cr(F.col("line")), RATING_FIELD_SEPARATOR, -1).alias("_p"))
    fields = split.select(*base, F.size("_p").alias("_n"),
                          *[F.trim(F.get(F.col("_p"), i)).alias(f"_f{i}") for i in range(4)])
    typed = fields.select(
        *base, "_n",
        parse_long(F.col("_f0")).alias("user_id"), parse_long(F.col("_f1")).alias("item_id"),
        parse_decimal(F.col("_f2")).alias("rating"), parse_long(F.col("_f3")).alias("ts"),
    )
    reason = (
        F.when(F.col("_n") != 4, F.lit("field_count"))
        .when(F.col("user_id").isNull(), F.lit("bad_user"))
        .when(F.col("item_id").isNull(), F.lit("bad_item"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
        .when(~on_scale(F.col("rating")), F.lit("off_scale"))
        .when(F.col("ts").isNull(), F.lit("bad_ts"))
    )
    return typed.select(*base, "user_id", "item_id", "rating", "ts", reason.alias("reason"))


def split_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined lines with a reason)."""
    parsed = parse_rating_lines(lines)
    valid = parsed.where(F.col("reason").isNull()).select(*PARSED_RATING_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return valid, bad


def parse_film_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, item_id, title, genres`` for every line, blank ones included."""
    text = strip_leading_bom(strip_trailing_cr(F.col("line")))
    fields = lines.select("file_name", "line_no", *[
        f.alias(f"_f{i}") for i, f in enumerate(split_fixed(text, CATALOGUE_SEPARATOR, 3))
    ])
    return fields.select(
        "file_name", "line_no",
        parse_long(F.trim(F.col("_f0"))).alias("item_id"),
        F.col("_f1").alias("title"),
        F.col("_f2").alias("genres"),
    )
