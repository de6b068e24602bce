"""Effects of single names where a key lists several, such as the genres of a film.

A row's effect is the sum over its names, so the names must be fitted together. Rows with
the same string of names are alike, so they are added up first. The normal matrix then has
one entry for each pair of names, summed over the strings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def names_of(text: str = "genres"):
    """The distinct names in a ``|``-joined string, exactly as written; none for null."""
    return F.array_distinct(F.split(F.col(text), r"\|", -1))


def fit_name_effects(strings: DataFrame, lam: float, text: str = "genres") -> DataFrame:
    """``(name, n, effect)``: ridge effects of all names in ``strings(<text>, n, total)``.

    ``strings`` has one row for each string, with its number of rows and the sum of what is
    to be explained. The matrix grows with the square of the names, not with the rows.
    """
    listed = strings.where(F.col(text).isNotNull()).select("n", "total", names_of(text).alias("_names"))
    single = listed.select("n", "total", "_names", F.explode("_names").alias("name"))
    sums = single.groupBy("name").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).sort("name").collect()
    pairs = single.select("n", "name", F.explode("_names").alias("other")).groupBy("name", "other").agg(F.sum("n").alias("n"))
    place = {r["name"]: k for k, r in enumerate(sums)}
    matrix = lam * np.eye(len(sums))
    for r in pairs.collect():
        matrix[place[r["name"]], place[r["other"]]] += r["n"]
    solved = np.linalg.solve(matrix, np.array([r["total"] for r in sums], dtype=float)) if sums else []
    return strings.sparkSession.createDataFrame(
        [(r["name"], r["n"], float(v)) for r, v in zip(sums, solved)], "name string, n long, effect double")


def string_effects(strings: DataFrame, names: DataFrame, text: str = "genres") -> DataFrame:
    """``strings`` with the summed ``effect`` of the names in each string; unknown names add 0."""
    single = strings.select(F.col(text).alias("_text"), F.explode(names_of(text)).alias("name")).join(F.broadcast(names), "name")
    sums = single.groupBy("_text").agg(F.sum("effect").alias("effect"))
    return strings.join(sums, F.col(text) == F.col("_text"), "left").drop("_text").fillna(0.0, ["effect"])
