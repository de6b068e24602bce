"""The workspace of one data folder: its input tables and its stored results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratingfx.plans.store import TableStore
from ratingfx.runtime import file_versions, spread, state_path, workspace_path
from ratingfx.sources.tables import read_table


# Tables whose size grows with the rating volume.
FACT_TABLES = {"ratings", "rating_lines"}
INPUT_TABLES = ("ratings", "films", "rating_lines", "film_lines")


class Workspace:
    """Input tables of ``data_dir`` plus a store of results derived from them.

    ``store`` belongs to one version of the input files and of the code: when a file
    is added, removed or changed, results are computed anew. ``state`` holds what must
    outlive such changes: appended deliveries and the progress of streams.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        place = os.path.abspath(self.data_dir) if "://" not in data_dir else data_dir
        versions = [file_versions(spark, f"{place}/{name}.parquet") for name in INPUT_TABLES]
        self.root = workspace_path(spark, place, *versions)
        self.store = TableStore(spark, self.root)
        self.state_root = state_path(spark, place)
        self.state = TableStore(spark, self.state_root)

    def table(self, name: str) -> DataFrame:
        """Input table ``name``; fact tables are spread over the cores when their files are few.

        Catalogue tables stay as read: they are small enough to broadcast, and
        spreading them first would only add a shuffle.
        """
        df = read_table(self.spark, self.data_dir, name)
        return spread(df) if name in FACT_TABLES else df

    def state_path(self, *parts: str) -> str:
        return "/".join([self.state_root, *parts])
