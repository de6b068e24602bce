"""Zip archives of text files read into numbered lines, one task per archive.

A zip file cannot be split, so the unit of parallelism is the archive. Spark
lists the archives (without reading their bytes), spreads the paths so that
each task gets one, and each task streams its archive's members through
Python's ``zipfile`` from the cluster file system (``pyarrow.fs``), yielding
lines in Arrow batches. Memory per task is one batch, not one archive.
"""

from __future__ import annotations

import fnmatch
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARCHIVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
BATCH_ROWS = 65536


def _archive_reader(batch_rows: int, members: str | None):
    """The per-task reader; self-contained so executors need only the standard stack."""

    def open_file(path: str):
        from pyarrow import fs as pafs

        if path.startswith("file:"):
            local = path[len("file:"):]
            while local.startswith("//"):
                local = local[1:]
            return pafs.LocalFileSystem().open_input_file(local)
        filesystem, inner = pafs.FileSystem.from_uri(path)
        return filesystem.open_input_file(inner)

    def member_lines(stream):
        # Split on newline only; a final newline ends the last line.
        for raw in stream:
            if raw.endswith(b"\n"):
                raw = raw[:-1]
            yield raw.decode("utf-8")

    def frame(archive: str, member: str, first: int, lines: list) -> pd.DataFrame:
        return pd.DataFrame({
            "archive": archive,
            "member": member,
            "line_no": range(first, first + len(lines)),
            "line": lines,
        })

    def wanted(name: str) -> bool:
        return members is None or fnmatch.fnmatchcase(name, members)

    def read(batches):
        for batch in batches:
            for path in batch["path"]:
                archive = path.rsplit("/", 1)[-1]
                with open_file(path) as handle, zipfile.ZipFile(handle) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or not wanted(info.filename):
                            continue
                        with zf.open(info) as member:
                            chunk: list = []
                            first = 1
                            for line in member_lines(member):
                                chunk.append(line)
                                if len(chunk) == batch_rows:
                                    yield frame(archive, info.filename, first, chunk)
                                    first += len(chunk)
                                    chunk = []
                            if chunk:
                                yield frame(archive, info.filename, first, chunk)

    return read


def read_archive_lines(spark: SparkSession, folder: str, pattern: str = "*.zip",
                       members: str | None = None) -> DataFrame:
    """``archive, member, line_no, line`` for every line of the zips in ``folder``.

    ``pattern`` selects archives by file name and ``members`` (a glob, default
    all) selects the members read from each archive.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    )
    n = listing.count()
    if n == 0:
        return spark.createDataFrame([], ARCHIVE_LINES_SCHEMA)
    spread = listing.coalesce(1).repartition(n)
    return spread.mapInPandas(_archive_reader(BATCH_ROWS, members), ARCHIVE_LINES_SCHEMA)
