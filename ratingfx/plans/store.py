"""Write-once tables with versioned commit markers on any Hadoop file system.

A table ``name`` lives in ``<root>/<name>/``. Every write goes to a new
``data-<uuid>`` folder, and becomes visible only when a marker
``_commits/<version>`` naming that folder and its schema is created. Readers
take the highest committed version, so an interrupted write is never seen, a
rerun after a stop reuses what was committed, and replacing a table is a new
version rather than a deletion.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    # -- file system access -------------------------------------------------
    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def _list(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(st.getPath().getName() for st in self._fs(path).listStatus(self._path(path)))

    def _read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            data = self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")

    def _create_text(self, path: str, text: str) -> bool:
        """Create ``path`` holding ``text``; False when it already exists.

        The text is written under another name first, so ``path`` is never seen empty.
        """
        if self._exists(path):
            return False
        draft = self._path(f"{path}-{uuid.uuid4().hex}")
        out = self._fs(path).create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.getFileSystem(self._conf).getUri(), self._conf)
        never_replace = self.spark.sparkContext._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(draft, self._path(path), never_replace)
        except Py4JJavaError:
            if not self._exists(path):
                raise
            self._fs(path).delete(draft, False)
            return False
        return True

    # -- commits ------------------------------------------------------------
    def _commits(self, name: str) -> list[str]:
        return [c for c in self._list(f"{self.root}/{name}/_commits") if c.isdigit()]

    def _current(self, name: str) -> dict | None:
        commits = self._commits(name)
        if not commits:
            return None
        return json.loads(self._read_text(f"{self.root}/{name}/_commits/{commits[-1]}"))

    def _commit(self, name: str, record: dict) -> None:
        commits = self._commits(name)
        version = int(commits[-1]) + 1 if commits else 1
        while not self._create_text(f"{self.root}/{name}/_commits/{version:010d}", json.dumps(record)):
            version += 1

    def has(self, name: str) -> bool:
        return bool(self._commits(name))

    # -- tables -------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        record = self._current(name)
        if record is None or "data" not in record:
            raise KeyError(f"no committed table {name!r} in {self.root}")
        schema = T.StructType.fromJson(json.loads(record["schema"]))
        reader = self.spark.read.schema(schema)
        if record.get("partition_by"):
            reader = reader.option("basePath", record["data"])
        return reader.parquet(record["data"])

    def read_many(self, names: list[str], schema: T.StructType) -> DataFrame:
        """The committed tables ``names`` read as one DataFrame with ``schema``."""
        paths = [self._current(n)["data"] for n in names]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              replace: bool = False) -> DataFrame:
        """Commit ``df`` as table ``name`` unless it is committed already.

        With ``replace`` a new version is always written and becomes current.
        Returns the committed table as read back from storage.
        """
        if not replace and self.has(name):
            return self.read(name)
        data = f"{self.root}/{name}/data-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data)
        self._commit(name, {"data": data, "schema": df.schema.json(),
                            "partition_by": partition_by or []})
        return self.read(name)

    def write_parts(self, df: DataFrame, column: str, names: dict[str, str]) -> None:
        """Write ``df`` in one pass and commit the rows of each value of ``column`` as a table.

        ``names`` gives the table name of each value. ``column`` itself is not kept.
        """
        data = f"{self.root}/_parts/data-{uuid.uuid4().hex}"
        df.write.partitionBy(column).parquet(data)
        rows = df.drop(column)
        for value, name in names.items():
            part = f"{data}/{column}={value}"
            if not self._exists(part):
                self.spark.createDataFrame([], rows.schema).write.parquet(part)
            self._commit(name, {"data": part, "schema": rows.schema.json(), "partition_by": []})

    # -- small values -------------------------------------------------------
    def get_values(self, name: str) -> dict | None:
        record = self._current(name)
        return None if record is None else record.get("values")

    def put_values(self, name: str, values: dict, replace: bool = False) -> dict:
        """Commit a small JSON-able record, such as a fitted mean or penalty."""
        if not replace and self.has(name):
            return self.get_values(name)
        self._commit(name, {"values": values})
        return self.get_values(name)

    def list_tables(self, prefix: str) -> list[str]:
        """Names of committed tables directly below ``prefix``."""
        return [n for n in self._list(f"{self.root}/{prefix}") if self.has(f"{prefix}/{n}")]
