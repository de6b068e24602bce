"""Exactly-once micro-batch output on the workspace table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratingfx.plans.store import TableStore


class BatchSink:
    """Commits each micro-batch of a stream once, under ``<prefix>/<batch id>``."""

    def __init__(self, store: TableStore, prefix: str):
        self.store = store
        self.prefix = prefix

    def name(self, batch_id: int, part: str = "rows") -> str:
        return f"{self.prefix}/{part}/{batch_id:012d}"

    def committed(self, batch_id: int, part: str = "rows") -> bool:
        return self.store.has(self.name(batch_id, part))

    def write(self, df: DataFrame, batch_id: int, part: str = "rows") -> None:
        if not self.committed(batch_id, part):
            self.store.write(df, self.name(batch_id, part))

    def read(self, schema: T.StructType, part: str = "rows") -> DataFrame:
        names = [f"{self.prefix}/{part}/{b}" for b in self.store.list_tables(f"{self.prefix}/{part}")]
        return self.store.read_many(names, schema)


def run_available(spark: SparkSession, stream_df: DataFrame, handler, checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
