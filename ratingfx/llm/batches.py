"""Walking Arrow batches inside tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Each run of equal ``key`` values of a sorted partition, as one table.

    Only the current run is kept, also where it spans several batches.
    """
    open_run: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        ends = pc.indices_nonzero(pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1))).to_pylist()
        start = 0
        if open_run and open_run[-1].column(key)[0].as_py() != keys[0].as_py():
            yield pa.Table.from_batches(open_run)
            open_run = []
        for end in ends:
            open_run.append(batch.slice(start, end + 1 - start))
            yield pa.Table.from_batches(open_run)
            open_run, start = [], end + 1
        open_run.append(batch.slice(start))
    if open_run:
        yield pa.Table.from_batches(open_run)
