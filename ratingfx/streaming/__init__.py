"""Structured Streaming jobs over arriving rating files.

Each micro-batch is written with ``foreachBatch`` as a write-once table named
by its batch id. Spark's checkpoint replays an unfinished batch with the same
id and the same rows after a restart, and a batch that was already committed is
skipped, so the outputs hold every input row exactly once.
"""
