"""Structured Streaming jobs that ingest files from landing directories.

Replayed data can arrive weeks late and must still be processed, so these jobs cannot set a watermark,
and without one Spark's state store would grow unbounded. They keep their state in date-partitioned
tables instead, and each micro-batch recomputes only the affected partitions. Batches are idempotent,
so retrying one after a failure is safe.

Each job processes the available data and then stops; rerun it with the same ``state_location`` to resume.
"""
