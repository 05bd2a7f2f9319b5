"""Structured Streaming jobs: continuous staging, first-header tracking and daily revenue.

Every job reads a landing folder of Parquet files as a file stream, keeps its
progress and state in a checkpoint folder, and writes each micro-batch with
``foreachBatch`` into a partition named by the batch's epoch id, overwriting
only that partition. A restarted query re-runs at most its unfinished epoch,
which rewrites the same partition, so results are written exactly once.
"""
