"""Structured Streaming jobs over the issue log and the payments export.

Each job reads files as they land in a folder, keeps its progress in a checkpoint folder
and writes through a sink that a replayed micro-batch cannot double: an idempotent append
keyed by log_id, a per-batch output replaced on replay, or Spark's own exactly-once file
sink. Stopping a job at any point and starting it again from its checkpoint gives the same
result as one uninterrupted run.
"""
