"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames, target tables and a checkpoint directory, and returns a ``DataStreamWriter``
that the caller can start with any trigger. Jobs restart from their checkpoints without data loss or duplicates,
and never drop late-arriving rows.
"""
