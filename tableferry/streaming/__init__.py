"""Structured Streaming jobs that update tables incrementally.

These jobs don't use watermarks, because a migration must not drop late data. Spark replays the last
micro-batch after a crash, so every write is idempotent.
"""
