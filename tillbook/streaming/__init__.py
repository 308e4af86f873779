"""Streaming jobs that incrementally update tables as files, sales lines and mapping edits arrive.

A ledger must accept arbitrarily late data, so there are no watermarks. Spark may replay a
micro-batch after a failure, so every write is idempotent.
"""
