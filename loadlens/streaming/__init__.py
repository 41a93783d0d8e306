"""Structured Streaming jobs that keep the lake up to date as files arrive.

Late data is always accepted, so there are no watermarks. State that grows with data volume is stored in the tables.
Every micro-batch is merged idempotently, so Spark can safely replay the last batch after a restart.
"""
