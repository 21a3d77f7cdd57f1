"""Structured Streaming jobs that keep the tables current as data lands.

Every stream keeps its progress in a checkpoint folder under the shared
folder, so a restart neither loses nor repeats input.  Each micro-batch is
written idempotently (keyed by its batch id or merged by key), so a batch
replayed after a failure leaves the same result.
"""
