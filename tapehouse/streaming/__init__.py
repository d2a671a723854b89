"""Structured Streaming jobs that keep a store's tables current as files arrive.

Corrections and late rows are applied regardless of age, so no stream uses a watermark. Spark's state store
is used only where the number of keys is bounded; otherwise the table itself holds the state. Every write is
idempotent, so replaying a micro-batch after a restart causes no data loss or double counting.
"""
