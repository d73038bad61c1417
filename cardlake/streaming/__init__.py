"""Incremental jobs built on Structured Streaming.

Files arrive late and out of order, and most of these jobs must include a row no matter how late it
is. A watermark would drop late rows, and without one the state store would grow without bound, so
state is kept in lake tables instead. A micro-batch rewrites only the affected date partitions or, if
its keys could be in any partition, writes a delta that is merged later. Every write is idempotent,
which gives exactly-once results.
"""
