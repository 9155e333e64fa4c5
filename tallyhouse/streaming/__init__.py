"""Streaming jobs that update tables incrementally as workbooks and rows arrive.

Corrections can arrive months late, so lateness is unbounded and watermarks can't be used to evict state.
These jobs therefore store their state in their partitioned output tables rather than on the executors.
Each micro-batch is reduced first and then merged idempotently, so Spark can safely replay it after a
restart. Results don't depend on arrival order or batch boundaries.
"""
