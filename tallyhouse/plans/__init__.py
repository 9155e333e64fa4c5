"""Batch jobs that maintain the warehouse: refresh, close, backfill, convert and publish.

Each job validates its inputs before writing and overwrites whole months instead of appending.
This makes the jobs idempotent, so a partial failure can be fixed by rerunning.
"""
