"""Ingest files from the shared folder as typed records and report rejected data."""
