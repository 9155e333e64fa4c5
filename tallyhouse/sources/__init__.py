"""Data sources and sinks: workbooks, Parquet tables, scratch storage and databases."""
