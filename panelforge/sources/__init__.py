"""Data I/O: schemas, Parquet and CSV readers and writers, and scratch storage."""
