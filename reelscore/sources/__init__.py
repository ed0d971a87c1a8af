"""Readers and writers: Parquet tables, delivered text lines, split files."""
