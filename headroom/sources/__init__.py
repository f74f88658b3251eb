"""Readers and writers: Parquet tables, raw collector CSV lines, exported series files."""
