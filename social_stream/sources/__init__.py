"""Readers and writers: Parquet tables, topics of raw records and pipe-delimited files."""
