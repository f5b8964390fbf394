"""Readers and writers: Parquet tables, text files, and versioned tables."""
