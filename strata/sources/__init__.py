"""Readers and writers: CSV, JDBC, Parquet landing and versioned tables."""
