"""Readers and writers: Parquet tables, JDBC extracts, CSV lookups, dated CSV sinks."""
