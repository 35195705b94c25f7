"""Readers and writers for the account tables (Parquet and JDBC)."""
