"""Readers: Parquet detail tables as loaded, CSV extracts and JDBC."""
