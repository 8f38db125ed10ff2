"""Connectors: stored tables, landed delimited files, Parquet and JDBC sinks."""
