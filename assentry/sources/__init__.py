"""Readers and writers for landed files, archives, catalog tables and partitioned Parquet."""
