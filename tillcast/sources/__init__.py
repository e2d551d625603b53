"""Parquet I/O: declared schemas, date-partitioned tables and landed datasets."""
