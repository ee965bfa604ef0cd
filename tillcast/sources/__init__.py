"""Readers and writers: Parquet tables, header CSV files, the sales table and replicas."""
