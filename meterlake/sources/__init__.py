"""Readers and writers: Parquet tables, CSV exports, the catalog warehouse and JDBC."""
