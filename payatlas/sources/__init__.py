"""Readers and writers: Parquet tables, CSV exports, the catalog and JDBC databases."""
