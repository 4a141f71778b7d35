"""Readers and writers: Parquet tables, landed feed files, CSV exports, JDBC and table versions."""
