"""Readers and writers for Parquet tables, job outputs, CSV files and the relational database."""
