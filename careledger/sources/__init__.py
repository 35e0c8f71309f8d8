"""Readers and writers for Parquet tables, CSV files, job outputs and relational databases."""
