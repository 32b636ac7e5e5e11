"""Readers and writers for Parquet folders, raw JSON pages, published tables, CSV and JDBC."""
