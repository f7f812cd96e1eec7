"""Schemas and I/O for Parquet tables and stores, CSV files and databases."""
