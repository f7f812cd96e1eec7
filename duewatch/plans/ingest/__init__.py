"""Ingestion and data quality jobs for the raw source tables."""
